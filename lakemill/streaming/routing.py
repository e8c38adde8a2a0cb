"""Streaming job that routes fetched batches to a landing directory partitioned by job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakemill.sinks.table import Warehouse
from lakemill.sources.fetched import explode_fetched_rows, row_count, is_successful
from lakemill.sources.lake import Lake, StreamingLake
from lakemill.streaming.job import TableStream

_TOTALS_SCHEMA = "job string, runs bigint, failed_runs bigint, empty_runs bigint, rows_landed bigint, last_success timestamp_ntz"
_LANDED_SCHEMA = "run_id bigint, fetched_at timestamp_ntz, col_names array<string>, row_no int, raw_cells array<string>, job string"


class FetchRouter(TableStream):
    """Writes rows from successful fetches to `landing/job=<key>` and maintains running totals per job.

    A separate query writes each row exactly once through Spark's file sink. While the job is running,
    the totals and the landed data can therefore be one micro-batch out of sync.
    """

    def __init__(self, warehouse: Warehouse, folder: str | None = None):
        super().__init__(warehouse, "fetch_totals", _TOTALS_SCHEMA, folder)
        self.landing_dir = f"{self.folder}/landing"

    def changes(self, lake: Lake) -> DataFrame:
        runs_by_job = lake.fetch_batches().groupBy("job")
        return runs_by_job.agg(
            F.count("*").alias("runs"),
            F.count_if(~is_successful()).alias("failed_runs"),
            F.count_if(is_successful() & (row_count() == 0)).alias("empty_runs"),
            F.sum(F.when(is_successful(), row_count()).otherwise(0)).alias(
                "rows_landed"
            ),
            F.max(F.when(is_successful(), F.col("fetched_at"))).alias("last_success"),
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.merge(batch_df, ["job"], nulls_match=True)

    def writers(self, lake: StreamingLake) -> dict[str, DataStreamWriter]:
        fetched_df = explode_fetched_rows(
            lake.fetch_batches().where(is_successful())
        ).drop("outcome")
        landing_writer = (
            fetched_df.writeStream.format("parquet")
            .partitionBy("job")
            .option("path", self.landing_dir)
        )
        return {"landing": landing_writer, **super().writers(lake)}

    def landed(self) -> DataFrame:
        """Read the rows landed by completed micro-batches. Filtering on `job` enables partition pruning."""
        return self.warehouse.spark.read.schema(_LANDED_SCHEMA).parquet(
            self.landing_dir
        )
