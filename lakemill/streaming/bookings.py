"""Streaming jobs that archive and aggregate booked hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakemill.frames import union_by_name
from lakemill.functions.amounts import total
from lakemill.functions.times import to_plant_time
from lakemill.sinks.table import Warehouse
from lakemill.sources.lake import Lake, StreamingLake
from lakemill.streaming.job import StreamJob, TableStream, batch_time

_DELIVERY_COLUMNS = [
    "sequencenumber",
    "timestamp",
    "orno",
    "opno",
    "emno",
    "cwoc",
    "hrea",
]
_DELIVERY_SCHEMA = (
    "sequencenumber bigint, timestamp timestamp_ntz, orno string, opno int, emno string, cwoc string, "
    "hrea decimal(19,6)"
)
_TOTALS_KEY = ["cwoc", "work_day"]
_TOTALS_SCHEMA = (
    "cwoc string, work_day date, bookings bigint, labour_hours decimal(38,6), machine_hours decimal(38,6), "
    "last_batch string"
)


class BookingArchive(StreamJob):
    """Deduplicates booking versions, regardless of how late they arrive, and appends them to an archive.

    The archive is the append-only `booking_archive` directory, written exactly once by Spark's file sink.
    Rows with a null key or version are written to `booking_archive_quarantine`.
    """

    def __init__(self, warehouse: Warehouse, folder: str | None = None):
        super().__init__(warehouse, "booking_archive", folder)

    def writers(self, lake: StreamingLake) -> dict[str, DataStreamWriter]:
        bookings_df = lake["bptmm120"].select(*_DELIVERY_COLUMNS, "landed_at")
        is_invalid = F.isnull("sequencenumber") | F.isnull("timestamp")
        outputs = {
            self.name: bookings_df.where(~is_invalid)
            .drop("landed_at")
            .dropDuplicates(),
            f"{self.name}_quarantine": bookings_df.where(is_invalid),
        }
        return {
            name: df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )
            for name, df in outputs.items()
        }

    def result(self) -> DataFrame:
        return self.warehouse.spark.read.schema(_DELIVERY_SCHEMA).parquet(
            f"{self.folder}/{self.name}"
        )

    def quarantined(self) -> DataFrame:
        """Read the quarantined rows, including their ingestion timestamps."""
        reader = self.warehouse.spark.read.schema(
            f"{_DELIVERY_SCHEMA}, landed_at timestamp_ntz"
        )
        return reader.parquet(f"{self.folder}/{self.name}_quarantine")


class DailyWorkCentreHours(TableStream):
    """Aggregates booked hours by work centre and plant-local date, using the latest version of each booking.

    The state holds every version of each booking. A correction adds its hours and retracts those of the superseded
    version, even if the work centre or date changed. Only affected totals are written, with the batch name in
    `last_batch`. Groups with no remaining bookings stay in the table with zero totals.
    """

    def __init__(self, warehouse: Warehouse, folder: str | None = None):
        super().__init__(warehouse, "daily_work_centre_hours", _TOTALS_SCHEMA, folder)

    def changes(self, lake: Lake) -> DataFrame:
        """Return the latest version of each updated booking before (`old`) and after (`new`) the micro-batch."""
        version = F.struct("timestamp", "cwoc", "stdt", "hrea", "hrma").alias("version")
        history_df = (
            lake["bptmm120"]
            .dropna(subset=["sequencenumber", "timestamp"])
            .withColumn("entry", F.struct(version, batch_time()))
            .groupBy("sequencenumber")
            .agg(F.collect_set("entry").alias("seen"))
        )
        prior = F.filter("seen", lambda entry: entry["batch_time"] != batch_time())
        return history_df.select(
            F.array_max("seen.version").alias("new"),
            F.array_max(prior["version"]).alias("old"),
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Apply the batch's deltas idempotently, skipping totals whose `last_batch` equals `batch_name`."""
        signed_df = (
            batch_df.where("NOT new <=> old")
            .selectExpr("stack(2, new, 1, old, -1) AS (version, sign)")
            .dropna()
        )
        deltas_df = signed_df.select(
            "version.cwoc",
            to_plant_time(F.col("version.stdt")).cast("date").alias("work_day"),
            F.col("sign").alias("bookings"),
            F.expr("version.hrea * sign AS labour_hours"),
            F.expr("version.hrma * sign AS machine_hours"),
        )
        # Ignore totals written under another checkpoint, because this query's state starts from scratch.
        is_current_query = F.col("last_batch").startswith(batch_name.rpartition("/")[0])
        totals_df = (
            union_by_name(
                [
                    self.table.read_or_empty(self.schema).where(is_current_query),
                    deltas_df,
                ]
            )
            .groupBy(*_TOTALS_KEY)
            .agg(
                F.sum("bookings").alias("bookings"),
                *(
                    total(column).alias(column)
                    for column in ("labour_hours", "machine_hours")
                ),
                (
                    F.bool_or(F.isnull("last_batch"))
                    & ~F.max("last_batch").eqNullSafe(batch_name)
                ).alias("due"),
            )
        )
        updates_df = (
            totals_df.where("due")
            .drop("due")
            .withColumn("last_batch", F.lit(batch_name))
        )
        self.table.merge(updates_df, _TOTALS_KEY, nulls_match=True)

    def result(self) -> DataFrame:
        """Return the totals for groups with at least one booking."""
        return super().result().where("bookings > 0").drop("last_batch")
