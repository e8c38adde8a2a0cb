"""Base classes and helpers for streaming jobs.

Jobs keep per-key state in Spark's state store, and each micro-batch emits only the keys it updated.
No job sets a watermark, because a correction may arrive years after the original record. State therefore
grows with the number of keys, which requires the RocksDB state store configured in `lakemill.session`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sinks.table import Warehouse
from lakemill.sources.lake import Lake, StreamingLake
from lakemill.workspace import scratch_scope


class StreamJob(ABC):
    """One or more streaming queries that are started and stopped together.

    `folder` stores checkpoints and file sink output. For a Parquet warehouse, it defaults to the warehouse path.
    """

    def __init__(self, warehouse: Warehouse, name: str, folder: str | None):
        if folder is None and not isinstance(warehouse, ParquetWarehouse):
            raise ValueError(
                "A stream into a database or a catalog needs a folder for its state."
            )
        self.warehouse = warehouse
        self.name = name
        self.folder = folder or warehouse.path

    @abstractmethod
    def writers(self, lake: StreamingLake) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output as of its last completed micro-batch."""

    def start(
        self, lake: StreamingLake, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the queries. Trigger every `interval`, or process available data and stop if it is unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/_checkpoints/{name}")
            .start()
            for name, writer in self.writers(lake).items()
        ]

    def catch_up(self, lake: StreamingLake) -> DataFrame:
        """Process all available files and return the result."""
        queries = self.start(lake)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


class TableStream(StreamJob):
    """Incrementally updates the table `name` from a streaming aggregation, using any warehouse backend.

    Fails before writing if a source's latest file is missing a required column, including while polling.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        folder: str | None,
    ):
        super().__init__(warehouse, name, folder)
        self.schema = schema
        self.table = warehouse.table(name)
        self._polled_lake: StreamingLake | None = None

    @abstractmethod
    def changes(self, lake: Lake) -> DataFrame:
        """Build the streaming aggregation. Each micro-batch contains the new state of the keys it updated."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Apply a micro-batch of changes to the target table.

        Implementations must be idempotent: after a failure, Spark replays the same batch under the
        same name, even if some of it has already been written.
        """

    def start(
        self, lake: StreamingLake, interval: str | None = None
    ) -> list[StreamingQuery]:
        self._polled_lake = lake if interval else None
        return super().start(lake, interval)

    def writers(self, lake: StreamingLake) -> dict[str, DataStreamWriter]:
        return {
            self.name: self.changes(lake)
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
        }

    def result(self) -> DataFrame:
        return self.table.read_or_empty(self.schema)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._polled_lake:
            # Rebuild the plan to fail on columns dropped since startup; the running plan would read them as null.
            self.changes(self._polled_lake)
        # Batch IDs reset with a new checkpoint, so include the persistent query ID in the batch name.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            self.apply(batch_df, f"{query_id}/{batch_id}")


def batch_time() -> Column:
    """Return the current micro-batch timestamp, which is stable across replays.

    Store it in state alongside a value to check later whether that value arrived in the current batch.
    """
    return F.current_timestamp().alias("batch_time")
