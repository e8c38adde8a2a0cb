"""Incremental replication using Structured Streaming instead of a high-water mark."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakemill.frames import empty_dataframe
from lakemill.operators.latest import get_latest_per_key
from lakemill.plans.definitions import DefinitionError, Replica
from lakemill.sinks.table import Warehouse
from lakemill.sources.lake import Lake
from lakemill.sources.schemas import SOURCES, DeclaredSource
from lakemill.streaming.job import TableStream


class ReplicaStream(TableStream):
    """Upserts a stream into an incremental job's replica, handling late, duplicate and out-of-order versions.

    Unlike a high-water mark sync, this never misses late-arriving rows. The state holds the latest version per key,
    so older versions never overwrite it, and keys are compared null-safely. Joined sources are read as static
    snapshots from when the stream started. `declared` provides any custom sources.

    A new stream reads the lake from the beginning, replaying the full history into an existing replica.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job: Replica,
        folder: str | None = None,
        declared: Mapping[str, DeclaredSource] | None = None,
    ):
        if not job.version or job.aggregates:
            raise DefinitionError(
                f"Job {job.key} cannot be streamed: that takes a version, and no grouping."
            )
        schema = job.fetch(_EmptySources(warehouse.spark, declared or {})).schema
        super().__init__(warehouse, job.target, schema, folder)
        self.job = job

    def changes(self, lake: Lake) -> DataFrame:
        versions_df = self.job.clean(
            self.job.fetch(_SingleStreamSources(lake, self.job.source))
        )
        return get_latest_per_key(
            versions_df.dropna(subset=[self.job.version]),
            self.job.row_key,
            [self.job.version],
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.merge(batch_df, self.job.row_key, nulls_match=True)


@dataclass(frozen=True)
class _EmptySources:
    spark: SparkSession
    declared: Mapping[str, DeclaredSource]

    def __getitem__(self, name: str) -> DataFrame:
        return empty_dataframe(
            self.spark, (self.declared.get(name) or SOURCES[name]).schema
        )


@dataclass(frozen=True)
class _SingleStreamSources:
    lake: Lake
    streamed: str

    def __getitem__(self, name: str) -> DataFrame:
        static_lake = Lake(self.lake.spark, self.lake.path, declared=self.lake.declared)
        return (self.lake if name == self.streamed else static_lake)[name]
