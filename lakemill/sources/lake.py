"""Batch and streaming readers for the data lake, which has one `<table>.parquet` file or directory per table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakemill.files import Folder
from lakemill.functions.times import time_literal
from lakemill.sources import schemas
from lakemill.sources.schemas import SOURCES, DeclaredSource


@dataclass(frozen=True)
class Lake:
    """Reads sources by name, e.g. `lake["tdsls400"]`, using their declared schemas. `declared` adds custom sources.

    A declared column missing from the source's latest file is omitted instead of being read as null, so a job that
    requires it fails before writing anything. Older files may lack columns that were added later.

    Partition multi-source tables by `src` so that partition pruning limits each read to that source's files.
    """

    spark: SparkSession
    path: str
    landed_before: datetime | None = None
    declared: Mapping[str, DeclaredSource] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        source = self.declared.get(name) or SOURCES[name]
        if source.shares_table:
            schema = StructType([*source.schema, StructField("src", StringType())])
            df = (
                self._load(source.table, schema, src=name)
                .where(F.col("src") == name)
                .drop("src")
            )
        else:
            df = self._load(source.table, source.schema)
        if source.versioned and self.landed_before is not None:
            df = df.where(F.col("landed_at") < time_literal(self.landed_before))
        return df

    def fetch_batches(self) -> DataFrame:
        """Read the recorded sync job runs, including the raw text rows each one fetched."""
        return self._load(
            schemas.FETCH_BATCHES_TABLE,
            StructType.fromDDL(schemas.FETCH_BATCHES_SCHEMA),
        )

    def machine_shifts(self) -> DataFrame:
        """Read each work centre's machines and their weekly calendars."""
        return self._load(
            schemas.MACHINE_SHIFTS_TABLE,
            StructType.fromDDL(schemas.MACHINE_SHIFTS_SCHEMA),
        )

    def as_of(self, cutoff: datetime | None) -> Lake:
        """Return a point-in-time view that limits versioned sources to rows landed before `cutoff`."""
        return replace(self, landed_before=cutoff)

    def later_extract(self) -> Lake:
        """Return a view that reads the second, later full extract for each source that has one."""
        overrides = {
            name: DeclaredSource(
                schemas.LATER_EXTRACTS_TABLE, SOURCES[name].schema, shares_table=True
            )
            for name in schemas.LATER_EXTRACTED_SOURCES
        }
        return replace(self, declared={**self.declared, **overrides})

    def _load(self, table: str, schema: StructType, **partition: str) -> DataFrame:
        name = f"{table}.parquet"
        latest_file = Folder(self.spark, f"{self.path}/{name}").newest_file(**partition)
        if latest_file is not None:
            file_columns = _read_column_names(self.spark, *latest_file)
            schema = StructType(
                [column for column in schema if column.name.lower() in file_columns]
            )
        return self._scan(name, schema)

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")


@dataclass(frozen=True)
class StreamingLake(Lake):
    """Reads lake sources as file streams over each table's directory.

    Columns are checked whenever a stream is planned.
    """

    files_per_batch: int = 1000

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        # The default maxFileAge would skip late-arriving files written over a week before the latest file.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        # File streams require a directory or a glob, so use a glob for single-file tables.
        pattern = (
            f"{{{name}}}" if Folder(self.spark, self.path).holds_file(name) else name
        )
        return reader.schema(schema).parquet(f"{self.path}/{pattern}")


@lru_cache(maxsize=256)
def _read_column_names(
    spark: SparkSession, path: str, modified_at: int
) -> frozenset[str]:
    """Return a Parquet file's lowercased data and partition column names. `modified_at` is for cache invalidation."""
    partition_columns = (
        segment.partition("=")[0] for segment in path.split("/") if "=" in segment
    )
    return frozenset(
        map(str.lower, [*spark.read.parquet(path).columns, *partition_columns])
    )
