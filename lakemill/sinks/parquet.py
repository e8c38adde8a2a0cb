"""Target tables stored as plain Parquet snapshots, for clusters without a transactional table format.

Spark cannot safely overwrite a folder that is being read, so each write saves the full table to a new, versioned
subfolder and then commits it by adding a `_PUBLISHED` marker. The latest committed snapshot is the current table
and works with any Parquet reader. Use a catalog (see `catalog`) for tables that are too large to rewrite.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemill.files import Folder, TempFolder
from lakemill.frames import union_by_name
from lakemill.operators.latest import get_latest_per_key
from lakemill.operators.merge import upsert
from lakemill.sinks.table import Table
from lakemill.workspace import (
    materialize_and_measure,
    create_work_folder,
    scratch_scope,
)

RETAINED_SNAPSHOTS = 3

_COMMIT_MARKER = "_PUBLISHED"

# Snapshots committed by this process, keyed by table folder, oldest first. Only these may be deleted.
_owned_snapshots: dict[str, list[TempFolder]] = defaultdict(list)


class ConcurrentWriteError(RuntimeError):
    """Raised when a write is aborted because another run modified the table concurrently."""


class _Snapshot(NamedTuple):
    name: str
    rows: int
    schema: dict


class ParquetTable(Table):
    """A single-writer table stored in its own folder.

    The latest `keep_snapshots` snapshots written by this process are retained for queries that may still be
    reading them. Snapshots from earlier runs are never deleted, only listed by `unused_folders`.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_snapshots: int = RETAINED_SNAPSHOTS
    ):
        if keep_snapshots < 1:
            raise ValueError("At least the current snapshot must be kept.")
        self.spark = spark
        self._folder = Folder(spark, path)
        self._keep_snapshots = keep_snapshots

    def is_empty(self) -> bool:
        return not self.count()

    def count(self) -> int:
        snapshot = self._current()
        return snapshot.rows if snapshot else 0

    def read(self) -> DataFrame:
        """Read the current snapshot. The result stays valid across later writes while the snapshot is retained."""
        snapshot = self._current()
        if snapshot is None:
            raise FileNotFoundError(f"No table is stored in {self._folder.path}.")
        return self._rows(snapshot)

    def replace(self, df: DataFrame) -> int:
        return self._publish(df, self._current())

    def widen(self, df: DataFrame) -> int:
        return self.replace(df)

    def overwrite(self, df: DataFrame) -> int:
        """Like `replace`, but empty input truncates the table, as needed for validation results and quarantine tables."""
        return self._publish(df, self._current(), even_if_empty=True)

    def merge(
        self, df: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
    ) -> int:
        """See `Table.merge`. The batch is materialized first: it is read twice, and can then be broadcast if small."""
        snapshot = self._current()
        if snapshot is None or not snapshot.rows:
            return self._publish(df, snapshot)
        with scratch_scope():
            batch_df, metrics = materialize_and_measure(df, rows=F.count("*"))
            if metrics["rows"]:
                target_df = self._rows(snapshot)
                self._publish(
                    upsert(target_df, batch_df, keys, nulls_match=nulls_match).to(
                        target_df.schema
                    ),
                    snapshot,
                )
        return metrics["rows"]

    def replace_groups(self, df: DataFrame, keys: Sequence[str]) -> int:
        return self.merge(df, keys)

    def merge_newer(self, df: DataFrame, keys: Sequence[str], version_col: str) -> None:
        """See `Table.merge_newer`. If the batch has the table's columns, keep the latest row per key in a single pass."""
        snapshot = self._current()
        if snapshot is None or set(df.columns) != set(
            StructType.fromJson(snapshot.schema).names
        ):
            super().merge_newer(df, keys, version_col)
            return
        target_df = self._rows(snapshot)
        self._publish(
            get_latest_per_key(union_by_name([target_df, df]), keys, [version_col]).to(
                target_df.schema
            ),
            snapshot,
        )

    def current_folder(self) -> str | None:
        """Return the path of the current snapshot, or None if none has been committed."""
        snapshot = self._current()
        return f"{self._folder.path}/{snapshot.name}" if snapshot else None

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted snapshots, which are safe to delete once no query or write is running."""
        current_path = self.current_folder()
        return [
            path
            for name in self._folder.names()
            if (path := f"{self._folder.path}/{name}") != current_path
        ]

    def _current(self) -> _Snapshot | None:
        name = self._folder.last_folder_with(_COMMIT_MARKER)
        return (
            _Snapshot(
                name, **json.loads(self._folder.read_text(f"{name}/{_COMMIT_MARKER}"))
            )
            if name
            else None
        )

    def _rows(self, snapshot: _Snapshot) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(snapshot.schema))
        return reader.parquet(f"{self._folder.path}/{snapshot.name}")

    def _publish(
        self,
        df: DataFrame,
        base_snapshot: _Snapshot | None,
        even_if_empty: bool = False,
    ) -> int:
        """Commit `df` as the next snapshot after `base_snapshot` and return the number of rows written."""
        version = (
            int(base_snapshot.name[1:].partition("-")[0]) + 1 if base_snapshot else 1
        )
        snapshot = self._folder.new_child(f"v{version:08d}")
        observation = Observation()
        try:
            writer = df.observe(observation, F.expr("count(*) AS rows")).write
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            ).parquet(snapshot.path)
            if self._current() != base_snapshot:
                raise ConcurrentWriteError(
                    f"{self._folder.path} was changed by another run."
                )
        except Exception:
            snapshot.remove()
            raise
        row_count = observation.get["rows"]
        if not row_count and not even_if_empty:
            snapshot.remove()
            return 0
        # Store the row count and schema in the commit marker so readers can get them without a Spark job.
        metadata = {"rows": row_count, "schema": df.schema.toNullable().jsonValue()}
        snapshot.create_file(_COMMIT_MARKER, json.dumps(metadata).encode())
        owned_snapshots = _owned_snapshots[self._folder.path]
        owned_snapshots.append(snapshot)
        while len(owned_snapshots) > self._keep_snapshots:
            owned_snapshots.pop(0).remove()
        return row_count


class ParquetWarehouse:
    """A folder with one `ParquetTable` per subfolder.

    If no path is given, a temporary warehouse is created in the shared folder and lasts until the application ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        keep_snapshots: int = RETAINED_SNAPSHOTS,
    ):
        self.spark = spark
        self.path = str(path) if path else create_work_folder(spark, "warehouse").path
        self._keep_snapshots = keep_snapshots

    def table(self, name: str) -> ParquetTable:
        """Return a handle to the named table, which may not exist yet."""
        return ParquetTable(self.spark, f"{self.path}/{name}", self._keep_snapshots)
