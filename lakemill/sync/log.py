"""The sync log: one row per job, with the time and row count of its last successful run."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.business import REPLAY_CUTOFF
from lakemill.frames import from_records, union_by_name
from lakemill.functions.times import time_literal
from lakemill.operators.latest import get_latest_per_key
from lakemill.plans.catalog import standard_jobs
from lakemill.plans.definitions import Job
from lakemill.sinks.parquet import ConcurrentWriteError, ParquetWarehouse
from lakemill.sinks.table import Warehouse
from lakemill.sources.fetched import row_count, is_successful
from lakemill.sources.lake import Lake

LOG_TABLE = "sync_log"
LOG_SCHEMA = (
    "TableName string, LastSync timestamp_ntz, Status string, RowsAffected bigint"
)

# All jobs share the log, so two applications can hit a write conflict even when they sync different tables.
_MAX_RETRIES = 4


class SyncLog:
    """A warehouse's sync log table. An existing table with the log's columns is updated in place."""

    def __init__(self, warehouse: Warehouse, name: str = LOG_TABLE):
        self._table = warehouse.table(name)

    def read(self) -> DataFrame:
        """Return the log entries, or an empty DataFrame if the log table does not exist."""
        return self._table.read_or_empty(LOG_SCHEMA)

    def record(self, entries_df: DataFrame) -> None:
        """Upsert entries with the log's columns, at most one per job. A job's `LastSync` never decreases."""
        for _ in range(_MAX_RETRIES):
            with suppress(ConcurrentWriteError):
                self._table.merge_newer(entries_df, ["TableName"], "LastSync")
                return
        self._table.merge_newer(entries_df, ["TableName"], "LastSync")

    def freshness(self, jobs: Iterable[Job]) -> DataFrame:
        """Return each job's target, source, last successful sync time and row count (null and 0 if it never ran)."""
        return _build_freshness_report(self.read(), jobs)


def get_last_successful_runs(runs_df: DataFrame) -> DataFrame:
    """Return a log entry for each job's latest successful recorded fetch. Failed runs are ignored."""
    success_df = runs_df.where(is_successful()).select(
        "job", "fetched_at", "run_id", "outcome", row_count().alias("rows")
    )
    latest_df = get_latest_per_key(success_df, ["job"], ["fetched_at", "run_id"])
    return latest_df.selectExpr(
        "job AS TableName",
        "fetched_at AS LastSync",
        "outcome AS Status",
        "rows AS RowsAffected",
    )


def _build_freshness_report(entries_df: DataFrame, jobs: Iterable[Job]) -> DataFrame:
    jobs_df = from_records(
        entries_df.sparkSession,
        (
            {"key": job.key, "localTable": job.target, "cloudTable": job.source}
            for job in jobs
        ),
        "key string, localTable string, cloudTable string",
    )
    log_df = entries_df.selectExpr(
        "TableName AS key", "LastSync AS lastSync", "bigint(RowsAffected) AS lastRows"
    )
    return jobs_df.join(get_latest_per_key(log_df, ["key"]), "key", "left").fillna(
        {"lastRows": 0}
    )


def sync_log_upsert(
    spark: SparkSession,
    lake_dir: str,
    target_dir: str | None = None,
    *,
    cutoff: datetime = REPLAY_CUTOFF,
) -> DataFrame:
    """Rebuild the log from the recorded fetches: load those before `cutoff`, then upsert the later ones."""
    runs_df = Lake(spark, lake_dir).fetch_batches()
    log = SyncLog(ParquetWarehouse(spark, target_dir))
    before_cutoff = F.col("fetched_at") < time_literal(cutoff)
    log.record(get_last_successful_runs(runs_df.where(before_cutoff)))
    log.record(get_last_successful_runs(runs_df.where(~before_cutoff)))
    return log.read()


def freshness_report(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Report the freshness of each standard job's table from the recorded fetches and any log in `target_dir`.

    If a job appears in both, the more recent entry is used. Nothing is written.
    """
    entry_dfs = [get_last_successful_runs(Lake(spark, lake_dir).fetch_batches())]
    if target_dir:
        entry_dfs.append(SyncLog(ParquetWarehouse(spark, target_dir)).read())
    return _build_freshness_report(union_by_name(entry_dfs), standard_jobs())
