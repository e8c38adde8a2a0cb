"""Entry points that run multiple jobs in one Spark application and report per-job results.

If `target_dir` is omitted, the tables and log are written to a new directory under the session's shared directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakemill.business import REPLAY_CUTOFF, REPORT_DATE
from lakemill.concurrency import map_concurrently
from lakemill.frames import from_records
from lakemill.plans.catalog import BATCHES, standard_jobs
from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sources.fetched import FAILED
from lakemill.sources.lake import Lake
from lakemill.sync.runner import Synchronizer

_BATCH_REPORT_SCHEMA = (
    "job string, status string, rows_fetched bigint, target_rows bigint"
)
_GROWTH_REPORT_SCHEMA = "job string, status string, rows_fetched bigint, rows_before bigint, rows_after bigint"
_REQUEST_REPORT_SCHEMA = "request_no int, job string, status string, write_mode string, rows_fetched bigint, target_rows bigint"

# Deployment smoke test: two runs each of an incremental, an upsert and an overwrite job, then a misspelt job key.
DEPLOYMENT_CHECK_JOBS = (
    "tdsls400",
    "tdsls400",
    "tdpur400",
    "tdpur400",
    "tdpur401",
    "tdpur401",
    "TDSLS400",
)


def run_and_count(
    synchronizer: Synchronizer, keys: Sequence[str]
) -> list[dict[str, Any]]:
    """Run the jobs and return each result as a dict, with the target table's row count in `target_rows`."""
    results = synchronizer.refresh(keys)
    row_counts = map_concurrently(
        synchronizer.warehouse.spark,
        lambda result: (
            synchronizer.table(result.job).count()
            if result.job in synchronizer.jobs
            else None
        ),
        results,
    )
    return [
        {**asdict(result), "target_rows": count}
        for result, count in zip(results, row_counts, strict=True)
    ]


def refresh_all_replicas(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run the morning batch, which syncs all twenty replicas."""
    synchronizer = Synchronizer(
        Lake(spark, lake_dir), ParquetWarehouse(spark, target_dir)
    )
    return from_records(
        spark, run_and_count(synchronizer, BATCHES["morning"]), _BATCH_REPORT_SCHEMA
    )


def refresh_midday_replicas(
    spark: SparkSession,
    lake_dir: str,
    target_dir: str | None = None,
    *,
    morning: datetime = REPLAY_CUTOFF,
) -> DataFrame:
    """Run the midday batch: sync all replicas except the item master and report row counts before and after.

    Missing or empty replicas first get an initial load from the lake as of `morning`. A job whose
    initial load failed is reported as failed, even if its subsequent update succeeds.
    """
    lake = Lake(spark, lake_dir)
    warehouse = ParquetWarehouse(spark, target_dir)
    initial_sync = Synchronizer(lake.as_of(morning), warehouse)
    load_results = initial_sync.refresh(
        [key for key in BATCHES["morning"] if initial_sync.table(key).is_empty()]
    )
    failed_loads = {
        result.job: {"status": FAILED}
        for result in load_results
        if result.status == FAILED
    }

    synchronizer = Synchronizer(lake, warehouse)
    counts_before = map_concurrently(
        spark, lambda key: synchronizer.table(key).count(), BATCHES["midday"]
    )
    reports = [
        {
            **report,
            "rows_before": count,
            "rows_after": report["target_rows"],
            **failed_loads.get(report["job"], {}),
        }
        for report, count in zip(
            run_and_count(synchronizer, BATCHES["midday"]), counts_before, strict=True
        )
    ]
    return from_records(spark, reports, _GROWTH_REPORT_SCHEMA)


def refresh_planning_extracts(
    spark: SparkSession,
    lake_dir: str,
    target_dir: str | None = None,
    *,
    now: datetime = REPORT_DATE,
) -> DataFrame:
    """Run the nightly batch, which rebuilds all eight planning tables."""
    synchronizer = Synchronizer(
        Lake(spark, lake_dir), ParquetWarehouse(spark, target_dir), standard_jobs(now)
    )
    return from_records(
        spark, run_and_count(synchronizer, BATCHES["night"]), _BATCH_REPORT_SCHEMA
    )


def sync_job_by_key(
    spark: SparkSession,
    lake_dir: str,
    target_dir: str | None = None,
    *,
    keys: Sequence[str] = DEPLOYMENT_CHECK_JOBS,
) -> DataFrame:
    """Run the requested jobs sequentially and report each run's status, write mode and row counts.

    A request with an unknown job key fails before anything is read or written.
    """
    synchronizer = Synchronizer(
        Lake(spark, lake_dir), ParquetWarehouse(spark, target_dir)
    )
    reports = [
        {"request_no": number, **run_and_count(synchronizer, [key])[0]}
        for number, key in enumerate(keys, 1)
    ]
    return from_records(spark, reports, _REQUEST_REPORT_SCHEMA)
