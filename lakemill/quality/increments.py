"""Audits of incremental syncs: pending changes and missed rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.business import (
    FIRST_CLOSED_SALES_STATUS,
    LAST_OPEN_ORDER_STATUS,
    REPLAY_CUTOFF,
)
from lakemill.frames import from_records, project, union_by_name
from lakemill.functions.times import EPOCH, time_literal
from lakemill.operators.joins import lookup
from lakemill.operators.latest import get_latest_per_key
from lakemill.operators.merge import preview_merge
from lakemill.operators.sequences import partition_by_range
from lakemill.plans.definitions import Replica
from lakemill.plans.replicas import OPERATIONS, PRODUCTION_ORDERS, SALES_ORDERS
from lakemill.sources.lake import Lake
from lakemill.sources.schemas import VERSIONED_SOURCES

# The hour of the daily sync, in the time zone of the tables.
DAILY_SYNC_HOUR = 5


def _landed_before(cutoff: datetime) -> Column:
    return (F.col("landed_at") < time_literal(cutoff)).eqNullSafe(True)


def high_water_marks(
    spark: SparkSession, lake_dir: str, *, cutoff: datetime = REPLAY_CUTOFF
) -> DataFrame:
    """Compute each versioned source's high-water mark from the rows landed before `cutoff`, and count pending rows.

    The next run fetches pending rows above the high-water mark, skips those at or below it, and
    never reads those with a null version.
    """
    lake = Lake(spark, lake_dir)
    is_loaded = F.col("loaded")
    version = F.col("timestamp")
    high_water_mark = F.col("mark")
    versions = union_by_name(
        lake[name].select(
            F.lit(name).alias("source"), version, _landed_before(cutoff).alias("loaded")
        )
        for name in VERSIONED_SOURCES
    )
    placeholders = from_records(
        spark, ({"source": name} for name in VERSIONED_SOURCES), "source string"
    )
    source_marks = (
        versions.where(is_loaded).groupBy("source").agg(F.max(version).alias("mark"))
    )
    # The broadcast is one row per source. Placeholders keep empty sources in the output without affecting counts.
    return (
        union_by_name([versions, placeholders])
        .join(F.broadcast(source_marks), "source", "left")
        .withColumn("mark", F.coalesce(high_water_mark, time_literal(EPOCH)))
        .groupBy("source", "mark")
        .agg(
            F.count_if(is_loaded).alias("loaded_rows"),
            F.count_if(~is_loaded & (version > high_water_mark)).alias("rows_to_fetch"),
            F.count_if(~is_loaded & (version <= high_water_mark)).alias(
                "rows_passed_over"
            ),
            F.count_if(~is_loaded & version.isNull()).alias("rows_unversioned"),
        )
    )


def merge_change_set(
    spark: SparkSession, lake_dir: str, *, cutoff: datetime = REPLAY_CUTOFF
) -> DataFrame:
    """Preview, per operation, the merge of versions landed at or after `cutoff` into those landed before it."""
    operations = Lake(spark, lake_dir)[OPERATIONS.source]
    is_loaded = _landed_before(cutoff)
    return preview_merge(
        operations.where(is_loaded),
        operations.where(~is_loaded),
        OPERATIONS.row_key,
        OPERATIONS.version,
    )


def late_rows_missed(
    spark: SparkSession, lake_dir: str, *, sync_hour: int = DAILY_SYNC_HOUR
) -> DataFrame:
    """Find late-arriving booking versions that a daily sync skips because they are at or below its high-water mark.

    `run_at` is the first sync after a version lands, and `mark` is the high-water mark at the start of that sync.
    """
    offset = F.expr(f"INTERVAL {sync_hour:d} HOURS")
    next_sync = (
        F.date_add((F.col("landed_at") - offset).cast("date"), 1).cast("timestamp_ntz")
        + offset
    )
    bookings = (
        Lake(spark, lake_dir)["bptmm120"]
        .select("sequencenumber", "timestamp", "landed_at")
        .dropna()
    )

    # Redelivered rows cannot advance the high-water mark, so no shuffle is needed to deduplicate them here.
    syncs = bookings.groupBy(next_sync.alias("run_at")).agg(
        F.max("timestamp").alias("newest")
    )
    sync_marks = (
        partition_by_range(syncs, [], ["run_at"])
        .with_max_before("mark", F.col("newest"))
        .rows
    )
    sync_marks = sync_marks.select(
        "run_at", F.greatest("mark", time_literal(EPOCH)).alias("mark")
    )

    versions = bookings.groupBy("sequencenumber", "timestamp").agg(
        F.min("landed_at").alias("landed_at")
    )
    return lookup(
        versions.withColumn("run_at", next_sync), sync_marks, "run_at", "inner"
    ).where("timestamp <= mark")


def closed_orders_still_planned(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List the closed sales and production orders that the planning extracts still treat as open.

    The extracts read every version in the lake, so they include an order as long as a stale open
    version of it remains. `last_open_at` is the timestamp of the latest open version.
    """
    lake = Lake(spark, lake_dir)

    def find_closed_with_open_versions(
        job: Replica, status_column: str, last_open_status: int
    ) -> DataFrame:
        versions = project(
            lake[job.source],
            order_no=job.row_key[0],
            status=status_column,
            status_at=job.version,
        ).dropna()
        is_open = F.col("status") <= last_open_status
        last_open_agg = {"last_open_at": F.max(F.when(is_open, F.col("status_at")))}
        latest = get_latest_per_key(
            versions, ["order_no"], ["status_at"], last_open_agg
        )
        return (
            latest.where(~is_open)
            .dropna()
            .select(F.lit(job.source).alias("source"), "*")
        )

    return union_by_name(
        [
            find_closed_with_open_versions(
                SALES_ORDERS, "hdst", FIRST_CLOSED_SALES_STATUS - 1
            ),
            find_closed_with_open_versions(
                PRODUCTION_ORDERS, "osta", LAST_OPEN_ORDER_STATUS
            ),
        ]
    )
