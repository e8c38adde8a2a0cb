"""Entry points for the replicas. Each runs its job against a lake folder and returns the stored table.

Incremental jobs are replayed: an initial load reads the lake as of the replay cutoff, and a second run
catches up from the high-water mark. The result matches the replica of a deployment started at the cutoff,
so it omits the late-arriving rows that such a deployment would miss. For routine runs use `Synchronizer`
or the `sync` command.

If `target_dir` is omitted, the tables and the log are written to a new folder under the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.business import REPLAY_CUTOFF
from lakemill.functions.times import time_literal
from lakemill.operators.latest import get_latest_per_key
from lakemill.plans import replicas
from lakemill.plans.definitions import Replica
from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sources.lake import Lake
from lakemill.sync.runner import Synchronizer

# Replay schedules: the as-of time of each run. None reads the current state of the lake.
SINGLE_RUN = (None,)
TWO_RUNS = (None, None)
LOAD_THEN_CATCH_UP = (REPLAY_CUTOFF, None)
HALF_YEARLY = (datetime(2024, 7, 1), REPLAY_CUTOFF, None)


def replay(
    spark: SparkSession,
    lake_dir: str,
    target_dir: str | None,
    job: Replica,
    runs: Sequence[datetime | None],
) -> DataFrame:
    """Sync and log `job` against the lake as of each timestamp in `runs`, and return its replica."""
    lake = Lake(spark, lake_dir)
    warehouse = ParquetWarehouse(spark, target_dir)
    for as_of_time in runs:
        Synchronizer(lake.as_of(as_of_time), warehouse, [job]).sync(job.key)
    return Synchronizer(lake, warehouse, [job]).read(job.key)


def replicate_sales_orders(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate the latest header of each sales order due on or after 2 January 2020."""
    return replay(
        spark, lake_dir, target_dir, replicas.SALES_ORDERS, LOAD_THEN_CATCH_UP
    )


def replicate_sales_lines(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate the latest version of each sales line due on or after 2 January 2020."""
    return replay(spark, lake_dir, target_dir, replicas.SALES_LINES, LOAD_THEN_CATCH_UP)


def replicate_production_orders(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate the latest version of each production order."""
    return replay(
        spark, lake_dir, target_dir, replicas.PRODUCTION_ORDERS, LOAD_THEN_CATCH_UP
    )


def replicate_operations(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate the latest version of each shop-floor operation planned for 2024 or later."""
    return replay(spark, lake_dir, target_dir, replicas.OPERATIONS, LOAD_THEN_CATCH_UP)


def replicate_partner_item_codes(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate the latest item code per partner, item and code system."""
    return replay(
        spark, lake_dir, target_dir, replicas.PARTNER_ITEM_CODES, LOAD_THEN_CATCH_UP
    )


def replicate_item_sales_data(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate the latest list price and sales terms of each item."""
    return replay(
        spark, lake_dir, target_dir, replicas.ITEM_SALES_DATA, LOAD_THEN_CATCH_UP
    )


def replicate_routings(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate the latest version of each routing step, with the description of its standard operation."""
    return replay(spark, lake_dir, target_dir, replicas.ROUTINGS, LOAD_THEN_CATCH_UP)


def replicate_booked_hours(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate the latest version of each booking, with its working times in the plant's local time."""
    return replay(
        spark, lake_dir, target_dir, replicas.BOOKED_HOURS, LOAD_THEN_CATCH_UP
    )


def replicate_item_master(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate one row per item with a load and a full merge. A null item never matches, so each run inserts it."""
    return replay(spark, lake_dir, target_dir, replicas.ITEM_MASTER, TWO_RUNS)


def replicate_work_centres(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate one row per work centre."""
    return replay(spark, lake_dir, target_dir, replicas.WORK_CENTRES, SINGLE_RUN)


def replicate_machines(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate one row per machine."""
    return replay(spark, lake_dir, target_dir, replicas.MACHINES, SINGLE_RUN)


def replicate_partners(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate one row per customer, excluding tax accounts."""
    return replay(spark, lake_dir, target_dir, replicas.PARTNERS, SINGLE_RUN)


def replicate_invoice_totals(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate the maximum amount per billing request, payer and time, in one of the group's currencies."""
    return replay(spark, lake_dir, target_dir, replicas.INVOICE_TOTALS, SINGLE_RUN)


def replicate_purchase_orders(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate one row per purchase order."""
    return replay(spark, lake_dir, target_dir, replicas.PURCHASE_ORDERS, SINGLE_RUN)


def replicate_purchase_lines(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate all purchase lines, including duplicates. Both runs overwrite the table, so the second adds no rows."""
    return replay(spark, lake_dir, target_dir, replicas.PURCHASE_LINES, TWO_RUNS)


def replicate_bom_headers(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate the highest approved revision of each bill-of-material model, per product."""
    return replay(spark, lake_dir, target_dir, replicas.BOM_HEADERS, SINGLE_RUN)


def replicate_bom_lines(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate the component lines of each model's highest approved revision."""
    return replay(spark, lake_dir, target_dir, replicas.BOM_LINES, SINGLE_RUN)


def replicate_addresses(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate one row per address, adding the province name and filling missing location codes with ''."""
    return replay(spark, lake_dir, target_dir, replicas.ADDRESSES, SINGLE_RUN)


def replicate_partner_defaults(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate the default delivery terms and address of each customer."""
    return replay(spark, lake_dir, target_dir, replicas.PARTNER_DEFAULTS, SINGLE_RUN)


def replicate_cities(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replicate one row per city with a load and a full merge. Null codes are filled, so the merge adds no rows."""
    return replay(spark, lake_dir, target_dir, replicas.CITIES, TWO_RUNS)


def incremental_with_lookback(
    spark: SparkSession,
    lake_dir: str,
    target_dir: str | None = None,
    *,
    lookback: timedelta = timedelta(days=30),
    runs: Sequence[datetime | None] = HALF_YEARLY,
) -> DataFrame:
    """Replicate labour hours per booking, using a lookback window to recover late-arriving rows.

    Each run starts reading `lookback` before the high-water mark. A reprocessed row never overwrites a newer one.
    Rows that arrive too late for the lookback window are still missed.
    """
    job = Replica(
        key="booked_labour",
        source="bptmm120",
        columns=["sequencenumber", "orno", "opno", "hrea", "timestamp"],
        row_key=["sequencenumber"],
        where="sequencenumber IS NOT NULL",
        version="timestamp",
        lookback=lookback,
    )
    return replay(spark, lake_dir, target_dir, job, runs)


def upsert_case_blind_keys(
    spark: SparkSession,
    lake_dir: str,
    target_dir: str | None = None,
    *,
    cutoff: datetime = REPLAY_CUTOFF,
) -> DataFrame:
    """Upsert item prices on a key that ignores case and trailing spaces, like a case-insensitive database collation.

    Rows that landed before `cutoff` are loaded first, and the rest are merged in. The latest row for each
    `match_key` is kept, with its original `item` value.
    """
    prices_df = Lake(spark, lake_dir)["tdisa001"].dropna(subset=["item", "timestamp"])
    columns = [
        F.lower(F.rtrim("item")).alias("match_key"),
        "item",
        "pris",
        "ccur",
        "timestamp",
    ]
    table = ParquetWarehouse(spark, target_dir).table("item_prices")
    before_cutoff = F.col("landed_at") < time_literal(cutoff)
    for batch_df in (
        prices_df.where(before_cutoff),
        prices_df.where(~before_cutoff.eqNullSafe(True)),
    ):
        latest_df = get_latest_per_key(
            batch_df.select(*columns), ["match_key"], ["timestamp"]
        )
        table.merge_newer(latest_df, ["match_key"], "timestamp")
    return table.read_or_empty(prices_df.select(*columns).schema)
