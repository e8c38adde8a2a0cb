"""Entry points that run the job declarations in `plans/examples` with `Synchronizer` and return the target tables.

Each job's sources, joins and target are defined entirely in its JSON file. As in `replication`, these functions replay
multiple runs against a source that changes between runs. For routine runs, pass a declaration to the `sync` command.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.business import REPLAY_CUTOFF
from lakemill.frames import union_by_name
from lakemill.functions.amounts import widen
from lakemill.functions.times import time_literal
from lakemill.plans.declarations import example_declaration
from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sources.lake import Lake
from lakemill.sync.log import LOG_TABLE
from lakemill.sync.runner import Synchronizer

# Replay cutoff for the trading tables, whose history predates the ERP data.
TRADING_CUTOFF = datetime(2000, 1, 1)


def sync_declared_definition(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run two stock lot jobs, one aggregated and one without a key, and return the union of their tables."""
    jobs = example_declaration("stock_jobs").jobs
    synchronizer = Synchronizer(
        Lake(spark, lake_dir), ParquetWarehouse(spark, target_dir), jobs
    )
    for job in jobs:
        synchronizer.sync(job.key)
    combined_df = union_by_name(
        synchronizer.read(job.key).select(F.lit(job.key).alias("job"), "*")
        for job in jobs
    )
    return combined_df.withColumn("qhnd", widen("qhnd"))


def sync_declared_join(
    spark: SparkSession,
    lake_dir: str,
    target_dir: str | None = None,
    *,
    cutoff: datetime = TRADING_CUTOFF,
) -> DataFrame:
    """Replicate open orders joined to customer and nation: first those dated before `cutoff`, then the rest."""
    filters = [F.col("o_orderdate") < time_literal(cutoff), F.lit(True)]
    return _replay(
        "order_book", lake_dir, ParquetWarehouse(spark, target_dir), "orders", filters
    )


def refresh_declared_extract(
    spark: SparkSession,
    lake_dir: str,
    target_dir: str | None = None,
    *,
    cutoff: datetime = TRADING_CUTOFF,
    log_table: str = "planning_log",
) -> DataFrame:
    """Refresh open demand per part three times: from lines shipped before `cutoff`, all lines, then no lines.

    An empty result leaves the table unchanged, so the second run's output is retained.
    """
    filters = [F.col("l_shipdate") < time_literal(cutoff), F.lit(True), F.lit(False)]
    return _replay(
        "open_part_demand",
        lake_dir,
        ParquetWarehouse(spark, target_dir),
        "lineitem",
        filters,
        log_table,
    )


def backfill_added_columns(
    spark: SparkSession,
    lake_dir: str,
    target_dir: str | None = None,
    *,
    cutoff: datetime = REPLAY_CUTOFF,
) -> DataFrame:
    """Load an order status replica as of `cutoff`, then sync it using a declaration that adds two columns.

    The second run first backfills the new columns for existing rows, which an incremental sync would not refetch.
    """
    lake = Lake(spark, lake_dir)
    warehouse = ParquetWarehouse(spark, target_dir)
    Synchronizer(
        lake.as_of(cutoff), warehouse, example_declaration("order_status").jobs
    ).sync("order_status")
    synchronizer = Synchronizer(
        lake, warehouse, example_declaration("order_status_widened").jobs
    )
    synchronizer.sync("order_status")
    return synchronizer.read("order_status")


def _replay(
    key: str,
    lake_dir: str,
    warehouse: ParquetWarehouse,
    source: str,
    filters: Iterable[Column],
    log: str = LOG_TABLE,
) -> DataFrame:
    """Sync an example job once per predicate in `filters`, applied to `source`, and return the target table."""
    declaration = example_declaration(key)
    lake = Lake(warehouse.spark, lake_dir, declared=declaration.sources)
    unfiltered_sources = {name: lake[name] for name in declaration.sources}
    for predicate in filters:
        sources = unfiltered_sources | {
            source: unfiltered_sources[source].where(predicate)
        }
        Synchronizer(sources, warehouse, declaration.jobs, log_table=log).sync(key)
    return Synchronizer(unfiltered_sources, warehouse, declaration.jobs).read(key)
