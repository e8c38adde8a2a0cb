"""Upsert fetched batches that each contain a subset of a table's columns."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.concurrency import run_concurrently
from lakemill.functions.codes import is_set
from lakemill.plans.replicas import ITEM_MASTER
from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sources.fetched import extract_fetched_columns, is_successful
from lakemill.sources.lake import Lake

logger = logging.getLogger(__name__)


def upsert_fetched_rows(
    runs: DataFrame,
    key: str,
    columns: Sequence[str],
    warehouse: ParquetWarehouse,
    name: str,
) -> DataFrame:
    """Upsert the rows of `runs` into the string-typed table `name` in fetch order, and return the table.

    Each row overwrites the columns present in its run, even with null, and leaves other columns unchanged.
    Rows without a key are quarantined in `<name>_without_key`.

    A single aggregation finds the latest supplied value per key and column, avoiding one merge per run.
    """
    table = warehouse.table(name)
    rows = extract_fetched_columns(runs, [key, *columns])
    has_key = is_set(F.col(key))
    schema = rows.select(key, *columns).schema

    def merge_updates() -> int:
        updates = _get_latest_supplied_values(rows.where(has_key), key, columns)
        if table.is_empty():
            return table.merge(
                updates.select(key, *(updates[c]["value"].alias(c) for c in columns)),
                [key],
            )
        existing = table.read().select(key, F.struct(*columns).alias("_stored"))
        values = (
            F.when(F.isnull(c), F.col("_stored")[c])
            .otherwise(F.col(c)["value"])
            .alias(c)
            for c in columns
        )
        return table.merge(
            updates.join(existing, key, "left").select(key, *values), [key]
        )

    def quarantine_keyless_rows() -> int:
        keyless_rows = rows.where(~has_key).select(
            "run_id", "row_no", "col_names", "raw_cells"
        )
        return warehouse.table(f"{name}_without_key").overwrite(keyless_rows)

    merged_count, quarantined_count = run_concurrently(
        warehouse.spark, merge_updates, quarantine_keyless_rows
    )
    logger.info(
        "Applied fetched rows to %d keys of %s and set aside %d rows without a key.",
        merged_count,
        name,
        quarantined_count,
    )
    return table.read_or_empty(schema)


def _get_latest_supplied_values(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return a struct with the latest supplied `value` per key and column, or null if no row supplied the column."""
    agg_exprs = []
    for col_name in columns:
        update = F.struct(
            "fetched_at",
            "run_id",
            "row_no",
            F.nullif(col_name, F.lit("")).alias("value"),
        )
        agg_exprs.append(
            F.max(F.when(F.col("positions")[col_name].isNotNull(), update)).alias(
                col_name
            )
        )
    return df.groupBy(key).agg(*agg_exprs)


def upsert_fetched_items(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert all successful item master fetches into the `fetched_items` replica and return it."""
    runs = (
        Lake(spark, lake_dir)
        .fetch_batches()
        .where((F.col("job") == ITEM_MASTER.key) & is_successful())
    )
    columns = [
        "dsca_bg_bg",
        "cdf_bcod",
        "cdf_adal_bg_bg",
        "cuni",
        "wght",
        "citg",
        "cdf_quad",
    ]
    return upsert_fetched_rows(
        runs, "item", columns, ParquetWarehouse(spark, target_dir), "fetched_items"
    )
