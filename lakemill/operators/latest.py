"""Deduplicate to one row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_precedence_struct(
    columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str] = ()
) -> Column:
    """Build a sortable struct whose maximum identifies the row to keep for each key.

    It compares the `order_by` columns and then all other non-key columns, left to right, with nulls lowest.
    Only identical rows tie, so the result is deterministic regardless of partitioning or arrival order.
    """
    sort_columns = [
        *order_by,
        *(name for name in columns if name not in keys and name not in order_by),
    ]
    return F.expr(f"struct({', '.join(f'`{name}`' for name in sort_columns)})")


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the latest row per key, as ranked by `build_precedence_struct`. Null is treated as a regular key value.

    `extra_aggs` adds columns that aggregate over all rows of the key, such as a row count.
    This uses an aggregation rather than a window, so rows are combined on the map side before the shuffle
    and even a key with a third of the table costs no more than any other.
    """
    extra_aggs = extra_aggs or {}
    latest_df = df.groupBy(*keys).agg(
        F.max(build_precedence_struct(df.columns, keys, order_by)).alias("_winner"),
        *(value.alias(name) for name, value in extra_aggs.items()),
    )
    return latest_df.selectExpr(
        *(f"`{name}`" if name in keys else f"_winner.`{name}`" for name in df.columns),
        *extra_aggs,
    )


def get_current_versions(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `keys` and `columns` of the latest version per key in a versioned source.

    Rows with a null in any key column are dropped. Timestamp ties are broken by `columns`, in the order given.
    """
    versions = df.dropna(subset=list(keys)).select(*keys, "timestamp", *columns)
    return get_latest_per_key(versions, keys).drop("timestamp")
