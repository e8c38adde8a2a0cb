"""Merge batches of changes into a target table. Keys are never deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.frames import union_by_name
from lakemill.operators.latest import build_precedence_struct


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Return `target` with `batch` upserted, following SQL MERGE semantics. `batch` must have one row per key.

    Matched rows are updated with all batch columns, including nulls, and keep their target-only columns.
    Unmatched rows are inserted. A key containing null never matches unless `nulls_match` is set.
    """
    unknown_columns = [name for name in batch.columns if name not in target.columns]
    if unknown_columns:
        raise ValueError(f"The target has no column {', '.join(unknown_columns)}.")
    unchanged_df = _join_on_keys(
        target, batch.select(*keys), keys, "left_anti", nulls_match
    )
    target_only_columns = [name for name in target.columns if name not in batch.columns]
    if target_only_columns:
        batch = _join_on_keys(
            batch, target.select(*keys, *target_only_columns), keys, "left", nulls_match
        )
    return unchanged_df.unionByName(batch)


def filter_new_or_newer(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Filter a `batch` with one row per key to the rows that are new or take precedence over their target row.

    Merging only these rows is idempotent and safe for late or out-of-order batches. Keys are compared with
    null-safe equality, as a replayed batch would otherwise insert null keys again.
    """
    precedence = build_precedence_struct(batch.columns, keys, order_by)
    existing_df = target.to(batch.schema.toNullable()).select(
        *keys, precedence.alias("_stored")
    )
    return _join_on_keys(
        batch,
        existing_df,
        keys,
        "left_anti",
        nulls_match=True,
        where=F.col("_stored") >= precedence,
    )


def _join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
    where: Column | None = None,
) -> DataFrame:
    """Join on `keys` without skew handling, keeping only the left side's copy of the key columns."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    keys_match = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
    )
    join_condition = keys_match if where is None else keys_match & where
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def preview_merge(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Dry-run a merge of `batch` into `target` and return the action for each key.

    `action` is `insert` for keys only in the batch and `untouched` for keys only in the target. Otherwise it is
    `newer`, `same` or `older`, comparing the key's latest incoming version with its latest stored one.
    Rows with a null in any key column or in `version_col` are ignored.
    """
    versions = union_by_name(
        df.select(*keys, F.col(version_col).alias(name)).dropna()
        for name, df in (("stored_at", target), ("incoming_at", batch))
    )
    stored = F.col("stored_at")
    incoming = F.col("incoming_at")
    action = (
        F.when(stored.isNull(), "insert")
        .when(incoming.isNull(), "untouched")
        .when(incoming > stored, "newer")
        .when(incoming == stored, "same")
        .otherwise("older")
    )
    latest_versions = versions.groupBy(*keys).agg(
        F.max(stored).alias("stored_at"), F.max(incoming).alias("incoming_at")
    )
    return latest_versions.withColumn("action", action)
