"""Joins that handle skewed keys.

Adaptive query execution (AQE) splits a hot key across tasks, but only if both sides of the join come directly
from a shuffle, no downstream step relies on the join's partitioning, and the skewed side is not the nullable
side of an outer join. These joins are built to meet those conditions. A side that is small at runtime is
still broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.concurrency import map_concurrently
from lakemill.frames import union_by_name
from lakemill.workspace import materialize


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup `table` with few rows per key.

    In a regular join, a table already grouped by the join key skips its shuffle, as does a downstream
    grouping, so all rows of a hot key end up in one task. Joining on computed copies of the keys forces
    dedicated shuffles. It also hides the keys from the optimizer, so use a regular join for unique keys.

    The result has the columns of `rows`, followed by the non-key columns of `table`. `where` is an
    additional join condition.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    equality_op = "<=>" if nulls_match else "="
    keys_match = F.expr(
        " AND ".join(
            f"{_copy_column_expr(key)} {equality_op} {_copy_column_expr(alias)}"
            for key, alias in key_aliases.items()
        )
    )
    join_condition = keys_match if where is None else keys_match & where
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _copy_column_expr(column: str) -> str:
    return f"coalesce(`{column}`, `{column}`)"


def skew_safe_left_join(rows: DataFrame, details: DataFrame, on: str) -> DataFrame:
    """Left join `rows` to `details`, which may be skewed, as the union of an inner join and an anti join.

    Both inputs are read twice, so they are materialized first.
    """
    rows, details = map_concurrently(rows.sparkSession, materialize, [rows, details])
    return union_by_name(
        [
            rows.join(details, on),
            lookup(rows, details.select(on).distinct(), on, "left_anti"),
        ]
    )
