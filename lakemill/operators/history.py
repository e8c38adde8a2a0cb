"""Change detection and SCD Type 2 history. Results depend on version timestamps, never on arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.operators.latest import get_latest_per_key
from lakemill.operators.sequences import RangePartitionedRows, partition_by_range


def changes(
    df: DataFrame, keys: Sequence[str], version_col: str, tracked_cols: Sequence[str]
) -> RangePartitionedRows:
    """Return each key's first version and every version that differs from the previous one in `tracked_cols`.

    Comparisons are null-safe. Rows with the same key and version are deduplicated, keeping the greatest
    tracked values. The `before` struct holds the previous values and is null for a key's first version.
    """
    versions = get_latest_per_key(
        df.select(*keys, version_col, *tracked_cols).dropna(
            subset=[*keys, version_col]
        ),
        [*keys, version_col],
    )
    tracked_values = F.struct(*tracked_cols)
    lagged = partition_by_range(versions, keys, [version_col]).with_previous(
        "before", tracked_values
    )
    return lagged.where(~tracked_values.eqNullSafe(F.col("before")))


def build_scd2_history(
    df: DataFrame, keys: Sequence[str], version_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of `tracked_cols`, with contiguous validity periods for each key."""
    periods = changes(df, keys, version_col, tracked_cols).with_next(
        "valid_to", F.col(version_col)
    )
    return periods.rows.select(
        *keys,
        F.col(version_col).alias("valid_from"),
        "valid_to",
        *tracked_cols,
        F.isnull("valid_to").alias("is_current"),
    )
