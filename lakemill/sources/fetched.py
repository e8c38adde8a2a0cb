"""Helpers for parsing recorded fetch runs, each of which stores its column names and rows as string arrays.

Column names may vary in case and padding, or be duplicated, missing or reordered, and rows may have too few or
too many cells. Names are therefore resolved to positions once per run, before its rows are exploded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Run outcomes.
SUCCESS = "SUCCESS"
FAILED = "FAILED"


def is_successful() -> Column:
    """Return a non-null boolean column indicating whether a run succeeded."""
    return F.col("outcome").eqNullSafe(SUCCESS)


def row_count() -> Column:
    """Return the number of rows a run fetched, or 0 if the fetch itself failed."""
    return F.zeroifnull(F.array_size("cells")).cast("long")


def normalize_column_names() -> Column:
    """Lowercase a run's column names and strip leading and trailing whitespace."""
    return F.transform(
        "col_names",
        lambda name: F.lower(F.regexp_replace(name, r"(?U)\A\s+|\s+\z", "")),
    )


def explode_fetched_rows(runs_df: DataFrame) -> DataFrame:
    """Explode `cells` into `raw_cells` rows with a 1-based `row_no`, keeping the run's other columns."""
    exploded_df = runs_df.select(
        "*", F.posexplode("cells").alias("row_no", "raw_cells")
    ).drop("cells")
    return exploded_df.withColumn("row_no", F.col("row_no") + 1)


def extract_fetched_columns(runs_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply `explode_fetched_rows` and extract `columns` as strings, with null for missing columns or cells.

    Each name resolves to its first match in the run, ignoring case and surrounding spaces. The
    `positions` struct holds each column's 1-based index, or null if the run does not have that column.
    """
    normalized_df = runs_df.withColumn(
        "_names", F.transform("col_names", lambda name: F.lower(F.trim(name)))
    )
    positions = F.struct(
        *(
            F.nullifzero(F.array_position("_names", name)).cast("int").alias(name)
            for name in columns
        )
    )
    exploded_df = explode_fetched_rows(
        normalized_df.withColumn("positions", positions).drop("_names")
    )
    return exploded_df.withColumns(
        {name: F.try_element_at("raw_cells", f"positions.{name}") for name in columns}
    )
