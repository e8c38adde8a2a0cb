"""Row-level cleaning steps. Each is a plain projection, for use with `DataFrame.transform`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from lakemill.functions.times import format_time, parse_time, to_plant_time

# Default values for the non-nullable columns of planning tables.
REQUIRED_DEFAULTS = {"PlannedOrder": 0}


def drop_duplicate_columns(rows: DataFrame) -> DataFrame:
    """Deduplicate columns by name, ignoring case and surrounding whitespace, and keep the first occurrence."""
    first_positions: dict[str, int] = {}
    for position, name in enumerate(rows.columns):
        first_positions.setdefault(name.strip().lower(), position)
    positions_to_keep = first_positions.values()
    indexed_df = rows.toDF(*(f"_{position}" for position in range(len(rows.columns))))
    return indexed_df.select(
        *(
            F.col(f"_{position}").alias(rows.columns[position])
            for position in positions_to_keep
        )
    )


def empty_to_null(rows: DataFrame) -> DataFrame:
    """Replace '', numeric zero, NaN and false with null. Strings such as ' ' or '0' are unchanged."""
    return rows.withColumns(
        {
            field.name: _null_if_empty(rows[field.name], field.dataType)
            for field in rows.schema
        }
    )


def _null_if_empty(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return F.when(value != "", value)
    if isinstance(data_type, (FloatType, DoubleType)):
        return F.when((value != 0) & ~F.isnan(value), value)
    if isinstance(data_type, NumericType):
        return F.when(value != 0, value)
    if isinstance(data_type, BooleanType):
        return F.when(value, value)
    return value


def to_text(rows: DataFrame) -> DataFrame:
    """Cast every column to a nullable string, preserving decimal scale and using ISO format for timestamps."""
    return rows.withColumns(
        {
            field.name: (
                format_time(rows[field.name])
                if isinstance(field.dataType, TimestampNTZType)
                else rows[field.name].cast("string")
            )
            for field in rows.schema
        }
    )


def fill_null_codes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null codes with '', so that merge keys containing them match instead of inserting duplicates."""
    return rows.fillna("", subset=list(columns))


def count_nulls(columns: Sequence[str]) -> Column:
    """Count the null values across `columns` in each row."""
    return sum((F.isnull(name).cast("int") for name in columns), F.lit(0))


def fill_defaults(
    rows: DataFrame, defaults: Mapping[str, Any] = REQUIRED_DEFAULTS
) -> DataFrame:
    """Fill nulls with the values in `defaults`, skipping columns that are not in the DataFrame."""
    dtypes = dict(rows.dtypes)
    return rows.withColumns(
        {
            name: F.coalesce(name, F.lit(value).cast(dtypes[name]))
            for name, value in defaults.items()
            if name in dtypes
        }
    )


def convert_to_plant_time(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert timestamps from UTC to plant time. Unparseable values in string columns are left unchanged."""
    dtypes = dict(rows.dtypes)

    def convert_column(name: str) -> Column:
        if dtypes[name] == "string":
            return F.coalesce(
                format_time(to_plant_time(parse_time(rows[name]))), rows[name]
            )
        return to_plant_time(rows[name])

    return rows.withColumns({name: convert_column(name) for name in columns})
