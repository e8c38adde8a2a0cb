"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floating-point values to ten significant digits."""
    return Counter(
        _normalize_value(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _normalize_value(value: Any) -> Any:
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def assert_rows(actual_df: DataFrame, *expected: tuple) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert to_multiset(actual_df) == to_multiset(expected)


def run_sql(lake_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the lake's tables and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(lake_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual_df: DataFrame, lake_dir: str, sql: str) -> int:
    """Assert that the DataFrame's columns and rows match the query result, and return the row count."""
    columns, expected = run_sql(lake_dir, sql)
    assert actual_df.columns == columns
    assert to_multiset(actual_df) == to_multiset(expected), lake_dir
    return len(expected)


def by_name(case: Any) -> str:
    """Return a pytest parameter ID: the function's name, or "sql" in place of the full query text."""
    return getattr(case, "__name__", "sql")
