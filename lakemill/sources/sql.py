"""Helpers for the `sql` modules, which define DuckDB reference queries for the corresponding Spark jobs.

The reference queries share no logic with the jobs. Tests run both against the same lake and compare the results.
"""

from __future__ import annotations

from lakemill.sources.schemas import SOURCES


def with_lake_sources(query: str) -> str:
    """Wrap a query with a CTE over the lake table for each ERP source it references."""
    ctes = [
        f"{name} AS (SELECT {', '.join(source.schema.names)} FROM {source.table}"
        + (f" WHERE src = '{name}')" if source.shares_table else ")")
        for name, source in SOURCES.items()
        if f"FROM {name}" in query or f"JOIN {name}" in query
    ]
    return f"WITH {', '.join(ctes)} SELECT * FROM ({query})"


def build_latest_per_key_clause(keys: str, order_by: str) -> str:
    """Build a QUALIFY clause that keeps the first row per key, sorted by `order_by` descending with nulls last."""
    sort_order = ", ".join(
        f"{column.strip()} DESC NULLS LAST" for column in order_by.split(",")
    )
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {sort_order}) = 1"
