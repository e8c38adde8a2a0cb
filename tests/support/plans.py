"""Helpers for inspecting physical query plans."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def plan_of(rows: DataFrame) -> str:
    """Return the formatted physical plan. After an action on `rows`, it reflects adaptive query execution (AQE)."""
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()
