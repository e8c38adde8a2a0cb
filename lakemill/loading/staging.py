"""Prepare typed rows for string-only staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemill.operators.cleaning import empty_to_null, to_text
from lakemill.sources.lake import Lake


def stage_rows_as_text(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return sales invoices as nullable strings, for a target that expects null instead of '' and numeric zero.

    By contrast, a sync preserves data types and, by default, zeros and empty strings.
    """
    columns = "ttyp ninv itbp orno ccur docd dued amnt vata balc vaty".split()
    return (
        Lake(spark, lake_dir)["tfacr200"]
        .select(*columns)
        .transform(empty_to_null)
        .transform(to_text)
    )
