"""Approximate profiles of the large sources. Each needs one scan and shuffles only fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.frames import union_by_name
from lakemill.functions.times import EPOCH, seconds_between, time_literal
from lakemill.quality.keys import stack_code_columns
from lakemill.sources.lake import Lake
from lakemill.sources.schemas import VERSIONED_SOURCES

JOIN_COLUMNS = (
    "bptmm120.sequencenumber",
    "bptmm120.orno",
    "bptmm120.emno",
    "tdsls401.orno",
    "tdsls401.item",
    "tdpur401.item",
    "tisfc010.pdno",
    "tisfc010.cwoc",
    "ticst001.sitm",
    "tibom310.sitm",
)
SKEW_PRONE_COLUMNS = (
    "bptmm120.orno",
    "tdsls401.item",
    "tdsls401.ofbp",
    "tdpur401.item",
    "ticst001.sitm",
    "tibom310.sitm",
)
DELAY_PERCENTILES = (50, 90, 97, 99)

# A theta sketch with 2^14 entries is exact up to that many distinct values; above that, standard error is 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# The count error is less than 4 * row count / _MAX_TRACKED_CODES.
_MAX_TRACKED_CODES = 10_000


def approx_source_profile(
    spark: SparkSession, lake_dir: str, *, columns: Sequence[str] = JOIN_COLUMNS
) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each `<source>.<column>`."""
    lake = Lake(spark, lake_dir)
    code = F.col("code")
    # The sketch ignores empty strings, so hash the values first to count '' as a distinct value.
    sketch = F.theta_sketch_agg(
        F.when(code.isNotNull(), F.xxhash64(code)), _DISTINCT_SKETCH_BITS
    )
    metrics = [
        F.count("*").alias("row_count"),
        F.count_if(code.isNull()).alias("null_count"),
        F.theta_sketch_estimate(sketch).alias("distinct_estimate"),
    ]
    return union_by_name(
        stack_code_columns(lake, [column]).agg(
            F.lit(column).alias("source_column"), *metrics
        )
        for column in columns
    )


def approx_landing_delay_quantiles(
    spark: SparkSession,
    lake_dir: str,
    *,
    percentiles: Sequence[int] = DELAY_PERCENTILES,
) -> DataFrame:
    """Estimate ingestion delay percentiles in seconds for each source, to help size a lookback window."""
    lake = Lake(spark, lake_dir)
    versions = union_by_name(
        lake[name].select(F.lit(name).alias("source"), "timestamp", "landed_at")
        for name in VERSIONED_SOURCES
    )
    delay = seconds_between(F.col("timestamp"), F.col("landed_at")).cast("double")
    quantiles = F.percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        versions.where(
            F.col("landed_at").isNotNull() & (F.col("timestamp") > time_literal(EPOCH))
        )
        .groupBy("source")
        .agg(
            F.count("*").alias("row_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("delays"),
        )
        .select(
            "source",
            "row_count",
            F.explode("delays").alias("percentile", "delay_seconds"),
        )
        .select("source", "percentile", "row_count", "delay_seconds")
    )


def approx_hot_keys(
    spark: SparkSession,
    lake_dir: str,
    *,
    columns: Sequence[str] = SKEW_PRONE_COLUMNS,
    min_share: float = 0.015,
) -> DataFrame:
    """Return the codes estimated to account for at least `min_share` of each `<source>.<column>`'s non-null rows."""
    codes = stack_code_columns(Lake(spark, lake_dir), columns).dropna()
    # At most 1 / min_share codes can reach the threshold, so the top-k limit drops none of them.
    most_frequent = F.expr(
        f"approx_top_k(code, {math.ceil(2 / min_share)}, {_MAX_TRACKED_CODES})"
    )
    return (
        codes.groupBy("source_column")
        .agg(F.count("*").alias("non_null_rows"), most_frequent.alias("most_frequent"))
        .select(
            "source_column",
            F.inline("most_frequent").alias("code", "rows_estimate"),
            "non_null_rows",
        )
        .where(F.col("rows_estimate") >= F.col("non_null_rows") * min_share)
    )
