"""Forecast order quantities per item group."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.functions.amounts import zero_if_null, total
from lakemill.models.evaluation import report_metrics
from lakemill.operators.joins import lookup
from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sources.lake import Lake
from lakemill.sources.schemas import Sources
from lakemill.workspace import materialize, materialize_and_measure

FIRST_FORECAST_MONTH = date(2025, 1, 1)

# Half-lives of the exponential recency weights for each group's level and for the shared demand curve.
_LEVEL_HALF_LIFE_MONTHS = 12
_CURVE_HALF_LIFE_MONTHS = 36

# Ridge penalties on the intercept, monthly trend and two seasonal terms. They keep the curve nearly flat
# when the history is short, and have less effect as it grows.
_CURVE_PENALTIES = (1e-9, 100.0, 2.0, 2.0)


def monthly_demand(sources: Sources) -> DataFrame:
    """Sum the ordered `quantity` per item group and `month_start`, deduplicating order lines across deliveries."""
    item_groups = (
        sources["tcibd001"].groupBy("item").agg(F.max("citg").alias("citg")).dropna()
    )
    return (
        sources["tdsls401"]
        .dropna(subset=["orno", "pono", "item"])
        .groupBy("orno", "pono", "item")
        .agg(F.min("qoor").alias("qoor"), F.min("odat").alias("odat"))
        .where((F.col("qoor") > 0) & F.col("odat").isNotNull())
        .transform(lookup, item_groups, "item", "inner")
        .groupBy(
            "citg", F.trunc(F.col("odat").cast("date"), "month").alias("month_start")
        )
        .agg(total("qoor").alias("quantity"))
    )


def _fit_demand_curve(
    monthly_totals: Mapping[int, float],
) -> Callable[[Column], Column]:
    """Fit a linear trend with yearly seasonality, and return a function from month offset to log relative demand.

    `monthly_totals` holds total demand across all groups, keyed by offset from the first forecast month.
    """
    months, quantities = np.array(sorted(monthly_totals.items())).reshape(-1, 2).T
    X = np.column_stack(
        [
            np.ones(len(months)),
            months,
            np.sin(months * np.pi / 6),
            np.cos(months * np.pi / 6),
        ]
    )
    # Give high-volume months more weight because their log demand is less noisy.
    weights = (
        quantities
        / quantities.sum()
        * len(months)
        * 2 ** (months / _CURVE_HALF_LIFE_MONTHS)
    )
    coefficients = np.linalg.solve(
        X.T * weights @ X + np.diag(_CURVE_PENALTIES),
        X.T * weights @ np.log(quantities),
    )
    _, trend, sin_coef, cos_coef = coefficients.tolist()
    return (
        lambda month: trend * month
        + sin_coef * F.sin(month * np.pi / 6)
        + cos_coef * F.cos(month * np.pi / 6)
    )


def _log_recency_weight(month: Column) -> Column:
    return month * (math.log(2) / _LEVEL_HALF_LIFE_MONTHS)


def forecast_monthly_demand(
    spark: SparkSession,
    lake_dir: str,
    target_dir: str | None = None,
    *,
    first_month: date = FIRST_FORECAST_MONTH,
    horizon: int = 6,
) -> DataFrame:
    """Forecast each item group's order quantity for `horizon` months, using orders before `first_month`.

    Individual groups are too noisy to estimate trend and seasonality, so a shared curve is fitted on monthly totals
    and scaled to each group's level. The full history is used, with older months down-weighted. The total absolute
    error is written to `model_metrics`, along with that of a flat baseline (the previous 12 months' average).
    """
    start = F.lit(first_month.replace(day=1))
    month = F.col("month")
    quantity = F.col("quantity").cast("double")
    months_from_start = (
        (F.year("month_start") - F.year(start)) * 12
        + F.month("month_start")
        - F.month(start)
    )
    demand = materialize(
        monthly_demand(Lake(spark, lake_dir)).withColumn("month", months_from_start)
    )

    # Safe to collect: one row per calendar month, regardless of order volume.
    monthly_totals = (
        demand.where(month < 0)
        .groupBy("month")
        .agg(F.sum("quantity").cast("double"))
        .collect()
    )
    log_curve = _fit_demand_curve(dict(monthly_totals))

    # A group's level is the ratio of its recency-weighted demand to the recency-weighted curve. Both are summed
    # from its first order onward, including months with no orders.
    exposure = F.aggregate(
        F.sequence(F.min(month), F.lit(-1)),
        F.lit(0.0),
        lambda acc, past_month: acc
        + F.exp(log_curve(past_month) + _log_recency_weight(past_month)),
    )
    group_levels = (
        demand.where(month < 0)
        .groupBy("citg")
        .agg(
            (F.sum(quantity * F.exp(_log_recency_weight(month))) / exposure).alias(
                "level"
            ),
            (F.zeroifnull(F.sum(F.when(month >= -12, quantity))) / 12).alias(
                "flat_qty"
            ),
        )
    )
    forecasts_with_actuals = (
        group_levels.withColumn("month", F.explode(F.lit(list(range(horizon)))))
        .join(demand, ["citg", "month"], "left")
        .select(
            "citg",
            F.add_months(start, month).alias("month_start"),
            zero_if_null("quantity").alias("actual_qty"),
            (F.col("level") * F.exp(log_curve(month))).alias("forecast_qty"),
            "flat_qty",
        )
    )
    forecasts, metrics = materialize_and_measure(
        forecasts_with_actuals,
        forecast_error=F.sum(F.abs(F.col("forecast_qty") - F.col("actual_qty"))),
        flat_error=F.sum(F.abs(F.col("flat_qty") - F.col("actual_qty"))),
    )
    report_metrics(ParquetWarehouse(spark, target_dir), "monthly_demand", metrics)
    return forecasts.drop("flat_qty")
