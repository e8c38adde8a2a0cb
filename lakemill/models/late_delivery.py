"""Predict the risk of late delivery for a sales line at order time."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.functions.codes import has_prefix
from lakemill.functions.times import seconds_between, time_literal
from lakemill.models.evaluation import HOLD_OUT_FROM, report_metrics
from lakemill.operators.joins import lookup
from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sources.lake import Lake
from lakemill.workspace import materialize_and_measure

_SECONDS_PER_DAY = 86_400
_RIDGE_PENALTY = 0.0001
# Shrinks per-customer effects towards zero. Equal to the inverse of their prior variance.
_CUSTOMER_SHRINKAGE = 0.5


def sales_line_outcomes(deliveries: DataFrame) -> DataFrame:
    """Return one row per sales line with its order-time attributes and a `late` label.

    A line is late if its last delivery came after its due date. Until it is fully delivered, `late` is null.
    """
    last_delivery = F.max(F.when(F.col("qidl") > 0, F.col("timestamp")))
    return (
        deliveries.dropna(subset=["orno", "pono"])
        .groupBy("orno", "pono")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("item", "ofbp", "pric", "qoor", "odat", "ddta")
            ),
            F.when(F.sum("qidl") >= F.min("qoor"), last_delivery > F.min("ddta")).alias(
                "late"
            ),
        )
    )


def _build_features(longest_lead_days: float) -> list[Column]:
    lead_days = (
        seconds_between(F.col("odat"), F.col("ddta")).cast("double") / _SECONDS_PER_DAY
    )
    clipped_lead_days = F.least(
        F.greatest(lead_days, F.lit(0)), F.lit(longest_lead_days)
    )
    month_angle = F.month(F.col("ddta").cast("date")) * (2 * math.pi / 12)
    features = [
        clipped_lead_days,
        lead_days.isNull(),
        F.log1p(F.greatest("qoor", F.lit(0))),
        F.log1p(F.greatest("pric", F.lit(0))),
        has_prefix("item"),
        F.sin(month_angle),
        F.cos(month_angle),
    ]
    return [F.zeroifnull(feature.cast("double")) for feature in features]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _fit_and_score_risk(
    lines: DataFrame, train_df: DataFrame, features: list[Column]
) -> DataFrame:
    """Fit a logistic regression and score `lines`, adding a per-customer offset from one regularized Newton step.

    Customer cardinality is too high for one coefficient each, so the offsets are kept in a DataFrame.
    """
    label = F.col("late").cast("double")
    examples = train_df.select(
        label.alias("label"), array_to_vector(F.array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(examples)
    log_odds = sum(
        (
            feature * float(weight)
            for feature, weight in zip(
                features, model.coefficients.toArray(), strict=True
            )
        ),
        F.lit(model.intercept),
    )
    expected = F.col("expected")
    customer_effects = (
        train_df.withColumn("expected", _sigmoid(log_odds))
        .groupBy("ofbp")
        .agg(
            (
                F.sum(label - expected)
                / (F.sum(expected * (1 - expected)) + _CUSTOMER_SHRINKAGE)
            ).alias("effect")
        )
    )
    return lookup(lines, customer_effects, "ofbp").withColumn(
        "risk", _sigmoid(log_odds + F.zeroifnull("effect"))
    )


def predict_late_delivery(
    spark: SparkSession,
    lake_dir: str,
    target_dir: str | None = None,
    *,
    hold_out_from: datetime = HOLD_OUT_FROM,
    longest_lead_days: float = 365.0,
) -> DataFrame:
    """Predict the probability of late delivery (`risk`) for each line ordered on or after `hold_out_from`.

    The model is trained on fully delivered lines ordered earlier. Unless those contain both classes, every
    line gets the smoothed late rate of the training set. The holdout ROC AUC is reported to `model_metrics`.

    Lead times are capped at `longest_lead_days` so that a mistyped year cannot dominate the fit. Pass
    infinity to disable the cap.
    """
    is_holdout = F.col("odat") >= time_literal(hold_out_from)
    is_late = F.col("late")
    lines, train_counts = materialize_and_measure(
        sales_line_outcomes(Lake(spark, lake_dir)["tdsls401"]),
        late=F.count_if(~is_holdout & is_late),
        punctual=F.count_if(~is_holdout & ~is_late),
    )
    training_rows = sum(train_counts.values())
    if all(train_counts.values()):
        train_df = lines.where(~is_holdout & is_late.isNotNull())
        scored = _fit_and_score_risk(
            lines.where(is_holdout), train_df, _build_features(longest_lead_days)
        )
    else:
        scored = lines.where(is_holdout).withColumn(
            "risk", F.lit((train_counts["late"] + 1) / (training_rows + 2))
        )

    predictions, holdout_counts = materialize_and_measure(
        scored.select("orno", "pono", "late", "risk"),
        late=F.count_if(is_late),
        punctual=F.count_if(~is_late),
    )
    labelled = predictions.where(is_late.isNotNull()).withColumn(
        "label", is_late.cast("double")
    )
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
        if all(holdout_counts.values())
        else None
    )
    metrics = {"training_rows": training_rows, "area_under_roc": auc}
    report_metrics(ParquetWarehouse(spark, target_dir), "late_delivery", metrics)
    return predictions
