"""Predict actual operation durations from booked hours."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.business import FIRST_FINISHED_OPERATION_STATUS
from lakemill.functions.times import time_literal
from lakemill.models.evaluation import HOLD_OUT_FROM, report_metrics
from lakemill.operators.latest import get_latest_per_key
from lakemill.reports.shop_floor import OPERATION_KEY, aggregate_bookings_per_operation
from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sources.lake import Lake
from lakemill.sources.schemas import Sources
from lakemill.workspace import materialize_and_measure

_CATEGORICAL_COLUMNS = ["cwoc", "tano", "mtyp", "mopr"]
_RIDGE_PENALTY = 0.001


def operations_with_actual_hours(sources: Sources) -> DataFrame:
    """Return operations with a planned date and a positive run time, adding `actual_hours`.

    `actual_hours` is null unless the operation is finished and has positive booked hours.
    """
    versions = sources["tisfc010"].dropna(subset=OPERATION_KEY)
    operations = get_latest_per_key(
        versions.select(
            *OPERATION_KEY,
            "timestamp",
            "opst",
            "rutm",
            "prdt",
            "qpli",
            *_CATEGORICAL_COLUMNS,
        ),
        OPERATION_KEY,
    )
    has_actual_hours = (F.col("opst") >= FIRST_FINISHED_OPERATION_STATUS) & (
        F.col("booked_hours") > 0
    )
    return (
        operations.where((F.col("rutm") > 0) & F.col("prdt").isNotNull())
        .join(aggregate_bookings_per_operation(sources), OPERATION_KEY, "left")
        .withColumn("actual_hours", F.when(has_actual_hours, F.col("booked_hours")))
        .drop("timestamp", "opst", "bookings", "booked_hours")
    )


def _with_features(operations: DataFrame, num_features: int) -> DataFrame:
    input_columns = {
        **{name: F.col(name).cast("string") for name in _CATEGORICAL_COLUMNS},
        "log_hours": F.log("rutm"),
        "log_quantity": F.log1p(F.greatest("qpli", F.lit(0))),
    }
    hasher = FeatureHasher(
        numFeatures=num_features, inputCols=list(input_columns), outputCol="features"
    )
    return hasher.transform(operations.withColumns(input_columns))


def predict_operation_hours(
    spark: SparkSession,
    lake_dir: str,
    target_dir: str | None = None,
    *,
    hold_out_from: datetime = HOLD_OUT_FROM,
    hashed_features: int = 1024,
    max_ratio: float = 20.0,
) -> DataFrame:
    """Predict the hours of operations planned on or after `hold_out_from`, training on earlier ones.

    Work centres, tasks, machine types and crew sizes have multiplicative effects on the planned time, so the
    model is a ridge regression on log(actual hours / planned hours). It is solved in one pass over the data.
    With unseen categories or no training data, predictions stay close to the planned time.
    The mean absolute errors of the model and of the plan are reported to `model_metrics`.

    Inputs are hashed into `hashed_features` dimensions (at most 4,096), which bounds the model size regardless
    of cardinality. Predictions are clipped to within a factor of `max_ratio` of the plan; pass infinity to
    disable clipping.
    """
    is_holdout = F.col("prdt") >= time_literal(hold_out_from)
    is_training = ~is_holdout & F.col("actual_hours").isNotNull()
    operations, counts = materialize_and_measure(
        operations_with_actual_hours(Lake(spark, lake_dir)),
        training_rows=F.count_if(is_training),
    )
    holdout_df = operations.where(is_holdout)
    if counts["training_rows"]:
        train_df = operations.where(is_training).withColumn(
            "label", F.log("actual_hours") - F.log("rutm")
        )
        estimator = LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY, predictionCol="log_ratio"
        )
        model = estimator.fit(_with_features(train_df, hashed_features))
        holdout_df = model.transform(_with_features(holdout_df, hashed_features))
    else:
        holdout_df = holdout_df.withColumn("log_ratio", F.lit(0.0))

    ratio = F.least(
        F.greatest(F.exp("log_ratio"), F.lit(1 / max_ratio)), F.lit(max_ratio)
    )
    actual = F.col("actual_hours").cast("double")
    predictions, errors = materialize_and_measure(
        holdout_df.select(
            *OPERATION_KEY,
            F.col("rutm").alias("planned_hours"),
            "actual_hours",
            (F.col("rutm") * ratio).alias("predicted_hours"),
        ),
        model_error=F.avg(F.abs(F.col("predicted_hours") - actual)),
        plan_error=F.avg(F.abs(F.col("planned_hours") - actual)),
    )
    report_metrics(
        ParquetWarehouse(spark, target_dir), "operation_hours", {**counts, **errors}
    )
    return predictions
