"""Detect bookings that are outliers for their task and work centre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemill.functions.times import is_unset, seconds_between
from lakemill.operators.joins import lookup
from lakemill.operators.latest import get_current_versions
from lakemill.operators.sequences import partition_by_range
from lakemill.reports.shop_floor import OPERATION_KEY
from lakemill.sources.lake import Lake
from lakemill.sources.schemas import Sources
from lakemill.workspace import materialize

# Measures computed for each booking. The names are also the `reason` values of flagged bookings.
MEASURES = (
    "labour_hours",
    "hours_against_plan",
    "hours_against_clock",
    "excess_machine_hours",
)

# Robust z-score threshold for outliers, as recommended by Iglewicz and Hoaglin.
REVIEW_THRESHOLD = 3.5

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Floor on the standard deviation: in a group with no variance, a relative difference of about this size scores 1.
_MIN_SPREAD = 0.15
# Added to hours before taking logarithms, so that a few minutes on a short booking do not inflate its score.
_SLACK_HOURS = 0.25
# Width of the histogram bins used to approximate quartiles.
_BIN_WIDTH = 0.02


def _signed_log_hours(hours: Column) -> Column:
    """Apply a signed log transform, which handles zero and negative hours (reversals, or an end before its start)."""
    hours = hours.cast("double")
    return F.signum(hours) * F.log1p(F.abs(hours) / _SLACK_HOURS)


def _compute_booking_measures(sources: Sources) -> DataFrame:
    detail_columns = ["orno", "opno", "emno", "cwoc", "tano", "hrea", "hrma"]
    bookings = get_current_versions(
        sources["bptmm120"], ["sequencenumber"], [*detail_columns, "stdt", "endt"]
    )
    plans = get_current_versions(sources["tisfc010"], OPERATION_KEY, ["rutm"]).where(
        F.col("rutm") > 0
    )
    start = F.col("stdt")
    end = F.col("endt")
    log_labour = _signed_log_hours(F.col("hrea"))
    elapsed_hours = F.when(
        ~is_unset(start) & ~is_unset(end),
        seconds_between(start, end).cast("double") / 3600,
    )
    # Manual work has no machine hours, so they only indicate an anomaly when they exceed labour hours.
    machine_excess = _signed_log_hours(F.greatest("hrma", F.abs("hrea"))) - F.abs(
        log_labour
    )
    return lookup(
        bookings, plans.withColumnRenamed("pdno", "orno"), ["orno", "opno"]
    ).select(
        "sequencenumber",
        *detail_columns,
        log_labour.alias("labour_hours"),
        (log_labour - _signed_log_hours(F.col("rutm"))).alias("hours_against_plan"),
        (log_labour - _signed_log_hours(elapsed_hours)).alias("hours_against_clock"),
        machine_excess.alias("excess_machine_hours"),
    )


def _compute_peer_quartiles(bookings: DataFrame, min_peers: int) -> DataFrame:
    """Compute each measure's quartiles per work centre and task, using the finest rollup level with enough peers.

    The measures are log-scaled, so a few thousand histogram bins cover a group of any size.
    """
    histogram = (
        bookings.unpivot(["cwoc", "tano"], list(MEASURES), "measure", "value")
        .groupBy(
            "cwoc",
            "tano",
            "measure",
            (F.rint(F.col("value") / _BIN_WIDTH) * _BIN_WIDTH).alias("value"),
        )
        .count()
    )
    values = {
        name: F.when(F.col("measure") == name, F.col("value")) for name in MEASURES
    }
    freq = F.col("count")
    quartiles = F.struct(
        *(
            F.percentile(value, [0.25, 0.5, 0.75], freq).alias(name)
            for name, value in values.items()
        )
    )
    peer_count = F.sum(F.when(values["labour_hours"].isNotNull(), freq))
    group_stats = materialize(
        histogram.rollup("cwoc", "tano").agg(
            (F.grouping("cwoc") + F.grouping("tano")).alias("breadth"),
            F.when(
                (peer_count >= min_peers) | (F.grouping("cwoc") == 1), quartiles
            ).alias("norm"),
        )
    )
    centre_stats = F.max(F.when(F.col("breadth") == 1, F.col("norm"))).over(
        Window.partitionBy("cwoc")
    )
    plant_stats = group_stats.where("breadth = 2").select("norm").scalar()
    return (
        group_stats.withColumn("norm", F.coalesce("norm", centre_stats, plant_stats))
        .where("breadth = 0")
        .drop("breadth")
    )


def _robust_z_score(measure: str) -> Column:
    q1, median, q3 = (F.col("norm")[measure][index] for index in range(3))
    robust_std = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD))
    return F.struct(
        (F.abs(F.col(measure) - median) / robust_std).alias("score"),
        F.lit(measure).alias("reason"),
    )


def flag_unusual_bookings(
    spark: SparkSession,
    lake_dir: str,
    *,
    threshold: float = REVIEW_THRESHOLD,
    min_peers: int = 30,
) -> DataFrame:
    """Return current bookings that score at least `threshold`, with `review_rank` 1 as the highest priority.

    A booking's labour hours are measured on their own and against its operation's planned time, its elapsed
    time and its machine hours. `score` is the largest absolute robust z-score of these measures within the
    peer group, and `reason` names that measure. Medians and quartiles are used because, unlike means, they
    are robust to the outliers being detected. Bookings are ranked by `score` times `hours_at_stake`, the
    deviation from the typical hours, so a misplaced decimal point ranks above a missed clock-out.

    A task with fewer than `min_peers` bookings falls back to its work centre's quartiles. A work centre with
    too few falls back to the plant-wide quartiles, which have no minimum sample size.
    """
    bookings = materialize(_compute_booking_measures(Lake(spark, lake_dir)))
    median = F.col("norm.labour_hours")[1]
    typical_hours = F.col("typical_hours")
    flagged = materialize(
        lookup(
            bookings,
            _compute_peer_quartiles(bookings, min_peers),
            ["cwoc", "tano"],
            nulls_match=True,
        )
        .withColumn(
            "typical_hours", F.signum(median) * F.expm1(F.abs(median)) * _SLACK_HOURS
        )
        .withColumn(
            "hours_at_stake",
            F.greatest(
                F.abs(F.col("hrea") - typical_hours), F.col("hrma") - typical_hours
            ),
        )
        .withColumn("worst", F.greatest(*map(_robust_z_score, MEASURES)))
        .select("*", "worst.*")
        .drop("worst", "norm", *MEASURES)
        .where(F.col("score") >= threshold)
    )
    priority = F.col("score") * F.col("hours_at_stake")
    partitioned = partition_by_range(
        flagged.withColumn("negated", -priority), [], ["negated", "sequencenumber"]
    )
    ranked = partitioned.with_sum_before("ahead", F.lit(1)).rows
    return ranked.withColumn("review_rank", F.col("ahead") + 1).drop("negated", "ahead")
