"""Reports on operations and the hours booked on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemill import business
from lakemill.functions.amounts import zero_if_null, total, widen
from lakemill.functions.codes import is_set
from lakemill.functions.times import EPOCH, time_literal
from lakemill.operators.intervals import find_overlapping_pairs
from lakemill.operators.joins import lookup
from lakemill.operators.latest import get_current_versions
from lakemill.sources.lake import Lake
from lakemill.sources.schemas import Sources

OPERATION_KEY = ["pdno", "opno"]


def get_work_centre_names(sources: Sources) -> DataFrame:
    """Return one `centre_name` per work centre."""
    return (
        sources["tirou001"]
        .groupBy("cwoc")
        .agg(F.max("dsca_bg_bg").alias("centre_name"))
    )


def aggregate_bookings_per_operation(sources: Sources) -> DataFrame:
    """Count `bookings` and sum `booked_hours` per operation, using only the latest version of each booking."""
    bookings_df = get_current_versions(
        sources["bptmm120"], ["sequencenumber"], ["orno", "opno", "hrea"]
    )
    return bookings_df.groupBy(F.col("orno").alias("pdno"), "opno").agg(
        F.count("*").alias("bookings"), total("hrea").alias("booked_hours")
    )


def planned_versus_booked_hours(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compare booked hours with planned run time for every operation, regardless of status."""
    lake = Lake(spark, lake_dir)
    operations_df = get_current_versions(lake["tisfc010"], OPERATION_KEY, ["rutm"])
    return operations_df.join(
        aggregate_bookings_per_operation(lake), OPERATION_KEY, "left"
    ).select(
        *OPERATION_KEY,
        F.col("rutm").alias("planned_hours"),
        F.zeroifnull("bookings").alias("bookings"),
        zero_if_null("booked_hours").alias("reported_hours"),
        widen(zero_if_null("booked_hours") - F.col("rutm")).alias("overrun_hours"),
    )


def work_centre_weekly_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the weekly and cumulative hours of open operations per work centre, counting undated work last.

    The running sum is computed after aggregation, so each window partition has one row per week regardless of load.
    """
    lake = Lake(spark, lake_dir)
    cumulative_window = Window.partitionBy("cwoc").orderBy(
        F.asc_nulls_last("week_start")
    )
    return (
        get_current_versions(
            lake["tisfc010"], OPERATION_KEY, ["opst", "cwoc", "prdt", "rutm"]
        )
        .where(F.col("opst") <= business.LAST_OPEN_OPERATION_STATUS)
        .fillna({"cwoc": business.UNASSIGNED_WORK_CENTRE})
        .groupBy(
            "cwoc", F.trunc(F.col("prdt").cast("date"), "week").alias("week_start")
        )
        .agg(F.count("*").alias("operations"), total("rutm").alias("hours"))
        .withColumn("cumulative_hours", widen(F.sum("hours").over(cumulative_window)))
        .transform(lookup, get_work_centre_names(lake), "cwoc")
        .select(
            "cwoc",
            "week_start",
            "centre_name",
            "operations",
            "hours",
            "cumulative_hours",
        )
    )


def overlapping_bookings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find pairs of overlapping bookings for the same employee. Sharing only an endpoint is not an overlap."""
    bookings_df = get_current_versions(
        Lake(spark, lake_dir)["bptmm120"], ["sequencenumber"], ["emno", "stdt", "endt"]
    ).where(
        is_set(F.col("emno"))
        & (F.col("stdt") > time_literal(EPOCH))
        & (F.col("endt") > F.col("stdt"))
    )
    return find_overlapping_pairs(
        bookings_df, ["emno"], "sequencenumber", "stdt", "endt"
    ).select(
        F.least("earlier.sequencenumber", "later.sequencenumber").alias("first_number"),
        F.greatest("earlier.sequencenumber", "later.sequencenumber").alias(
            "second_number"
        ),
        "earlier.emno",
        F.col("later.stdt").alias("overlap_start"),
        F.least("earlier.endt", "later.endt").alias("overlap_end"),
    )
