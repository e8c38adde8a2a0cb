"""Jobs that parse, validate and load bookings fetched as text."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.concurrency import run_concurrently
from lakemill.functions.codes import is_set
from lakemill.functions.times import parse_time
from lakemill.operators.cleaning import convert_to_plant_time
from lakemill.plans.replicas import BOOKED_HOURS
from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sources.fetched import extract_fetched_columns, is_successful
from lakemill.sources.lake import Lake
from lakemill.workspace import materialize

logger = logging.getLogger(__name__)

# A plain cast would also accept spaces, '+' and exponents, and would round off extra decimal places.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_AMOUNT_PATTERN = r"\A-?[0-9]{1,13}(\.[0-9]{1,6})?\z"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def typed_bookings(runs: DataFrame) -> DataFrame:
    """Cast fetched bookings to their target types and add a validation status, `verdict`.

    The first matching status applies: `bad_shape` if the cell count differs from the column count,
    `no_key` if the sequence number is missing or invalid, `bad_value` if the hours or timestamp cannot be parsed,
    and otherwise `ok`. Unparseable values become null and never fail the job; `col_names` and `raw_cells`
    preserve the raw input.
    """
    parsed = extract_fetched_columns(
        runs, ["sequencenumber", "orno", "hrea", "timestamp"]
    ).select(
        "run_id",
        "row_no",
        _cast_if_matches(F.col("sequencenumber"), _INTEGER_PATTERN, "bigint").alias(
            "sequencenumber"
        ),
        F.nullif("orno", F.lit("")).alias("orno"),
        _cast_if_matches(F.col("hrea"), _AMOUNT_PATTERN, "decimal(19,6)").alias("hrea"),
        parse_time(F.col("timestamp")).alias("timestamp"),
        F.struct("hrea", "timestamp").alias("text"),
        "col_names",
        "raw_cells",
    )
    has_valid_shape = (
        F.array_size("raw_cells") == F.array_size("col_names")
    ).eqNullSafe(True)

    def is_unparseable(col_name: str) -> Column:
        return is_set(F.col("text")[col_name]) & F.isnull(col_name)

    status = (
        F.when(~has_valid_shape, "bad_shape")
        .when(F.isnull("sequencenumber"), "no_key")
        .when(is_unparseable("hrea") | is_unparseable("timestamp"), "bad_value")
        .otherwise("ok")
    )
    return parsed.withColumn("verdict", status).drop("text")


def _read_booking_runs(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake(spark, lake_dir).fetch_batches().where(F.col("job") == BOOKED_HOURS.key)


def load_fetched_bookings(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load bookings from successful fetches and return all of them with their validation status.

    Valid rows are written to `fetched_bookings`, and invalid rows in raw form to `fetched_bookings_quarantine`.
    """
    warehouse = ParquetWarehouse(spark, target_dir)
    bookings = materialize(
        typed_bookings(_read_booking_runs(spark, lake_dir).where(is_successful()))
    )
    parsed = bookings.drop("col_names", "raw_cells")
    raw = bookings.select("run_id", "row_no", "verdict", "col_names", "raw_cells")
    loaded_count, quarantined_count = run_concurrently(
        spark,
        lambda: warehouse.table("fetched_bookings").replace(
            parsed.where("verdict = 'ok'").drop("verdict")
        ),
        lambda: warehouse.table("fetched_bookings_quarantine").overwrite(
            raw.where("verdict != 'ok'")
        ),
    )
    logger.info(
        "Loaded %d fetched bookings and quarantined %d.",
        loaded_count,
        quarantined_count,
    )
    return parsed


def shift_text_times(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Convert the working times of all fetched bookings to plant time, keeping them as strings.

    Unparseable values and the version column, `timestamp`, are left unchanged.
    """
    columns = [*BOOKED_HOURS.plant_times, BOOKED_HOURS.version]
    rows = extract_fetched_columns(_read_booking_runs(spark, lake_dir), columns).select(
        "run_id", "row_no", *columns
    )
    return convert_to_plant_time(rows, BOOKED_HOURS.plant_times)
