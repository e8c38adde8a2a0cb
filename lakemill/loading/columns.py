"""Jobs that deduplicate columns and detect schema drift in fetched batches."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.plans.definitions import Replica
from lakemill.plans.replicas import (
    ITEM_MASTER,
    PRODUCTION_ORDERS,
    PURCHASE_LINES,
    PURCHASE_ORDERS,
)
from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sources.fetched import explode_fetched_rows, normalize_column_names
from lakemill.sources.lake import Lake

logger = logging.getLogger(__name__)

DRIFT_CHECKED_JOBS = (ITEM_MASTER, PRODUCTION_ORDERS, PURCHASE_ORDERS, PURCHASE_LINES)


def drop_duplicate_columns(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return one row per fetched cell, keeping only the first occurrence of each column name.

    Names are compared ignoring case and surrounding whitespace. Retained columns keep their original position
    and name. Dropped names are reported per run in the `dropped_columns` table.
    """
    runs = (
        Lake(spark, lake_dir)
        .fetch_batches()
        .withColumn("normalized", normalize_column_names())
        .withColumn("different", F.array_distinct(F.array_compact("normalized")))
        .withColumn(
            "kept",
            F.transform(
                "different",
                lambda name: F.array_position("normalized", name).cast("int"),
            ),
        )
    )
    dropped = F.filter(
        "col_names", lambda _, index: ~F.array_contains("kept", index + 1)
    ).alias("names")
    report = runs.where(F.array_size("different") < F.array_size("col_names")).select(
        "run_id", "job", dropped
    )
    affected_count = (
        ParquetWarehouse(spark, target_dir).table("dropped_columns").overwrite(report)
    )
    logger.info("Dropped repeated columns from %d fetched batches.", affected_count)

    # Use `explode_outer`: with `explode`, Spark would infer a filter that renormalizes the whole array for each name.
    return (
        explode_fetched_rows(runs.select("run_id", "col_names", "kept", "cells"))
        .withColumn("col_no", F.explode_outer("kept"))
        .dropna(subset=["col_no"])
        .select(
            "run_id",
            "row_no",
            "col_no",
            F.try_element_at("col_names", "col_no").alias("col_name"),
            F.try_element_at("raw_cells", "col_no").alias("cell"),
        )
    )


def fetched_schema_drift(
    spark: SparkSession, lake_dir: str, *, jobs: Iterable[Replica] = DRIFT_CHECKED_JOBS
) -> DataFrame:
    """Detect schema drift by comparing fetched column names with the job definitions.

    Returns one row per job, column and `finding` (`missing`, `unexpected` or `repeated`), with the number of
    affected runs and the first and last seen timestamps.
    """
    columns_by_job = F.create_map(
        *(F.lit(arg) for job in jobs for arg in (job.key, list(job.columns)))
    )
    fetched = F.col("fetched")
    expected = F.col("expected")
    findings = {
        "missing": F.array_except(expected, fetched),
        "unexpected": F.array_except(fetched, expected),
        "repeated": F.array_distinct(
            F.filter(
                fetched, lambda name, index: F.array_position(fetched, name) <= index
            )
        ),
    }
    names_by_finding = F.create_map(
        *(arg for finding, names in findings.items() for arg in (F.lit(finding), names))
    )
    return (
        Lake(spark, lake_dir)
        .fetch_batches()
        .where(F.map_contains_key(columns_by_job, F.col("job")))
        .withColumns(
            {
                "expected": columns_by_job[F.col("job")],
                "fetched": F.array_compact(normalize_column_names()),
            }
        )
        .select(
            "job", "fetched_at", F.explode(names_by_finding).alias("finding", "names")
        )
        .withColumn("col_name", F.explode("names"))
        .groupBy("job", "col_name", "finding")
        .agg(
            F.count("*").alias("runs"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
