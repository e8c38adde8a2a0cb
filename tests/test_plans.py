"""Tests for physical plan properties that only matter at scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakemill.operators import joins
from lakemill.operators.joins import skew_safe_left_join, lookup
from lakemill.operators.latest import get_latest_per_key
from lakemill.operators.merge import upsert
from lakemill.operators.sequences import partition_by_range
from lakemill.plans.catalog import standard_jobs
from lakemill.plans.production import production_operations
from lakemill.plans.replicas import OPERATIONS
from lakemill.sources.lake import Lake
from lakemill.workspace import materialize
from tests.support.lakes import parse_timestamp
from tests.support.plans import plan_of

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame where a third of the rows share one key, and scale Spark's size thresholds down to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    key_expr = "nullif(if(id % 3 = 0, 0, id), 1) AS key"
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        key_expr, "id", "md5(string(id)) AS text"
    )


def measure_max_task_share(df):
    """Return the largest fraction of input rows processed by a single task in the final stage."""
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("text"))
        .collect()
    )
    return max(partition.rows for partition in partition_stats) / ROW_COUNT


def test_watermark_filter_and_projection_are_pushed_down(spark, sample_lake_dir):
    plan = plan_of(
        OPERATIONS.fetch(
            Lake(spark, sample_lake_dir), newer_than=parse_timestamp("2024-06-01 12:00")
        )
    )
    for pushed_filter in (
        "EqualTo(src,tisfc010)",
        "GreaterThan(timestamp,2024-06-01T12:00)",
        "StringStartsWith(pdno,SFC)",
    ):
        assert pushed_filter in plan
    assert "mvtm" not in plan


@pytest.mark.parametrize("job", standard_jobs(), ids=lambda job: job.key)
def test_job_avoids_python_udfs_cross_joins_and_single_partition(
    spark, sample_lake_dir, job
):
    plan = plan_of(job.clean(job.fetch(Lake(spark, sample_lake_dir))))
    assert not [
        name
        for name in ("EvalPython", "Cartesian", "NestedLoop", "SinglePartition")
        if name in plan
    ]


def test_latest_per_key_uses_partial_aggregation(skewed):
    assert "partial_max" in plan_of(get_latest_per_key(skewed, ["key"]))


def test_lookup_splits_skewed_partition_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert measure_max_task_share(skewed.join(counts_df, "key")) > 0.33
    assert measure_max_task_share(lookup(skewed, counts_df, "key", "inner")) < 0.1


def test_group_by_after_lookup_does_not_reintroduce_skew(skewed):
    matched_df = lookup(skewed, skewed.select("key").distinct(), "key", "left_semi")
    assert measure_max_task_share(matched_df.groupBy("key", "text").count()) < 0.1


def test_skew_safe_left_join_splits_right_side_hot_key(spark, skewed):
    assert (
        measure_max_task_share(
            skew_safe_left_join(spark.range(ROW_COUNT).toDF("key"), skewed, "key")
        )
        < 0.1
    )


def test_running_total_splits_hot_key_across_partitions(skewed):
    totals_df = (
        partition_by_range(skewed, ["key"], ["id"])
        .with_sum_before("ahead", F.col("id"))
        .rows
    )
    assert measure_max_task_share(totals_df.where("ahead >= 0")) < 0.2


def test_small_batch_upsert_does_not_shuffle_target(spark):
    target_df, batch_df = (
        spark.range(size).selectExpr("id AS key", "md5(string(id)) AS text")
        for size in (10**9, 10)
    )
    assert ") Exchange" not in plan_of(upsert(target_df, batch_df, ["key"]))


def test_production_extract_scans_orders_and_operations_once(
    spark, sample_lake_dir, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        joins, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    captured_dfs.append(production_operations(Lake(spark, sample_lake_dir)))
    scan_counts = Counter(
        re.findall(r"Location: .*/(\w+)\.parquet", "".join(map(plan_of, captured_dfs)))
    )
    assert scan_counts == dict(
        production_orders=1,
        operation_steps=1,
        material_lines=1,
        item_master=2,
        code_lists=4,
    )
