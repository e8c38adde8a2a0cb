"""Reconciliation of a stored replica against its source.

`finding` is `missing` for an in-scope key that is absent from the replica, `stale` for a key whose
replica row is out of date, and `left_scope` for a replica key that was deleted at the source or no longer
passes the job's filter. Syncs never delete `left_scope` keys. Keys containing null are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.frames import union_by_name
from lakemill.operators.latest import get_latest_per_key, build_precedence_struct
from lakemill.plans.definitions import DefinitionError, Replica
from lakemill.plans.replicas import ITEM_MASTER, PARTNERS, PURCHASE_ORDERS
from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sources.lake import Lake
from lakemill.sources.schemas import Sources
from lakemill.sync.runner import Synchronizer


def reconcile(replica: DataFrame, sources: Sources, job: Replica) -> DataFrame:
    """Return one row per key that differs between a job's replica and its source."""
    if not job.row_key:
        raise DefinitionError(f"Job {job.key} has no key by which to compare rows.")
    return (_compare_versions if job.version else _compare_values)(
        replica, sources, job
    )


def find_dropped_keys(replica: DataFrame, sources: Sources, job: Replica) -> DataFrame:
    """Return the non-null replica keys that no longer have a source row passing the job's filter.

    `finding` is `deleted` if the key is absent from the source, and `left_scope` otherwise.
    """
    keys = list(job.row_key)
    passes_filter = F.expr(job.where or "true").eqNullSafe(True)
    source_keys = (
        job.clean(job.unfiltered(sources))
        .groupBy(*keys)
        .agg(F.bool_or(passes_filter).alias("in_scope"))
    )
    finding = F.when(F.isnull("in_scope"), "deleted").when(
        ~F.col("in_scope"), "left_scope"
    )
    return (
        replica.select(*keys)
        .join(source_keys, keys, "left")
        .select(*keys, finding.alias("finding"))
        .dropna()
    )


def deleted_at_source(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """List the replicated items, purchase orders and customers that are deleted or out of scope at the source.

    The three replicas are synced from the lake, resynced from its later extract, and compared with that extract.
    Neither the syncs nor this report delete any rows.
    """
    lake = Lake(spark, lake_dir)
    jobs = (ITEM_MASTER, PURCHASE_ORDERS, PARTNERS)
    warehouse = ParquetWarehouse(spark, target_dir)
    initial_sync, later_sync = (
        Synchronizer(sources, warehouse, jobs)
        for sources in (lake, lake.later_extract())
    )
    for synchronizer in (initial_sync, later_sync):
        for job in jobs:
            synchronizer.sync(job.key)
    findings = (
        find_dropped_keys(later_sync.read(job.key), later_sync.sources, job).select(
            F.lit(job.key), "*"
        )
        for job in jobs
    )
    return union_by_name(df.toDF("job", "row_key", "finding") for df in findings)


def _compare_versions(replica: DataFrame, sources: Sources, job: Replica) -> DataFrame:
    """Compare `replica_at` with `source_at`. A key is in scope if any of its latest source rows passes the filter."""
    keys = list(job.row_key)
    version = F.col(job.version)
    passes_filter = F.expr(job.where or "true").eqNullSafe(True)
    source_versions = job.unfiltered(sources).select(
        *keys, version.alias("source_at"), passes_filter.alias("in_scope")
    )
    replica_versions = replica.groupBy(*keys).agg(F.max(version).alias("replica_at"))
    joined = replica_versions.dropna().join(
        get_latest_per_key(source_versions.dropna(), keys), keys, "full"
    )
    in_scope = F.col("in_scope").eqNullSafe(True)
    replica_at = F.col("replica_at")
    return _classify_discrepancies(
        joined, keys, in_scope, replica_at.isNotNull(), replica_at < F.col("source_at")
    ).drop("in_scope")


def _compare_values(replica: DataFrame, sources: Sources, job: Replica) -> DataFrame:
    """Compare the `replica_values` struct with the `source_values` that a sync would write now."""
    keys = list(job.row_key)
    values = build_precedence_struct(job.columns, keys)
    source_rows = get_latest_per_key(job.clean(job.fetch(sources)), keys).select(
        *keys, values.alias("source_values")
    )
    replica_rows = replica.select(*keys, values.alias("replica_values"))
    joined = replica_rows.dropna(subset=keys).join(
        source_rows.dropna(subset=keys), keys, "full"
    )
    expected = F.col("source_values")
    actual = F.col("replica_values")
    return _classify_discrepancies(
        joined, keys, expected.isNotNull(), actual.isNotNull(), actual != expected
    )


def _classify_discrepancies(
    joined: DataFrame,
    keys: Sequence[str],
    in_scope: Column,
    in_replica: Column,
    is_stale: Column,
) -> DataFrame:
    finding = F.when(
        in_scope, F.when(~in_replica, "missing").when(is_stale, "stale")
    ).when(in_replica, "left_scope")
    non_key_columns = [name for name in joined.columns if name not in keys]
    return joined.select(*keys, finding.alias("finding"), *non_key_columns).dropna(
        subset=["finding"]
    )
