"""Audits of merge key uniqueness and referential integrity."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.frames import from_records, project, union_by_name
from lakemill.functions.codes import is_set
from lakemill.plans import replicas
from lakemill.plans.definitions import Replica
from lakemill.sources.lake import Lake
from lakemill.sources.schemas import Sources

# The expected business keys of the large sources.
DECLARED_KEYS = {
    "tdsls400": ("orno",),
    "tdsls401": ("orno", "pono"),
    "tdpur400": ("orno",),
    "tdpur401": ("orno", "pono", "item"),
    "tisfc001": ("pdno",),
    "tisfc010": ("pdno", "opno"),
    "tirou401": ("mitm", "opno", "rorv"),
    "bptmm120": ("sequencenumber",),
    "tcibd001": ("item",),
    "tcibd004": ("item", "bpid", "citt"),
    "tdisa001": ("item",),
    "cisli305": ("brid", "itbp", "idat"),
}

# Maps each master or header key column to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "tcibd001.item": (
        "tdsls401.item",
        "tdpur401.item",
        "whinr140.item",
        "ticst001.sitm",
        "tisfc001.mitm",
    ),
    "tisfc001.pdno": ("tisfc010.pdno", "ticst001.pdno"),
    "tdsls400.orno": ("tdsls401.orno",),
    "tdpur400.orno": ("tdpur401.orno",),
    "tccom100.bpid": ("tdsls400.ofbp",),
}

# Replicas whose keys contain item codes, which are known to have inconsistent case and padding.
ITEM_KEYED_JOBS = (
    replicas.ITEM_MASTER,
    replicas.ITEM_SALES_DATA,
    replicas.PARTNER_ITEM_CODES,
    replicas.ROUTINGS,
    replicas.BOM_HEADERS,
    replicas.BOM_LINES,
)


def source_key_audit(
    spark: SparkSession,
    lake_dir: str,
    *,
    keys: Mapping[str, Sequence[str]] = DECLARED_KEYS,
) -> DataFrame:
    """Count each source's null keys, which a merge would reinsert, and duplicate keys, which it would collapse."""
    lake = Lake(spark, lake_dir)
    key_rows = union_by_name(
        _serialize_keys(lake[name], key, name) for name, key in keys.items()
    ).withColumn("rows", F.lit(1))
    # Placeholders keep empty sources in the output without affecting counts.
    placeholders = from_records(
        spark, ({"source": name, "rows": 0} for name in keys), "source string, rows int"
    )
    row_count = F.col("rows")
    key_not_null = F.col("key").isNotNull()
    return (
        union_by_name([key_rows, placeholders])
        .groupBy("source", "key")
        .agg(F.sum(row_count).alias("rows"))
        .groupBy("source")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(~key_not_null, row_count)).alias("null_key_rows"),
            F.count("key").alias("distinct_keys"),
            F.count_if(key_not_null & (row_count > 1)).alias("repeated_keys"),
            F.zeroifnull(F.max(F.when(key_not_null, row_count))).alias(
                "max_rows_per_key"
            ),
        )
    )


def _serialize_keys(
    df: DataFrame, key_columns: Sequence[str], source: str
) -> DataFrame:
    """Serialize each key as a string array (null if any part is null) so different key schemas can share a shuffle."""
    key_not_null = " AND ".join(f"`{name}` IS NOT NULL" for name in key_columns)
    key_parts = ", ".join(f"string(`{name}`)" for name in key_columns)
    return project(
        df,
        source=F.lit(source),
        key=F.expr(f"if({key_not_null}, array({key_parts}), NULL)"),
    )


def case_blind_key_collisions(
    spark: SparkSession, lake_dir: str, *, jobs: Iterable[Replica] = ITEM_KEYED_JOBS
) -> DataFrame:
    """Find replica keys that differ only in case or trailing spaces and could violate a database's unique index.

    Returns one row per job and collision group, with the number of variants (`spellings`) and the minimum and
    maximum key. Keys are formatted as their column values joined by `|`.
    """
    lake = Lake(spark, lake_dir)
    keys = union_by_name(
        _serialize_keys(job.clean(job.fetch(lake)), job.row_key, job.key)
        for job in jobs
    )
    formatted_key = F.array_join("key", "|")
    return (
        keys.dropna()
        .distinct()
        .groupBy(
            F.col("source").alias("job"),
            F.transform("key", lambda part: F.lower(F.rtrim(part))).alias("folded"),
        )
        .agg(
            F.count("*").alias("spellings"),
            F.min(formatted_key).alias("least_key"),
            F.max(formatted_key).alias("greatest_key"),
        )
        .where(F.col("spellings") > 1)
        .drop("folded")
    )


def stack_code_columns(sources: Sources, source_columns: Iterable[str]) -> DataFrame:
    """Union the values of each `<source>.<column>` into a string column `code`, labelled by `source_column`."""

    def select_codes(source: str, column: str) -> DataFrame:
        return sources[source].selectExpr(
            f"'{source}.{column}' AS source_column", f"string(`{column}`) AS code"
        )

    return union_by_name(select_codes(*name.split(".")) for name in source_columns)


def orphan_references(
    spark: SparkSession,
    lake_dir: str,
    *,
    links: Mapping[str, Sequence[str]] = FOREIGN_KEYS,
) -> DataFrame:
    """List foreign key values with no matching master or header row, and how many rows the extracts drop for each.

    Both sides are grouped by code before the join, so a hot key contributes only one row per foreign key column.
    """
    lake = Lake(spark, lake_dir)
    master_codes = (
        stack_code_columns(lake, links)
        .withColumnRenamed("source_column", "master")
        .distinct()
    )
    return (
        union_by_name(
            stack_code_columns(lake, fk_columns).withColumn("master", F.lit(master))
            for master, fk_columns in links.items()
        )
        .where(is_set(F.col("code")))
        .groupBy("master", "source_column", "code")
        .count()
        .join(master_codes, ["master", "code"], "left_anti")
        .transform(project, link="source_column", code="code", row_count="count")
    )
