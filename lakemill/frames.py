"""Small helpers for building DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def project(rows: DataFrame, /, **columns: Column | str) -> DataFrame:
    """Select columns and expressions in the given order, aliased to their keyword names."""
    return rows.select(*columns.values()).toDF(*columns)


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records, such as job results. Fields not in `schema` are ignored.

    The records are embedded in the query plan as a literal, so unlike `createDataFrame` this starts no Python workers.
    """
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = F.from_json(
        F.lit(json.dumps(list(records), default=str)),
        ArrayType(row_type),
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return from_records(spark, [], schema).limit(0)
