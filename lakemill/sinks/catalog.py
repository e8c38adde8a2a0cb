"""Target tables in a Spark catalog whose table format supports transactions and row-level updates.

Use this sink for the largest targets: merges run as Spark's native MERGE INTO, and the table format, such as
Apache Iceberg or Delta Lake, manages files and retention.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.frames import union_by_name
from lakemill.sinks.table import Table
from lakemill.workspace import materialize_and_measure, scratch_scope


class CatalogTable(Table):
    """A table identified by its qualified name. If missing, the first batch creates it in the catalog's default format."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self._name = name

    def is_empty(self) -> bool:
        return not self.spark.catalog.tableExists(self._name) or self.read().isEmpty()

    def read(self) -> DataFrame:
        return self.spark.table(self._name)

    def replace(self, df: DataFrame) -> int:
        return self._load(df, self._overwrite)

    def widen(self, df: DataFrame) -> int:
        """See `Table.widen`. The table is replaced in one transaction, which the format must support."""
        return self._load(df, lambda batch_df: batch_df.writeTo(self._name).replace())

    def merge(
        self, df: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
    ) -> int:
        def merge_into(batch_df: DataFrame) -> None:
            writer = batch_df.alias("incoming").mergeInto(
                self._name, self._same_key(keys, nulls_match)
            )
            writer.whenMatched().update(
                _build_merge_assignments(batch_df)
            ).whenNotMatched().insert(_build_merge_assignments(batch_df)).merge()

        return self._load(df, self._overwrite if self.is_empty() else merge_into)

    def replace_groups(self, df: DataFrame, keys: Sequence[str]) -> int:
        """See `Table.replace_groups`. One tombstone per key deletes its rows; batch rows never match and are inserted."""

        def merge_into(batch_df: DataFrame) -> None:
            tombstones_df = (
                batch_df.select(*keys).distinct().withColumn("_deletes", F.lit(True))
            )
            merge_condition = self._same_key(keys) & F.col("incoming._deletes")
            writer = (
                union_by_name([batch_df, tombstones_df])
                .alias("incoming")
                .mergeInto(self._name, merge_condition)
            )
            writer.whenMatched().delete().whenNotMatched(F.isnull("_deletes")).insert(
                _build_merge_assignments(batch_df)
            ).merge()

        return self._load(df, self._overwrite if self.is_empty() else merge_into)

    def _same_key(self, keys: Sequence[str], nulls_match: bool = False) -> Column:
        equality_op = "<=>" if nulls_match else "="
        return F.expr(
            " AND ".join(
                f"{self._name}.`{key}` {equality_op} incoming.`{key}`" for key in keys
            )
        )

    def _overwrite(self, batch_df: DataFrame) -> None:
        if self.spark.catalog.tableExists(self._name):
            self.spark.sql(
                f"INSERT OVERWRITE {self._name} BY NAME SELECT * FROM {{batch}}",
                batch=batch_df,
            )
        else:
            batch_df.writeTo(self._name).create()

    def _load(self, df: DataFrame, write_batch: Callable[[DataFrame], None]) -> int:
        """Materialize and write the batch. Materializing detects empty batches and avoids recomputation in MERGE INTO."""
        with scratch_scope():
            batch_df, metrics = materialize_and_measure(df, rows=F.count("*"))
            if metrics["rows"]:
                write_batch(batch_df)
            return metrics["rows"]


def _build_merge_assignments(batch_df: DataFrame) -> dict[str, Column]:
    return {f"`{name}`": F.col(f"incoming.`{name}`") for name in batch_df.columns}


class CatalogWarehouse:
    """The tables in a catalog namespace, such as `lakehouse.erp`."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self._namespace = namespace

    def table(self, name: str) -> CatalogTable:
        """Return a handle to the named table, which may not exist yet."""
        return CatalogTable(self.spark, f"{self._namespace}.{name}")
