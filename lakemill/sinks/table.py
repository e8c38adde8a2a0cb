"""Storage-independent interfaces for target tables and warehouses."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemill.frames import empty_dataframe
from lakemill.operators.merge import filter_new_or_newer


class Table(ABC):
    """A target table. Writes are atomic, and writing an empty batch is a no-op."""

    spark: SparkSession

    @abstractmethod
    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows. Any other read error is raised."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with `df` and return the number of rows written."""

    @abstractmethod
    def widen(self, df: DataFrame) -> int:
        """Overwrite like `replace`, adding the new columns of `df` to the table schema in the same operation."""

    @abstractmethod
    def merge(
        self, df: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
    ) -> int:
        """Upsert a batch with one row per key and return the batch's row count.

        Matched rows are updated with all supplied columns, including nulls; other columns are unchanged.
        Unmatched rows are inserted, and an empty table is loaded directly. A key containing null never
        matches unless `nulls_match` is set.
        """

    @abstractmethod
    def replace_groups(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Replace all stored rows for each key in `df` and return the number of rows written."""

    def merge_newer(self, df: DataFrame, keys: Sequence[str], version_col: str) -> None:
        """Upsert like `merge`, but never overwrite a row with an older version according to `version_col`.

        Ties are broken by the other columns and keys are compared null-safely, so the result is the same
        regardless of how batches are split, ordered or replayed.
        """
        updates_df = (
            df
            if self.is_empty()
            else filter_new_or_newer(df, self.read(), keys, [version_col])
        )
        self.merge(updates_df, keys, nulls_match=True)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if the table is missing or empty."""
        return empty_dataframe(self.spark, schema) if self.is_empty() else self.read()

    def high_water_mark(self, version_col: str) -> datetime | None:
        """Return the maximum of `version_col` in a non-empty table, or None if all values are null.

        The high-water mark is derived from the stored rows, so it cannot get ahead of them after a failure.
        """
        return self.read().agg(F.max(version_col)).first()[0]

    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return 0 if self.is_empty() else self.read().count()


class Warehouse(Protocol):
    """A collection of target tables."""

    spark: SparkSession

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
