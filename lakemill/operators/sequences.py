"""Skew-resistant running totals, previous/next values and as-of joins.

A window function sends all rows of a key to one task. These operators instead split the rows into range
partitions of roughly equal size, so a hot key can span many tasks. Each partition runs its own window, and a
small broadcast table carries partial aggregates across partition boundaries (a parallel prefix scan).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakemill.frames import union_by_name
from lakemill.operators.joins import lookup
from lakemill.workspace import materialize_and_measure

_RANGE_ID_COLUMN = "_range"

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class RangePartitionedRows:
    """Range-partitioned rows, ordered within each key by `order` (ascending, nulls first).

    Create instances with `partition_by_range`. `boundary_keys` holds the last key of each range, or is None
    if there is only one range.
    """

    ranged: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    boundary_keys: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, without the internal range ID."""
        return self.ranged.drop(_RANGE_ID_COLUMN)

    def where(self, condition: Column) -> RangePartitionedRows:
        """Filter rows by `condition`. Subsequent scans see only the remaining rows."""
        return replace(self, ranged=self.ranged.where(condition))

    def with_sum_before(self, output_col: str, value: Column) -> RangePartitionedRows:
        """Add the sum of `value` over preceding rows with the same key, or 0 if there are none."""
        return self._scan(
            output_col,
            value,
            F.sum,
            F.sum,
            lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
        )

    def with_max_before(self, output_col: str, value: Column) -> RangePartitionedRows:
        """Add the maximum `value` over preceding rows with the same key, or null if there are none."""
        return self._scan(output_col, value, F.max, F.max, F.greatest)

    def with_previous(self, output_col: str, value: Column) -> RangePartitionedRows:
        """Add the last non-null `value` from preceding rows with the same key."""
        return self._nearest(output_col, value, F.max_by, backwards=False)

    def with_next(self, output_col: str, value: Column) -> RangePartitionedRows:
        """Add the first non-null `value` from following rows with the same key."""
        return self._nearest(output_col, value, F.min_by, backwards=True)

    def _nearest(
        self,
        output_col: str,
        value: Column,
        select_by: Callable[[Column, Column], Column],
        backwards: bool,
    ) -> RangePartitionedRows:
        sort_key = F.when(value.isNotNull(), F.struct(*self.order))
        return self._scan(
            output_col,
            value,
            running=lambda column: F.last(column, ignorenulls=True),
            summary=lambda column: select_by(column, sort_key),
            combine=F.coalesce,
            backwards=backwards,
        )

    def _scan(
        self,
        output_col: str,
        value: Column,
        running: Aggregate,
        summary: Aggregate,
        combine: Callable[[Column, Column], Column],
        backwards: bool = False,
    ) -> RangePartitionedRows:
        """Run an exclusive prefix scan, with `running` as the window aggregate and `summary` to reduce each range."""
        local_agg = running(value).over(
            _preceding_rows_window(
                [_RANGE_ID_COLUMN, *self.keys], self.order, backwards
            )
        )
        df = self.ranged.withColumn("_within", local_agg)
        if self.boundary_keys is None:
            df = df.withColumn("_carried", F.lit(None))
        else:
            # Only one key can cross each boundary, so neither broadcast has more rows than there are ranges.
            is_boundary_key = F.struct(*self.keys) == F.col("_boundary_key")
            carry = running(F.col("_summary")).over(
                _preceding_rows_window(self.keys, [_RANGE_ID_COLUMN], backwards)
            )
            carry_values = (
                self.ranged.join(
                    F.broadcast(self.boundary_keys), is_boundary_key, "left_semi"
                )
                .groupBy(_RANGE_ID_COLUMN, *self.keys)
                .agg(summary(value).alias("_summary"))
                .select(_RANGE_ID_COLUMN, *self.keys, carry.alias("_carried"))
                .where(F.col("_carried").isNotNull())
            )
            df = lookup(
                df,
                F.broadcast(carry_values),
                [_RANGE_ID_COLUMN, *self.keys],
                nulls_match=True,
            )
        scanned = df.withColumn(
            output_col, combine(F.col("_within"), F.col("_carried"))
        )
        return replace(self, ranged=scanned.drop("_within", "_carried"))


def _preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[str], backwards: bool
) -> WindowSpec:
    direction = F.desc if backwards else F.asc
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(direction, order_cols))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def partition_by_range(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> RangePartitionedRows:
    """Range-partition `df` by `keys` and `order_cols`, which together should uniquely identify a row.

    Spark picks the boundaries by sampling, so the rows are materialized with their range IDs. This ensures
    that later steps and retried tasks all see the same partitioning.
    """
    partitioned = df.repartitionByRange(*keys, *order_cols).withColumn(
        _RANGE_ID_COLUMN, F.spark_partition_id()
    )
    materialized, metrics = materialize_and_measure(
        partitioned, first=F.min(_RANGE_ID_COLUMN), last=F.max(_RANGE_ID_COLUMN)
    )
    boundary_keys = None
    if metrics["first"] != metrics["last"]:
        boundary_keys = (
            materialized.groupBy(_RANGE_ID_COLUMN)
            .agg(F.max(F.struct(*keys)).alias("_boundary_key"))
            .drop(_RANGE_ID_COLUMN)
        )
    return RangePartitionedRows(
        materialized, tuple(keys), tuple(order_cols), boundary_keys
    )


def as_of_join(
    df: DataFrame, history: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Join each row to the `history` record with the same key and the latest `since` at or before its `at`.

    `history` must be unique on `keys` and `since`. Unmatched rows get nulls, as do rows with a null key
    or `at`. Both sides are unioned and the history is forward-filled, so no row is ever paired with
    more than one record.
    """
    value_cols = [name for name in history.columns if name not in keys]
    history_records = history.dropna(subset=[*keys, since]).select(
        *keys, F.col(since).alias(at), F.struct(*value_cols).alias("_entry")
    )
    # History records have a null `_spread`, so they sort first. The hash lets rows with equal `at` span partitions.
    probes = df.withColumn("_spread", F.xxhash64(*df.columns))
    merged = partition_by_range(
        union_by_name([probes, history_records]), keys, [at, "_spread"]
    ).with_previous("_match", F.col("_entry"))
    return merged.rows.where(F.col("_spread").isNotNull()).select(
        *df.columns, "_match.*"
    )


def allocate_fifo(
    demands: DataFrame, lots: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Allocate lots to demands in FIFO order within each key, splitting either as needed.

    Both inputs must have a positive `quantity`, and each is ordered by the `order_cols` it contains.
    Each output row has the `keys`, the structs `need` and `lot` holding the `order_cols` of the demand and
    the lot, and the allocated `quantity`. `lot` is null for unmet demand.

    Demands and lots are mapped to consecutive intervals of cumulative quantity per key. An allocation starts
    only where an interval starts or the last lot ends, so the output size is linear in the input size.
    """
    end_markers = (
        lots.select(*keys)
        .distinct()
        .withColumns({"_is_lot": F.lit(True), "_is_end": F.lit(True)})
    )
    combined = union_by_name(
        [
            demands.withColumn("_is_lot", F.lit(False)),
            lots.withColumn("_is_lot", F.lit(True)),
            end_markers,
        ]
    )
    with_offsets = partition_by_range(
        combined, [*keys, "_is_lot"], ["_is_end", *order_cols]
    ).with_sum_before("_start", F.col("quantity"))

    is_lot, start = F.col("_is_lot"), F.col("_start")
    interval = F.struct(
        F.struct(*order_cols).alias("owner"), (start + F.col("quantity")).alias("end")
    )
    interval_starts = with_offsets.rows.groupBy(*keys, start).agg(
        F.max(F.when(~is_lot, interval)).alias("_need"),
        F.max(F.when(is_lot, interval)).alias("_lot"),
    )
    partitioned = partition_by_range(interval_starts, keys, ["_start"])
    filled = (
        partitioned.with_previous("_last_need", F.col("_need"))
        .with_previous("_last_lot", F.col("_lot"))
        .rows
    )

    demand = F.coalesce("_need", "_last_need")
    lot = F.coalesce("_lot", "_last_lot")
    return filled.where(start < demand["end"]).select(
        *keys,
        demand["owner"].alias("need"),
        F.when(lot["end"].isNotNull(), lot["owner"]).alias("lot"),
        (F.least(demand["end"], lot["end"]) - start).alias("quantity"),
    )


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the SQL `RANK` within each key by descending `value_col`, which must be numeric and non-null."""
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_tied"))
        .withColumn("_negated", -F.col(value_col))
    )
    running_counts = (
        partition_by_range(value_counts, keys, ["_negated"])
        .with_sum_before("_ahead", F.col("_tied"))
        .rows
    )
    ranks = running_counts.select(
        *keys, value_col, (F.col("_ahead") + 1).cast("int").alias(output_col)
    )
    return lookup(df, ranks, [*keys, value_col], "inner", nulls_match=True)
