"""Find overlapping intervals with a binned range join, avoiding an all-pairs comparison per key."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.functions.times import seconds_between, time_literal
from lakemill.workspace import materialize_and_measure

# Ratio between the cell widths of consecutive grids.
_GRID_GROWTH = 256
# Cell width of the finest grid, as a multiple of the geometric mean interval duration.
_INTERVALS_PER_CELL = 4


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return every pair of intervals with equal `keys` in which each starts strictly before the other ends.

    Intervals must end after they start, and `id_col` must be unique. Each pair is returned once, as two
    structs of the input columns: `earlier`, which starts first, and `later`.

    Two intervals overlap exactly when the later one starts inside the earlier one. Time is therefore
    binned into grid cells, and each start is joined to the intervals that cover its cell, which also
    spreads a hot key over many tasks. Long intervals use coarser grids, which bounds the number of
    cells that any interval covers.
    """
    duration = seconds_between(F.col(start_col), F.col(end_col))
    intervals, metrics = materialize_and_measure(
        intervals, typical=F.exp(F.avg(F.log(duration))), longest=F.max(duration)
    )
    widths = [math.ceil((metrics["typical"] or 1) * _INTERVALS_PER_CELL)]
    while widths[-1] * _GRID_GROWTH < (metrics["longest"] or 0):
        widths.append(widths[-1] * _GRID_GROWTH)
    width_literals = [F.lit(width).cast("long") for width in widths]

    def get_cell_index(time_col: str) -> Column:
        return F.floor(
            seconds_between(time_literal(datetime.min), F.col(time_col)).cast("long")
            / F.col("_width")
        )

    row_struct = F.struct(*intervals.columns)
    cell_width = F.coalesce(
        *(F.when(duration <= width * _GRID_GROWTH, width) for width in width_literals)
    )
    covered_cells = intervals.withColumn("_width", cell_width).select(
        *keys,
        "_width",
        F.explode(F.sequence(get_cell_index(start_col), get_cell_index(end_col))).alias(
            "_cell"
        ),
        row_struct.alias("earlier"),
    )
    start_cells = intervals.withColumn(
        "_width", F.explode(F.array(*width_literals))
    ).select(
        *keys,
        "_width",
        get_cell_index(start_col).alias("_cell"),
        row_struct.alias("later"),
    )

    earlier, later = F.col("earlier"), F.col("later")
    starts_first = (earlier[start_col] < later[start_col]) | (
        (earlier[start_col] == later[start_col]) & (earlier[id_col] < later[id_col])
    )
    # Force a sort-merge join: Spark's size estimates ignore the exploded rows, so neither side is safe to broadcast.
    candidates = covered_cells.join(
        start_cells.hint("merge"), [*keys, "_width", "_cell"]
    )
    return candidates.where(
        starts_first & (later[start_col] < earlier[end_col])
    ).select("earlier", "later")
