"""Finite capacity scheduling of open operations on machines with shift calendars.

Operations are booked sequentially, each into the earliest gap that fits it. Later bookings only fill gaps, so
no operation could start earlier without moving another. An operation therefore waits only for its own work
centre, its predecessor and its material.

Operations are booked by stage (their position in the routing), then by requested date. Work centres are
independent within a stage, so each stage is one Spark job that schedules all of them in parallel. Each task
streams its queued operations and keeps only its machines' gaps in memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime, time, timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakemill import business
from lakemill.concurrency import run_concurrently
from lakemill.frames import union_by_name
from lakemill.functions.amounts import total, widen
from lakemill.functions.times import EPOCH, time_literal
from lakemill.operators.graph import find_strongly_connected_components, reverse_edges
from lakemill.operators.joins import lookup
from lakemill.operators.latest import get_current_versions
from lakemill.operators.sequences import as_of_join, partition_by_range
from lakemill.reports.machines import (
    SECONDS_PER_HOUR,
    HOURS_PER_WEEK,
    INFINITE_TIME,
    Machine,
    book_earliest_slot,
)
from lakemill.reports.shop_floor import OPERATION_KEY, get_work_centre_names
from lakemill.reports.supply import (
    get_expected_receipts,
    get_open_demand,
    get_open_orders,
    planning_day,
    get_stock_lots,
)
from lakemill.sources.lake import Lake
from lakemill.sources.schemas import Sources
from lakemill.workspace import materialize, distribute_library

# Run and move times above this limit are treated as data entry errors.
MAX_PLAUSIBLE_HOURS = 365 * 24

# A stage outputs booked slots (`pdno` set, in wall-clock time) and remaining gaps (`pdno` null, in working time).
_STAGE_OUTPUT_SCHEMA = pa.schema(
    {
        "cwoc": pa.string(),
        "machine_id": pa.int64(),
        "week_hours": pa.list_(pa.int32()),
        "pdno": pa.string(),
        "opno": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "moved_on": pa.int64(),
    }
)


def finite_capacity_schedule(
    spark: SparkSession,
    lake_dir: str,
    *,
    now: datetime = business.REPORT_DATE,
    least_parallel_orders: int = 200,
) -> DataFrame:
    """Assign each open operation of an open order a machine in its work centre, a `start_at` and an `end_at`.

    An operation occupies its machine from start to end, pausing outside working hours. It cannot start before
    `now`, its order's `ready_day`, or its predecessor's end plus move time. Stock and receipts are allocated to
    orders by requested day. `ready_day` is when an order's last coverable requirement is met, and `material_short`
    flags orders with a requirement that is never met. Orders are prioritized by requested date, undated ones last.

    An operation has a null machine and null times if its work centre has no machine with working hours, or if
    its run or move time exceeds a year.

    Once fewer than `least_parallel_orders` orders have operations left, the remaining stages are scheduled in a
    single pass instead of one job each, in parallel across the groups of work centres that their routings connect.
    This does not affect start times.
    """
    distribute_library(spark)
    lake = Lake(spark, lake_dir)
    week_start = datetime.combine(now.date() - timedelta(days=now.weekday()), time())
    machines = _get_working_machines(lake)
    operations, availability = run_concurrently(
        spark,
        lambda: materialize(_get_open_operations(lake, machines)),
        lambda: materialize(_get_material_availability(lake, now)),
    )
    enriched_operations = lookup(operations, availability, "pdno").fillna(
        {"material_short": False}
    )
    enriched_operations = enriched_operations.withColumn(
        "ready_day", F.coalesce("ready_day", F.lit(now.date()))
    )

    ready_seconds = (
        F.datediff("ready_day", F.lit(week_start.date())).cast("long")
        * 24
        * SECONDS_PER_HOUR
    )
    release_seconds = F.greatest(
        ready_seconds, F.ceil(F.lit((now - week_start).total_seconds()))
    )
    partitioned = partition_by_range(
        enriched_operations.where("schedulable").withColumn("release", release_seconds),
        ["pdno"],
        ["opno"],
    )
    slots = _schedule_in_stages(
        materialize(partitioned.with_sum_before("stage", F.lit(1)).rows),
        machines,
        least_parallel_orders,
    )

    timestamps = (
        time_literal(week_start) + F.expr(f"INTERVAL 1 SECOND * `{name}`")
        for name in ("start", "end")
    )
    columns = [
        *OPERATION_KEY,
        "cwoc",
        "centre_name",
        "ready_day",
        "material_short",
        "machine_id",
    ]
    scheduled = lookup(
        enriched_operations.join(slots.drop("cwoc"), OPERATION_KEY, "left"),
        get_work_centre_names(lake),
        "cwoc",
    )
    return scheduled.select(*columns, *timestamps).toDF(*columns, "start_at", "end_at")


def _get_working_machines(lake: Lake) -> DataFrame:
    valid_hours = F.sort_array(
        F.array_intersect("week_hours", F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    )
    machines = lake.machine_shifts().select(
        "cwoc", "machine_id", valid_hours.alias("week_hours")
    )
    return machines.dropna().where(F.size("week_hours") > 0)


def _get_open_operations(sources: Sources, machines: DataFrame) -> DataFrame:
    has_valid_durations = F.greatest("rutm", "mvtm", F.lit(0)) <= MAX_PLAUSIBLE_HOURS

    def to_seconds(hours_column: str, min_seconds: int) -> Column:
        return F.when(
            has_valid_durations,
            F.greatest(
                F.ceil(F.col(hours_column) * SECONDS_PER_HOUR), F.lit(min_seconds)
            ).cast("long"),
        )

    return (
        get_current_versions(
            sources["tisfc010"], OPERATION_KEY, ["opst", "cwoc", "rutm", "mvtm"]
        )
        .where(F.col("opst") <= business.LAST_OPEN_OPERATION_STATUS)
        .fillna({"cwoc": business.UNASSIGNED_WORK_CENTRE})
        .transform(lookup, get_open_orders(sources), "pdno", "inner")
        .transform(
            lookup,
            machines.selectExpr("cwoc", "true AS has_machine").distinct(),
            "cwoc",
        )
        .select(
            *OPERATION_KEY,
            "cwoc",
            F.nullif("at", time_literal(EPOCH)).alias("requested_at"),
            to_seconds("rutm", min_seconds=1).alias("run"),
            to_seconds("mvtm", min_seconds=0).alias("move"),
            (has_valid_durations & F.col("has_machine")).alias("schedulable"),
        )
    )


def _get_material_availability(sources: Sources, now: datetime) -> DataFrame:
    """Return, per order with demand, the latest day a requirement is covered and whether any remains uncovered."""
    grouped_demand = (
        get_open_demand(sources)
        .dropna(subset=["item"])
        .groupBy("item", planning_day(now), "pdno")
    )
    partitioned_demand = partition_by_range(
        grouped_demand.agg(total("quantity").alias("needed")), ["item"], ["day", "pdno"]
    )
    cumulative_demand = partitioned_demand.with_sum_before(
        "ahead", F.col("needed")
    ).rows

    item_window = Window.partitionBy("item").orderBy("day")
    cumulative_supply = (
        union_by_name([get_stock_lots(sources), get_expected_receipts(sources)])
        .groupBy("item", planning_day(now))
        .agg(total("quantity").alias("quantity"))
        .withColumn("supplied", F.sum("quantity").over(item_window))
        .withColumn(
            "peak",
            F.max("supplied").over(
                item_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where("peak IS NULL OR supplied > peak")
    )
    # Negate both running totals so the as-of join finds the first day on which supply covers demand.
    coverage = as_of_join(
        cumulative_demand.select(
            "item",
            "pdno",
            (-widen(F.col("ahead") + F.col("needed"))).alias("needed_so_far"),
        ),
        cumulative_supply.selectExpr(
            "item", "day AS covered_on", "-supplied AS supplied_so_far"
        ),
        ["item"],
        at="needed_so_far",
        since="supplied_so_far",
    )
    return coverage.groupBy("pdno").agg(
        F.max("covered_on").alias("ready_day"),
        F.bool_or(F.isnull("covered_on")).alias("material_short"),
    )


def _schedule_in_stages(
    operations: DataFrame, machines: DataFrame, least_parallel_orders: int
) -> DataFrame:
    """Return a slot per operation. Each stage uses the previous stage's remaining gaps and `moved_on` times."""
    num_parallel_stages = (
        operations.groupBy("stage")
        .count()
        .where(F.col("count") >= least_parallel_orders)
        .count()
    )
    gaps = machines.withColumns({"start": F.lit(0), "end": F.lit(INFINITE_TIME)})
    slots = []
    for stage in range(num_parallel_stages + 1):
        is_last = stage == num_parallel_stages
        queue = operations.where(
            F.col("stage") >= stage if is_last else F.col("stage") == stage
        )
        if slots:
            queue = queue.join(slots[-1].select("pdno", "moved_on"), "pdno")
            queue = queue.withColumn("release", F.col("moved_on")).drop("moved_on")
        if is_last:
            groups = _group_connected_work_centres(
                operations.where(F.col("stage") >= stage)
            )
            stage_input = lookup(
                union_by_name([gaps, queue]), groups, "cwoc", "inner"
            ).repartition("group")
        else:
            stage_input = union_by_name([gaps, queue]).repartition("cwoc")
        # Gap rows have a null stage, so they sort before the operations.
        sorted_input = stage_input.sortWithinPartitions(
            "stage", "start", F.asc_nulls_last("requested_at"), "pdno"
        )
        stage_output = materialize(
            sorted_input.mapInArrow(
                partial(_load, is_last), from_arrow_schema(_STAGE_OUTPUT_SCHEMA)
            )
        )
        gaps = stage_output.where("pdno IS NULL")
        slots.append(stage_output.where("pdno IS NOT NULL"))
    return union_by_name(slots)


def _group_connected_work_centres(operations: DataFrame) -> DataFrame:
    """Return each used work centre's connected component as `group`. Groups share no orders, so are independent."""
    order_centres = operations.select("pdno", "cwoc").distinct()
    with_parent = order_centres.join(
        order_centres.groupBy("pdno").agg(F.min("cwoc").alias("parent")), "pdno"
    )
    edges = materialize(with_parent.selectExpr("parent", "cwoc AS child").distinct())
    # Adding the reverse edges makes each connected component strongly connected.
    components = find_strongly_connected_components(
        union_by_name([edges, reverse_edges(edges)])
    )
    centres = edges.selectExpr("child AS node").distinct()
    return centres.join(components, "node", "left").selectExpr(
        "node AS cwoc", "coalesce(loop, node) AS group"
    )


def _load(
    several_stages: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Schedule one partition of gap rows followed by operation rows. Yield booked slots, then remaining gaps."""
    machines_by_centre: dict[str, dict[int, Machine]] = defaultdict(dict)
    release_by_order: dict[str, int] = {}
    for batch in batches:
        slots = []
        for row in batch.to_pylist():
            machines = machines_by_centre[row["cwoc"]]
            order_no = row["pdno"]
            if order_no is None:
                machine = machines.setdefault(
                    row["machine_id"], Machine(row["machine_id"], row["week_hours"])
                )
                machine.gaps.append(row["start"], row["end"])
                continue
            machine_id, start, end = book_earliest_slot(
                machines.values(),
                release_by_order.get(order_no, row["release"]),
                row["run"],
            )
            slots.append(
                {
                    **row,
                    "machine_id": machine_id,
                    "start": start,
                    "end": end,
                    "moved_on": end + row["move"],
                }
            )
            if several_stages:
                release_by_order[order_no] = end + row["move"]
        yield pa.RecordBatch.from_pylist(slots, _STAGE_OUTPUT_SCHEMA)
    for cwoc, machines in machines_by_centre.items():
        for machine in machines.values():
            calendar = {
                "cwoc": cwoc,
                "machine_id": machine.machine_id,
                "week_hours": machine.week_hours,
            }
            gaps = [
                {**calendar, "start": start, "end": end} for start, end in machine.gaps
            ]
            yield pa.RecordBatch.from_pylist(gaps, _STAGE_OUTPUT_SCHEMA)
