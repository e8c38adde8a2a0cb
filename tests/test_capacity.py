"""Tests for finite-capacity scheduling."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta

from lakemill.business import REPORT_DATE
from lakemill.reports import capacity
from lakemill.reports.capacity import MAX_PLAUSIBLE_HOURS, finite_capacity_schedule
from lakemill.reports.machines import INFINITE_TIME, FreeIntervals
from lakemill.sources.sql import build_latest_per_key_clause, with_lake_sources
from tests.support.compare import assert_rows, to_multiset, run_sql
from tests.support.lakes import parse_timestamp, make_records

HOUR = timedelta(hours=1)
ALL_WEEK_HOURS = list(range(168))

OPEN_OPERATIONS_SQL = with_lake_sources(f"""
SELECT pdno, opno, greatest(rutm, 0), greatest(mvtm, 0)
FROM (SELECT * FROM tisfc010 {build_latest_per_key_clause("pdno, opno", "timestamp, opst, cwoc, rutm, mvtm")})
WHERE opno IS NOT NULL AND opst <= 5 AND pdno IN (SELECT pdno FROM tisfc001 GROUP BY pdno HAVING max(osta) <= 70)
""")


def make_machine_records(*machines):
    return make_records(
        "machine_id cwoc week_hours",
        *((machine_id, *machine) for machine_id, machine in enumerate(machines)),
    )


def simulate_work_interval(calendar, current_time, duration):
    """Step through the calendar hourly and return the start and end of work released at `current_time`."""
    start = None
    while True:
        next_hour = current_time.replace(minute=0, second=0) + HOUR
        if current_time.weekday() * 24 + current_time.hour in calendar:
            start = start or current_time
            if duration <= next_hour - current_time:
                return start, current_time + duration
            duration -= next_hour - current_time
        current_time = next_hour


def assert_feasible_and_tight(slots, lake_dir):
    operation_hours = {
        (pdno, opno): (run_time, move_time)
        for pdno, opno, run_time, move_time in run_sql(lake_dir, OPEN_OPERATIONS_SQL)[1]
    }
    work_centres = defaultdict(dict)
    slots_by_machine = defaultdict(list)
    for machine_id, cwoc, week_hours in run_sql(
        lake_dir, "SELECT machine_id, cwoc, week_hours FROM machine_shifts"
    )[1]:
        if calendar := set(week_hours or ()) & set(ALL_WEEK_HOURS):
            work_centres[cwoc][machine_id] = calendar
    for slot in sorted(
        (slot for slot in slots if slot.start_at), key=lambda slot: slot.start_at
    ):
        slots_by_machine[slot.machine_id].append(slot)
    assert slots_by_machine
    assert sorted((slot.pdno, slot.opno) for slot in slots) == sorted(operation_hours)

    def find_earliest_interval(slot, machine_id, release_time, run_time):
        calendar = work_centres[slot.cwoc][machine_id]
        for other in slots_by_machine[machine_id]:
            if other is not slot and other.end_at > release_time:
                if (
                    other.start_at > release_time
                    and simulate_work_interval(calendar, release_time, run_time)[1]
                    <= other.start_at
                ):
                    break
                release_time = other.end_at
        return simulate_work_interval(calendar, release_time, run_time)

    next_release_by_order = {}
    for slot in sorted(slots, key=lambda slot: (slot.pdno, slot.opno)):
        if (
            max(operation_hours[slot.pdno, slot.opno]) > MAX_PLAUSIBLE_HOURS
            or not work_centres[slot.cwoc]
        ):
            assert (slot.machine_id, slot.start_at, slot.end_at) == (None, None, None)
            continue
        run_time, move_time = (
            math.ceil(hours * 3600) for hours in operation_hours[slot.pdno, slot.opno]
        )
        release_time = next_release_by_order.get(
            slot.pdno, datetime.combine(slot.ready_day, time())
        )
        duration = timedelta(seconds=max(run_time, 1))
        candidates = {
            machine_id: find_earliest_interval(slot, machine_id, release_time, duration)
            for machine_id in work_centres[slot.cwoc]
        }
        assert (slot.start_at, slot.end_at) == candidates[slot.machine_id]
        assert REPORT_DATE <= slot.start_at == min(candidates.values())[0]
        next_release_by_order[slot.pdno] = slot.end_at + timedelta(seconds=move_time)


def test_first_fit_returns_earliest_start_among_many_free_intervals():
    rng = random.Random(2)
    free_intervals = FreeIntervals()
    occupied = bytearray(30_000)
    free_intervals.append(0, INFINITE_TIME)
    for _ in range(4000):
        earliest_start = rng.randrange(10_000)
        duration = rng.choice([1, 1, 2, 9])
        start = free_intervals.first_fit(earliest_start, duration)
        assert start == occupied.index(bytes(duration), earliest_start)
        free_intervals.occupy(start, duration)
        occupied[start : start + duration] = b"x" * duration


def test_slots_are_feasible_and_start_as_early_as_possible(spark, lake_dir):
    assert_feasible_and_tight(
        finite_capacity_schedule(spark, lake_dir, least_parallel_orders=4).collect(),
        lake_dir,
    )


def test_schedule_is_independent_of_stage_batching(spark, make_lake):
    rng = random.Random(1)
    orders = [(f"SFC{number}",) for number in range(30)]
    operations = [
        (
            pdno,
            opno,
            rng.choice("abc"),
            rng.choice(["0", "0.0001", "1.5", "7"]),
            rng.choice([None, 0, 30]),
        )
        for (pdno,) in orders
        for opno in range(rng.randrange(1, 6))
    ]
    lake = make_lake(
        tisfc001=make_records("pdno", *orders, osta=10),
        tisfc010=make_records("pdno opno cwoc rutm mvtm", *operations, opst=1),
        machine_shifts=make_machine_records(
            *((cwoc, rng.sample(ALL_WEEK_HOURS, 60)) for cwoc in "aabbbc")
        ),
    )
    per_stage_slots, mixed_slots, single_job_slots = (
        finite_capacity_schedule(
            spark, lake.path, least_parallel_orders=threshold
        ).collect()
        for threshold in (1, 20, 1000)
    )
    assert (
        to_multiset(per_stage_slots)
        == to_multiset(mixed_slots)
        == to_multiset(single_job_slots)
    )
    assert_feasible_and_tight(per_stage_slots, lake.path)


def test_small_order_sets_are_scheduled_in_parallel_across_disjoint_work_centres(
    spark, make_lake, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    routings = {
        shop + route: [shop + cwoc for cwoc in route]
        for shop in "123456"
        for route in ("ab", "bc", "dc", "ee")
    }
    operations = [
        (pdno, opno, cwoc)
        for pdno, routing in routings.items()
        for opno, cwoc in enumerate(routing)
    ]
    lake = make_lake(
        tisfc001=make_records("pdno", *zip(routings), osta=10),
        tisfc010=make_records("pdno opno cwoc", *operations, opst=1, rutm=2, mvtm=1),
        machine_shifts=make_machine_records(
            *(
                (cwoc, ALL_WEEK_HOURS)
                for cwoc in sorted({cwoc for _, _, cwoc in operations})
            )
        ),
    )
    slots_per_partition = Counter()
    materialize = capacity.materialize

    def materialize_spy(df):
        if "moved_on" not in df.columns:
            return materialize(df)
        materialized_df = materialize(
            df.selectExpr("*", "spark_partition_id() AS task")
        )
        slots_per_partition.update(
            slot.task for slot in materialized_df.where("pdno IS NOT NULL").collect()
        )
        return materialized_df.drop("task")

    monkeypatch.setattr(capacity, "materialize", materialize_spy)
    assert_feasible_and_tight(
        finite_capacity_schedule(spark, lake.path).collect(), lake.path
    )
    assert max(slots_per_partition.values()) <= len(operations) / 2


def test_independent_operations_start_simultaneously(spark, make_lake):
    names = [str(number) for number in range(10_000)]
    lake = make_lake(
        tisfc001=make_records("pdno", *zip(names), osta=10),
        tisfc010=make_records(
            "pdno cwoc", *zip(names, names), opno=10, opst=1, rutm=20
        ),
        machine_shifts=make_machine_records(
            *((name, ALL_WEEK_HOURS) for name in names)
        ),
    )
    schedule_df = finite_capacity_schedule(spark, lake.path)
    assert_rows(
        schedule_df.groupBy("start_at", "end_at").count(),
        (REPORT_DATE, REPORT_DATE + 20 * HOUR, len(names)),
    )


def test_allocates_scarce_material_by_earliest_requested_date(spark, make_lake):
    orders = [("third", "2025-08-01"), ("second", "2025-07-20"), ("first", None)]
    order_numbers = [(pdno,) for pdno, _ in orders]
    lake = make_lake(
        tisfc001=make_records("pdno rdld", *orders, osta=10),
        tisfc010=make_records(
            "pdno", *order_numbers, opno=10, opst=1, cwoc="saw", rutm=2
        ),
        ticst001=make_records("pdno", *order_numbers, sitm="A", ques=5, qucs=0),
        whinr140=make_records("item qhnd", ("A", 5)),
        tcibd001=make_records("item cuni", ("A", "kg")),
        tdpur400=make_records("orno hdst", ("P1", 10)),
        tdpur401=make_records(
            "orno item cuqp qoor qidl ddtb", ("P1", "A", "kg", 7, 0, "2025-07-09 10:00")
        ),
        machine_shifts=make_machine_records(("saw", ALL_WEEK_HOURS)),
    )
    assert_rows(
        finite_capacity_schedule(spark, lake.path).select(
            "pdno", "ready_day", "material_short", "start_at"
        ),
        ("first", date(2025, 7, 1), False, parse_timestamp("2025-07-01 02:00")),
        ("second", date(2025, 7, 9), False, parse_timestamp("2025-07-09")),
        ("third", date(2025, 7, 1), True, parse_timestamp("2025-07-01")),
    )


def test_work_pauses_between_shifts_and_implausible_durations_are_not_scheduled(
    spark, make_lake
):
    operations = [
        (10, "saw", 3, 1),
        (20, "saw", 9000, 0),
        (30, "closed", 1, 50),
        (40, "saw", 0.5, 0),
    ]
    lake = make_lake(
        tisfc001=make_records("pdno osta", ("a", 10)),
        tisfc010=make_records("opno cwoc rutm mvtm", *operations, pdno="a", opst=1),
        machine_shifts=make_machine_records(
            ("saw", [33, 32, 167]), ("closed", [None, 168])
        ),
    )
    assert_rows(
        finite_capacity_schedule(spark, lake.path).select(
            "opno", "machine_id", "start_at", "end_at"
        ),
        (10, 0, parse_timestamp("2025-07-01 08:00"), parse_timestamp("2025-07-07")),
        (20, None, None, None),
        (30, None, None, None),
        (
            40,
            0,
            parse_timestamp("2025-07-08 08:00"),
            parse_timestamp("2025-07-08 08:30"),
        ),
    )


def test_lower_priority_order_backfills_gap_only_if_it_fits(spark, make_lake):
    saw_operations = [
        ("a", 10, "saw", 1, 3),
        ("b", 10, "saw", 1, 0),
        ("c", 10, "saw", 1, 0),
    ]
    mill_operations = [
        ("a", 20, "mill", 1, 0),
        ("b", 20, "mill", 4, 0),
        ("c", 20, "mill", 3, 0),
    ]
    lake = make_lake(
        tisfc001=make_records(
            "pdno rdld",
            ("a", "2025-07-02"),
            ("b", "2025-07-03"),
            ("c", "2025-07-04"),
            osta=10,
        ),
        tisfc010=make_records(
            "pdno opno cwoc rutm mvtm", *saw_operations, *mill_operations, opst=1
        ),
        machine_shifts=make_machine_records(
            *[("saw", ALL_WEEK_HOURS)] * 3, ("mill", ALL_WEEK_HOURS)
        ),
    )
    schedule_df = (
        finite_capacity_schedule(spark, lake.path)
        .where("opno = 20")
        .selectExpr("pdno", "hour(start_at)")
    )
    assert_rows(schedule_df, ("a", 4), ("b", 5), ("c", 1))
