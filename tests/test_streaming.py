"""Tests that streaming job output is independent of batch boundaries, arrival order, restarts and replays."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from lakemill.files import Folder
from lakemill.plans.definitions import DefinitionError
from lakemill.plans.replicas import (
    ITEM_MASTER,
    PRODUCTION_ORDERS,
    ROUTINGS,
    SALES_LINES,
)
from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sources.lake import Lake, StreamingLake
from lakemill.streaming.bookings import BookingArchive, DailyWorkCentreHours
from lakemill.streaming.production import ProductionStatusChanges
from lakemill.streaming.replicas import ReplicaStream
from lakemill.streaming.routing import FetchRouter
from lakemill.streaming.sales import LinesWithHeaders
from tests.support.compare import assert_rows, to_multiset
from tests.support.lakes import (
    parse_timestamp,
    drop_column,
    generate_dirty_sources,
    make_records,
    write_lake,
)


def sales_line_replica(warehouse):
    return ReplicaStream(warehouse, SALES_LINES)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends one file per source to the lake and returns a StreamingLake."""
    return lambda **sources: StreamingLake(
        spark, write_lake(tmp_path / "lake", sources), files_per_batch=1
    )


def crash_after_first_write(monkeypatch):
    """Simulate an application crash: commit the next table write, then raise on it and every later write."""
    original_create_file = Folder.create_file
    call_counter = count()

    def failing_create_file(folder, name, text):
        if next(call_counter) == 0:
            original_create_file(folder, name, text)
        raise OSError("application killed")

    monkeypatch.setattr(Folder, "create_file", failing_create_file)


def make_shuffled_batches():
    sources = {
        name: random.Random(2).sample(rows, len(rows))
        for name, rows in generate_dirty_sources(seed=2).items()
    }
    return [
        {name: rows[offset::3] for name, rows in sources.items()} for offset in range(3)
    ]


def run_in_single_batch(make_job, lake):
    return to_multiset(
        make_job(ParquetWarehouse(lake.spark)).catch_up(
            StreamingLake(lake.spark, lake.path)
        )
    )


@pytest.mark.parametrize(
    "make_job",
    [
        sales_line_replica,
        DailyWorkCentreHours,
        ProductionStatusChanges,
        LinesWithHeaders,
        FetchRouter,
    ],
)
def test_out_of_order_batches_with_crash_match_single_batch(
    spark, deliver, monkeypatch, make_job
):
    batches = make_shuffled_batches()
    warehouse = ParquetWarehouse(spark)

    make_job(warehouse).catch_up(deliver(**batches[0]))
    crash_after_first_write(monkeypatch)
    with pytest.raises(StreamingQueryException, match="application killed"):
        make_job(warehouse).catch_up(deliver(**batches[1]))
    monkeypatch.undo()
    lake = deliver(**batches[2])
    streamed_rows = to_multiset(make_job(warehouse).catch_up(lake))

    assert streamed_rows
    assert streamed_rows == run_in_single_batch(make_job, lake)


def test_archive_append_is_idempotent_after_crash(warehouse, deliver):
    batches = make_shuffled_batches()
    for batch in batches[:2]:
        BookingArchive(warehouse).catch_up(deliver(**batch))
    # Delete the second batch's checkpoint commits to simulate a crash right after it was written.
    commit_files = list(Path(warehouse.path).glob("_checkpoints/*/commits/1"))
    for commit_file in commit_files:
        commit_file.unlink()
        commit_file.with_name(".1.crc").unlink(missing_ok=True)
    lake = deliver(**batches[2])

    assert len(commit_files) == 2
    assert to_multiset(BookingArchive(warehouse).catch_up(lake)) == run_in_single_batch(
        BookingArchive, lake
    )


def capture_micro_batches(job, lake, *columns):
    """Run a job against a write-only table stub and return the rows each micro-batch passes to merge."""
    captured_batches = []
    job.table = SimpleNamespace(
        merge=lambda rows, *_, **__: captured_batches.append(
            to_multiset(rows.select(*columns))
        )
    )
    (query,) = job.start(lake)
    query.awaitTermination()
    return captured_batches


def test_micro_batch_merges_only_its_keys_without_reading_target(warehouse, deliver):
    job = ReplicaStream(warehouse, PRODUCTION_ORDERS)
    capture_micro_batches(
        job,
        deliver(
            tisfc001=make_records(
                "pdno osta", ("A", 20), ("B", 20), timestamp="2024-02-01"
            )
        ),
        "pdno",
    )
    lake = deliver(
        tisfc001=make_records("pdno osta", ("A", 10), ("C", 10), timestamp="2024-01-01")
    )
    assert capture_micro_batches(job, lake, "pdno", "osta") == [
        to_multiset([("A", 20), ("C", 10)])
    ]


def test_missing_source_column_fails_stream_before_write(warehouse, deliver):
    job = ReplicaStream(warehouse, PRODUCTION_ORDERS)
    job.catch_up(
        deliver(tisfc001=make_records("pdno osta timestamp", ("A", 10, "2024-01-01")))
    )
    lake = deliver(
        tisfc001=make_records("pdno osta timestamp", ("A", 20, "2024-02-01"))
    )
    drop_column(lake.path, "production_orders", "osta")

    with pytest.raises(DefinitionError, match="osta"):
        job.catch_up(lake)
    assert_rows(job.result().select("pdno", "osta"), ("A", 10))


def test_missing_source_column_fails_running_stream(warehouse, deliver, tmp_path):
    job = ReplicaStream(warehouse, PRODUCTION_ORDERS)
    lake = deliver(
        tisfc001=make_records("pdno osta timestamp", ("A", 10, "2024-01-01"))
    )
    drifted_lake_dir = write_lake(
        tmp_path / "narrower",
        {"tisfc001": make_records("pdno timestamp", ("A", "2024-02-01"))},
    )
    drop_column(drifted_lake_dir, "production_orders", "osta")

    (query,) = job.start(lake, "100 milliseconds")
    try:
        query.processAllAvailable()
        (drifted_file,) = Path(drifted_lake_dir, "production_orders.parquet").iterdir()
        os.link(
            drifted_file,
            Path(lake.path, "production_orders.parquet", "narrower.parquet"),
        )
        with pytest.raises(StreamingQueryException, match="osta"):
            query.awaitTermination(30)
    finally:
        query.stop()
    assert_rows(job.result().select("pdno", "osta"), ("A", 10))


def test_late_version_does_not_overwrite_newer_version(warehouse, deliver):
    line_fields = {"pono": None, "ddta": "2024-01-01"}
    job = sales_line_replica(warehouse)
    job.catch_up(
        deliver(
            tdsls401=make_records(
                "orno item timestamp", ("S1", None, "2024-02-01"), **line_fields
            )
        )
    )
    versions = [("S1", "A", "2024-01-01"), ("S2", "B", "2020-01-01"), ("S3", "C", None)]
    late_records = make_records("orno item timestamp", *versions, **line_fields)
    assert_rows(
        job.catch_up(deliver(tdsls401=late_records)).select("orno", "item"),
        ("S1", None),
        ("S2", "B"),
    )


def test_reads_late_file_with_old_modification_time(warehouse, deliver):
    job = ReplicaStream(warehouse, PRODUCTION_ORDERS)
    job.catch_up(
        deliver(tisfc001=make_records("pdno timestamp", ("prompt", "2024-01-01")))
    )
    lake = deliver(tisfc001=make_records("pdno timestamp", ("held up", "2024-01-01")))
    latest_file = max(
        Path(lake.path, "production_orders.parquet").iterdir(), key=os.path.getmtime
    )
    os.utime(latest_file, (1, 1))
    assert_rows(job.catch_up(lake).select("pdno"), ("prompt",), ("held up",))


def test_single_file_table_can_be_streamed(spark, sample_lake_dir, warehouse):
    replica_df = ReplicaStream(warehouse, PRODUCTION_ORDERS).catch_up(
        StreamingLake(spark, sample_lake_dir)
    )
    versions_df = Lake(spark, sample_lake_dir)["tisfc001"].where(
        "timestamp IS NOT NULL"
    )
    assert to_multiset(replica_df.select("pdno", "timestamp")) == to_multiset(
        versions_df.groupBy("pdno").agg({"timestamp": "max"})
    )


def test_streaming_job_can_join_another_source(warehouse, deliver):
    lake = deliver(
        tirou401=make_records(
            "mitm refo", ("A", "saw"), ("B", "unknown"), timestamp="2024-01-01"
        ),
        tirou450=make_records("dsca_bg_bg", ("Cutting",), ("Sawing",), refo="saw"),
    )
    routings_df = ReplicaStream(warehouse, ROUTINGS).catch_up(lake)
    assert_rows(routings_df.select("mitm", "dsca_bg_bg"), ("A", "Sawing"), ("B", None))


def test_job_without_version_column_cannot_be_streamed(warehouse):
    with pytest.raises(DefinitionError):
        ReplicaStream(warehouse, ITEM_MASTER)


def test_archive_deduplicates_and_quarantines_invalid_rows(warehouse, deliver):
    columns = "sequencenumber timestamp hrea"
    first_batch = make_records(
        columns,
        (1, "2018-01-01", None),
        (1, "2018-01-01", None),
        (None, "2018-01-01", 1),
    )
    second_batch = make_records(
        columns,
        (1, "2018-01-01", None),
        (1, "2018-01-01", 2),
        (1, "2025-01-01", None),
        (2, None, 1),
    )
    job = BookingArchive(warehouse)
    for batch in (first_batch, second_batch):
        job.catch_up(deliver(bptmm120=batch))

    archive_df = job.result().select("timestamp", "hrea")
    assert_rows(
        archive_df,
        (parse_timestamp("2018-01-01"), None),
        (parse_timestamp("2018-01-01"), 2),
        (parse_timestamp("2025-01-01"), None),
    )
    assert_rows(job.quarantined().select("sequencenumber"), (None,), (2,))


def test_correction_retracts_hours_from_previous_work_centre_and_day(
    warehouse, deliver
):
    columns = "sequencenumber timestamp cwoc stdt hrea"
    job = DailyWorkCentreHours(warehouse)
    bookings = make_records(
        columns,
        (1, "2024-01-02", "saw", "2024-01-01 21:00", 8),
        (2, "2024-01-02", None, None, None),
    )
    assert_rows(
        job.catch_up(deliver(bptmm120=bookings)),
        ("saw", date(2024, 1, 2), 1, 8, 0),
        (None, None, 1, 0, 0),
    )

    corrections = make_records(
        columns,
        (1, "2025-01-01", "mill", "2024-01-01 20:59", 3),
        (2, "2023-01-01", "saw", None, 9),
    )
    assert_rows(
        job.catch_up(deliver(bptmm120=corrections)),
        ("mill", date(2024, 1, 1), 1, 3, 0),
        (None, None, 1, 0, 0),
    )


def test_late_version_updates_status_change_timestamp(warehouse, deliver):
    job = ProductionStatusChanges(warehouse)
    job.catch_up(
        deliver(
            tisfc001=make_records(
                "timestamp osta", ("2024-01-01", 10), ("2024-03-01", 40), pdno="SFC1"
            )
        )
    )
    assert_rows(
        job.catch_up(
            deliver(
                tisfc001=make_records("timestamp osta", ("2024-02-01", 40), pdno="SFC1")
            )
        ),
        ("SFC1", parse_timestamp("2024-01-01"), None, 10, None),
        ("SFC1", parse_timestamp("2024-02-01"), 10, 40, parse_timestamp("2024-01-01")),
    )


def test_late_header_updates_existing_lines(warehouse, deliver):
    job = LinesWithHeaders(warehouse)
    order_fields = {"orno": "S1", "timestamp": "2024-01-01"}
    unmatched_df = job.catch_up(
        deliver(tdsls401=make_records("pono", (10,), (20,), **order_fields))
    )
    assert_rows(
        unmatched_df.select("pono", "has_header", "hdst"),
        (10, False, None),
        (20, False, None),
    )

    joined_df = job.catch_up(
        deliver(tdsls400=make_records("hdst", (5,), **order_fields))
    )
    assert_rows(
        joined_df.select("pono", "has_header", "hdst"), (10, True, 5), (20, True, 5)
    )


def test_new_lines_do_not_rewrite_existing_order_lines(warehouse, deliver):
    job = LinesWithHeaders(warehouse)
    order_fields = {"orno": "S1", "timestamp": "2024-01-01"}
    job.catch_up(
        deliver(
            tdsls401=make_records("pono", (10,), (20,), **order_fields),
            tdsls400=make_records("hdst", (5,), **order_fields),
        )
    )
    lake = deliver(
        tdsls401=make_records(
            "pono", *((pono,) for pono in range(30, 60)), **order_fields
        )
    )
    assert capture_micro_batches(job, lake, "pono", "hdst") == [
        to_multiset((pono, 5) for pono in range(30, 60))
    ]


def test_fetched_rows_are_written_once_and_partitioned_by_job(warehouse, deliver):
    runs = generate_dirty_sources(seed=3)["fetch_batches"]
    router = FetchRouter(warehouse)
    router.catch_up(deliver(fetch_batches=runs[:20]))
    totals_df = router.catch_up(deliver(fetch_batches=runs[20:]))

    fetched_rows = [
        (run["job"], row)
        for run in runs
        if run["outcome"] == "SUCCESS"
        for row in run["cells"] or []
    ]
    counts_by_job = Counter(job for job, _ in fetched_rows)
    assert_rows(router.landed().select("job", "raw_cells"), *fetched_rows)
    assert_rows(
        totals_df.where("rows_landed > 0").select("job", "rows_landed"),
        *counts_by_job.items(),
    )
    assert {
        partition_dir.name for partition_dir in Path(router.landing_dir).glob("job=*")
    } == {f"job={job}" for job in counts_by_job}
