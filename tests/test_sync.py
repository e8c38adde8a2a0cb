"""Tests for single-job syncs, batch syncs and the sync log."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lakemill.functions.times import EPOCH
from lakemill.operators.cleaning import empty_to_null
from lakemill.plans.catalog import BATCHES, standard_jobs
from lakemill.plans.definitions import DefinitionError, Replica
from lakemill.plans.replicas import MACHINES
from lakemill.sources.lake import Lake
from lakemill.sync import batches, log, sql
from lakemill.sync.runner import Synchronizer, UnknownJobError
from tests.support.compare import assert_matches_sql, assert_rows, by_name
from tests.support.lakes import parse_timestamp, drop_column, make_records


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (batches.sync_job_by_key, sql.DEPLOYMENT_CHECK_SQL),
        (log.sync_log_upsert, sql.SYNC_LOG_SQL),
        (log.freshness_report, sql.FRESHNESS_SQL),
    ],
    ids=by_name,
)
def test_entry_point_matches_reference_sql(check_against_sql, query, expected):
    check_against_sql(query, expected)


@pytest.mark.parametrize(
    ("batch", "expected", "logged_jobs"),
    [
        pytest.param(
            batches.refresh_planning_extracts,
            sql.NIGHT_BATCH_SQL,
            BATCHES["night"],
            id="night",
        ),
        pytest.param(
            batches.refresh_all_replicas,
            sql.MORNING_BATCH_SQL,
            BATCHES["morning"],
            id="morning",
        ),
        pytest.param(
            batches.refresh_midday_replicas,
            sql.MIDDAY_BATCH_SQL,
            BATCHES["morning"],
            id="midday",
        ),
    ],
)
def test_batch_matches_reference_sql_and_is_logged(
    spark, messy_lake_dir, warehouse, batch, expected, logged_jobs
):
    report_df = batch(spark, messy_lake_dir, warehouse.path)
    assert_matches_sql(report_df, messy_lake_dir, expected)

    log_entries = (
        log.SyncLog(warehouse).read().select("TableName", "RowsAffected").collect()
    )
    assert sorted(job for job, _ in log_entries) == sorted(logged_jobs)
    assert set(report_df.select("job", "rows_fetched").collect()) <= set(log_entries)


def test_midday_batch_excludes_only_item_master():
    assert set(BATCHES["morning"]) - set(BATCHES["midday"]) == {"tcibd001"}
    assert [len(BATCHES[name]) for name in ("night", "morning", "midday")] == [
        8,
        20,
        19,
    ]


def test_rows_and_repairs_are_counted_before_deduplication(make_lake, warehouse):
    lake = make_lake(
        tccom139=make_records(
            "ccty cste city", ("XX", None, None), ("XX", "", None), ("XX", "", "")
        )
    )
    result = Synchronizer(lake, warehouse).sync("tccom139")

    assert (result.write_mode, result.rows_fetched, result.codes_repaired) == (
        "bootstrap",
        3,
        3,
    )
    assert warehouse.table("original_tccom139").count() == 1


def test_empty_to_null_skips_keys_and_required_flags(make_lake, warehouse):
    lake = make_lake(
        tccom139=make_records("ccty cste city dsca_bg_bg", ("XX", "", "1", "")),
        tisfc001=make_records(
            "pdno mitm osta rdld qrdr", ("SFC1", "A", 10, "2024-01-01", 0)
        ),
        tcibd001=make_records("item", ("A",)),
    )
    synchronizer = Synchronizer(lake, warehouse, after_fetch=empty_to_null)
    synchronizer.refresh(["tccom139", "planning_production"])

    assert_rows(synchronizer.read("tccom139"), ("XX", "", "1", None))
    assert_rows(
        synchronizer.read("planning_production").select(
            "OrderedQuantity", "PlannedOrder"
        ),
        (None, 0),
    )


def test_full_merge_overwrites_with_nulls_and_keeps_unmatched_rows(
    make_lake, warehouse
):
    columns = "mcno dsca_bg_bg"
    initial_lake = make_lake(
        tirou002=make_records(
            columns, ("gone", "a"), ("same", "b"), ("blanked", "c"), ("named", None)
        )
    )
    updated_lake = make_lake(
        tirou002=make_records(
            columns, ("new", None), ("same", "b"), ("blanked", None), ("named", "d")
        )
    )
    Synchronizer(initial_lake, warehouse).sync("tirou002")
    result = Synchronizer(updated_lake, warehouse).sync("tirou002")

    assert (result.write_mode, result.rows_fetched) == ("merge", 4)
    replica_df = warehouse.table("original_tirou002").read().select(*columns.split())
    assert_rows(
        replica_df,
        ("gone", "a"),
        ("same", "b"),
        ("blanked", None),
        ("named", "d"),
        ("new", None),
    )


@pytest.mark.parametrize("job", ["tisfc001", "tdpur400", "tdpur401"])
def test_empty_fetch_leaves_replica_unchanged(
    spark, make_lake, messy_lake_dir, warehouse, job
):
    Synchronizer(Lake(spark, messy_lake_dir), warehouse).sync(job)
    synchronizer = Synchronizer(make_lake(), warehouse)
    snapshot_dir = synchronizer.table(job).current_folder()
    result = synchronizer.sync(job)

    assert (result.status, result.write_mode, result.rows_fetched) == (
        "SUCCESS",
        "none",
        0,
    )
    assert synchronizer.table(job).current_folder() == snapshot_dir


def test_unknown_job_key_is_rejected_before_any_io(warehouse, tmp_path):
    with pytest.raises(UnknownJobError):
        Synchronizer({}, warehouse).sync("TDSLS400")
    assert not list(tmp_path.iterdir())


def test_failed_job_is_isolated_and_recovers_on_restart(make_lake, warehouse):
    def make_lake_for_day(day):
        return make_lake(
            tisfc001=make_records("pdno timestamp", (day, day)),
            tirou001=make_records("cwoc", (day,)),
            tirou002=make_records("mcno", (day,)),
        )

    jobs = ["tirou001", "tisfc001", "tirou002"]
    Synchronizer(make_lake_for_day("2024-01-01"), warehouse).refresh(jobs)
    last_sync_before = dict(
        log.SyncLog(warehouse).read().select("TableName", "LastSync").collect()
    )

    lake = make_lake_for_day("2024-01-02")
    sources = {name: lake[name] for name in jobs}
    sources["tisfc001"] = sources["tisfc001"].withColumn(
        "mitm", F.raise_error("disk full").cast("string")
    )
    failing_synchronizer = Synchronizer(sources, warehouse)
    results = failing_synchronizer.refresh(jobs, concurrent_jobs=1)

    assert [result.status for result in results] == ["SUCCESS", "FAILED", "SUCCESS"]
    assert "disk full" in results[1].error
    assert [failing_synchronizer.table(job).count() for job in jobs] == [2, 1, 2]
    last_sync_after = dict(
        failing_synchronizer.log.read().select("TableName", "LastSync").collect()
    )
    assert [last_sync_after[job] > last_sync_before[job] for job in jobs] == [
        True,
        False,
        True,
    ]

    Synchronizer(lake, warehouse).refresh(jobs)
    assert [failing_synchronizer.table(job).count() for job in jobs] == [2, 2, 2]


def test_corrupt_replica_raises_instead_of_bootstrapping(make_lake, warehouse):
    synchronizer = Synchronizer(
        make_lake(tirou002=make_records("mcno", ("M1",))), warehouse
    )
    synchronizer.sync("tirou002")
    # Write invalid JSON to the commit marker. This corruption is artificial, for this test only.
    Path(synchronizer.table("tirou002").current_folder(), "_PUBLISHED").write_text("{")
    with pytest.raises(json.JSONDecodeError):
        synchronizer.sync("tirou002")


def test_task_retries_do_not_double_count_rows(make_lake, warehouse):
    def fail_first_attempt(record_batches):
        yield from record_batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    machines_df = make_lake(tirou002=make_records("mcno", ("M1",), ("M1",), ("M2",)))[
        "tirou002"
    ]
    synchronizer = Synchronizer(
        {"tirou002": machines_df.mapInArrow(fail_first_attempt, machines_df.schema)},
        warehouse,
    )

    assert synchronizer.sync("tirou002").rows_fetched == 3
    assert synchronizer.table("tirou002").count() == 2


def test_freshness_report_shows_no_syncs_when_log_is_missing(warehouse):
    report_df = log.SyncLog(warehouse).freshness(standard_jobs())
    assert_rows(report_df.select("lastSync", "lastRows"), *[(None, 0)] * 28)


@pytest.fixture
def old_fetch(make_lake, warehouse):
    """Sync the machines table and return a lake whose recorded fetches predate that sync."""
    fetch_record = {
        "run_id": 1,
        "job": "tirou002",
        "fetched_at": "2020-01-01",
        "outcome": "SUCCESS",
        "cells": [[], [], []],
    }
    lake = make_lake(
        tirou002=make_records("mcno", ("M1",)),
        fetch_batches=[fetch_record, {**fetch_record, "job": "tirou001"}],
    )
    Synchronizer(lake, warehouse).sync("tirou002")
    return lake


def test_freshness_report_shows_latest_success_and_is_read_only(
    spark, old_fetch, warehouse, tmp_path
):
    files_before = set(tmp_path.rglob("*"))
    report_df = log.freshness_report(spark, old_fetch.path, warehouse.path).dropna()
    assert_rows(report_df.select("key", "lastRows"), ("tirou002", 1), ("tirou001", 3))
    assert set(tmp_path.rglob("*")) == files_before


def test_sync_log_upsert_does_not_overwrite_newer_entry(spark, old_fetch, warehouse):
    log_df = log.sync_log_upsert(spark, old_fetch.path, warehouse.path)
    assert_rows(
        log_df.select("TableName", "RowsAffected"), ("tirou002", 1), ("tirou001", 3)
    )


def inject_log_failures(monkeypatch, failures):
    original_record = log.SyncLog.record
    errors = [OSError("log unreachable")] * failures

    def flaky_record(self, entries):
        if errors:
            raise errors.pop()
        original_record(self, entries)

    monkeypatch.setattr(log.SyncLog, "record", flaky_record)


def test_transient_log_error_preserves_results_and_log_entries(
    make_lake, warehouse, monkeypatch
):
    inject_log_failures(monkeypatch, failures=1)
    synchronizer = Synchronizer(make_lake(), warehouse)
    jobs = ["tirou001", "tirou002", "tdpur400"]
    results = synchronizer.refresh(jobs, concurrent_jobs=1)

    assert [(result.status, result.log_error) for result in results] == [
        ("SUCCESS", None)
    ] * 3
    assert_rows(synchronizer.log.read().select("TableName"), *((job,) for job in jobs))


def test_persistent_log_error_is_reported_without_failing_sync(
    make_lake, warehouse, monkeypatch
):
    inject_log_failures(monkeypatch, failures=100)
    synchronizer = Synchronizer(
        make_lake(tirou002=make_records("mcno", ("M1",))), warehouse
    )
    for result in (
        synchronizer.sync("tirou002"),
        *synchronizer.refresh(["tirou001", "tirou002"]),
    ):
        assert (result.status, result.log_error) == (
            "SUCCESS",
            "OSError: log unreachable",
        )
    assert synchronizer.table("tirou002").count() == 1


@pytest.mark.parametrize("job", ["tcibd001", "planning_production"])
def test_missing_source_column_fails_sync_before_write(
    make_lake, warehouse, tmp_path, job
):
    lake = make_lake(tcibd001=make_records("item wght", ("A", 5)))
    synchronizer = Synchronizer(lake, warehouse)
    synchronizer.sync("tcibd001")
    files_before = set(tmp_path.rglob("*"))

    drop_column(lake.path, "item_master", "wght")
    with pytest.raises(DefinitionError, match="wght"):
        synchronizer.sync(job)
    assert set(tmp_path.rglob("*")) == files_before


def test_missing_unused_column_does_not_fail_sync(make_lake, warehouse):
    lake = make_lake(tcibd001=make_records("item", ("A",)))
    drop_column(lake.path, "item_master", "cpln")
    assert Synchronizer(lake, warehouse).sync("tcibd001").rows_fetched == 1


def test_schema_is_resolved_per_source_partition(spark, frame, tmp_path):
    table_path = f"{tmp_path}/code_lists.parquet"
    frame("mcno string, dsca_bg_bg string", ("M1", "Lathe")).write.parquet(
        f"{table_path}/src=tirou002"
    )
    frame("cwoc string", ("saw",)).write.parquet(f"{table_path}/src=tirou001")
    assert_rows(Lake(spark, str(tmp_path))["tirou002"], ("M1", "Lathe"))
    assert_rows(Lake(spark, str(tmp_path))["tirou001"], ("saw",))


@pytest.mark.parametrize(
    "fields", [{"columns": ["absent"]}, {"where": "absent > 0"}, {"source": "absent"}]
)
def test_job_with_unknown_column_or_source_is_rejected(make_lake, warehouse, fields):
    job = Replica(**{"key": "job", "source": "whinr140", "columns": ["item"], **fields})
    with pytest.raises(DefinitionError, match="absent"):
        Synchronizer(make_lake(), warehouse, [job]).sync("job")


def test_duplicate_job_key_is_rejected(warehouse):
    with pytest.raises(DefinitionError):
        Synchronizer(
            {}, warehouse, [MACHINES, Replica(MACHINES.key, "tirou002", ["mcno"])]
        )


@pytest.mark.parametrize(
    ("lookback", "mark", "start"),
    [
        (None, None, EPOCH),
        (None, parse_timestamp("2024-02-01"), parse_timestamp("2024-02-01")),
        (timedelta(days=1), None, datetime.min),
        (
            timedelta(days=1),
            parse_timestamp("2024-02-01"),
            parse_timestamp("2024-01-31"),
        ),
        (timedelta.max, parse_timestamp("2024-02-01"), datetime.min),
    ],
)
def test_incremental_run_resumes_from_watermark_minus_lookback(lookback, mark, start):
    job = Replica(
        "job",
        "tdisa001",
        ["item", "timestamp"],
        ["item"],
        version="timestamp",
        lookback=lookback,
    )
    assert job.resume_after(mark) == start
