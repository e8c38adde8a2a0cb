"""Tests for data quality audits and profiling."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from lakemill.plans.replicas import MACHINES, SALES_ORDERS
from lakemill.quality import increments, keys, profiles, sql
from lakemill.quality.reconciliation import deleted_at_source, reconcile
from lakemill.sources.schemas import VERSIONED_SOURCES
from lakemill.sources.sql import with_lake_sources
from tests.support.compare import assert_rows, by_name, run_sql
from tests.support.lakes import parse_timestamp, make_records


def read_column_values(lake_dir, source_column):
    source, column = source_column.split(".")
    return [
        value
        for (value,) in run_sql(
            lake_dir, with_lake_sources(f"SELECT {column} FROM {source}")
        )[1]
    ]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (increments.closed_orders_still_planned, sql.CLOSED_BUT_PLANNED_SQL),
        (increments.high_water_marks, sql.HIGH_WATER_MARKS_SQL),
        (increments.late_rows_missed, sql.MISSED_VERSIONS_SQL),
        (increments.merge_change_set, sql.MERGE_PREVIEW_SQL),
        (keys.case_blind_key_collisions, sql.KEY_COLLISIONS_SQL),
        (keys.orphan_references, sql.ORPHAN_CODES_SQL),
        (keys.source_key_audit, sql.KEY_AUDIT_SQL),
    ],
    ids=by_name,
)
def test_audit_matches_reference_sql(check_against_sql, query, expected):
    check_against_sql(query, expected)


def test_empty_sources_are_reported_with_zero_counts(spark, make_lake):
    empty_lake_dir = make_lake().path
    expected_watermarks = (
        (source, parse_timestamp("1970-01-01"), 0, 0, 0, 0)
        for source in VERSIONED_SOURCES
    )
    assert_rows(
        increments.high_water_marks(spark, empty_lake_dir), *expected_watermarks
    )
    assert_rows(
        keys.source_key_audit(spark, empty_lake_dir),
        *((source, 0, 0, 0, 0, 0) for source in keys.DECLARED_KEYS),
    )
    assert_rows(
        profiles.approx_source_profile(spark, empty_lake_dir),
        *((column, 0, 0, 0) for column in profiles.JOIN_COLUMNS),
    )


def test_version_arriving_exactly_at_sync_time_is_deferred_to_next_day(
    spark, make_lake
):
    bookings = make_records(
        "sequencenumber timestamp landed_at",
        (1, "2024-01-02 04:00", "2024-01-02 04:59:59"),
        (2, "2024-01-01 12:00", "2024-01-02 05:00:00"),
    )
    missed_df = increments.late_rows_missed(spark, make_lake(bptmm120=bookings).path)
    assert_rows(
        missed_df.select("sequencenumber", "run_at", "mark"),
        (2, parse_timestamp("2024-01-03 05:00"), parse_timestamp("2024-01-02 04:00")),
    )


def test_reconcile_classifies_each_discrepancy_type(make_lake, frame):
    source_records = make_records(
        "orno timestamp ddat",
        ("current", "2024-01-01", "2024-06-01"),
        ("new", "2024-01-01", "2024-06-01"),
        ("amended", "2024-02-01", "2024-06-01"),
        ("amended", "2024-02-01", None),
        ("cancelled", "2024-02-01", "1970-01-01"),
        ("never in scope", "2024-02-01", None),
    )
    replica_rows = (
        (order, parse_timestamp("2024-01-01"))
        for order in ("current", "amended", "cancelled", "deleted", None)
    )
    replica_df = frame("orno string, timestamp timestamp_ntz", *replica_rows)
    assert_rows(
        reconcile(replica_df, make_lake(tdsls400=source_records), SALES_ORDERS).select(
            "orno", "finding"
        ),
        ("new", "missing"),
        ("amended", "stale"),
        ("cancelled", "left_scope"),
        ("deleted", "left_scope"),
    )


def test_reconcile_compares_values_for_unversioned_replica(make_lake, frame):
    source_records = make_records(
        "mcno dsca_bg_bg",
        ("same", None),
        ("same", None),
        ("blanked", None),
        ("new", None),
        (None, "a"),
    )
    replica_df = frame(
        "mcno string, dsca_bg_bg string",
        ("same", None),
        ("blanked", "a"),
        ("deleted", None),
        (None, "b"),
    )
    findings_df = reconcile(
        replica_df, make_lake(tirou002=source_records), MACHINES
    ).select("mcno", "finding")
    assert_rows(
        findings_df, ("new", "missing"), ("blanked", "stale"), ("deleted", "left_scope")
    )


def test_profiles_count_rows_exactly_and_distinct_values_within_five_percent(
    spark, lake_dir
):
    profile = profiles.approx_source_profile(spark, lake_dir).collect()
    assert sorted(row.source_column for row in profile) == sorted(profiles.JOIN_COLUMNS)
    for row in profile:
        values = read_column_values(lake_dir, row.source_column)
        assert (row.row_count, row.null_count) == (len(values), values.count(None))
        assert row.distinct_estimate == pytest.approx(
            len(set(values) - {None}), rel=0.05
        )


def test_delay_quantile_rank_error_is_within_half_percent(spark, lake_dir):
    quantiles = profiles.approx_landing_delay_quantiles(spark, lake_dir).collect()
    assert len(quantiles) == len(VERSIONED_SOURCES) * len(profiles.DELAY_PERCENTILES)
    for row in quantiles:
        query = f"SELECT epoch_us(landed_at) - epoch_us(timestamp) FROM {row.source} WHERE timestamp > '1970-01-01'"
        delays = sorted(
            delay / 1e6
            for (delay,) in run_sql(lake_dir, with_lake_sources(query))[1]
            if delay is not None
        )
        quantile = row.percentile / 100
        row_count = len(delays)
        min_rank = max(math.floor((quantile - 0.005) * row_count), 1)
        max_rank = math.ceil((quantile + 0.005) * row_count)
        assert row.row_count == row_count
        assert (
            delays[min_rank - 1] - 1e-6
            <= row.delay_seconds
            <= delays[max_rank - 1] + 1e-6
        )


def test_hot_keys_include_all_above_two_percent_and_none_below_one(spark, lake_dir):
    hot_keys = profiles.approx_hot_keys(spark, lake_dir).collect()
    for column in profiles.SKEW_PRONE_COLUMNS:
        counts = Counter(
            value for value in read_column_values(lake_dir, column) if value is not None
        )
        rows, one_percent = [
            row for row in hot_keys if row.source_column == column
        ], counts.total() / 100
        assert {row.code for row in rows} >= {
            code for code, count in counts.items() if count >= 2 * one_percent
        }
        for row in rows:
            assert row.non_null_rows == counts.total()
            assert counts[row.code] >= one_percent
            assert abs(row.rows_estimate - counts[row.code]) <= one_percent


def test_key_collisions_ignore_only_case_and_trailing_spaces(spark, make_lake):
    lake = make_lake(
        tcibd001=make_records(
            "item",
            ("ab",),
            ("ab",),
            ("AB",),
            ("ab ",),
            (" ab",),
            ("cd",),
            ("cd",),
            (None,),
        )
    )
    assert_rows(
        keys.case_blind_key_collisions(spark, lake.path), ("tcibd001", 3, "AB", "ab ")
    )


def test_closed_order_with_earlier_open_version_is_reported_as_still_planned(
    spark, make_lake
):
    versions = [
        *(
            ("closed", 10, "2024-01-01"),
            ("closed", 70, "2024-02-01"),
            ("closed", 80, "2024-03-01"),
        ),
        *(
            ("reopened", 80, "2024-01-01"),
            ("reopened", 40, "2024-02-01"),
            ("purged", 90, "2024-01-01"),
        ),
    ]
    lake = make_lake(tisfc001=make_records("pdno osta timestamp", *versions))
    still_planned_df = increments.closed_orders_still_planned(spark, lake.path)
    assert_rows(
        still_planned_df,
        (
            "tisfc001",
            "closed",
            80,
            parse_timestamp("2024-03-01"),
            parse_timestamp("2024-02-01"),
        ),
    )


def test_deleted_at_source_matches_reference_sql(check_against_sql):
    check_against_sql(deleted_at_source, sql.DROPPED_KEYS_SQL)


def test_deleted_keys_are_reported_but_retained_in_replica(spark, make_lake, warehouse):
    before = make_records(
        "bpid",
        ("same",),
        ("gone",),
        ("respelt",),
        ("supplier",),
        nama_bg_bg="x",
        bprl=2,
    )
    after = make_records(
        "bpid bprl",
        ("same", 2),
        ("RESPELT", 2),
        ("supplier", 3),
        nama_bg_bg="x",
        src="tccom100",
    )
    findings_df = deleted_at_source(
        spark, make_lake(tccom100=before, later_extracts=after).path, warehouse.path
    )

    assert_rows(
        findings_df.drop("job"),
        ("gone", "deleted"),
        ("respelt", "deleted"),
        ("supplier", "left_scope"),
    )
    assert warehouse.table("original_tccom100").count() == 5
