"""Tests for the twenty replication jobs."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from lakemill.plans.replicas import PRODUCTION_ORDERS
from lakemill.sync import replication, sql
from tests.support.compare import assert_rows, to_multiset, by_name
from tests.support.lakes import parse_timestamp, generate_dirty_sources, make_records

INITIAL_LOAD_TIMESTAMPS = {"timestamp": "2024-01-01", "landed_at": "2024-01-01"}


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (replication.replicate_sales_orders, sql.SALES_ORDERS_REPLICA_SQL),
        (replication.replicate_sales_lines, sql.SALES_LINES_REPLICA_SQL),
        (replication.replicate_production_orders, sql.PRODUCTION_ORDERS_REPLICA_SQL),
        (replication.replicate_operations, sql.OPERATIONS_REPLICA_SQL),
        (replication.replicate_partner_item_codes, sql.PARTNER_ITEM_CODES_REPLICA_SQL),
        (replication.replicate_item_sales_data, sql.ITEM_SALES_DATA_REPLICA_SQL),
        (replication.replicate_routings, sql.ROUTINGS_REPLICA_SQL),
        (replication.replicate_booked_hours, sql.BOOKED_HOURS_REPLICA_SQL),
        (replication.replicate_item_master, sql.ITEM_MASTER_REPLICA_SQL),
        (replication.replicate_work_centres, sql.WORK_CENTRES_REPLICA_SQL),
        (replication.replicate_machines, sql.MACHINES_REPLICA_SQL),
        (replication.replicate_partners, sql.PARTNERS_REPLICA_SQL),
        (replication.replicate_invoice_totals, sql.INVOICE_TOTALS_REPLICA_SQL),
        (replication.replicate_purchase_orders, sql.PURCHASE_ORDERS_REPLICA_SQL),
        (replication.replicate_purchase_lines, sql.PURCHASE_LINES_REPLICA_SQL),
        (replication.replicate_bom_headers, sql.BOM_HEADERS_REPLICA_SQL),
        (replication.replicate_bom_lines, sql.BOM_LINES_REPLICA_SQL),
        (replication.replicate_addresses, sql.ADDRESSES_REPLICA_SQL),
        (replication.replicate_partner_defaults, sql.PARTNER_DEFAULTS_REPLICA_SQL),
        (replication.replicate_cities, sql.CITIES_REPLICA_SQL),
        (replication.incremental_with_lookback, sql.LOOKBACK_REPLICA_SQL),
        (replication.upsert_case_blind_keys, sql.CASE_INSENSITIVE_REPLICA_SQL),
    ],
    ids=by_name,
)
def test_replica_matches_reference_sql(check_against_sql, query, expected):
    check_against_sql(query, expected)


def test_sales_orders_exclude_entire_cutoff_day(spark, make_lake):
    orders = make_records(
        "orno ddat",
        ("eve", "2020-01-01 23:59"),
        ("day", "2020-01-02"),
        ("undated", None),
        **INITIAL_LOAD_TIMESTAMPS,
    )
    replica_df = replication.replicate_sales_orders(
        spark, make_lake(tdsls400=orders).path
    )
    assert_rows(replica_df.select("orno"), ("day",))


def test_filtered_out_update_keeps_previous_row_at_full_precision(spark, make_lake):
    orders = make_records(
        "ddat oamt timestamp landed_at",
        ("2024-05-01", "1234567890123.456789", "2024-01-01", "2024-01-01"),
        ("1970-01-01", 0, "2025-02-01", "2025-02-01"),
        orno="S1",
    )
    replica_df = replication.replicate_sales_orders(
        spark, make_lake(tdsls400=orders).path
    )
    assert_rows(replica_df.select("oamt"), (Decimal("1234567890123.456789"),))


def test_fetches_only_versions_strictly_above_watermark(spark, make_lake):
    initial_records = make_records(
        "pdno timestamp", ("mark", "2024-06-01 00:00:00.000002"), landed_at="2024-06-02"
    )
    incremental_records = make_records(
        "pdno timestamp",
        ("below", "2024-06-01 00:00:00.000001"),
        ("equal", "2024-06-01 00:00:00.000002"),
        ("above", "2024-06-01 00:00:00.000003"),
        ("unversioned", None),
        landed_at="2025-02-01",
    )
    replica_df = replication.replicate_production_orders(
        spark, make_lake(tisfc001=initial_records + incremental_records).path
    )
    assert_rows(replica_df.select("pdno"), ("mark",), ("above",))


def test_in_order_incremental_loads_match_single_full_load(spark, make_lake):
    versions = [
        row
        for row in generate_dirty_sources(seed=4)["tisfc001"]
        if row["pdno"] is not None and row["timestamp"]
    ]
    lake = make_lake(
        tisfc001=[{**row, "landed_at": row["timestamp"]} for row in versions]
    )
    yearly_cutoffs = [
        parse_timestamp("2023-01-01"),
        parse_timestamp("2024-01-01"),
        parse_timestamp("2025-01-01"),
        None,
    ]
    incremental_df = replication.replay(
        spark, lake.path, None, PRODUCTION_ORDERS, yearly_cutoffs
    )
    full_load_df = replication.replay(
        spark, lake.path, None, PRODUCTION_ORDERS, replication.SINGLE_RUN
    )
    assert to_multiset(incremental_df) == to_multiset(full_load_df)


def test_converts_booking_times_to_plant_time_once_and_preserves_version(
    spark, make_lake
):
    bookings = make_records(
        "sequencenumber stdt endt",
        (1, "2024-03-09 23:30", "1970-01-01"),
        **INITIAL_LOAD_TIMESTAMPS,
    )
    replica_df = replication.replicate_booked_hours(
        spark, make_lake(bptmm120=bookings).path
    )
    assert_rows(
        replica_df.select("stdt", "endt", "rgdt", "timestamp"),
        (
            parse_timestamp("2024-03-10 02:30"),
            parse_timestamp("1970-01-01 03:00"),
            None,
            parse_timestamp("2024-01-01"),
        ),
    )


def test_null_item_key_is_inserted_on_every_run(spark, make_lake):
    lake = make_lake(tcibd001=make_records("item", ("A",), (None,), (None,)))
    assert_rows(
        replication.replicate_item_master(spark, lake.path).select("item"),
        ("A",),
        (None,),
        (None,),
    )


def test_tax_account_filter_matches_only_uppercase_latin(spark, make_lake):
    names = ["SYNTAX Ltd", None, "Tax office", "ТАХ", ""]
    customers = make_records(
        "bpid nama_bg_bg",
        *((str(index), name) for index, name in enumerate(names)),
        bprl=2,
    )
    other_partners = make_records(
        "bpid nama_bg_bg bprl", ("P3", "Supplier", 3), ("P4", "Both", 4)
    )
    replica_df = replication.replicate_partners(
        spark, make_lake(tccom100=customers + other_partners).path
    )
    assert_rows(
        replica_df.select("nama_bg_bg"), ("Tax office",), ("ТАХ",), ("",), ("Both",)
    )


def test_null_filled_city_keys_match_on_second_run(spark, make_lake):
    cities = make_records(
        "cste", ("north",), ("south",), (None,), ("",), ccty="XX", city="18"
    )
    replica_df = replication.replicate_cities(spark, make_lake(tccom139=cities).path)
    assert_rows(replica_df.select("cste"), ("north",), ("south",), ("",))


def test_provinces_are_joined_before_null_codes_are_filled(spark, make_lake):
    lake = make_lake(
        tccom130=make_records("cadr cste", ("empty", ""), ("null", None), ccty="XX"),
        tcmcs143=make_records("ccty cste dsca_bg_bg", ("XX", "", "Whole country")),
    )
    replica_df = replication.replicate_addresses(spark, lake.path)
    assert_rows(
        replica_df.select("cadr", "cste", "dsca_bg_bg"),
        ("empty", "", "Whole country"),
        ("null", "", None),
    )


def test_invoice_deduplication_keeps_currency_and_amount_from_same_row(
    spark, make_lake
):
    totals = make_records(
        "ccur amti",
        ("EUR", 5),
        ("EUR", 9),
        ("USD", 7),
        brid="B1",
        itbp="P1",
        idat="2024-01-01",
    )
    replica_df = replication.replicate_invoice_totals(
        spark, make_lake(cisli305=totals).path
    )
    assert replica_df.select("ccur", "amti").collect() in ([("EUR", 9)], [("USD", 7)])


def test_bom_lines_use_lexicographic_max_approved_revision(spark, make_lake):
    lake = make_lake(
        tibom300=make_records(
            "bmrv bmst", ("10", 20), ("9", 20), ("99", 10), bmdl="M", mitm="A"
        ),
        tibom310=make_records(
            "bmrv sitm",
            ("10", "ten"),
            ("9", "nine"),
            ("99", "draft"),
            bmdl="M",
            pono=10,
        ),
    )
    assert_rows(
        replication.replicate_bom_lines(spark, lake.path).select("sitm"), ("nine",)
    )


def test_padded_sales_item_is_kept_in_boms_but_excluded_from_routings(spark, make_lake):
    items = [("  SLS1",), ("SLS1",), ("A",)]
    lake = make_lake(
        tibom300=make_records("mitm", *items, bmst=20),
        tirou401=make_records("mitm", *items, **INITIAL_LOAD_TIMESTAMPS),
    )
    assert_rows(
        replication.replicate_bom_headers(spark, lake.path).select("mitm"),
        ("  SLS1",),
        ("A",),
    )
    assert_rows(replication.replicate_routings(spark, lake.path).select("mitm"), ("A",))


def test_lookback_loads_late_rows_without_overwriting_newer_versions(spark, make_lake):
    bookings = make_records(
        "sequencenumber hrea timestamp landed_at",
        (1, 8, "2024-06-20", "2024-06-20"),
        (1, 5, "2024-06-15", "2025-02-01"),
        (2, 1, "2024-06-10 00:00:01", "2025-02-01"),
        (3, 1, "2024-06-10", "2025-02-01"),
    )
    lake = make_lake(bptmm120=bookings)
    replica_df = replication.incremental_with_lookback(
        spark, lake.path, lookback=timedelta(days=10)
    )
    assert_rows(replica_df.select("sequencenumber", "hrea"), (1, 8), (2, 1))
