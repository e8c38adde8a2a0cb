"""Tests for the supply, shop-floor, sales and finance reports."""

from __future__ import annotations

from datetime import timedelta

import pytest

from lakemill.reports import finance, sales, shop_floor, sql, supply
from tests.support.compare import assert_rows, by_name
from tests.support.lakes import parse_timestamp, make_records


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (finance.purchase_invoice_match, sql.INVOICE_MATCH_SQL),
        (finance.receivables_ageing, sql.RECEIVABLES_AGEING_SQL),
        (finance.supplier_spend_rollup, sql.SUPPLIER_SPEND_SQL),
        (sales.address_city_lookup, sql.ADDRESS_CITIES_SQL),
        (sales.allocate_stock_to_backlog, sql.STOCK_ALLOCATION_SQL),
        (sales.order_delivery_terms, sql.DELIVERY_TERMS_SQL),
        (sales.sales_order_history, sql.SALES_ORDER_PERIODS_SQL),
        (sales.sales_price_at_order_time, sql.PRICE_AT_ORDER_TIME_SQL),
        (shop_floor.overlapping_bookings, sql.OVERLAPPING_BOOKINGS_SQL),
        (shop_floor.planned_versus_booked_hours, sql.PLANNED_VERSUS_BOOKED_SQL),
        (shop_floor.work_centre_weekly_load, sql.WEEKLY_LOAD_SQL),
        (supply.material_shortages, sql.MATERIAL_SHORTAGES_SQL),
        (supply.peg_supply_to_orders, sql.PEGGED_SUPPLY_SQL),
        (supply.projected_stock, sql.PROJECTED_STOCK_SQL),
    ],
    ids=by_name,
)
def test_report_matches_reference_sql(check_against_sql, query, expected):
    check_against_sql(query, expected)


def test_ageing_buckets_balances_by_whole_days_overdue(spark, make_lake):
    now = parse_timestamp("2024-06-01")
    due_dates = [
        now - timedelta(days=days, hours=-23) for days in (0, 1, 30, 31, 60, 61, 90, 91)
    ]
    invoices = make_records(
        "dued", *zip([*due_dates, None, "1970-01-01"]), balc=1, vaty=2024
    )
    ageing_df = finance.receivables_ageing(
        spark, make_lake(tfacr200=invoices * 2).path, now=now
    )
    assert_rows(ageing_df, (None, None, 10, 10, 2, 1, 2, 2, 2, 1))


def test_allocates_stock_by_delivery_date_with_nulls_last(spark, make_lake):
    lake = make_lake(
        tdsls400=make_records("orno hdst", ("S1", 10)),
        tdsls401=make_records(
            "pono ddta",
            (1, None),
            (2, "2024-02-01"),
            (3, "2024-01-01"),
            orno="S1",
            item="A",
            qoor=4,
        ),
        whinr140=make_records("qhnd", (7,), (-2,), item="A", cwar="1"),
    )
    allocation_df = sales.allocate_stock_to_backlog(spark, lake.path).select(
        "pono", "allocated", "short_qty"
    )
    assert_rows(allocation_df, (3, 4, 0), (2, 1, 3), (1, 0, 4))


def test_booking_version_ties_are_broken_by_operation_then_hours(spark, make_lake):
    lake = make_lake(
        tisfc010=make_records("opno rutm", (10, 4), (20, None), pdno="SFC1"),
        bptmm120=make_records(
            "opno hrea", (10, 9), (20, -1), (20, None), sequencenumber=1, orno="SFC1"
        ),
    )
    assert_rows(
        shop_floor.planned_versus_booked_hours(spark, lake.path),
        ("SFC1", 10, 4, 0, 0, -4),
        ("SFC1", 20, None, 1, -1, None),
    )


def test_list_price_start_is_inclusive_and_ties_use_highest_price(spark, make_lake):
    lake = make_lake(
        tdsls401=make_records(
            "pono odat",
            (1, "2023-12-31 23:59:59"),
            (2, "2024-01-01"),
            orno="S1",
            item="A",
        ),
        tdisa001=make_records(
            "pris ccur",
            (5, "USD"),
            (7, "EUR"),
            (None, "USD"),
            item="A",
            timestamp="2024-01-01",
        ),
    )
    prices_df = sales.sales_price_at_order_time(spark, lake.path).select(
        "pono", "list_price", "list_currency"
    )
    assert_rows(prices_df, (1, None, None), (2, 7, "EUR"))


def test_purchases_use_max_conversion_factor_unless_already_in_stock_unit(
    spark, make_lake
):
    lake = make_lake(
        cprrp010=make_records("sitm kotr qana", ("  A", 2, 100)),
        tcibd001=make_records("cuni", ("kg",), ("pcs",), item="A"),
        tcibd003=make_records(
            "unit conv", ("kg", 1000), ("box", 10), ("box", 20), item="A"
        ),
        tdpur400=make_records("orno hdst", ("P1", 24)),
        tdpur401=make_records(
            "cuqp",
            ("kg",),
            ("pcs",),
            ("box",),
            ("pallet",),
            orno="P1",
            item="A",
            qoor=1,
            qidl=0,
        ),
    )
    assert_rows(supply.material_shortages(spark, lake.path), ("A", 100, 0, 22, 78))


def test_pegging_splits_demand_across_stock_purchases_and_shortage(spark, make_lake):
    lake = make_lake(
        tisfc001=make_records(
            "pdno rdld", ("urgent", "2025-07-02"), ("later", "2025-08-01"), osta=10
        ),
        ticst001=make_records(
            "pdno", ("urgent",), ("later",), sitm="A", ques=5, qucs=0
        ),
        whinr140=make_records("item qhnd", ("A", 3)),
        tcibd001=make_records("item cuni", ("A", "kg")),
        tdpur400=make_records("orno hdst", ("P1", 10)),
        tdpur401=make_records(
            "orno item cuqp qoor qidl ddtb", ("P1", "A", "kg", 6, 0, "2025-07-12")
        ),
    )
    assert_rows(
        supply.peg_supply_to_orders(spark, lake.path).select(
            "pdno", "covered_by", "orno", "quantity", "days_late"
        ),
        ("urgent", "stock", None, 3, 0),
        ("urgent", "purchase", "P1", 2, 10),
        ("later", "purchase", "P1", 4, 0),
        ("later", "nothing", None, 1, None),
    )


def test_invoice_match_classifies_each_discrepancy_type(spark, make_lake):
    invoices = [
        ("agreed", 1, 5),
        ("agreed", 1, 5),
        ("more", 3, 15),
        ("dearer", 2, 11),
        ("unordered", 1, 1),
    ]
    lake = make_lake(
        tdpur401=make_records(
            "item",
            ("agreed",),
            ("more",),
            ("dearer",),
            ("unbilled",),
            orno="P1",
            qidl=2,
            pric=5,
        ),
        tfacp256=make_records("item iqan iamt", *invoices, orno="P1", ityp="F02"),
    )
    assert_rows(
        finance.purchase_invoice_match(spark, lake.path).drop("orno"),
        ("agreed", 2, 10, 2, 10, "matched"),
        ("more", 2, 10, 3, 15, "quantity"),
        ("dearer", 2, 10, 2, 11, "price"),
        ("unbilled", 2, 10, 0, 0, "not_invoiced"),
        ("unordered", 0, 0, 1, 1, "no_order"),
    )


def test_spend_rollup_ranks_ties_equally_and_totals_all_suppliers(spark, make_lake):
    invoices = [
        ("P1", 2024, 6),
        ("P1", 2024, 4),
        ("P2", 2024, 10),
        ("lost", 2024, 3),
        ("P1", 2025, 1),
        ("P1", 2020, 9),
    ]
    lake = make_lake(
        tdpur400=make_records("orno otbp", ("P1", "steel"), ("P2", "paint")),
        tfacp256=make_records("orno apry iamt", *invoices, ityp="F02", icur="EUR"),
    )
    spend_df = finance.supplier_spend_rollup(spark, lake.path)
    assert_rows(
        spend_df.select(
            "level", "fiscal_year", "supplier", "line_count", "spend", "spend_rank"
        ),
        ("supplier", 2024, "steel", 2, 10, 1),
        ("supplier", 2024, "paint", 1, 10, 1),
        ("supplier", 2024, None, 1, 3, 3),
        ("supplier", 2025, "steel", 1, 1, 1),
        ("year", 2024, None, 4, 23, None),
        ("year", 2025, None, 1, 1, None),
        ("currency", None, None, 5, 24, None),
    )


def test_missing_delivery_terms_fall_back_to_customer_defaults(spark, make_lake):
    orders = [
        ("own", "C1", "EXW", "dock"),
        ("usual", "C1", "", None),
        ("stranger", "C2", None, ""),
    ]
    lake = make_lake(
        tdsls400=make_records("orno ofbp cdec stad", *orders),
        tccom110=make_records(
            "stdt cdec",
            ("2020-01-01", "FOB"),
            ("2024-01-01", "DAP"),
            ofbp="C1",
            cadr="yard",
            osno="7",
        ),
    )
    assert_rows(
        sales.order_delivery_terms(spark, lake.path).drop("ofbp"),
        ("own", "EXW", "order", "dock", "7"),
        ("usual", "DAP", "partner", "yard", "7"),
        ("stranger", None, "none", None, None),
    )
