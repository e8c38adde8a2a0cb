"""Tests for the eight planning extracts."""

from __future__ import annotations

from decimal import Decimal

import pytest

from lakemill.plans import commerce, materials, production, sql
from lakemill.sync import extraction
from lakemill.sync.log import SyncLog
from tests.support.compare import assert_rows, by_name
from tests.support.lakes import parse_timestamp, make_records

STANDARD, PROJECT = "         A1", "PRJ000001A1"


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (extraction.extract_production_operations, sql.PRODUCTION_OPERATIONS_SQL),
        (extraction.extract_material_requirements, sql.MATERIAL_REQUIREMENTS_SQL),
        (extraction.extract_sales_backlog, sql.SALES_BACKLOG_SQL),
        (extraction.extract_needed_stock, sql.NEEDED_STOCK_SQL),
        (extraction.extract_open_purchases, sql.OPEN_PURCHASES_SQL),
        (extraction.extract_sales_invoices, sql.SALES_INVOICES_SQL),
        (extraction.extract_purchase_invoices, sql.PURCHASE_INVOICES_SQL),
        (
            extraction.extract_open_operations_with_sales,
            sql.OPEN_OPERATIONS_WITH_SALES_SQL,
        ),
    ],
    ids=by_name,
)
def test_extract_matches_reference_sql(check_against_sql, query, expected):
    check_against_sql(query, expected)


def test_empty_result_preserves_existing_table_and_is_logged(
    spark, make_lake, warehouse
):
    populated_lake = make_lake(
        tfacr200=make_records("ninv vaty", (1, 2020), (1, 2020), (2, 2019))
    )
    extraction.extract_sales_invoices(spark, populated_lake.path, warehouse.path)
    extraction.extract_sales_invoices(spark, make_lake().path, warehouse.path)

    assert_rows(
        warehouse.table("LNInvoices").read().select("inv_number", "business_partner"),
        (1, None),
        (1, None),
    )
    assert_rows(
        SyncLog(warehouse).read().drop("LastSync"), ("planning_invoices", "SUCCESS", 0)
    )


def test_order_without_open_operations_gets_placeholder(make_lake):
    lake = make_lake(
        tisfc001=make_records(
            "pdno mitm osta rdld qrdr qdlv",
            ("SFC1", PROJECT, 70, "2023-01-01 00:01", 10, 4),
        ),
        tisfc010=make_records("pdno opno opst", ("SFC1", 30, 6)),
        tcibd001=make_records("item", (PROJECT,)),
    )
    columns = [
        "OpNo",
        "ResourceGroup",
        "Operation",
        "RemainingQuantity",
        "MoveTime",
        "Drawing",
        "Status",
    ]
    assert_rows(
        production.production_operations(lake).select(*columns),
        (10, "999", "Поръчка без операции", 6, 0, "A1", None),
    )


def test_due_date_falls_back_to_requested_date_only_when_confirmed_date_is_epoch(
    make_lake,
):
    dates = [("unset", "1970-01-01"), ("null", None), ("confirmed", "2024-06-01")]
    lake = make_lake(
        tisfc001=make_records(
            "pdno cdld", *dates, mitm="A", osta=10, rdld="2024-05-01"
        ),
        tcibd001=make_records("item", ("A",)),
    )
    assert_rows(
        production.production_operations(lake).select(
            "OrderNo", "DueDate", "ConfirmedDeliveryDateFromLN"
        ),
        ("unset", parse_timestamp("2024-05-01"), 0),
        ("null", None, 1),
        ("confirmed", parse_timestamp("2024-06-01"), 1),
    )


def test_requirement_description_uses_product_for_actual_and_material_for_planned(
    make_lake,
):
    lake = make_lake(
        tisfc001=make_records("pdno mitm osta", ("SFC1", "A", 10)),
        ticst001=make_records(
            "sitm ques",
            ("B", "1.01"),
            ("B", "1.02"),
            (" A", 9),
            pdno="SFC1",
            qucs=1,
            opno=0,
        ),
        cprrp010=make_records(
            "orno sitm kotr qana opno", ("P1", "   B", 2, 5, 0), ("P2", "B", 1, 5, 0)
        ),
        tcibd001=make_records("item dsca_bg_bg", ("A", "product"), ("B", "material")),
    )
    assert_rows(
        materials.material_requirements(lake).select(
            "OrderNo", "RequiredMaterial", "OpNo", "RequiredQuantity"
        ),
        ("SFC1", "product", 10, Decimal("0.02")),
        ("P1", "material", 0, 5),
    )


def test_sales_backlog_aggregates_deliveries_and_reports_stock_for_prefixed_items(
    make_lake,
):
    lake = make_lake(
        tdsls400=make_records("orno ofbp hdst", ("S1", "P1", 29)),
        tdsls401=make_records(
            "pono item qidl",
            (10, PROJECT, 3),
            (10, PROJECT, 4),
            (20, STANDARD, 0),
            orno="S1",
            qoor=10,
        ),
        tccom100=make_records("bpid", ("P1",)),
        tcibd001=make_records("item", (PROJECT,), (STANDARD,)),
        whinr140=make_records(
            "item cwar qhnd",
            (PROJECT, "1", 5),
            (PROJECT, "1", -2),
            (PROJECT, "01", 9),
            (STANDARD, "1", 7),
        ),
    )
    columns = ["PoNo", "Quantity", "Stock"]
    assert_rows(
        commerce.sales_backlog(lake).select(*columns), (10, 3, 3), (20, 10, None)
    )
    assert_rows(
        commerce.sales_backlog(lake, stock_of_standard_items=True).select(*columns),
        (10, 3, 3),
        (20, 10, 7),
    )


@pytest.fixture
def purchasing(make_lake):
    """Return a lake where material A is required by an open operation, and B only by a blocked one."""
    return make_lake(
        tisfc010=make_records("pdno opst", ("open", 5), ("blocked", 6)),
        ticst001=make_records(
            "pdno sitm", ("open", "A"), ("open", "A"), ("blocked", "B"), ques=2, qucs=0
        ),
        tcibd001=make_records("item", ("A",), ("B",), cuni="kg"),
        tcibd003=make_records("item unit conv", ("A", "g", "0.000001")),
        whinr140=make_records("item qhnd", ("A", 5), ("A", -2), ("B", 1), cwar="1"),
        tdpur400=make_records("orno hdst", ("0123456789X", 24)),
        tdpur401=make_records(
            "pono item cuqp ddtb",
            *(
                (1, "A", "kg", "2024-01-01"),
                (2, "A", "g", "2026-01-01"),
                (3, "A", "m", None),
                (4, "B", "kg", None),
            ),
            orno="0123456789X",
            qoor=3,
            qidl="0.5",
        ),
    )


def test_needed_stock_includes_blocked_operations_and_excludes_negative_lots(
    purchasing,
):
    assert_rows(
        materials.needed_stock(purchasing).select("PartNo", "Quantity"),
        ("A", 5),
        ("B", 1),
    )


def test_open_purchases_converts_to_stock_units_and_clamps_past_delivery_dates(
    purchasing,
):
    assert_rows(
        materials.open_purchases(purchasing, now=parse_timestamp("2025-03-01")).select(
            "OrderNo", "Quantity", "DeliveryDate"
        ),
        ("0123456789_1", Decimal("2.5"), parse_timestamp("2025-03-01")),
        ("0123456789_2", Decimal("0.000003"), parse_timestamp("2026-01-01")),
        ("0123456789_3", None, None),
    )


def test_purchase_invoices_keeps_rows_with_missing_order_or_supplier(make_lake):
    lake = make_lake(
        tfacp256=make_records(
            "orno", ("known",), ("no supplier",), ("no order",), ityp="F02", apry=2021
        ),
        tdpur400=make_records("orno otbp", ("known", "P1"), ("no supplier", "P2")),
        tccom100=make_records("bpid", ("P1",)),
    )
    invoices_df = commerce.purchase_invoices(lake).select("order_num", "bp_id")
    assert_rows(invoices_df, ("known", "P1"), ("no supplier", None), ("no order", None))


def test_open_operation_has_one_row_per_partner_code_with_max_sales_reference(
    make_lake,
):
    lake = make_lake(
        tisfc001=make_records("pdno", ("SFC1",), ("no operations",), mitm=PROJECT),
        tisfc010=make_records("pdno opst", ("SFC1", 6), ("SFC1", 7)),
        tcibd001=make_records("item", (STANDARD,)),
        tcibd004=make_records("aitc_bg_bg", ("x",), ("y",), ("y",), item=STANDARD),
        tdsls401=make_records("item corn_bg_bg", (PROJECT, "A"), (f" {PROJECT} ", "B")),
    )
    operations_df = production.open_operations_with_sales(lake).select(
        "OrderNo", "corn_bg_bg", "aitc_bg_bg"
    )
    assert_rows(operations_df, ("SFC1", "B", "x"), ("SFC1", "B", "y"))
