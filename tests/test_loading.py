"""Tests for loading fetched batches and landed files into tables. The corrupted values are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from lakemill.loading import bookings, columns, partial_updates, sql, staging
from lakemill.loading.files import load_text_files
from lakemill.sources.text_files import FILE_FORMAT_OPTIONS
from tests.support.compare import assert_rows, by_name

ITEMS_SCHEMA = "item string, wght decimal(19,6), cuni string"


def fetch(run_id, job, column_names, *cells):
    run_metadata = {
        "run_id": run_id,
        "job": job,
        "fetched_at": "2024-01-01",
        "outcome": "SUCCESS",
    }
    return {**run_metadata, "col_names": column_names, "cells": cells}


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (bookings.load_fetched_bookings, sql.TYPED_BOOKINGS_SQL),
        (bookings.shift_text_times, sql.SHIFTED_TEXT_TIMES_SQL),
        (columns.drop_duplicate_columns, sql.CELLS_OF_FIRST_COLUMNS_SQL),
        (columns.fetched_schema_drift, sql.SCHEMA_DRIFT_SQL),
        (partial_updates.upsert_fetched_items, sql.FETCHED_ITEMS_SQL),
        (staging.stage_rows_as_text, sql.INVOICES_AS_TEXT_SQL),
    ],
    ids=by_name,
)
def test_job_matches_reference_sql(check_against_sql, query, expected):
    check_against_sql(query, expected)


def test_invalid_bookings_are_quarantined_with_raw_values(spark, make_lake, warehouse):
    cells = [["1", "1.5"], ["2"], ["+3", "1.5"], ["4", "1,5"], None]
    lake = make_lake(
        fetch_batches=[fetch(1, "tbptmm120", [" SequenceNumber", "hrea"], *cells)]
    )
    bookings.load_fetched_bookings(spark, lake.path, warehouse.path)

    assert_rows(
        warehouse.table("fetched_bookings").read(),
        (1, 1, 1, None, Decimal("1.5"), None),
    )
    assert_rows(
        warehouse.table("fetched_bookings_quarantine")
        .read()
        .select("verdict", "raw_cells"),
        *zip(["bad_shape", "no_key", "bad_value", "bad_shape"], cells[1:], strict=True),
    )


def test_dropped_column_names_are_reported_per_run(spark, make_lake, warehouse):
    batches = [
        fetch(1, "job", ["Item", "qty", "ITEM\t", None], ["a", "1", "b", "c"]),
        fetch(2, "job", ["item"]),
    ]
    cells_df = columns.drop_duplicate_columns(
        spark, make_lake(fetch_batches=batches).path, warehouse.path
    )

    assert_rows(cells_df, (1, 1, 1, "Item", "a"), (1, 1, 2, "qty", "1"))
    assert_rows(warehouse.table("dropped_columns").read(), (1, "job", ["ITEM\t", None]))


def test_partial_upsert_updates_only_supplied_columns(spark, make_lake, warehouse):
    first_batch = fetch(
        1, "tcibd001", ["item", "cuni", "citg"], ["A", "kg", "301"], ["B", "kg", "302"]
    )
    second_batch = fetch(
        2, "tcibd001", ["CUNI", "item"], ["", "A"], ["m", "C"], ["m", ""]
    )
    for batch in (first_batch, second_batch):
        items_df = partial_updates.upsert_fetched_items(
            spark, make_lake(fetch_batches=[batch]).path, warehouse.path
        )

    assert_rows(
        items_df.select("item", "cuni", "citg"),
        ("A", None, "301"),
        ("B", "kg", "302"),
        ("C", "m", None),
    )
    assert_rows(
        warehouse.table("fetched_items_without_key").read().select("run_id", "row_no"),
        (2, 3),
    )


@pytest.mark.parametrize("file_format", FILE_FORMAT_OPTIONS)
def test_strings_round_trip_through_text_files(frame, warehouse, tmp_path, file_format):
    texts = [
        None,
        "",
        " 007 ",
        "a,b",
        '"',
        'a\\"b\\',
        "a\r\nb\n",
        "\r",
        "#",
        "\ufeff",
        "null",
        "Вал \U0001f529",
    ]
    rows = [
        (text, Decimal("9999999999999.999999") if text else None, text)
        for text in texts
    ]
    frame(ITEMS_SCHEMA, *rows).write.save(
        str(tmp_path / "landed"), file_format, **FILE_FORMAT_OPTIONS[file_format]
    )

    loaded_df = load_text_files(
        {file_format: str(tmp_path / "landed")},
        StructType.fromDDL(ITEMS_SCHEMA),
        warehouse,
        "items",
    )
    assert_rows(loaded_df, *((file_format, *row, True) for row in rows))


def test_supports_lf_and_crlf_line_endings(warehouse, tmp_path):
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed/one.csv").write_bytes(
        b'item,wght,cuni\r\nA,1,kg\r\n"B\r\nb",2,\r\n'
    )
    (tmp_path / "landed/other.csv").write_bytes(b"item,wght,cuni\nC,3,m\n")
    loaded_df = load_text_files(
        {"csv": str(tmp_path / "landed")},
        StructType.fromDDL(ITEMS_SCHEMA),
        warehouse,
        "items",
    )
    assert_rows(
        loaded_df.drop("file_format"),
        ("A", 1, "kg", True),
        ("B\nb", 2, None, True),
        ("C", 3, "m", True),
    )


def test_supports_custom_csv_dialect(warehouse, tmp_path):
    (tmp_path / "items.csv").write_bytes(b"item;wght;cuni\r\nA,1;2;kg\r\n")
    paths_by_format = {"csv": str(tmp_path / "items.csv")}
    loaded_df = load_text_files(
        paths_by_format,
        StructType.fromDDL(ITEMS_SCHEMA),
        warehouse,
        "items",
        sep=";",
        lineSep="\r\n",
    )
    assert_rows(loaded_df, ("csv", "A,1", 2, "kg", True))


def test_malformed_records_are_quarantined_with_raw_text(warehouse, tmp_path):
    (tmp_path / "items.csv").write_text("item,wght,cuni\nA,1.5,kg\nB,n/a,kg\nC\n")
    (tmp_path / "items.json").write_text(
        '{"item": "D", "wght": "n/a", "cuni": "kg"}\n{"item": \n'
    )
    paths_by_format = {
        file_format: str(tmp_path / f"items.{file_format}")
        for file_format in FILE_FORMAT_OPTIONS
    }
    loaded_df = load_text_files(
        paths_by_format, StructType.fromDDL(ITEMS_SCHEMA), warehouse, "items"
    )

    rejected_df = loaded_df.where("NOT accepted").select("item", "wght", "cuni")
    assert_rows(
        rejected_df,
        ("B", None, "kg"),
        ("C", None, None),
        ("D", None, "kg"),
        (None, None, None),
    )
    assert_rows(warehouse.table("items").read(), ("csv", "A", Decimal("1.5"), "kg"))
    assert_rows(
        warehouse.table("items_quarantine").read(),
        ("csv", "B,n/a,kg"),
        ("csv", "C"),
        ("json", '{"item": "D", "wght": "n/a", "cuni": "kg"}'),
        ("json", '{"item": '),
    )
