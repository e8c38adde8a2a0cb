"""Tests for the cleaning operators and the code, time and amount functions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from lakemill.functions import amounts, codes, times
from lakemill.operators import cleaning
from tests.support.compare import assert_rows
from tests.support.lakes import parse_timestamp


def test_drop_duplicate_columns_keeps_first_with_original_name(frame):
    df = frame("a int, b int, c int, d int", (1, 2, 3, 4)).toDF(
        "Item", "ITEM ", "q.ty", "Item"
    )
    cleaned_df = cleaning.drop_duplicate_columns(df)
    assert cleaned_df.columns == ["Item", "q.ty"]
    assert_rows(cleaned_df, (1, 3))


def test_empty_to_null_converts_only_empty_values(frame):
    df = frame(
        "text string, number decimal(19,6), ratio double, flag boolean",
        ("", 0, 0.0, False),
        (" ", -1, float("nan"), True),
        ("0", None, 0.5, None),
    )
    assert_rows(
        cleaning.empty_to_null(df),
        (None, None, None, None),
        (" ", -1, None, True),
        ("0", None, 0.5, None),
    )


def test_to_text_avoids_scientific_notation_and_truncates_to_milliseconds(frame):
    df = frame(
        "amount decimal(19,6), time timestamp_ntz",
        ("-0.000001", "2024-03-10 02:30:00.999999"),
        ("9999999999999.999999", "1969-12-31 23:59:59.5"),
        (0, "1970-01-01 00:00:00"),
        (None, None),
    )
    assert_rows(
        cleaning.to_text(df),
        ("-0.000001", "2024-03-10T02:30:00.999Z"),
        ("9999999999999.999999", "1969-12-31T23:59:59.500Z"),
        ("0.000000", "1970-01-01T00:00:00.000Z"),
        (None, None),
    )


def test_fill_defaults_fills_nulls_without_adding_columns(frame):
    assert_rows(
        cleaning.fill_defaults(frame("PlannedOrder int", (None,), (1,))), (0,), (1,)
    )
    assert_rows(cleaning.fill_defaults(frame("PlannedOrder string", (None,))), ("0",))
    assert cleaning.fill_defaults(frame("pdno string", (None,))).columns == ["pdno"]


def test_convert_to_plant_time_shifts_timestamps_and_preserves_unparseable_values(
    frame,
):
    conversions = {
        "2024-01-15 22:30:00": "2024-01-16T01:30:00.000Z",
        "2024-03-09T23:30:00.120Z": "2024-03-10T02:30:00.120Z",
        "2024-07-01T00:00:00+05:45": "2024-06-30T21:15:00.000Z",
        "2024-07-01T00:00:00-00:30": "2024-07-01T03:30:00.000Z",
        "1970-01-01 00:00:00": "1970-01-01T03:00:00.000Z",
    }
    unparseable = [
        None,
        "",
        "bad",
        "2024-01-15",
        "2023-02-29 10:00:00",
        "2024-01-15 24:00:00",
        "2024-01-15 22:30:00\n",
    ]
    expected = [*conversions.items(), *((text, text) for text in unparseable)]
    df = frame("original string, time string", *((text, text) for text, _ in expected))
    assert_rows(cleaning.convert_to_plant_time(df, ["time"]), *expected)


def test_parses_item_code_components(frame):
    items_df = frame(
        "item string", ("         A1 ",), ("PRJ000001" + "Я" * 41,), ("",), (None,)
    )
    assert_rows(
        items_df.select(
            codes.part_number("item"),
            codes.drawing_number("item"),
            codes.has_prefix("item"),
        ),
        ("A1 ", "A1 ", False),
        ("PRJ000001" + "Я" * 41, "Я" * 40, True),
        ("", "", False),
        (None, None, None),
    )


def test_multiply_rounds_half_up_once(frame):
    factors_df = frame(
        "a decimal(19,6), b decimal(19,6)",
        *((a, "0.000001") for a in ("0.499999", "0.5", "-2.5")),
    )
    products_df = factors_df.select(amounts.multiply(F.col("a"), F.col("b")))
    assert_rows(products_df, (0,), (Decimal("0.000001"),), (Decimal("-0.000003"),))


def test_seconds_between_keeps_fractions_and_ignores_daylight_saving(frame):
    intervals_df = frame(
        "a timestamp_ntz, b timestamp_ntz",
        (
            parse_timestamp("2024-03-10 04:00"),
            parse_timestamp("2024-03-10 01:00:00.000001"),
        ),
    )
    assert_rows(
        intervals_df.select(times.seconds_between(F.col("a"), F.col("b"))),
        (Decimal("-10799.999999"),),
    )
