"""Tests for ordered scans, as-of joins and interval overlaps against brute-force reference results."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from lakemill.operators.history import build_scd2_history
from lakemill.operators.intervals import find_overlapping_pairs
from lakemill.operators.sequences import (
    as_of_join,
    partition_by_range,
    with_descending_rank,
)
from tests.support.compare import assert_rows
from tests.support.lakes import parse_timestamp

SKEWED_KEYS = ["hot"] * 5 + ["cold", "", None]


@pytest.fixture(params=["one range", "many ranges"])
def ranges(request, configure):
    """Run with AQE partition coalescing on and off, since it merges small inputs into one range partition."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": str(
                request.param == "one range"
            )
        }
    )
    return request.param


@pytest.fixture
def chance():
    return random.Random(7)


def test_scans_cover_exactly_the_preceding_or_following_rows_per_key(
    frame, chance, ranges
):
    # The long run of nulls forces values to be carried across all-null partitions.
    values = [
        None if 30 < position < 80 else chance.choice([None, -5, 1, 2, 9])
        for position in range(120)
    ]
    rows = [
        (chance.choice(SKEWED_KEYS), position, value)
        for position, value in enumerate(values)
    ]
    expected = []
    for key, position, value in rows:
        preceding = [v for k, _, v in rows[:position] if k == key and v is not None]
        following = [
            v for k, _, v in rows[position + 1 :] if k == key and v is not None
        ]
        adjacent_values = (
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding),
                max(preceding, default=None),
                *adjacent_values,
            )
        )

    partitioned, value = partition_by_range(
        frame("key string, place int, value int", *rows), ["key"], ["place"]
    ), F.col("value")
    scanned = partitioned.with_sum_before("sum", value).with_max_before("max", value)
    assert (partitioned.boundary_keys is None) == (ranges == "one range")
    assert_rows(
        scanned.with_previous("previous", value).with_next("next", value).rows,
        *expected,
    )


def test_scan_without_key_columns_spans_all_rows(spark, ranges):
    scanned = partition_by_range(spark.range(50), [], ["id"]).with_sum_before(
        "ahead", F.lit(1)
    )
    assert_rows(scanned.rows, *((i, i) for i in range(50)))


def test_scan_of_empty_input_returns_no_rows(frame):
    assert_rows(
        partition_by_range(frame("place int"), [], ["place"])
        .with_sum_before("sum", F.col("place"))
        .rows
    )


def test_as_of_join_matches_latest_entry_at_or_before_each_row(frame, chance, ranges):
    timestamps = [None, *range(30)]
    events = [
        (chance.choice(SKEWED_KEYS), chance.choice(timestamps)) for _ in range(100)
    ]
    history = {
        (chance.choice(SKEWED_KEYS), chance.choice(timestamps)): chance.choice(
            [None, 1, 2]
        )
        for _ in range(15)
    }

    def lookup_as_of(key, event_time):
        candidates = [
            (valid_from, v)
            for (k, valid_from), v in history.items()
            if None not in (k, valid_from, event_time) and k == key
        ]
        return max(
            (entry for entry in candidates if entry[0] <= event_time),
            default=(None, None),
        )

    joined_df = as_of_join(
        frame("key string, moment int", *events),
        frame(
            "key string, since int, price int",
            *((*entry, price) for entry, price in history.items()),
        ),
        ["key"],
        at="moment",
        since="since",
    )
    assert_rows(joined_df, *((*event, *lookup_as_of(*event)) for event in events))


def test_tied_rows_share_a_rank(frame, chance, ranges):
    rows = [(chance.choice(SKEWED_KEYS), chance.randrange(-10, 10)) for _ in range(80)]
    ranked_df = with_descending_rank(
        frame("key string, spend int", *rows), ["key"], "spend", "rank"
    )
    assert_rows(
        ranked_df,
        *(
            (key, spend, 1 + sum(k == key and s > spend for k, s in rows))
            for key, spend in rows
        ),
    )


def test_scd2_opens_periods_only_on_change_using_null_safe_equality(frame, ranges):
    versions = [
        (1, None),
        (2, None),
        (3, 5),
        (3, 7),
        (3, 7),
        (4, 7),
        (5, None),
        (None, 9),
    ]
    versions_df = frame(
        "key string, version int, status int",
        *(("a", *version) for version in versions),
        (None, 1, 1),
    )
    assert_rows(
        build_scd2_history(versions_df, ["key"], "version", ["status"]),
        ("a", 1, 3, None, False),
        ("a", 3, 5, 7, False),
        ("a", 5, None, None, True),
    )


def test_finds_overlaps_of_any_length_once_and_excludes_adjacent_intervals(
    frame, chance
):
    durations = [
        timedelta(microseconds=1),
        *[timedelta(hours=1), timedelta(hours=2)] * 5,
        timedelta(days=30),
    ]
    start_times = [
        parse_timestamp("1969-12-30") + timedelta(hours=chance.randrange(100))
        for _ in range(120)
    ]
    intervals = [
        (chance.choice("aab"), n, start, start + chance.choice(durations))
        for n, start in enumerate(start_times)
    ]
    intervals.append(
        ("a", -1, parse_timestamp("1900-01-01"), parse_timestamp("9999-12-31"))
    )
    expected = [
        (interval_id, other_id)
        for (key, interval_id, start, end), (
            other_key,
            other_id,
            other_start,
            _,
        ) in permutations(intervals, 2)
        if key == other_key
        and (start, interval_id) < (other_start, other_id)
        and other_start < end
    ]

    intervals_df = frame(
        "key string, number int, start timestamp_ntz, end timestamp_ntz", *intervals
    )
    pairs_df = find_overlapping_pairs(intervals_df, ["key"], "number", "start", "end")
    assert_rows(pairs_df.select("earlier.number", "later.number"), *expected)
