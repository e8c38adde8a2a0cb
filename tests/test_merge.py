"""Tests for deduplication by key and upserts, checked against pure-Python reference implementations."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakemill.operators.latest import get_latest_per_key
from lakemill.operators.merge import upsert
from tests.support.compare import assert_rows

SCHEMA = "key string, amount int, version int"

keys = st.sampled_from([None, "", "a", "A", "a "])
numbers = st.none() | st.integers(-1, 1)
rows = st.tuples(keys, numbers, numbers)
batches = st.lists(rows, unique_by=lambda row: row[0])
fast_settings = settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def rank(row):
    _, amount, version = row
    return [(value is not None, value) for value in (version, amount)]


@fast_settings
@given(versions=st.lists(rows, min_size=10), num_partitions=st.integers(1, 4))
def test_latest_per_key_is_independent_of_partitioning(frame, versions, num_partitions):
    expected_by_key = {row[0]: row for row in sorted(versions, key=rank)}
    latest_df = get_latest_per_key(
        frame(SCHEMA, *versions).repartition(num_partitions), ["key"], ["version"]
    )
    assert_rows(latest_df, *expected_by_key.values())


@fast_settings
@given(change_sets=st.lists(batches, min_size=2, max_size=4), nulls_match=st.booleans())
def test_upsert_replaces_matched_rows_for_each_batch(frame, change_sets, nulls_match):
    expected = []
    for batch in change_sets:
        matched_keys = {key for key, *_ in batch if nulls_match or key is not None}
        expected = [row for row in expected if row[0] not in matched_keys] + batch

    merged_df, *change_dfs = (frame(SCHEMA, *batch) for batch in change_sets)
    for batch in change_dfs:
        merged_df = upsert(merged_df, batch, ["key"], nulls_match=nulls_match)
    assert_rows(merged_df, *expected)


@fast_settings
@given(target_rows=batches, batch=batches)
def test_null_safe_upsert_is_idempotent(frame, target_rows, batch):
    merged_df = frame(SCHEMA, *target_rows)
    for _ in range(2):
        merged_df = upsert(merged_df, frame(SCHEMA, *batch), ["key"], nulls_match=True)
    assert_rows(merged_df, *{row[0]: row for row in target_rows + batch}.values())


def test_upsert_updates_all_target_rows_with_duplicate_key(frame):
    target_df = frame(
        "key string, amount int, note string", ("a", 1, "first"), ("a", 2, "second")
    )
    merged_df = upsert(
        target_df, frame("key string, amount int", ("a", None), ("b", 3)), ["key"]
    )
    assert_rows(merged_df, ("a", None, "first"), ("a", None, "second"), ("b", 3, None))


def test_upsert_rejects_columns_missing_from_target(frame):
    with pytest.raises(ValueError, match="no column version"):
        upsert(frame("key string, amount int"), frame(SCHEMA), ["key"])
