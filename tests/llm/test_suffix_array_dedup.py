"""Tests for byte-level substring deduplication using suffix arrays."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemill.llm import jobs, suffix_array_dedup
from lakemill.llm.multikey_quicksort import rank_suffixes
from lakemill.llm.suffix_array_dedup import remove_repeated_bytes
from tests.llm.brute_force import flag_repeated_symbols
from tests.support.compare import assert_rows, to_multiset, run_sql


def brute_force_dedup(rows, min_bytes):
    """Return the ID, retained bytes and number of removed spans for each document."""
    duplicate_masks = flag_repeated_symbols(
        [(doc_id, text.encode()) for doc_id, text in rows], min_bytes
    )
    return [
        (
            doc_id,
            bytes(byte for byte, is_dup in zip(text, mask) if not is_dup),
            sum(is_dup for is_dup, _ in groupby(mask)),
        )
        for (doc_id, text), mask in duplicate_masks.items()
    ]


def assert_matches_brute_force(table, rows, min_bytes, **settings):
    result_df = remove_repeated_bytes(table(rows), min_bytes, **settings)
    assert_rows(
        result_df.selectExpr("doc_id", "kept_bytes", "size(removed_spans)"),
        *brute_force_dedup(rows, min_bytes),
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 255]), max_size=200).map(bytes),
    st.integers(1, 30),
)
def test_rank_equals_number_of_smaller_suffixes(data, length):
    prefixes = [data[start : start + length] for start in range(len(data) - length + 1)]
    ranks = rank_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(prefixes)), length
    )
    assert ranks.tolist() == [
        sum(other < prefix for other in prefixes) for prefix in prefixes
    ]


def test_job_matches_brute_force(spark, sample_lake_dir):
    texts = dict(run_sql(sample_lake_dir, "SELECT doc_id, text FROM documents")[1])
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            len(texts[doc_id].encode()) - len(kept_bytes),
            num_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, num_spans in brute_force_dedup(texts.items(), 50)
    ]
    assert to_multiset(jobs.repeated_bytes(spark, sample_lake_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("min_bytes", "letters"), [(3, "abcdefghijklя\0"), (13, "a\0")]
)
def test_removes_overlapping_duplicates_across_buckets(table, min_bytes, letters):
    rng = random.Random(3)
    rows = [
        (doc_id, "".join(rng.choices(letters, k=rng.randrange(80))))
        for doc_id in range(-60, 60)
    ]
    assert_matches_brute_force(table, rows, min_bytes, bucket_runs=32)


@pytest.fixture
def crowd(prose):
    """Return documents with a common passage, partly shared context and a trailing run of one character."""
    passage, endings = " ".join(prose(12)), prose(20)
    return [
        (doc_id, f"{prose(1)[0]}{passage}{endings[doc_id % 20]}{'z' * (doc_id % 90)}")
        for doc_id in range(400)
    ]


@pytest.mark.parametrize("sampled_suffixes", [10**6, 20_000])
def test_detects_duplicates_spanning_multiple_buckets(
    table, crowd, monkeypatch, sampled_suffixes
):
    monkeypatch.setattr(suffix_array_dedup, "MOST_SAMPLED_SUFFIXES", sampled_suffixes)
    assert_matches_brute_force(table, crowd, 50, bucket_runs=128)


def test_frequent_string_does_not_skew_buckets(table):
    rows = [
        (doc_id, 0, 0, b"one line of text that every single document repeats")
        for doc_id in range(5000)
    ]
    passages_df = table(rows, "doc_id long, variant_ int, start_ int, text binary")
    passages_df = passages_df.selectExpr(
        "doc_id", "variant_ AS variant", "start_ AS start", "text"
    )
    run_format = suffix_array_dedup._RunFormat(50)
    plan = suffix_array_dedup._plan_partitions(
        passages_df, run_format, suffixes=15_000, bucket_runs=500
    )

    (batch,) = pa.table(passages_df.toArrow()).combine_chunks().to_batches()
    buckets = map(
        plan.buckets_of,
        run_format.with_anchors_split(run_format.runs_of(batch), plan.crowded_anchors),
    )
    assert np.bincount(np.concatenate(list(buckets))).max() < 1000


def test_handles_long_text(table, prose):
    original = " ".join(prose(40_000))
    assert_matches_brute_force(
        table, [(1, original), (2, f"<{original[-50:]}>"), (3, original[7:] + "!")], 50
    )


def test_handles_edge_case_rows(table):
    rows = [
        (1, "abcdé"),
        (1, "abcdé"),
        (2, "-bcdè"),
        (2, "xyzxyzx"),
        (3, None),
        (4, ""),
        (None, "abcdé"),
    ]
    assert_rows(
        remove_repeated_bytes(table(rows), min_bytes=4).select(
            "doc_id", "kept_bytes", "removed_spans", "start"
        ),
        *[(1, "abcdé".encode(), [], "extra")] * 2,
        (2, b"-\xa8", [(1, 5)], "extra"),
        (2, b"xyzxyzx", [], "extra"),
        (3, b"", [], "extra"),
        (4, b"", [], "extra"),
        (None, "abcdé".encode(), [], "extra"),
    )


def test_handles_empty_input(table):
    assert_rows(remove_repeated_bytes(table([])))
