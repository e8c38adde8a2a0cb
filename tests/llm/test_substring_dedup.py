"""Tests for word-level substring deduplication."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemill.llm import jobs, sql, substring_dedup
from lakemill.llm.substring_dedup import remove_repeated_passages
from lakemill.llm.suffix_automaton import SuffixAutomaton, build_automaton
from tests.llm.brute_force import flag_repeated_symbols, split_words
from tests.support.compare import assert_matches_sql, assert_rows, to_multiset


def assert_matches_brute_force(table, rows, min_words, **settings):
    duplicate_masks = flag_repeated_symbols(
        [(doc_id, split_words(text)) for doc_id, text in rows], min_words
    )
    expected = []
    for doc_id, text in rows:
        mask = duplicate_masks[doc_id, split_words(text)]
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                [word for word, is_dup in zip(split_words(text), mask) if not is_dup],
            )
        )
    result = remove_repeated_passages(table(rows), min_words, **settings).collect()

    assert any(0 < num_removed < num_words for _, num_words, num_removed, _ in expected)
    assert to_multiset(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ) == to_multiset(expected)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("ab", max_size=12), max_size=5),
    st.text("abc", max_size=20),
    st.integers(0, 5),
)
def test_matching_statistics_count_only_earlier_documents(
    references, query, query_doc_id
):
    serialized = build_automaton(
        [(doc_id, " ".join(text).encode()) for doc_id, text in enumerate(references)][
            ::-1
        ]
    )
    expected = [
        max(
            size
            for size in range(end + 1)
            if query[end - size : end] in "|".join(references[:query_doc_id])
        )
        for end in range(1, len(query) + 1)
    ]
    assert (
        SuffixAutomaton(serialized[0]).matching_statistics(
            list(map(str.encode, query)), query_doc_id
        )
        == expected
    )


def test_job_matches_reference_sql(spark, sample_lake_dir):
    digests_df = jobs.repeated_passages(spark, sample_lake_dir)
    assert assert_matches_sql(digests_df, sample_lake_dir, sql.REPEATED_PASSAGES_SQL)


def test_removes_overlapping_duplicates_across_shards_and_bundles(table, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUNDLE_BYTES", 300)
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(40))))
        for doc_id in range(-60, 60)
    ]
    assert_matches_brute_force(table, rows, min_words=7, shard_bytes=200)


def test_min_words_threshold_is_exact_in_long_text(table, prose):
    original = prose(120_000)
    shared_passage = prose(60)
    rows = [
        (1, original),
        (2, prose(9) + original[-50:] + prose(9)),
        (3, prose(9) + original[:49] + prose(9)),
    ]
    rows += [
        (4, original[1:] + ["end"]),
        (0, prose(70) * 2),
        *((10 + n, prose(3) + shared_passage) for n in range(300)),
    ]
    assert_matches_brute_force(
        table, [(doc_id, " ".join(words)) for doc_id, words in rows], min_words=50
    )


def test_handles_edge_case_rows(table):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\ta  b\nc \n y\n"),
        (2, "q a b"),
        (3, None),
        (4, ""),
        (None, "a b c"),
    ]
    result_df = remove_repeated_passages(table([*rows, (5, "A b c")]), min_words=3)
    assert_rows(
        result_df.select(
            "doc_id", "text", "n_words", "n_removed", "removed_spans", "spans"
        ),
        *[(1, "a b c", 3, 0, [], "extra")] * 2,
        (2, "x\ty\n", 5, 3, [(2, 8)], "extra"),
        (2, "q a b", 3, 0, [], "extra"),
        (3, None, 0, 0, [], "extra"),
        (4, "", 0, 0, [], "extra"),
        (None, "a b c", 3, 0, [], "extra"),
        (5, "A b c", 3, 0, [], "extra"),
    )


def test_handles_empty_input(table):
    assert_rows(remove_repeated_passages(table([])))


def test_rejects_zero_min_words(table):
    with pytest.raises(ValueError, match="min_words"):
        remove_repeated_passages(table([]), min_words=0)
