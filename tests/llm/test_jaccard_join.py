"""Tests for near-duplicate detection using Jaccard similarity of shingles."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import pytest

from lakemill.llm import components, jaccard_join, jobs, sql
from lakemill.llm.components import connected_components
from lakemill.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from tests.llm import brute_force
from tests.support.compare import assert_matches_sql, assert_rows


def apply_random_edits(rng, words, num_edits, vocabulary):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = rng.choices(
            vocabulary, k=rng.randrange(2)
        )
    return " ".join(words)


def test_job_matches_reference_sql(spark, sample_lake_dir):
    groups_df = jobs.duplicate_documents(spark, sample_lake_dir)
    assert assert_matches_sql(groups_df, sample_lake_dir, sql.DUPLICATE_DOCUMENTS_SQL)


@pytest.mark.parametrize(
    ("width", "percent", "pairs_per_entry"), [(5, 75, 48), (1, 75, 3), (2, 40, 8)]
)
def test_groups_match_brute_force_across_document_lengths(
    table, prose, monkeypatch, width, percent, pairs_per_entry
):
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_ENTRY", pairs_per_entry)
    monkeypatch.setattr(jaccard_join, "RECORDS_PER_BUCKET", 5000)
    rng, vocabulary = random.Random(4), prose(60)
    originals = [
        rng.choices(vocabulary, k=size) for size in (*range(1, 40, 2), 68, 132, 260)
    ]
    texts = [
        apply_random_edits(rng, words, rng.randrange(len(words) // 9 + 3), vocabulary)
        for words in originals * 15
    ]
    expected = brute_force.cluster_by_jaccard(dict(enumerate(texts)), width, percent)
    assert_rows(
        near_duplicate_groups(table(list(enumerate(texts))), width, percent), *expected
    )


def test_threshold_is_inclusive_across_size_bands_and_for_long_texts(table):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}-{i}" for i in range(num_shingles + 4))

    rows, expected = [], []
    for case_index, scale in enumerate([1, 5, 9, 20, 20_000]):
        base_id, sizes = 10 * case_index, [
            4 * scale,
            3 * scale,
            4 * scale,
            3 * scale - 1,
        ]
        rows += [
            (base_id + i, make_text(base_id + i // 2, size))
            for i, size in enumerate(sizes)
        ]
        expected += zip(
            range(base_id, base_id + 4),
            sizes,
            [base_id, base_id, base_id + 2, base_id + 3],
        )
    assert_rows(near_duplicate_groups(table(rows)), *expected)


def test_prunes_most_candidate_pairs_in_large_cluster(table, prose, monkeypatch):
    rng = random.Random(5)
    original = prose(100)
    vocabulary = prose(2000)
    texts = dict(
        enumerate(
            apply_random_edits(rng, original, rng.randrange(8), vocabulary)
            for _ in range(900)
        )
    )
    verify, pair_counts = jaccard_join._verified, []
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or verify(*args),
    )

    assert_rows(
        near_duplicate_groups(table(list(texts.items()))),
        *brute_force.cluster_by_jaccard(texts),
    )
    assert sum(pair_counts) < math.comb(len(texts), 2) / 10


def test_handles_edge_case_rows(table):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "One two"),
        (6, "one\tTWO "),
        (7, "one two three"),
    ]
    rows += [
        (8, "É"),
        (9, "é"),
        (10, "é"),
        (10, "é"),
        (11, "é"),
        (11, "b"),
        (None, "one two"),
    ]
    assert_rows(
        near_duplicate_groups(table(rows)),
        *((doc_id, 0, doc_id) for doc_id in (1, 2, 3, 4)),
        *[
            (5, 1, 5),
            (6, 1, 5),
            (7, 1, 7),
            (8, 1, 8),
            (9, 1, 9),
            (10, 1, 9),
            (11, 1, 9),
        ],
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(table):
    documents_df = table([(1, "a b"), (1, "a b"), (2, "A B"), (3, None), (None, "c")])
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text", "row"),
        (1, "a b", "extra"),
        (3, None, "extra"),
    )


def test_handles_empty_input(table):
    assert_rows(near_duplicate_groups(table([])))


def test_connected_components_merge_across_tasks(table, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    monkeypatch.setattr(components, "CONTRACTED_LINKS", 5)
    nodes = random.Random(6).sample(range(-150, 150), 300)
    edges = [*pairwise(nodes[:200]), *((nodes[200], leaf) for leaf in nodes[201:])]
    components_df = connected_components(
        table([*edges, (999, 999)], "a long, b long").select("a", "b")
    )
    assert_rows(
        components_df, *brute_force.find_connected_components(nodes, edges).items()
    )
