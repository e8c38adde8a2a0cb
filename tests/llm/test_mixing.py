"""Tests for mixing sources to target weights."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from lakemill.llm import jobs, mixing
from lakemill.llm.mixing import mix_documents, plan_mix
from tests.llm.brute_force import split_words
from tests.support.compare import assert_rows, to_multiset, run_sql
from tests.support.plans import plan_of

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes, budget):
    """Return each source's target word count, iteratively redistributing the excess from capped sources."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    capped_targets = {}
    while weights:
        rate = (budget - sum(capped_targets.values())) / sum(weights.values())
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if weight * rate > 3 * sizes[source]
        ]
        if not sources_over_cap:
            break
        capped_targets |= {
            source: 3 * sizes[source]
            for source in sources_over_cap
            if weights.pop(source)
        }
    return capped_targets | {
        source: weight * rate for source, weight in weights.items()
    }


def assert_valid_mix(plan, rows, budget_share=1.0):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    for row in plan:
        rows_by_source[row.source].append(row)
    assert to_multiset((row.doc_id, row.size) for row in plan) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in compute_expected_targets(
        sizes, budget_share * sizes.total()
    ).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )


@pytest.fixture
def rows():
    """Return skewed rows: a hot source, small capped ones, one with no words, and names testing code point order."""
    rng = random.Random(7)
    counts = {
        "hot": 6000,
        "Zed": 40,
        "": 900,
        None: 700,
        "\U0001f529": 300,
        "Ａ": 5,
        "é": 1500,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = ("w\t\x0b w\xa0w\n" * rng.randrange(30) for _ in sources)
    edge_cases = [(-1, None, "silent"), (-2, "long " * 20_000, "hot"), (None, "a", "")]
    return [*zip(range(len(sources)), texts, sources), *edge_cases]


def test_job_meets_targets_without_python_udfs_or_sorts(spark, sample_lake_dir):
    plan_df = jobs.source_mix(spark, sample_lake_dir)
    assert_valid_mix(
        plan_df.collect(),
        run_sql(sample_lake_dir, "SELECT doc_id, text, source FROM documents")[1],
    )
    assert not [
        name for name in ("Python", "Arrow", "Sort") if name in plan_of(plan_df)
    ]


def test_copy_counts_are_monotonic_in_budget(table, rows):
    plans = {
        share: plan_mix(table(rows, DOCUMENTS_SCHEMA), budget_share=share).collect()
        for share in (0.4, 1.0, 5.0)
    }
    for share, plan in plans.items():
        assert_valid_mix(plan, rows, share)
    small_mix, medium_mix, large_mix = (
        {row.doc_id: row.copies for row in plan} for plan in plans.values()
    )
    assert all(
        small_mix[doc_id] <= medium_mix[doc_id] <= large_mix[doc_id]
        for doc_id in medium_mix
    )


def test_mix_matches_plan_regardless_of_partitioning(
    table, rows, configure, monkeypatch
):
    documents_df = table([*rows, *rows[:50]], DOCUMENTS_SCHEMA)
    plan = plan_mix(documents_df).collect()
    monkeypatch.setattr(mixing, "LARGEST_BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    mixed_df = mix_documents(documents_df.repartition(5))

    assert mixed_df.columns == documents_df.columns
    expected = ((row.doc_id, "extra") for row in plan for _ in range(row.copies))
    assert_rows(mixed_df.select("doc_id", "copies"), *expected)


@pytest.mark.parametrize("wordless", [[], [(1, None, None), (2, " ", "a")]])
def test_samples_nothing_when_input_has_no_words(table, wordless):
    plan_df = plan_mix(table(wordless, DOCUMENTS_SCHEMA))
    assert_rows(
        plan_df.select("doc_id", "target", "taken"),
        *((row[0], 0.0, 0) for row in wordless),
    )
