"""Tests for the quality classifier."""

from __future__ import annotations

import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakemill.llm import jobs
from lakemill.llm.network import fit_temperature, train_network
from lakemill.llm.quality import train_quality_model
from lakemill.llm.random_indexing import learn_word_vectors
from tests.support.compare import assert_rows, to_multiset

LABELS_SCHEMA = "doc_id long, quality int"


def test_holdout_accuracy_is_high_without_label_leakage(
    spark, sample_lake_dir, tmp_path
):
    documents_df, labels_df = (
        jobs.read_table(spark, sample_lake_dir, name)
        for name in ("documents", "labels")
    )
    scores = jobs.quality_scores(spark, sample_lake_dir).collect()
    labels = dict(labels_df.drop("toxic").collect())

    assert len(scores) == documents_df.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores)
    assert (
        mean(
            row.predicted == labels[row.doc_id]
            for row in scores
            if row.held_out and row.doc_id in labels
        )
        > 0.95
    )

    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents_df.select("doc_id", "text").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(jobs.quality_scores(spark, str(tmp_path))) == to_multiset(scores)


def test_words_with_same_context_have_same_vector(table):
    texts = [
        "the cat eats",
        "the dog eats",
        "1999 ### $$$$$$$",
        "one tax rises sharply",
    ]
    vectors = learn_word_vectors(table(list(enumerate(texts))))
    cat, dog, tax = vectors.pool(pa.array(["cat", "dog", "tax"]))
    assert np.allclose(cat, dog) and not np.allclose(cat, tax)


def test_pooling_does_not_truncate_long_text(table):
    vectors = learn_word_vectors(table([(1, "one 2 one")]))
    word_vec, digit_vec, mixed_vec = vectors.pool(
        pa.array(["one", "2", "one " * 30_000 + "2 " * 10_000])
    )
    dim = vectors.table.shape[1]
    assert np.allclose(
        mixed_vec[: 2 * dim], (0.75 * word_vec + 0.25 * digit_vec)[: 2 * dim], atol=1e-4
    )
    assert np.allclose(
        mixed_vec[2 * dim :], np.abs(word_vec - digit_vec)[:dim] / 40_000
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(3000, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    network = train_network(features[:2000], labels[:2000])
    assert (
        np.mean((network.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.95
    )


def test_probabilities_are_independent_of_batch_size():
    features = np.random.default_rng(3).normal(size=(203, 96)).astype(np.float32)
    network = train_network(features, (features[:, 0] > 0).astype(int))
    expected = network.probabilities(features).tolist()
    for num_batches in (2, 29, len(features)):
        actual = np.concatenate(
            [
                network.probabilities(batch)
                for batch in np.array_split(features, num_batches)
            ]
        )
        assert actual.tolist() == expected


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows(table, prose):
    # The low-quality documents are synthetic.
    rows = [
        (n, " ".join(prose(40) if n % 2 else [f"{word}$$$" for word in prose(40)]))
        for n in range(80)
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (None, " ".join(prose(50_000))),
        rows[1],
        (2, "another text"),
    ]
    labels = [
        *((n, n % 2) for n in range(80)),
        (3, 1),
        (4, 1),
        (5, None),
        (100, 7),
        (None, 0),
        (999, 0),
    ]
    documents_df = table(rows + edge_cases)
    model = train_quality_model(
        documents_df, table(labels, LABELS_SCHEMA), max_training_rows=60
    )
    scores = dict(
        table(edge_cases)
        .select("doc_id", model.score(documents_df.sparkSession, "text"))
        .collect()
    )

    assert 0 <= scores[100] == scores[101] <= 1 and scores[None] > 0.7
    filtered_df = model.keep_good(table(rows * 2), 0.7)
    assert filtered_df.columns == documents_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), *rows[1::2] * 2)


@pytest.mark.parametrize(
    ("rows", "score"), [([], 1 / 2), ([(1, "fine"), (2, "good")], 3 / 4)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, table, rows, score):
    model = train_quality_model(table(rows), table([(1, 1), (2, 1)], LABELS_SCHEMA))
    assert_rows(
        table([(1, "any"), (2, None)]).select(model.score(spark, "text")),
        (score,),
        (score,),
    )
    assert_rows(model.keep_good(table([]), 0.7))
