"""End-to-end tests for the pipeline from raw documents to packed sequences."""

from __future__ import annotations

import pytest

import corpus_pipeline
from lakemill.llm.steps import store
from tests.llm.brute_force import encode_text
from tests.support.compare import assert_rows, to_multiset

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def write_corpus(table, tmp_path):
    def write(texts, labels):
        rows = [
            (doc_id, text, None, "big" if (doc_id or 0) % 5 else None, len(text or ""))
            for doc_id, text in texts
        ]
        table(rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        table(labels, "doc_id long, quality int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_processes_previous_stage_output(spark, write_corpus, prose):
    clean = {doc_id: " ".join(prose(200)) for doc_id in range(100)}
    # The low-quality documents are synthetic.
    low_quality = {
        doc_id: " ".join(f"{word}###" for word in prose(200))
        for doc_id in range(100, 140)
    }
    unique_prefix = " ".join(prose(150)) + "\n"
    duplicates = {
        201: clean[1],
        202: clean[2] + " postscript",
        203: unique_prefix + " ".join(clean[3].split()[:60]),
    }
    duplicates[204] = " ".join(clean[4].split()[:80])
    edge_cases = [(300, None), (301, ""), (None, clean[5]), (6, clean[6])]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    corpus_dir = write_corpus(
        [*(clean | low_quality | duplicates).items(), *edge_cases], labels
    )

    outputs = {}
    df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    schema = df.schema
    for stage_name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        df = store(stage(spark, df, corpus_dir))
        outputs[stage_name] = df.collect()

    def get_texts(stage_name):
        return {row.doc_id: row.text for row in outputs[stage_name] if row.text}

    assert get_texts("quality") == clean | duplicates | {None: clean[5]}
    assert get_texts("near_duplicates") == clean | {
        203: duplicates[203],
        204: duplicates[204],
    }
    assert get_texts("repeated_passages") == clean | {203: unique_prefix}
    assert all(
        row.n_chars == len(row.text) for row in outputs["repeated_passages"] if row.text
    )

    mixed_rows = [row for row in outputs["mixing"] if row.text]
    assert get_texts("mixing").items() <= get_texts("repeated_passages").items()
    assert sum(row.source == "big" for row in mixed_rows) / len(
        mixed_rows
    ) == pytest.approx(5 / 7, abs=0.02)

    reassembled = {}
    for piece in sorted(outputs["packing"], key=lambda piece: piece.start):
        reassembled[piece.doc_id, piece.copy] = (
            reassembled.get((piece.doc_id, piece.copy), b"") + piece.ids
        )
    expected = (
        (row.doc_id, encode_text(row.text, 0).tobytes()) for row in outputs["mixing"]
    )
    assert to_multiset(
        (doc_id, token_ids) for (doc_id, _), token_ids in reassembled.items()
    ) == to_multiset(expected)
    assert to_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_multiset(
        outputs["packing"]
    )


def test_handles_empty_corpus(spark, write_corpus):
    assert_rows(corpus_pipeline.run(spark, write_corpus([], [])))
