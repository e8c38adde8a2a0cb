"""Tests for tokenization and for storing token IDs in bit or byte planes."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from lakemill.llm import jobs, token_files
from lakemill.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from lakemill.llm.token_files import read_token_files, write_token_files
from lakemill.llm.tokenization import encode_batches, tokenize, resolve_vocabulary_path
from tests.llm.brute_force import encode_text
from tests.support.compare import assert_rows, run_sql

FRAGMENTS = [
    *"a Z7.,'\n\t\r\0\x1c\x85\xa0 　é€я\U0001f529",
    " ",
    " ",
    "'ll",
    "word",
    "<|endoftext|>",
]
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    ((_, token_ids, offsets),) = encode_batches(
        [batch], resolve_vocabulary_path(), end_id=2
    )
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == [encode_text(text, 2).tolist() for text in texts]


def test_other_vocabulary_type_uses_full_text_tokenization(table):
    vocabulary_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, "Some  Words, cut\nelsewhere."), (None, None)]
    expected = (
        (doc_id, encode_text(text, 9, vocabulary_path).tobytes())
        for doc_id, text in rows
    )
    assert_rows(tokenize(table(rows), 9, vocabulary_path), *expected)


@deterministic_settings
@given(
    documents=st.lists(
        st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=20),
        min_size=1,
        max_size=6,
    ),
    layout=st.builds(PlaneLayout, st.integers(1, 20), st.sampled_from([1, 8])),
)
def test_reader_supports_random_access_by_document(documents, layout):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for i, token_ids in enumerate(documents):
        writer.add(
            np.array([-i]), np.array([len(token_ids)]), np.array(token_ids, "<u4")
        )
    writer.finish()
    reader = PlaneReader(pa.BufferReader(stream.getvalue()))

    assert reader.doc_ids.tolist() == [-i for i in range(len(documents))]
    assert [
        reader.read(*bounds).tolist()
        for bounds in zip(reader.offsets, reader.offsets[1:])
    ] == documents


def test_each_plane_stores_one_bit_or_byte_per_token():
    token_ids = np.array([0x0102, 0x0301], "<u4")
    assert PlaneLayout(plane_bits=8).to_planes(token_ids).tolist() == [
        [2, 1],
        [1, 3],
        [0, 0],
        [0, 0],
    ]
    assert PlaneLayout(plane_bits=1).to_planes(token_ids)[[0, 1, 8, 9], 0].tolist() == [
        0x40,
        0x80,
        0xC0,
        0x40,
    ]


def test_reader_rejects_incomplete_file():
    with pytest.raises(ValueError, match="not a complete"):
        PlaneReader(pa.BufferReader(b"\0" * 100))


def iter_expected_token_stream(rows, eos_id):
    offset = 0
    for doc_id, text in rows:
        token_ids = encode_text(text, eos_id)
        yield doc_id, offset, len(token_ids), token_ids.tobytes()
        offset += len(token_ids)


def test_job_round_trips_tokenizer_output(spark, sample_lake_dir):
    rows = run_sql(
        sample_lake_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )[1]
    expected = (
        (*metadata, zlib.crc32(token_ids))
        for *metadata, token_ids in iter_expected_token_stream(
            rows, jobs.TOKEN_FILE_EOS_ID
        )
    )
    assert_rows(jobs.stored_tokens(spark, sample_lake_dir), *expected)


def test_edge_case_rows_form_contiguous_stream_across_files(
    spark, table, prose, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = [
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, " ".join(prose(60_000))),
    ]
    rows += [(doc_id, " ".join(prose(9))) for doc_id in range(3, 60)]
    documents_df = table([(None, "left out"), *reversed(rows)])
    write_token_files(
        documents_df,
        str(tmp_path),
        7,
        layout=PlaneLayout(1000, plane_bits=1),
        file_tokens=100,
    )

    assert len(list(tmp_path.glob("*.planes"))) > 8
    assert_rows(
        read_token_files(spark, str(tmp_path)), *iter_expected_token_stream(rows, 7)
    )


def test_ignores_output_of_failed_task_attempts(spark, table, monkeypatch, tmp_path):
    def encode_then_fail_once(*args):
        yield from encode_batches(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(token_files, "encode_batches", encode_then_fail_once)
    write_token_files(table([(1, "a b"), (2, "c")]), str(tmp_path), 7, file_tokens=1)

    assert len(list(tmp_path.glob("*.planes"))) == 2
    assert_rows(
        read_token_files(spark, str(tmp_path)),
        *iter_expected_token_stream([(1, "a b"), (2, "c")], 7),
    )


def test_handles_empty_input(spark, table, tmp_path):
    write_token_files(table([]), str(tmp_path), 7)
    assert_rows(read_token_files(spark, str(tmp_path)))
