"""Tests for packing tokens into sequences."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemill.llm import jobs, packing
from lakemill.llm.differencing import (
    balance_windows,
    pack_windows,
    pack_windows_with_splitting,
)
from lakemill.llm.packing import assemble_sequences, pack_sequences
from lakemill.llm.tokenization import tokenize
from tests.llm.brute_force import encode_text
from tests.support.compare import assert_rows, to_multiset, run_sql


def check_sequence_lengths(pieces, capacity):
    """Assert that sequence IDs and offsets are contiguous and no sequence overflows, then return the lengths."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


def test_differencing_merges_most_unbalanced_partitions_first():
    lengths = [8, 7, 6, 5, 4]
    assert [load for load, _ in balance_windows(lengths, range(5), 2)] == [14, 16]
    assert [load for load, _ in balance_windows(lengths, range(5), 3)] == [8, 11, 11]


def test_window_count_increases_until_all_items_fit():
    assert len(pack_windows([6] * 10, 10)) == 10
    assert len(pack_windows([6, 4] * 10, 10)) == 10


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 40), max_size=80), st.sampled_from([0, 0.1, 1]))
def test_splitting_packs_each_token_once_within_capacity(lengths, max_slack):
    windows = pack_windows_with_splitting(lengths, 40, max_slack)
    positions = [
        (item, start + i)
        for window in windows
        for item, start, length in window
        for i in range(length)
    ]

    assert sorted(positions) == [
        (item, i) for item, length in enumerate(lengths) for i in range(length)
    ]
    assert all(0 < sum(part.length for part in window) <= 40 for window in windows)
    assert max_slack < 1 or sum(map(len, windows)) == len(lengths)


def test_job_packs_each_token_once_with_low_padding(spark, sample_lake_dir):
    rows = run_sql(sample_lake_dir, "SELECT doc_id, text FROM documents")[1]
    tokens_by_doc = {
        doc_id: encode_text(text, jobs.PACKING_EOS_ID) for doc_id, text in rows
    }
    pieces = jobs.packed_pieces(spark, sample_lake_dir).collect()
    packed_counts = Counter()
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
        packed_counts[piece.doc_id] += piece.length

    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert np.mean(check_sequence_lengths(pieces, 1024)) > 0.99 * 1024


@pytest.mark.parametrize("capacity", [1, 64])
def test_handles_edge_case_rows(table, prose, monkeypatch, capacity):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 8)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (None, "none either"),
        (3, " ".join(prose(40 * capacity))),
    ]
    rows += [(4, "same id, another text"), *[(4, "the same row")] * 20, (5, " a" * 63)]
    tokenized_df = tokenize(table(rows), end_id=0).selectExpr(
        "*", "'extra' AS row", "0 AS doc_tokens"
    )
    pieces = pack_sequences(tokenized_df, capacity).collect()
    reassembled = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        reassembled[piece.doc_id, piece.copy] += piece.ids

    assert check_sequence_lengths(pieces, capacity)
    expected = ((doc_id, encode_text(text, 0).tobytes()) for doc_id, text in rows)
    assert to_multiset(
        (doc_id, token_ids) for (doc_id, _), token_ids in reassembled.items()
    ) == to_multiset(expected)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def to_bytes(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    pieces = [
        (0, 2, 1, 8, to_bytes(3)),
        (0, 0, 2, 7, to_bytes(1, 2)),
        (1, 0, 4, 9, to_bytes(4, 5, 6, 7)),
    ]
    pieces_df = spark.createDataFrame(
        pieces, "sequence_id long, offset long, length long, doc_id long, ids binary"
    )
    assert_rows(
        assemble_sequences(pieces_df, capacity=6, pad_id=300),
        (0, 3, [7, 8], [0, 2], to_bytes(1, 2, 3, 300, 300, 300)),
        (1, 4, [9], [0], to_bytes(4, 5, 6, 7)),
    )


def test_handles_empty_input(table):
    assert_rows(pack_sequences(tokenize(table([]), end_id=0)))
