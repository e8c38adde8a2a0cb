"""Learn word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000) and pool them into document vectors.

Each term has a fixed, sparse index vector of +1 and -1 entries determined by its hash. Its context vector is the
sum of its neighbours' index vectors over the corpus, so terms that occur in similar contexts get similar vectors.

Each word maps to two terms: the word itself and its shape (character class of the first byte, last byte and length).
The shape gives rare and out-of-vocabulary words a useful vector. Words are hashed into a fixed number of rows,
which bounds the model size regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm.arrays import mix_hash64
from lakemill.llm.text import Texts, Words, binary_array, slice_batches, to_utf8_bytes
from lakemill.workspace import distribute_library

# Byte values at which a new character class starts: symbols, digits, uppercase, lowercase and non-ASCII.
_CHAR_CLASS_BOUNDS = [ord("0"), ord(":"), ord("A"), ord("["), ord("a"), ord("{"), 0x80]
_LENGTH_BOUNDS = [3, 6, 12]
_NUM_SHAPES = (len(_CHAR_CLASS_BOUNDS) + 1) * (len(_LENGTH_BOUNDS) + 1) * 256

_CHAR_CLASSES = np.digitize(np.arange(256), _CHAR_CLASS_BOUNDS)
_LENGTH_BINS = np.digitize(np.arange(_LENGTH_BOUNDS[-1] + 1), _LENGTH_BOUNDS)

_ROWS_PER_BLOCK = 64
_POOLING_BATCH_WORDS = 2048


@dataclass(frozen=True)
class WordVectors:
    """An embedding table of unit-length context vectors: word shapes first, then hashed words."""

    table: np.ndarray

    @property
    def pooled_width(self) -> int:
        return 3 * self.table.shape[1]

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool each text's word vectors, their squares, and the absolute differences between consecutive vectors.

        Returns zeros for a text with no words.
        """
        words = Words.of(texts)
        shape_rows, word_rows = _term_indices(words, len(self.table))
        sums = np.zeros((len(texts), 3, self.table.shape[1]), np.float32)
        ones = np.ones(_POOLING_BATCH_WORDS, np.float32)
        for text_sums, text_start, text_end in zip(
            sums, words.offsets.tolist(), words.offsets[1:].tolist()
        ):
            for start in range(text_start, text_end, _POOLING_BATCH_WORDS):
                with_lookahead = slice(
                    start, min(start + _POOLING_BATCH_WORDS + 1, text_end)
                )
                vectors = self.table.take(shape_rows[with_lookahead], axis=0)
                vectors += self.table.take(word_rows[with_lookahead], axis=0)
                batch = vectors[:_POOLING_BATCH_WORDS]
                for acc, values in zip(
                    text_sums,
                    (batch, np.square(batch), np.abs(vectors[1:] - vectors[:-1])),
                ):
                    acc += ones[: len(values)] @ values
        return (
            sums.reshape(len(texts), -1)
            / np.maximum(np.diff(words.offsets), 1).astype(np.float32)[:, None]
        )


def learn_word_vectors(
    documents: DataFrame, dimensions: int = 32, word_rows: int = 1 << 15
) -> WordVectors:
    """Learn context vectors from every `text`, using a context window of one word on each side.

    Each task builds a table of partial sums, and the tables are merged block by block. The sums are integers, so
    the result does not depend on partitioning.
    """
    distribute_library(documents.sparkSession)
    num_blocks = -(-(_NUM_SHAPES + word_rows) // _ROWS_PER_BLOCK)
    num_rows = num_blocks * _ROWS_PER_BLOCK

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_rows * dimensions, np.int64)
        # Positions of the +1 and -1 entries in each term's index vector, one pair per context direction.
        positions = (
            (mix_hash64(np.arange(4 * num_rows)) % dimensions)
            .astype(np.int32)
            .reshape(2, 2, num_rows)
        )
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            has_left = np.ones(len(words.symbols) + 1, bool)
            has_left[words.offsets] = False
            terms, right_indices = _term_indices(words, num_rows), np.flatnonzero(
                has_left
            )
            pairs = [
                [row[right_indices - 1] for row in terms],
                [row[right_indices] for row in terms],
            ]
            for (plus, minus), target_terms, context_terms in zip(
                positions, pairs, reversed(pairs)
            ):
                for context in context_terms:
                    plus_dims = plus[context]
                    minus_dims = minus[context]
                    for target in target_terms:
                        np.add.at(sums, target * dimensions + plus_dims, 1)
                        np.subtract.at(sums, target * dimensions + minus_dims, 1)
        bounds = np.arange(num_blocks + 1) * _ROWS_PER_BLOCK * dimensions
        is_nonzero = sums.reshape(num_blocks, -1).any(axis=1)
        yield pa.record_batch(
            {"block": np.arange(num_blocks), "sums": binary_array(sums, bounds)}
        ).filter(is_nonzero)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_ROWS_PER_BLOCK * dimensions, np.int64)
        for batch in batches:
            total += (
                Texts.of(batch["sums"])
                .symbols.view(np.int64)
                .reshape(len(batch), -1)
                .sum(axis=0)
            )
        yield pa.record_batch({"block": batch["block"][:1], "sums": [total.tobytes()]})

    schema = "block long, sums binary"
    partial_sums = documents.select(
        to_utf8_bytes(F.col("text")).alias("text")
    ).mapInArrow(sum_contexts, schema)
    table = np.zeros((num_blocks, _ROWS_PER_BLOCK * dimensions), np.float32)
    for block, sums in (
        partial_sums.groupBy("block").applyInArrow(merge_partial_sums, schema).collect()
    ):
        table[block] = np.frombuffer(sums, np.int64)
    table = table.reshape(num_rows, dimensions)
    return WordVectors(
        table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    )


def _term_indices(words: Words, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table indices of each word's shape and of the word itself."""
    data = words.texts.symbols
    length_bin = _LENGTH_BINS[np.minimum(words.ends - words.begins, _LENGTH_BOUNDS[-1])]
    shape = (
        _CHAR_CLASSES[data[words.begins]] * (len(_LENGTH_BOUNDS) + 1) + length_bin
    ) * 256 + data[words.ends - 1]
    return shape, _NUM_SHAPES + (
        (words.symbols >> 32) * (num_rows - _NUM_SHAPES) >> 32
    ).view(np.int64)
