"""Batches of texts as flat arrays of bytes and words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.llm.arrays import (
    GOLDEN_RATIO,
    sliding_uint64_view,
    sizes_to_offsets,
    concat_ranges,
    runs,
    mix_hash64,
)

# A word is a maximal sequence of characters other than ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process about this many bytes of text at a time, or one document if that is longer.
SLICE_BYTES = 1 << 20


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def select_texts_with_ids(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and binary `text` for documents with a non-null id."""
    texts = documents.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    return texts.where(F.col("doc_id").isNotNull())


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `limit` bytes in the `text` column."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for start, size in zip(*runs(sizes_to_offsets(lengths)[:-1] // limit)):
            yield batch.slice(start, size)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array whose element `i` is the bytes of `data[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(data.view(np.uint8))],
    )


@dataclass(frozen=True)
class Texts:
    """Texts concatenated into one byte array, where text `i` is `symbols[offsets[i]:offsets[i + 1]]`."""

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, column.offset * 8
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def lower(self) -> Texts:
        """Return the texts with ASCII letters converted to lowercase."""
        return Texts(
            self.symbols | (self.symbols - ord("A") < 26).view(np.uint8) * 32,
            self.offsets,
        )

    def locate(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map symbol ranges `first` through `last` to their row index and start and end byte offsets in that row."""
        row = np.searchsorted(self.offsets, first, "right") - 1
        return row, first - self.offsets[row], last + 1 - self.offsets[row]


@dataclass(frozen=True)
class Words:
    """Tokenized texts. `symbols` holds the word hashes and `offsets` the index of each text's first word.

    Word `i` consists of the bytes `texts.symbols[begins[i]:ends[i]]`.
    """

    texts: Texts
    symbols: np.ndarray
    offsets: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, lower_case: bool = False) -> Words:
        """Tokenize a string or binary column, which must not contain nulls."""
        texts = Texts.of(column).lower() if lower_case else Texts.of(column)
        is_word_byte = (texts.symbols != ord(" ")) & (texts.symbols - ord("\t") > 4)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.offsets] = False
        begins = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            texts,
            _hash_byte_ranges(texts.symbols, begins, ends),
            np.searchsorted(begins, texts.offsets),
            begins,
            ends,
        )

    def locate(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map word ranges `first` through `last` to their row index and start and end byte offsets in that row."""
        return self.texts.locate(self.begins[first], self.ends[last] - 1)


def _hash_byte_ranges(
    data: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each byte range by summing position-dependent hashes of its eight-byte chunks."""
    chunks = sliding_uint64_view(data, "<")

    def hash_chunks(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = (end - start).view(np.uint64)
        return mix_hash64(
            (chunks[start] << 64 - 8 * np.minimum(remaining, 8))
            + remaining * GOLDEN_RATIO
        )

    hashes = hash_chunks(begins, ends)
    long_ranges = np.flatnonzero(ends - begins > 8)
    extra_chunk_counts = (ends[long_ranges] - begins[long_ranges] - 1) >> 3
    extra_hashes = hash_chunks(
        np.repeat(begins[long_ranges], extra_chunk_counts)
        + 8 * concat_ranges(1, extra_chunk_counts),
        np.repeat(ends[long_ranges], extra_chunk_counts),
    )
    hashes[long_ranges] += np.add.reduceat(
        extra_hashes, sizes_to_offsets(extra_chunk_counts)[:-1]
    )
    return hashes
