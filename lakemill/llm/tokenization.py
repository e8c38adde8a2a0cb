"""Encode text as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakemill.llm.arrays import sizes_to_offsets
from lakemill.llm.text import Texts, binary_array, slice_batches
from lakemill.workspace import distribute_library

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Token ids are serialized to binary values as packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Limits on entry count and word length for each Python worker's token id cache. A full cache takes about 100 MB.
MAX_CACHED_WORDS = 690_000
MAX_CACHED_WORD_BYTES = 48

_ENCODE_BATCH_BYTES = 4 << 20
_WORDS_PER_CALL = 256

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def resolve_vocabulary_path(path: str | None = None) -> str:
    """Return `path`, falling back to the default vocabulary under `TOKENIZER_DIR`."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def sanitize_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text"))


def tokenize(
    documents: DataFrame, end_id: int, vocabulary: str | None = None
) -> DataFrame:
    """Return `doc_id` and `ids` for each input row, where `ids` encodes the full `text` followed by `end_id`.

    Null text is treated as empty. The tokenizer adds no special tokens, and any that appear in the input are
    encoded as plain text. The `vocabulary` file must be at the same path on every executor.
    """
    distribute_library(documents.sparkSession)
    path = resolve_vocabulary_path(vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, offsets in encode_batches(batches, path, end_id):
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": binary_array(ids, offsets)}
            )

    return sanitize_texts(documents).mapInArrow(
        encode_partition, "doc_id long, ids binary"
    )


def encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Encode `sanitize_texts` output in chunks, yielding document ids, concatenated token ids and row offsets."""
    for batch in slice_batches(batches, _ENCODE_BATCH_BYTES):
        ids, offsets = _get_encoder(vocabulary).encode(batch["text"])
        yield batch["doc_id"], np.insert(ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    Caching is safe for byte-level vocabularies, whose tokens never cross a word boundary.
    Other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = tokenizer = Tokenizer.from_file(vocabulary)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
            and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        )
        token_to_id = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: each text's start, plus a final end offset."""
        if not self._by_word:
            rows = [
                np.array(
                    self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                )
                for text in column
            ]
            return np.concatenate(rows).astype(ID_TYPE), sizes_to_offsets(
                np.array([len(row) for row in rows])
            )
        texts = Texts.of(column)
        splits = _find_safe_split_points(texts)
        words = binary_array(texts.symbols, splits).dictionary_encode()
        encoded = Texts.of(
            self._ids_of(words.dictionary.to_numpy(zero_copy_only=False)).take(
                words.indices
            )
        )
        return (
            encoded.symbols.view(ID_TYPE),
            encoded.offsets[np.searchsorted(splits, texts.offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: np.ndarray) -> pa.Array:
        ids = np.fromiter(
            map(self._remembered.get, words, repeat(b"")), object, len(words)
        )
        misses = np.flatnonzero(~ids.astype(bool))
        if len(misses):
            ids[misses] = self._tokenize(words[misses].tolist())
            cacheable = (
                pair
                for pair in zip(words[misses], ids[misses])
                if len(pair[0]) <= MAX_CACHED_WORD_BYTES
            )
            self._remembered.update(
                islice(cacheable, MAX_CACHED_WORDS - len(self._remembered))
            )
        return pa.array(ids, pa.large_binary())

    def _tokenize(self, words: list[bytes]) -> np.ndarray:
        """Return each word's token ids. Tokens cover a word's bytes exactly, so their lengths give the boundaries."""
        flat_ids: list[int] = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = list(map(bytes.decode, words[start : start + _WORDS_PER_CALL]))
            flat_ids += self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(flat_ids, ID_TYPE)
        word_offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64))
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return binary_array(ids, offsets).to_numpy(zero_copy_only=False)


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: str) -> CachingEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(vocabulary)


def _find_safe_split_points(texts: Texts) -> np.ndarray:
    """Return the byte offsets where the byte-level pre-tokenizer always splits, regardless of wider context.

    These are text boundaries, the last space or newline before a word, and a period or comma after a letter a-z.
    """
    data = texts.symbols
    is_split = np.zeros(len(data) + 1, bool)
    whitespace_offsets = np.flatnonzero(
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    )
    is_split[whitespace_offsets] = ~_IS_WHITESPACE_LEAD_BYTE[
        data[whitespace_offsets + 1]
    ]
    is_split[1:-1] |= (data[:-1] - ord("a") < 26) & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_split[texts.offsets] = True
    return np.flatnonzero(is_split)
