"""Tests for splitting text batches and screening them for duplicates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemill.llm.parcels import (
    KEYED_FIELDS,
    pack_keys,
    make_records,
    split_shared,
    unpack,
)
from lakemill.llm.screening import find_anchored_runs
from lakemill.llm.steps import store
from lakemill.llm.text import Texts, Words, slice_batches

texts = st.lists(
    st.text("aAb \t\n\x0b\x00\x1c\xa0я", max_size=60), min_size=1, max_size=6
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(texts)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(batch):
    words = Words.of(pa.array(["skipped", *batch])[1:], lower_case=True)
    expected = [text.encode().lower().split() for text in batch]
    all_words = [word for doc_words in expected for word in doc_words]

    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert [
        words.texts.symbols[begin:end].tobytes()
        for begin, end in zip(words.begins, words.ends)
    ] == all_words
    assert (
        len(set(zip(all_words, words.symbols)))
        == len(set(all_words))
        == len(set(words.symbols))
    )


@deterministic_settings
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=6), st.integers(1, 12))
def test_each_window_has_one_content_defined_anchor(batch, window_size):
    runs = find_anchored_runs(Texts.of(pa.array(batch)), window_size)
    concatenated = "".join(batch)
    anchors = [
        (concatenated[start : start + window_size], anchor - start, anchor_hash)
        for first, last, anchor, anchor_hash in zip(*runs)
        for start in range(first, last + 1)
    ]
    windows = [
        text[start : start + window_size]
        for text in batch
        for start in range(len(text) - window_size + 1)
    ]

    assert [content for content, *_ in anchors] == windows
    assert len(set(anchors)) == len(set(windows))


def test_slice_batches_splits_on_row_boundaries():
    batch = pa.record_batch({"text": ["a" * length for length in (3, 0, 25, 4, 4, 4)]})
    parts = list(slice_batches([batch, batch[:0]], limit=10))
    assert [len(part) for part in parts] == [3, 1, 2]
    assert pa.Table.from_batches(parts) == pa.table(batch)


def test_hot_key_is_distributed_across_all_buckets():
    record_dtype = np.dtype(KEYED_FIELDS)
    hashes = np.append(np.zeros(8000, np.uint64), np.uint64(1))
    packed = pa.table(
        pack_keys(make_records(record_dtype, doc_id=np.arange(8001)), hashes, buckets=8)
    )
    shared_doc_ids = [
        split_shared(unpack(packed.slice(i, 1), record_dtype))[0]["doc_id"]
        for i in range(len(packed))
    ]

    assert max(map(len, shared_doc_ids)) < 1200
    assert sorted(np.concatenate(shared_doc_ids)) == list(range(8000))


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 3)), min_size=1, max_size=40),
    st.integers(1, 10),
)
def test_chunked_bucket_processing_emits_each_shared_record_once(pairs, chunk_size):
    keys, doc_ids = np.array(pairs).T
    records = make_records(np.dtype(KEYED_FIELDS), key=keys, doc_id=doc_ids)
    actual, carryover = [], records[:0]
    for start in range(0, len(pairs), chunk_size):
        emitted, carryover = split_shared(
            np.concatenate([carryover, records[start : start + chunk_size]])
        )
        actual += emitted[["key", "doc_id"]].tolist()

    expected = [
        (key, doc_id) for key, doc_id in pairs if len(set(doc_ids[keys == key])) > 1
    ]
    assert sorted(actual) == sorted(expected)
    assert len(carryover) == len(pairs) - len(expected) + len(dict(expected))


def test_store_preserves_session_config(spark):
    config_keys = [
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "spark.sql.parquet.compression.codec",
    ]
    original_values = list(map(spark.conf.get, config_keys))
    assert store(spark.range(5).repartition(2)).count() == 5
    assert list(map(spark.conf.get, config_keys)) == original_values
