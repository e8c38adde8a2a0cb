"""Cheap, lossless prefiltering of text that cannot contain a long duplicate substring.

Each window of symbols has an anchor: the substring of about half the window length with the minimum hash
(winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, and adjacent windows
usually share one. Only anchors need to be shuffled: a window is unique if no other document has its anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm.arrays import (
    concat_ranges,
    runs,
    mix_hash64,
    window_hashes,
    window_minima,
)
from lakemill.llm.parcels import (
    KEYED_FIELDS,
    PARCEL_SCHEMA,
    sort_deterministically,
    pack_keys,
    make_records,
    filter_buckets,
    split_shared,
)
from lakemill.llm.spans import (
    merge_spans,
    pack_spans,
    iter_texts_with_spans,
    text_variant_id,
)
from lakemill.llm.steps import required_partitions, store
from lakemill.llm.text import Texts, Words, select_texts_with_ids, slice_batches

# The symbol type of a window: bytes or words.
Unit = type[Texts] | type[Words]

ANCHORS_PER_BUCKET = 400_000

# Longer passages are split to bound downstream memory use regardless of document length.
MAX_WINDOWS_PER_PASSAGE = 1 << 15

_DOCUMENT_KEY = ["doc_id", "variant"]
_ANCHOR_DTYPE = np.dtype(
    [*KEYED_FIELDS, ("variant", "i4"), ("start", "i4"), ("size", "i4")]
)


class AnchoredRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, with start offsets of the first window, last window and anchor."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    anchor_hash: np.ndarray


def anchor_reach(window: int) -> int:
    """Return the number of symbols in a window that lie outside its anchor."""
    return min(window // 2, 255)


def find_anchored_runs(texts: Texts | Words, window: int) -> AnchoredRuns:
    """Group consecutive windows into runs by anchor, excluding windows that cross a text boundary."""
    reach = anchor_reach(window)
    hashes = window_hashes(texts.symbols, window - reach)
    indexed_hashes = hashes & np.uint64(0xFFFFFFFF00000000)
    indexed_hashes |= np.arange(len(hashes), dtype=np.uint32)
    anchors = window_minima(indexed_hashes, reach + 1).astype(np.int32)

    tail_sizes = np.minimum(np.diff(texts.offsets), window - 1)
    boundary_windows = concat_ranges(texts.offsets[1:] - tail_sizes, tail_sizes)
    anchors[boundary_windows[boundary_windows < len(anchors)]] = -1
    first, sizes = runs(anchors)
    is_valid = anchors[first] >= 0
    first, sizes = first[is_valid], sizes[is_valid]
    return AnchoredRuns(
        first, first + sizes - 1, anchors[first], mix_hash64(hashes[anchors[first]])
    )


def find_candidate_passages(documents: DataFrame, unit: Unit, window: int) -> DataFrame:
    """Return passages covering every byte or word window that occurs in more than one document.

    Each row has the source document's `doc_id` and `variant`, the `start` byte offset, and the binary `text`.
    """
    texts = select_texts_with_ids(documents).withColumn(
        "variant", text_variant_id("text")
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    max_symbols = total_bytes if unit is Texts else total_bytes / 2
    buckets = required_partitions(
        max_symbols * 2 / (anchor_reach(window) + 2), ANCHORS_PER_BUCKET
    )

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            symbols = unit.of(batch["text"])
            anchored_runs = find_anchored_runs(symbols, window)
            row, start, end = symbols.locate(
                anchored_runs.first, anchored_runs.last + window - 1
            )
            key_columns = {name: batch[name].to_numpy()[row] for name in _DOCUMENT_KEY}
            yield pack_keys(
                make_records(
                    _ANCHOR_DTYPE, start=start, size=end - start, **key_columns
                ),
                anchored_runs.anchor_hash,
                buckets,
            )

    def pack_shared_spans(shared_anchors: np.ndarray) -> pa.RecordBatch:
        span_fields = {name: shared_anchors[name] for name in [*_DOCUMENT_KEY, "start"]}
        return pack_spans(
            buckets, **span_fields, end=shared_anchors["start"] + shared_anchors["size"]
        )

    packed_anchors = sort_deterministically(texts).mapInArrow(
        emit_anchors, PARCEL_SCHEMA
    )
    packed_spans = filter_buckets(
        packed_anchors, _ANCHOR_DTYPE, split_shared, pack_shared_spans, PARCEL_SCHEMA
    )
    candidates = texts.join(
        store(merge_spans(packed_spans)).hint("merge"), _DOCUMENT_KEY
    )
    return candidates.mapInArrow(
        partial(_extract_passages, unit, window),
        "doc_id long, variant int, start int, text binary",
    )


def _extract_passages(
    unit: Unit, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        passages = [
            (row, start + chunk_start, text[start + chunk_start : start + chunk_end])
            for row, (text, spans) in enumerate(
                iter_texts_with_spans(batch["text"], batch["spans"])
            )
            for start, end in spans
            for chunk_start, chunk_end in _split_passage(text[start:end], unit, window)
        ]
        rows, starts, texts = zip(*passages)
        locations = (
            batch.select(_DOCUMENT_KEY)
            .take(list(rows))
            .append_column("start", pa.array(starts, pa.int32()))
        )
        yield locations.append_column("text", pa.array(texts, pa.binary()))


def _split_passage(
    passage: bytes, unit: Unit, window: int
) -> Iterable[tuple[int, int]]:
    """Split a passage into byte ranges that overlap just enough for every window to fit within one range."""
    if len(passage) <= MAX_WINDOWS_PER_PASSAGE:
        return [(0, len(passage))]
    symbols = unit.of(pa.array([passage]))
    first = np.arange(0, len(symbols.symbols) - window + 1, MAX_WINDOWS_PER_PASSAGE)
    last = (
        np.minimum(first + MAX_WINDOWS_PER_PASSAGE + window - 1, len(symbols.symbols))
        - 1
    )
    return zip(*symbols.locate(first, last)[1:])
