"""Utilities for shuffling and merging byte spans and joining them back to their documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.llm.arrays import sizes_to_row_indices, runs, mix_hash64
from lakemill.llm.parcels import pack, make_records, unpack
from lakemill.llm.text import to_utf8_bytes

_SPAN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("variant", "i4"), ("start", "i4"), ("end", "i4")]
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def text_variant_id(text: Column | str) -> Column:
    """Hash a binary text column to distinguish different texts that share a `doc_id`."""
    return F.hash(text)


def pack_spans(buckets: int, /, **fields: np.ndarray | int) -> pa.RecordBatch:
    """Pack spans for `merge_spans`, given their `doc_id`, `variant`, and `start` and exclusive `end` byte offsets."""
    spans = make_records(_SPAN_DTYPE, **fields)
    return pack(spans, mix_hash64(spans["doc_id"]) % buckets)


def merge_spans(parcels: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans, returning one row of sorted `spans` per `doc_id` and `variant`."""
    return parcels.groupBy("bucket").applyInArrow(
        _merge_bucket_spans, f"doc_id long, variant int, spans {_SPANS_TYPE}"
    )


def _merge_bucket_spans(parcels: pa.Table) -> pa.Table:
    spans = unpack(parcels, _SPAN_DTYPE)
    spans = spans.take(
        np.lexsort(
            [spans["variant"].astype(np.int64) << 32 | spans["start"], spans["doc_id"]]
        )
    )
    doc_starts, sizes = runs(spans["doc_id"], spans["variant"])
    doc_prefix = sizes_to_row_indices(sizes) << 32
    running_max_end = np.maximum.accumulate(doc_prefix + spans["end"])
    group_starts = np.flatnonzero(
        doc_prefix + spans["start"] > np.append(-1, running_max_end[:-1])
    )
    merged = [
        spans["start"][group_starts],
        np.maximum.reduceat(spans["end"], group_starts),
    ]
    offsets = pa.array(
        np.append(np.searchsorted(group_starts, doc_starts), len(group_starts)),
        pa.int32(),
    )
    span_lists = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(merged, ["start", "end"])
    )
    return pa.table(
        {
            "doc_id": spans["doc_id"][doc_starts],
            "variant": spans["variant"][doc_starts],
            "spans": span_lists,
        }
    )


def with_removed_spans(documents: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Add or replace `removed_spans` with each document's spans from `merge_spans`, or an empty list.

    Spans are never broadcast because they grow with the corpus and take many times their stored size in memory.
    """
    spans_df = merged_spans.select(F.struct("*").alias("removed_spans")).hint("merge")
    spans_col = F.col("removed_spans")
    join_condition = (F.col("doc_id") == spans_col["doc_id"]) & (
        text_variant_id(to_utf8_bytes("text")) == spans_col["variant"]
    )
    joined = documents.drop("removed_spans").join(spans_df, join_condition, "left")
    return joined.withColumn(
        "removed_spans", F.coalesce(spans_col["spans"], F.array().cast(_SPANS_TYPE))
    )


def iter_texts_with_spans(
    texts: pa.Array, spans: pa.Array
) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Yield each text in a batch with its spans as `(start, end)` pairs."""
    bounds = zip(*(column.to_numpy().tolist() for column in spans.flatten().flatten()))
    for text, count in zip(texts, spans.value_lengths().to_numpy().tolist()):
        yield text.as_py(), list(islice(bounds, count))


def split_around_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    """Return the segments of `text` before, between and after the spans, which must be sorted."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
