"""Byte-level substring deduplication across documents using a distributed suffix sort.

Suffixes are range-partitioned by their leading bytes using sampled splitters. Each bucket sorts its suffixes
with multikey quicksort, making equal strings adjacent. It also compares them with the last suffix of the
previous bucket, because duplicates of a very common string can span several buckets.

Shuffling every suffix with its leading bytes would move fifty times the corpus size. Two optimizations avoid this.
Text that cannot contain duplicates is filtered out first, and consecutive suffixes that share an anchor (see
`screening`) are shuffled as one run, keyed by the suffix at the anchor. Equal strings have equal anchors, so they
are still co-located. Only runs with a hot anchor, which would overflow a bucket, are split into single suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm import arrays
from lakemill.llm.multikey_quicksort import rank_suffixes
from lakemill.llm.parcels import PARCEL_SCHEMA, pack, make_records, unpack
from lakemill.llm.screening import (
    anchor_reach,
    find_anchored_runs,
    find_candidate_passages,
)
from lakemill.llm.spans import (
    split_around_spans,
    merge_spans,
    pack_spans,
    iter_texts_with_spans,
    with_removed_spans,
)
from lakemill.llm.steps import required_partitions, store, store_and_measure
from lakemill.llm.text import Texts, slice_batches, to_utf8_bytes
from lakemill.workspace import scratch_scope, distribute_library

SAMPLES_PER_RANGE = 32

# Maximum number of suffixes in the sample. If a corpus would need more, each range gets several buckets.
MOST_SAMPLED_SUFFIXES = 4_000_000

_SUFFIX_BATCH_SIZE = 1 << 18
_SIGN_BIT = np.uint64(1 << 63)


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 50, bucket_runs: int = 100_000
) -> DataFrame:
    """Remove from `text` every substring of at least `min_bytes` UTF-8 bytes that also occurs under a smaller `doc_id`.

    Substrings are matched against the original input and never cross document boundaries. `bucket_runs` is the
    approximate number of suffix runs a task sorts at a time and does not affect the result.

    All input rows and columns are returned, with these columns added or replaced:
    `removed_spans` (the maximal removed byte ranges) and `kept_bytes`, which is binary because a span may split
    a multibyte character. Null text is treated as empty. Rows with a null id are excluded from matching.
    Rows that share an id are not deduplicated against each other. Texts may have any length.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2.")
    distribute_library(documents.sparkSession)
    with scratch_scope() as outer_scope:
        spans = outer_scope.run(
            store, _find_repeated_spans(documents, _RunFormat(min_bytes), bucket_runs)
        )
    kept_bytes = F.arrow_udf(_remove_byte_spans, "binary")(
        to_utf8_bytes("text"), "removed_spans"
    )
    return with_removed_spans(documents, spans).withColumn("kept_bytes", kept_bytes)


def _find_repeated_spans(
    documents: DataFrame, run_format: _RunFormat, bucket_runs: int
) -> DataFrame:
    passages, metrics = store_and_measure(
        find_candidate_passages(documents, Texts, run_format.length),
        suffixes=F.sum(F.octet_length("text")),
    )
    partitioning = documents.sparkSession.sparkContext.broadcast(
        _plan_partitions(passages, run_format, metrics["suffixes"], bucket_runs)
    )
    span_buckets = required_partitions(
        metrics["suffixes"] / run_format.reach, bucket_runs
    )

    def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for runs in run_format.with_anchors_split(
                run_format.runs_of(batch), partitioning.value.crowded_anchors
            ):
                yield pack(runs, partitioning.value.buckets_of(runs))

    def find_bucket_spans(parcels: pa.Table) -> pa.Table:
        boundary = partitioning.value.suffix_before(parcels["bucket"][0].as_py())
        runs = np.concatenate(
            [boundary.view(np.uint8), unpack(parcels, np.uint8)]
        ).view(run_format.layout)
        return pa.table(
            pack_spans(span_buckets, **_find_repeats_in_bucket(runs, run_format))
        )

    return merge_spans(
        passages.mapInArrow(emit_runs, PARCEL_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(find_bucket_spans, PARCEL_SCHEMA)
    )


@dataclass(frozen=True)
class _RunFormat:
    """Byte-sortable record format for runs of suffixes that are compared on their first `length` bytes.

    A run's context is the `reach` bytes `before` its anchor, followed by the `suffix` at the anchor. Its suffixes
    start at context offsets `first` through `last`, and bytes outside all of them are zeroed. `start` is the
    context's offset in its document, and `document` is the id in an order-preserving encoding.
    """

    length: int

    @property
    def reach(self) -> int:
        return anchor_reach(self.length)

    @property
    def layout(self) -> np.dtype:
        content_fields = [
            ("suffix", "u1", (self.length,)),
            ("before", "u1", (self.reach,)),
            ("first", "u1"),
            ("last", "u1"),
        ]
        return np.dtype(
            [*content_fields, ("document", ">u8"), ("variant", "i4"), ("start", "i4")]
        )

    @property
    def content_bytes(self) -> int:
        return self.length + self.reach + 2

    def leading_bytes(self, runs: np.ndarray, count: int) -> np.ndarray:
        return runs.view(np.uint8).reshape(-1, runs.itemsize)[:, :count]

    def anchors(self, runs: np.ndarray) -> np.ndarray:
        return self._strings(runs, self.length - self.reach)

    def sort_keys(self, runs: np.ndarray) -> np.ndarray:
        """Return each run's sort key: its content followed by its encoded document id."""
        return self._strings(runs, self.content_bytes + 8)

    def contexts(self, runs: np.ndarray) -> np.ndarray:
        return np.hstack([runs["before"], runs["suffix"]])

    def runs_of(self, passages: pa.RecordBatch) -> np.ndarray:
        """Build run records covering all passage suffixes of at least `length` bytes."""
        texts = Texts.of(passages["text"])
        anchored_runs = find_anchored_runs(texts, self.length)
        padded = np.pad(texts.symbols, (self.reach, self.length))
        context_start = anchored_runs.anchor - self.reach
        row, anchor_start, _ = texts.locate(anchored_runs.anchor, anchored_runs.anchor)
        return self._records(
            sliding_window_view(padded, self.reach + self.length)[anchored_runs.anchor],
            anchored_runs.first - context_start,
            anchored_runs.last - context_start,
            document=passages["doc_id"].to_numpy().view(np.uint64)[row] ^ _SIGN_BIT,
            variant=passages["variant"].to_numpy()[row],
            start=passages["start"].to_numpy()[row] + anchor_start - self.reach,
        )

    def with_anchors_split(
        self, runs: np.ndarray, hot_anchors: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the runs in batches, splitting those with an anchor in `hot_anchors` into single-suffix runs."""
        is_hot = np.isin(self.anchors(runs), hot_anchors)
        yield runs.compress(~is_hot)
        hot_runs = runs.compress(is_hot)
        batch_size = _SUFFIX_BATCH_SIZE // (self.reach + 1)
        for batch in (
            hot_runs[start : start + batch_size]
            for start in range(0, len(hot_runs), batch_size)
        ):
            counts = batch["last"].astype(np.int64) - batch["first"] + 1
            offsets, exploded = arrays.concat_ranges(
                batch["first"], counts
            ), batch.repeat(counts)
            source_fields = {
                name: exploded[name] for name in ("document", "variant", "start")
            }
            yield self._records(
                self.contexts(exploded), offsets, offsets, **source_fields
            )

    def _records(
        self,
        contexts: np.ndarray,
        first: np.ndarray | int,
        last: np.ndarray | int,
        **source_fields: np.ndarray,
    ) -> np.ndarray:
        distance = (
            np.arange(self.reach + self.length) - np.arange(self.reach + 1)[:, None]
        )
        masked_contexts = contexts * (
            (distance >= 0)[first] & (distance < self.length)[last]
        )
        before, suffix = np.hsplit(masked_contexts, [self.reach])
        return make_records(
            self.layout,
            suffix=suffix,
            before=before,
            first=first,
            last=last,
            **source_fields,
        )

    def _strings(self, runs: np.ndarray, count: int) -> np.ndarray:
        return (
            np.ascontiguousarray(self.leading_bytes(runs, count))
            .view(f"S{count}")
            .ravel()
        )


@dataclass(frozen=True)
class _RangePartitioning:
    """Ranges of runs, each ending with its splitter and hash-partitioned by anchor into `buckets_per_range` buckets.

    A splitter whose anchor is in `crowded_anchors` (the hot anchors) is an actual suffix of the corpus. Other
    splitters are truncated to their anchor, so that the range boundary falls between anchors.
    """

    form: _RunFormat
    splitters: np.ndarray
    crowded_anchors: np.ndarray
    buckets_per_range: int

    def buckets_of(self, runs: np.ndarray) -> np.ndarray:
        range_ids = np.searchsorted(
            self.form.sort_keys(self.splitters), self.form.sort_keys(runs)
        )
        anchors = self.form.leading_bytes(runs, self.form.length - self.form.reach)
        hashes = np.einsum(
            "ij,j->i", anchors, arrays.mix_hash64(np.arange(anchors.shape[1]))
        )
        return (
            range_ids * self.buckets_per_range
            + (hashes >> 32).astype(np.int64) % self.buckets_per_range
        )

    def suffix_before(self, bucket: int) -> np.ndarray:
        """Return the last suffix of the previous range, if this bucket may contain later duplicates of it."""
        splitter = self.splitters[: bucket // self.buckets_per_range][-1:]
        return splitter.compress(
            np.isin(self.form.anchors(splitter), self.crowded_anchors)
        )


def _plan_partitions(
    passages: DataFrame, run_format: _RunFormat, suffixes: int, bucket_runs: int
) -> _RangePartitioning:
    """Choose splitters from a bounded sample. They affect only load balancing, not the result."""
    buckets_per_range = required_partitions(
        suffixes * SAMPLES_PER_RANGE / bucket_runs, MOST_SAMPLED_SUFFIXES
    )
    sample_modulus = required_partitions(
        bucket_runs * buckets_per_range, SAMPLES_PER_RANGE
    )

    def sample_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_bytes = bytearray()
        for runs in map(run_format.runs_of, slice_batches(batches)):
            hashes = arrays.mix_hash64(
                arrays.mix_hash64(runs["document"]) + runs["start"].astype(np.uint64)
            )
            sample_bytes += runs.compress(hashes % sample_modulus == 0).tobytes()
        yield pa.record_batch({"runs": [bytes(sample_bytes)]})

    sample_rows = passages.mapInArrow(sample_runs, "runs binary").collect()
    sample = np.frombuffer(b"".join(row.runs for row in sample_rows), run_format.layout)
    anchors, counts = np.unique(run_format.anchors(sample), return_counts=True)
    hot_anchors = anchors[counts >= SAMPLES_PER_RANGE]
    sample = np.concatenate(
        list(run_format.with_anchors_split(sample, hot_anchors)),
        dtype=run_format.layout,
    )
    splitters = sample.take(
        np.argsort(run_format.sort_keys(sample))[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    )
    should_truncate = ~np.isin(run_format.anchors(splitters), hot_anchors)
    run_format.leading_bytes(splitters, splitters.itemsize)[
        should_truncate, run_format.length - run_format.reach :
    ] = 0
    return _RangePartitioning(run_format, splitters, hot_anchors, buckets_per_range)


def _find_repeats_in_bucket(
    runs: np.ndarray, run_format: _RunFormat
) -> dict[str, np.ndarray]:
    """Return the spans of the suffixes in a bucket that duplicate a suffix from an earlier document.

    Sorting whole runs identifies fully duplicated runs and groups the rest by anchor. The remaining suffixes are
    sorted within each group, one offset at a time, because equal strings have their anchor at the same offset.
    """
    document = runs["document"].astype(np.uint64)
    ranks = rank_suffixes(
        runs.view(np.uint8),
        np.arange(len(runs)) * runs.itemsize,
        run_format.content_bytes,
    )
    is_duplicate_run = _has_earlier_duplicate(ranks, document)
    first = np.where(is_duplicate_run, runs["first"].astype(np.int32), run_format.reach)
    last = np.where(is_duplicate_run, runs["last"].astype(np.int32), -1)

    remaining = np.flatnonzero(~is_duplicate_run)[np.argsort(ranks[~is_duplicate_run])]
    starts, sizes = arrays.runs(run_format.anchors(runs.take(remaining)))
    has_multiple_docs = arrays.varies_in_run(document[remaining], starts, sizes)
    remaining = remaining[has_multiple_docs]
    group_ids = arrays.sizes_to_row_indices(sizes)[has_multiple_docs]
    contexts = run_format.contexts(runs.take(remaining))
    min_offsets = runs["first"][remaining]
    max_offsets = runs["last"][remaining]
    for offset in range(run_format.reach + 1):
        active = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        suffixes = active * contexts.shape[1] + offset
        ranks = rank_suffixes(
            contexts.ravel(),
            suffixes,
            run_format.length,
            arrays.runs(group_ids[active])[1],
        )
        duplicates = remaining[active][
            _has_earlier_duplicate(ranks, document[remaining[active]])
        ]
        first[duplicates], last[duplicates] = (
            np.minimum(first[duplicates], offset),
            offset,
        )

    # All suffixes in a run overlap, so its duplicate suffixes form a single span.
    has_duplicate = last >= 0
    return {
        "doc_id": (document[has_duplicate] ^ _SIGN_BIT).view(np.int64),
        "variant": runs["variant"][has_duplicate],
        "start": (runs["start"] + first)[has_duplicate],
        "end": (runs["start"] + last + run_format.length)[has_duplicate],
    }


def _has_earlier_duplicate(ranks: np.ndarray, document: np.ndarray) -> np.ndarray:
    earliest = np.full(len(ranks), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(earliest, ranks, document)
    return document > earliest[ranks]


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        (
            b"".join(split_around_spans(*row))
            for row in iter_texts_with_spans(texts, spans)
        ),
        pa.binary(),
    )
