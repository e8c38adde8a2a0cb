"""Shuffle large numbers of small records efficiently, such as one per word of a corpus.

Spark's per-row overhead would far exceed the size of each record. Instead, each task packs all its records for
a bucket into one binary value, called a parcel. Spark shuffles and groups the parcels as usual, and the number
of buckets scales with the input size so that each bucket fits in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakemill.llm.arrays import runs, mix_hash64, varies_in_run
from lakemill.llm.text import Texts, binary_array

PARCEL_SCHEMA = "bucket long, parcel binary"

# Record fields required by `pack_keys` and `split_shared`, and the possible values of `state`.
KEYED_FIELDS = [("key", "u4"), ("state", "u1"), ("doc_id", "i8")]
_UNDECIDED, _SHARED, _REPORTED = range(3)

# Buckets that exceed this size because of a hot key are processed in chunks.
CHUNK_BYTES = 32 << 20

_MAX_PASSIVE_RECORDS = 64


def make_records(layout: np.dtype, /, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from `fields`, taking its length from the first. Unspecified fields are zero."""
    records = np.zeros(len(next(iter(fields.values()))), layout)
    for name, values in fields.items():
        records[name] = values
    return records


def to_record_batch(records: np.ndarray, *field_names: str) -> pa.RecordBatch:
    """Convert the selected record fields to an Arrow record batch."""
    return pa.record_batch(
        {name: np.ascontiguousarray(records[name]) for name in field_names}
    )


def pack(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one parcel per non-empty bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    sorted_buckets = buckets[order].astype(np.int64)
    starts, _ = runs(sorted_buckets)
    parcels = binary_array(records.take(order), np.append(starts, len(order)))
    return pa.record_batch({"bucket": sorted_buckets[starts], "parcel": parcels})


def unpack(parcels: pa.Table, layout: np.dtype) -> np.ndarray:
    """Deserialize one bucket's parcels into records."""
    return np.concatenate(
        [Texts.of(chunk).symbols for chunk in parcels["parcel"].chunks]
    ).view(layout)


def filter_buckets(
    parcels: DataFrame,
    layout: np.dtype,
    split: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    convert: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Stream each bucket through `split`, which returns the records to emit and the records to retain.

    Retained records, a few per key, are carried over to the next chunk, so memory use is independent of key
    skew. `convert` turns emitted records into rows matching `schema`.
    """

    def filter_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        retained = np.empty(0, layout)
        for chunk in _iter_chunks(batches):
            emitted, retained = split(
                np.concatenate([retained.view(np.uint8), *chunk]).view(layout)
            )
            yield convert(emitted)

    # Sort the parcels so that a retried task produces the same chunks.
    sorted_parcels = parcels.repartition("bucket").sortWithinPartitions(
        "bucket", "parcel"
    )
    return sorted_parcels.groupBy("bucket").applyInArrow(filter_bucket, schema)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    chunk: list[np.ndarray] = []
    for batch in batches:
        if sum(map(len, chunk)) >= CHUNK_BYTES:
            yield chunk
            chunk = []
        chunk.append(Texts.of(batch["parcel"]).symbols)
    yield chunk


def sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort each partition by `doc_id` and `text` so that a retried task produces the same batches."""
    return texts.sortWithinPartitions("doc_id", "text")


def pack_by_hash(
    records: np.ndarray, hashes: np.ndarray, is_resolved: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack records into buckets by hash, salting those already resolved within their batch.

    Salting spreads resolved records evenly, so even a hash shared by a third of the corpus does not skew a bucket.
    Bucket assignment therefore depends on batching, so the input must be materialized or sorted with
    `sort_deterministically`.
    """
    salt = np.where(is_resolved, np.arange(len(records), dtype=np.uint64), 0)
    return pack(records, mix_hash64(hashes + salt) % buckets)


def pack_keys(records: np.ndarray, hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack records with `KEYED_FIELDS` so that `split_shared` can detect hashes that occur in multiple documents."""
    order = np.argsort(hashes)
    records = records.take(order)
    hashes = hashes[order]
    starts, sizes = runs(hashes)
    is_resolved = varies_in_run(records["doc_id"], starts, sizes)
    records["key"], records["state"] = hashes, np.where(
        is_resolved, _SHARED, _UNDECIDED
    )
    is_resolved[starts] = False
    return pack_by_hash(records, hashes, is_resolved, buckets)


def split_shared(
    records: np.ndarray, passive: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Split records for `filter_buckets`, emitting each one whose hash also occurs in another document exactly once.

    Hash collisions can cause rare false positives. `passive` records matter only when they match a non-passive
    record, so small groups of only passive records are not emitted.
    """
    order = np.argsort(records["key"])
    records = records.take(order)
    state, (starts, sizes) = records["state"], runs(records["key"])
    is_shared = varies_in_run(records["doc_id"], starts, sizes)
    if passive is not None:
        is_shared &= np.repeat(
            ~np.logical_and.reduceat(passive[order], starts)
            | (sizes > _MAX_PASSIVE_RECORDS),
            sizes,
        )
    is_shared |= np.repeat(np.maximum.reduceat(state, starts) != _UNDECIDED, sizes)

    emitted = records.compress(is_shared & (state != _REPORTED))
    is_retained = ~is_shared
    state[is_shared], is_retained[starts] = _REPORTED, True
    return emitted, records.compress(is_retained)
