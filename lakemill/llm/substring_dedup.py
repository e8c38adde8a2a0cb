"""Word-level substring deduplication across documents using suffix automata.

Earlier text is split into reference shards of bounded size, each indexed by a suffix automaton. Later
text is streamed through the automata; their matching statistics give the maximal spans to remove.

Matching all text against every shard would be quadratic in corpus size, so fingerprints first select which
passages to index and which shard each later passage must query. Fingerprints are used only for routing:
a word is removed only if an automaton confirms an exact match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm.arrays import concat_ranges, runs, window_hashes
from lakemill.llm.parcels import (
    PARCEL_SCHEMA,
    to_record_batch,
    pack_by_hash,
    make_records,
    filter_buckets,
)
from lakemill.llm.screening import find_candidate_passages
from lakemill.llm.spans import (
    split_around_spans,
    merge_spans,
    pack_spans,
    iter_texts_with_spans,
    with_removed_spans,
)
from lakemill.llm.steps import required_partitions, spread, store, store_and_measure
from lakemill.llm.suffix_automaton import (
    AUTOMATON_TYPE,
    SuffixAutomaton,
    build_automaton,
)
from lakemill.llm.text import Words, slice_batches, to_utf8_bytes
from lakemill.operators.joins import lookup
from lakemill.workspace import scratch_scope, distribute_library

# Target bytes of text per window-comparison bucket, and per bundle of queries streamed through an automaton.
BUNDLE_BYTES = 1 << 20

# The broadcast size is bounded by the product of these two limits.
BROADCAST_SHARDS = 6
MAX_BROADCAST_AUTOMATON_BYTES = 4 << 20

_NO_REFERENCE = -1
_WINDOW_DTYPE = np.dtype(
    [
        ("hash", "u8"),
        ("doc_id", "i8"),
        ("passage", "i8"),
        ("reference", "i8"),
        ("begin", "i4"),
        ("end", "i4"),
    ]
)


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove from `text` every sequence of at least `min_words` words that also occurs under a smaller `doc_id`.

    Words are compared exactly, ignoring the whitespace between them, and matched against the original input.
    Each match is removed with its trailing whitespace; all other text is preserved. `shard_bytes` is the mean
    size of a reference shard and does not affect the result.

    All input rows and columns are returned, with these columns added or replaced:
    `removed_spans` (UTF-8 byte ranges of the input), `n_words` (input words) and `n_removed` (removed words).
    Null text stays null and has no words. Rows with a null id are excluded from matching.
    Rows that share an id are not deduplicated against each other. Texts may have any length.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    distribute_library(documents.sparkSession)
    with scratch_scope() as outer_scope:
        spans = outer_scope.run(
            store, _find_repeated_spans(documents, min_words, shard_bytes)
        )
    # Mark the UDF nondeterministic so that a filter on the counts does not evaluate it a second time.
    remove_spans_udf = F.arrow_udf(
        _remove_word_spans, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    udf_result = F.col("n_removed")
    text = F.when(udf_result["n_removed"] > 0, udf_result["text"]).otherwise(
        F.col("text")
    )
    return (
        with_removed_spans(documents, spans)
        .withColumn(
            "n_removed", remove_spans_udf(to_utf8_bytes("text"), "removed_spans")
        )
        .withColumns(
            {
                "text": text,
                "n_words": udf_result["n_words"],
                "n_removed": udf_result["n_removed"],
            }
        )
    )


def _find_repeated_spans(
    documents: DataFrame, min_words: int, shard_bytes: int
) -> DataFrame:
    text_bytes = F.sum(F.octet_length("text"))
    candidates = find_candidate_passages(documents, Words, min_words).withColumn(
        "passage", F.monotonically_increasing_id()
    )
    passages, passage_metrics = store_and_measure(candidates, bytes=text_bytes)
    buckets = required_partitions(passage_metrics["bytes"], BUNDLE_BYTES)
    routes = store(_route_passages(passages, min_words, buckets))

    reference_ids = routes.select(F.col("reference").alias("passage")).distinct()
    references, reference_metrics = store_and_measure(
        passages.join(reference_ids, "passage", "left_semi"), bytes=text_bytes
    )
    num_shards = F.lit(required_partitions(reference_metrics["bytes"], shard_bytes))
    automata = store(
        references.select(
            F.pmod(F.xxhash64("passage"), num_shards).alias("shard"), "doc_id", "text"
        )
        .transform(spread, "shard")
        .groupBy("shard")
        .applyInArrow(
            _build_shard, f"shard long, bytes long, automaton {AUTOMATON_TYPE}"
        )
    )
    queries = passages.join(routes.hint("merge"), "passage").select(
        F.pmod(F.xxhash64("reference"), num_shards).alias("shard"),
        "doc_id",
        "variant",
        F.expr("start + begin AS start"),
        F.expr("substring(text, begin + 1, end - begin) AS text"),
    )

    def match_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for automaton, bundle in zip(batch["automaton"], batch["visits"]):
                yield pack_spans(
                    buckets,
                    **_find_maximal_matches(
                        SuffixAutomaton(automaton), bundle.values, min_words
                    ),
                )

    return merge_spans(
        _bundle_with_automata(store(queries), automata).mapInArrow(
            match_queries, PARCEL_SCHEMA
        )
    )


def _route_passages(passages: DataFrame, min_words: int, buckets: int) -> DataFrame:
    """Map the byte range `begin` to `end` of a `passage` to a `reference` passage in an earlier document.

    Each window is routed to only one reference, so the route count is linear, not quadratic, in the duplicates.
    """

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            first = concat_ranges(
                words.offsets[:-1],
                np.maximum(np.diff(words.offsets) - min_words + 1, 0),
            )
            row, begin, end = words.locate(first, first + min_words - 1)
            key_columns = {
                name: batch[name].to_numpy()[row] for name in ("doc_id", "passage")
            }
            hashes = window_hashes(words.symbols, min_words)[first]
            windows = _assign_references(
                make_records(
                    _WINDOW_DTYPE,
                    hash=hashes,
                    begin=begin,
                    end=end,
                    reference=_NO_REFERENCE,
                    **key_columns,
                )
            )
            yield pack_by_hash(
                windows, windows["hash"], windows["reference"] != _NO_REFERENCE, buckets
            )

    def split_matched(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        windows = _assign_references(windows)
        has_reference = windows["reference"] != _NO_REFERENCE
        return windows.compress(has_reference), windows.compress(~has_reference)

    def to_routes(windows: np.ndarray) -> pa.RecordBatch:
        return to_record_batch(windows, "passage", "reference", "begin", "end")

    packed_windows = passages.mapInArrow(emit_windows, PARCEL_SCHEMA)
    routes = filter_buckets(
        packed_windows,
        _WINDOW_DTYPE,
        split_matched,
        to_routes,
        "passage long, reference long, begin int, end int",
    )
    return routes.groupBy("passage", "reference").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end")
    )


def _assign_references(windows: np.ndarray) -> np.ndarray:
    """Set each window's reference to the earliest passage with the same window hash, if its `doc_id` is smaller."""
    windows = windows.take(
        np.lexsort([windows["passage"], windows["doc_id"], windows["hash"]])
    )
    earliest = np.repeat(*runs(windows["hash"]))
    has_earlier_match = windows["doc_id"] > windows["doc_id"][earliest]
    windows["reference"][has_earlier_match] = windows["passage"][
        earliest[has_earlier_match]
    ]
    return windows


def _build_shard(references: pa.Table) -> pa.Table:
    automaton = build_automaton(
        zip(references["doc_id"].to_pylist(), references["text"].to_pylist())
    )
    return pa.table(
        {
            "shard": references["shard"][:1],
            "bytes": [automaton.nbytes],
            "automaton": automaton,
        }
    )


def _bundle_with_automata(queries: DataFrame, automata: DataFrame) -> DataFrame:
    """Group each shard's `queries` into bundles of about `BUNDLE_BYTES` and join each bundle to its `automaton`.

    Automata for the hottest shards are broadcast to spread their load across all executors. The total size
    of the rest grows with the corpus, so a sort-merge join sends each only to the partitions with its bundles.
    """
    traffic = store(
        queries.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("traffic"))
    )
    broadcastable_shards = automata.where(
        F.col("bytes") <= MAX_BROADCAST_AUTOMATON_BYTES
    ).select("shard")
    hot_shards = (
        traffic.join(broadcastable_shards, "shard")
        .orderBy(F.desc("traffic"), "shard")
        .take(BROADCAST_SHARDS)
    )
    is_hot = F.col("shard").isin([row.shard for row in hot_shards])

    bundle_id = F.pmod(
        F.xxhash64("doc_id", "start"), F.ceil(F.col("traffic") / BUNDLE_BYTES)
    )
    bundles = (
        lookup(queries, traffic, "shard", "inner")
        .groupBy("shard", bundle_id.alias("bundle"))
        .agg(
            F.collect_list(F.struct("doc_id", "variant", "start", "text")).alias(
                "visits"
            )
        )
    )
    hot_bundles = bundles.where(is_hot).join(
        F.broadcast(automata.where(is_hot)), "shard"
    )
    return hot_bundles.unionByName(
        lookup(bundles.where(~is_hot), automata.hint("merge"), "shard", "inner")
    )


def _find_maximal_matches(
    automaton: SuffixAutomaton, queries: pa.StructArray, min_words: int
) -> dict[str, np.ndarray]:
    """Return the spans of all matches of at least `min_words` words that the next word does not extend."""
    doc_id, variant, offset = (
        queries.field(name).to_numpy() for name in ("doc_id", "variant", "start")
    )
    texts = queries.field("text")
    statistics = map(
        automaton.matching_statistics,
        map(bytes.split, texts.to_pylist()),
        doc_id.tolist(),
    )
    match_lengths = np.fromiter(chain.from_iterable(statistics), np.int64)
    last = np.flatnonzero(
        (match_lengths >= min_words)
        & (np.append(match_lengths[1:], 0) <= match_lengths)
    )
    row, start, end = Words.of(texts).locate(last - match_lengths[last] + 1, last)
    return {
        "doc_id": doc_id[row],
        "variant": variant[row],
        "start": offset[row] + start,
        "end": offset[row] + end,
    }


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if it has none), plus its input and removed word counts."""
    cleaned_texts, n_words, n_removed = [], [], []
    for text, text_spans in iter_texts_with_spans(texts, spans):
        first_segment, *other_segments = split_around_spans(text, text_spans)
        cleaned_texts.append(
            b"".join([first_segment, *map(bytes.lstrip, other_segments)])
            if text_spans
            else None
        )
        n_words.append(len(text.split()))
        n_removed.append(sum(len(text[start:end].split()) for start, end in text_spans))
    counts = (pa.array(values, pa.int64()) for values in (n_words, n_removed))
    text_array = pa.array(cleaned_texts, pa.binary()).view(pa.string())
    return pa.StructArray.from_arrays(
        [text_array, *counts], ["text", "n_words", "n_removed"]
    )
