"""An exact Jaccard self-join on word shingles, by partitioning their universe (Deng, Li, Wen and Feng, 2015).

Two similar sets differ in at most H shingles, where H depends on the size of the larger set. Shingles are hashed into
segments, with the number of segments chosen per size band. Each segment of a set is indexed both in full and with each
single shingle deleted. Probing with the full segment finds sets that match it exactly; adding the deletion variants
finds sets that differ by one shingle. By the pigeonhole principle any H + 1 such probes find every match, so each set
uses its cheapest probes. Candidate pairs are then verified against their actual words.

Two optimizations avoid quadratic cost on large clusters of near duplicates. Only connected components are needed, so
pairs that are already connected are never generated. And where even the cheapest probes are expensive, prefix
filtering on rare shingles prunes the many sets that are similar but below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemill.frames import union_by_name
from lakemill.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    sizes_to_row_indices,
    runs,
    mix_hash64,
    window_hashes,
)
from lakemill.llm.components import connected_components
from lakemill.llm.parcels import (
    KEYED_FIELDS,
    PARCEL_SCHEMA,
    to_record_batch,
    sort_deterministically,
    pack_keys,
    make_records,
    filter_buckets,
    split_shared,
)
from lakemill.llm.steps import required_partitions, store, store_and_measure
from lakemill.llm.text import Words, select_texts_with_ids, slice_batches
from lakemill.operators.joins import lookup
from lakemill.operators.latest import get_latest_per_key
from lakemill.workspace import scratch_scope, distribute_library

RECORDS_PER_BUCKET = 400_000

# Candidate pairs allowed per posting list entry in the first round. The budget grows by this factor each round.
PAIRS_PER_ENTRY = 48

_SHINGLE_DTYPE = np.dtype(KEYED_FIELDS)

# `spare` is the number of probes a set may skip; it is negative in a band where the set is indexed but does not probe.
# `oddness` grows with the fraction of the set's shingles that occur in no other document.
_ENTRY_FIELDS = [
    ("signature", "i8"),
    ("deleted", "?"),
    ("segment", "i4"),
    ("size", "i4"),
    ("spare", "i4"),
]
_ENTRY_DTYPE = np.dtype([*KEYED_FIELDS, *_ENTRY_FIELDS, ("oddness", "i1")])
_ENTRY_SCHEMA = "doc_id long, signature long, deleted boolean, segment int, size int, spare int, oddness byte"
_POSTING_LIST_KEY = ["signature", "deleted"]


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Group documents connected, directly or transitively, by a Jaccard similarity of at least `min_percent`.

    A document's shingle set holds its distinct n-grams of `shingle_words` words, with ASCII letters lowercased. A
    shorter text is one shingle; a null or wordless text has none and matches nothing. There are no false negatives.

    Returns one row per `doc_id`, with `n_shingles` and `component_id`, the smallest id in its group. Rows with a null
    id are dropped. If an id has several different texts, the one with the greatest SHA-256 is used. Other columns
    are ignored, and texts may have any length.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100."
        )
    distribute_library(documents.sparkSession)
    rule = _SimilarityRule(shingle_words, min_percent)
    texts = select_texts_with_ids(documents)
    with scratch_scope() as outer_scope:
        members, member_metrics = store_and_measure(
            _find_exact_duplicates(texts, rule), screened=F.sum("screened")
        )
        sets, set_metrics = store_and_measure(
            _filter_linkable_texts(texts, members, member_metrics["screened"], rule),
            shingles=F.sum("size"),
        )
        components = _find_components(
            sets,
            store(_build_inverted_index(sets, set_metrics["shingles"], rule)),
            rule,
        )
        grouped = lookup(
            members, components.toDF("original", "component"), "original"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "original").alias("component_id"),
        )
        return outer_scope.run(store, grouped)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each of the `near_duplicate_groups`, with all its columns.

    Rows with a null id are dropped. Rows that share an id are deduplicated to one with the text that was compared.
    """
    representatives = near_duplicate_groups(
        documents, shingle_words, min_percent
    ).where("doc_id = component_id")
    rows = documents.select("doc_id", F.struct("*").alias("row")).join(
        representatives.select("doc_id"), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(_text_digest("row.text").desc())
    )
    return rows.withColumn("place", row_number).where("place = 1").select("row.*")


@dataclass(frozen=True)
class _SimilarityRule:
    """The shingle length and Jaccard threshold that define a match."""

    shingle_words: int
    percent: int

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingle set of a text with at least one word."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of each distinct shingle in each text."""
        words = Words.of(texts, lower_case=True)
        n_words = np.diff(words.offsets)
        padding = np.where(n_words > 0, np.maximum(self.shingle_words - n_words, 0), 0)
        padded = np.insert(words.symbols, np.repeat(words.offsets[1:], padding), 0)
        counts = np.maximum(n_words + padding - self.shingle_words + 1, 0)
        hashes = mix_hash64(
            window_hashes(padded, self.shingle_words)[
                concat_ranges(sizes_to_offsets(n_words + padding)[:-1], counts)
            ]
        )
        for row_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
            row_hashes.sort()
        rows = sizes_to_row_indices(counts)
        distinct, _ = runs(rows, hashes)
        return rows[distinct], hashes[distinct]

    def is_screened(self, hashes: np.ndarray) -> np.ndarray:
        """Return the prefilter's sample mask, at twice the fraction of a set's shingles that a match may lack."""
        return (hashes >> 48) * 50 < (101 - self.percent) << 16

    def suffices(self, overlap: str, size: str, other_size: str) -> Column:
        """Check whether two sets of these sizes would meet the threshold with `overlap` shingles in common."""
        total = F.col(size).cast("long") + F.col(other_size)
        return (
            F.col(overlap).cast("long") * (100 + self.percent) >= total * self.percent
        )

    def lookups_needed(self, size: np.ndarray) -> np.ndarray:
        """Return the probe count: one more than the maximum symmetric difference with a match that is no larger."""
        return 2 * size * (100 - self.percent) // (100 + self.percent) + 1

    def band_limits(self) -> np.ndarray:
        """Return each band's maximum set size, chosen so that matching sets fall in the same or adjacent bands."""
        limits = [1]
        while limits[-1] < 100 << 31:
            limits.append(max(2 * limits[-1], limits[-1] * 100 // self.percent))
        return np.array(limits)


def _text_digest(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text).cast("binary"), F.lit(b"")), 256))


def _find_exact_duplicates(texts: DataFrame, rule: _SimilarityRule) -> DataFrame:
    """Return each `doc_id` with its text `digest`, set `size`, `screened` shingle count and canonical id (`original`)."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, hashes = rule.hashed_sets(batch["text"])
            size = np.bincount(rows, minlength=len(batch))
            screened = np.bincount(rows[rule.is_screened(hashes)], minlength=len(batch))
            columns = {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "size": size,
                "screened": screened,
            }
            yield pa.record_batch(columns)

    shingle_counts = texts.withColumn("digest", _text_digest("text")).mapInArrow(
        count_shingles, "doc_id long, digest binary, size long, screened long"
    )
    members = store(get_latest_per_key(shingle_counts, ["doc_id"]))
    canonical_ids = (
        members.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"))
    )
    return lookup(members, canonical_ids, "digest").withColumn(
        "original", F.coalesce("original", "doc_id")
    )


def _filter_linkable_texts(
    texts: DataFrame, members: DataFrame, screened_shingles: int, rule: _SimilarityRule
) -> DataFrame:
    """Deduplicate texts and drop those with too many corpus-unique shingles to match any other text."""
    n_buckets = required_partitions(screened_shingles, RECORDS_PER_BUCKET)

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, hashes = rule.hashed_sets(batch["text"])
            screened = rule.is_screened(hashes)
            shingles = make_records(
                _SHINGLE_DTYPE, doc_id=batch["doc_id"].to_numpy()[rows[screened]]
            )
            yield pack_keys(shingles, hashes[screened], n_buckets)

    packed = sort_deterministically(texts).mapInArrow(pack_shingles, PARCEL_SCHEMA)
    shared = filter_buckets(
        packed,
        _SHINGLE_DTYPE,
        split_shared,
        lambda shingles: to_record_batch(shingles, "doc_id"),
        "doc_id long",
    )
    n_unique = F.greatest(F.col("screened") - F.zeroifnull("count"), F.lit(0))
    candidates = (
        members.where("doc_id = original AND size > 0")
        .join(shared.groupBy("doc_id").count(), "doc_id", "left")
        .where(n_unique * 100 <= F.col("size") * (100 - rule.percent))
        .select(
            "doc_id",
            "digest",
            "size",
            F.ceil(n_unique * 100 / F.col("size")).alias("oddness"),
        )
    )
    with_texts = texts.join(store(candidates), "doc_id").dropDuplicates(
        ["doc_id", "text"]
    )
    # An equality predicate would become part of the join key, forcing another shuffle of the texts to deduplicate.
    return with_texts.where(F.startswith(_text_digest("text"), "digest")).drop("digest")


def _generate_index_entries(
    sets: pa.RecordBatch, rule: _SimilarityRule
) -> Iterator[np.ndarray]:
    """Yield each set's index entries for its own size band, and for the next band if it could contain a match."""
    rows, hashes = rule.hashed_sets(sets["text"])
    doc_fields = {name: sets[name].to_numpy() for name in ("doc_id", "size", "oddness")}
    limits = rule.band_limits()
    base_band = np.searchsorted(limits, doc_fields["size"])
    for band in (base_band, base_band + 1):
        in_band = band <= np.searchsorted(
            limits, doc_fields["size"] * 100 // rule.percent
        )
        n_segments = np.where(
            in_band, rule.lookups_needed(limits[band]) * 2 // 3 + 1, 0
        )
        doc_fields["spare"] = np.where(
            band == base_band,
            2 * n_segments - rule.lookups_needed(doc_fields["size"]),
            -1,
        )

        row = rows[in_band[rows]]
        shingles = hashes[in_band[rows]]
        entry_index = (
            sizes_to_offsets(n_segments)[row]
            + (shingles >> 1).view(np.int64) % n_segments[row]
        )
        entry_row, segment = sizes_to_row_indices(n_segments), concat_ranges(
            0, n_segments
        )
        # A signature is a sum of hashes, so deleting a shingle is a subtraction.
        signatures = mix_hash64(band[entry_row] << 40 | segment)
        np.add.at(signatures, entry_index, shingles)
        fields = {name: values[entry_row] for name, values in doc_fields.items()}
        full_entries = make_records(
            _ENTRY_DTYPE, signature=signatures, segment=segment, **fields
        )
        deletion_entries = full_entries.take(entry_index)
        deletion_entries["signature"], deletion_entries["deleted"] = (
            signatures[entry_index] - shingles,
            True,
        )
        yield from (full_entries, deletion_entries)


def _build_inverted_index(
    sets: DataFrame, shingles: int, rule: _SimilarityRule
) -> DataFrame:
    """Build the inverted index, pruning the many entries that no other set can match."""
    n_buckets = required_partitions(2 * shingles, RECORDS_PER_BUCKET)

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for entries in _generate_index_entries(batch, rule):
                yield pack_keys(
                    entries, entries["signature"].astype(np.uint64), n_buckets
                )

    def split_matchable(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return split_shared(entries, passive=entries["deleted"])

    packed = sets.mapInArrow(pack_entries, PARCEL_SCHEMA)
    names = StructType.fromDDL(_ENTRY_SCHEMA).names
    return filter_buckets(
        packed,
        _ENTRY_DTYPE,
        split_matchable,
        lambda entries: to_record_batch(entries, *names),
        _ENTRY_SCHEMA,
    )


def _allocate_probes(index: DataFrame) -> DataFrame:
    """Select the posting lists each set must probe, with each list's most representative set as its `leader`.

    Each segment has two probe levels, and level 2 only counts together with level 1. A probe's cost is the total
    length of its posting lists, and a set skips its `spare` most expensive probes. A set is `crowded` if its
    remaining lists have more entries than it has shingles, which is the cost of prefix filtering it instead.
    """
    representative = F.expr(
        "min_by(doc_id, shiftleft(bigint(oddness), 32) + hash(doc_id)) AS leader"
    )
    list_stats = index.groupBy(*_POSTING_LIST_KEY).agg(
        F.count("*").alias("length"), representative
    )
    # A full segment probes full segments, and deletion variants at level 2. A deletion variant probes full segments.
    probes = (
        index.where("spare >= 0")
        .withColumn("level", F.explode(F.expr("if(deleted, array(2), array(1, 2))")))
        .withColumn("deleted", F.expr("level = 2 AND NOT deleted"))
    )
    probe_stats = lookup(probes, list_stats, _POSTING_LIST_KEY).withColumn(
        "others", F.expr("zeroifnull(length) - int(level = 1)")
    )
    segment_window = Window.partitionBy("doc_id", "segment")
    level1_cost, level2_cost = (
        F.sum(F.when(F.col("level") == level, F.col("others"))).over(segment_window)
        for level in (1, 2)
    )
    cost = F.when(F.col("level") == 1, level1_cost).otherwise(
        F.greatest(level1_cost, level2_cost)
    )
    needs_prefix_filter = F.sum("others").over(Window.partitionBy("doc_id")) > F.col(
        "size"
    )
    cost_desc_window = Window.partitionBy("doc_id").orderBy(
        F.desc("cost"), F.desc("level"), "segment"
    )
    return (
        probe_stats.repartition("doc_id")
        .withColumn("cost", cost)
        .withColumn("place", F.dense_rank().over(cost_desc_window))
        .where("place > spare AND others > 0")
        .select(
            *_POSTING_LIST_KEY,
            "doc_id",
            "size",
            "leader",
            needs_prefix_filter.alias("crowded"),
        )
    )


def _find_components(
    sets: DataFrame, index: DataFrame, rule: _SimilarityRule
) -> DataFrame:
    """Find the connected components of the similarity graph, verifying as few pairs as possible.

    Each set is first compared with the most frequent leader of its posting lists, which connects most groups. Lists
    that still span several components then pair their probes with entries from other components. A list that
    exceeds its pair budget uses only a sample of its entries and is revisited next round with a larger budget.
    """
    probes = store(_allocate_probes(index))
    leader_counts = probes.where("doc_id != leader").groupBy("doc_id", "leader").count()
    edges = _verified(
        leader_counts.groupBy("doc_id").agg(
            F.max_by("leader", "count").alias("partner")
        ),
        sets,
        rule,
    )
    components = connected_components(edges)
    sides = _build_join_sides(probes, index, sets, rule)
    pair_budget = PAIRS_PER_ENTRY
    while True:
        labelled = sides.join(components.toDF("doc_id", "component"), "doc_id", "left")
        labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
        unresolved_sides, metrics = store_and_measure(
            lookup(
                labelled,
                _find_unresolved_lists(labelled, pair_budget),
                _POSTING_LIST_KEY,
                "inner",
            ),
            rows=F.count("*"),
            postponed=F.count_if(F.col("share") < 1),
        )
        if metrics["rows"]:
            edges, edge_metrics = store_and_measure(
                _verified(
                    _generate_candidate_pairs(unresolved_sides, rule), sets, rule
                ),
                links=F.count("*"),
            )
            components = (
                connected_components(components.union(edges))
                if edge_metrics["links"]
                else components
            )
        if not metrics["postponed"]:
            return components
        sides = unresolved_sides.where("share < 1").drop("component", "share")
        pair_budget = pair_budget * PAIRS_PER_ENTRY


def _build_join_sides(
    probes: DataFrame, index: DataFrame, sets: DataFrame, rule: _SimilarityRule
) -> DataFrame:
    """Return the probes (`reads`) and entries of all posting lists. `overlap` bounds a pair's shared shingle count.

    Crowded probes, and every set they could match, go through `_build_prefix_filter_lists` instead.
    """
    entries = lookup(
        index,
        probes.select(*_POSTING_LIST_KEY, "crowded").distinct(),
        _POSTING_LIST_KEY,
        "inner",
    )
    columns = [*_POSTING_LIST_KEY, "doc_id", "size", "size AS overlap", "crowded"]
    sides, metrics = store_and_measure(
        probes.selectExpr(*columns, "true AS reads").union(
            entries.selectExpr(*columns, "false AS reads")
        ),
        crowded=F.count_if("crowded"),
    )
    parts = [sides.where("NOT crowded").drop("crowded")]
    if metrics["crowded"]:
        prefix_filter_docs = (
            sides.where("crowded")
            .groupBy("doc_id")
            .agg(F.bool_or("reads").alias("may_read"))
        )
        parts.append(
            store(
                _build_prefix_filter_lists(
                    sets.join(prefix_filter_docs, "doc_id"), rule
                )
            )
        )
    return union_by_name(parts)


def _build_prefix_filter_lists(sets: DataFrame, rule: _SimilarityRule) -> DataFrame:
    """Build single-shingle posting lists such that every similar pair of `sets` shares at least one.

    With shingles ordered rarest first, two sets have no overlap before their first common shingle, so each must have
    enough left from there on to meet the threshold. A set with many unique shingles thus skips the frequent ones.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, hashes = rule.hashed_sets(batch["text"])
            doc_fields = batch.select(["doc_id", "size", "may_read"]).take(rows)
            yield doc_fields.append_column("signature", pa.array(hashes.view(np.int64)))

    shingles = store(
        sets.mapInArrow(
            explode_shingles, "doc_id long, size long, may_read boolean, signature long"
        )
    )
    position = (
        F.row_number().over(Window.partitionBy("doc_id").orderBy("count", "signature"))
        - 1
    )
    in_probe_prefix = F.col("may_read") & rule.suffices("overlap", "size", "overlap")
    return (
        lookup(shingles, shingles.groupBy("signature").count(), "signature", "inner")
        .withColumn("overlap", F.col("size") - position)
        .where("count > 1")
        .select(
            "*",
            F.lit(False).alias("deleted"),
            F.explode(F.lit([True, False])).alias("reads"),
        )
        .where(
            F.when(F.col("reads"), in_probe_prefix).otherwise(
                rule.suffices("overlap", "size", "size")
            )
        )
        .drop("count", "may_read")
    )


def _find_unresolved_lists(sides: DataFrame, pair_budget: int) -> DataFrame:
    """Return posting lists with a probe and an entry in different components, and the `share` of entries to sample."""
    counts = sides.groupBy(*_POSTING_LIST_KEY, "component").agg(
        F.expr("double(count_if(reads)) AS readers"),
        F.expr("count_if(NOT reads) AS entries"),
    )
    pairs = F.sum("readers") * F.sum("entries") - F.sum(
        F.col("readers") * F.col("entries")
    )
    sample_fraction = (
        F.sum(F.col("readers") + F.col("entries"))
        * pair_budget
        / F.greatest(pairs, F.lit(1))
    )
    is_unresolved = F.expr("count(*) > 1 AND sum(readers) > 0")
    return (
        counts.groupBy(*_POSTING_LIST_KEY)
        .agg(sample_fraction.alias("share"), is_unresolved.alias("open"))
        .where("open")
        .drop("open")
    )


def _generate_candidate_pairs(sides: DataFrame, rule: _SimilarityRule) -> DataFrame:
    """Join probes to the other components and compatible sizes in their lists before expanding to individual entries."""
    sampling_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    sampled_entries = sides.where(
        ~F.col("reads") & (sampling_hash < F.col("share"))
    ).selectExpr(
        *_POSTING_LIST_KEY,
        "component AS other",
        "size AS other_size",
        "doc_id AS partner",
        "overlap AS other_overlap",
    )
    group_key = [*_POSTING_LIST_KEY, "other", "other_size"]
    group_condition = F.expr(
        "component != other AND other_size <= size"
    ) & rule.suffices("overlap", "size", "other_size")
    group_matches = lookup(
        sides.where("reads"),
        sampled_entries.select(*group_key).distinct(),
        _POSTING_LIST_KEY,
        "inner",
        where=group_condition,
    )
    pair_condition = F.expr("other_size < size OR partner < doc_id") & rule.suffices(
        "other_overlap", "size", "other_size"
    )
    return (
        lookup(group_matches, sampled_entries, group_key, "inner", where=pair_condition)
        .select("doc_id", "partner")
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, rule: _SimilarityRule) -> DataFrame:
    """Return the (`doc_id`, `partner`) pairs that meet the Jaccard threshold on their unhashed shingles."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(maxsize=4)(rule.shingles)
        for batch in batches:
            is_similar = []
            for pair in zip(batch["text"], batch["partner_text"]):
                left, right = (shingles(text.as_py()) for text in pair)
                overlap = len(left & right)
                is_similar.append(
                    100 * overlap >= rule.percent * (len(left) + len(right) - overlap)
                )
            yield batch.select(["doc_id", "partner"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    texts = sets.select("doc_id", "text")
    with_left_text = lookup(pairs, texts, "doc_id", "inner")
    with_both_texts = lookup(
        with_left_text, texts.toDF("partner", "partner_text"), "partner", "inner"
    )
    return with_both_texts.mapInArrow(filter_similar_pairs, "doc_id long, partner long")
