"""Mix sources according to target weights, using only built-in Spark functions.

Each document gets a deterministic sampling hash of its id. A source is repeated for as many full epochs as fit in its
target, and the remainder is filled with documents whose hash is below a threshold. That threshold comes from a
histogram of sizes by the hashes' leading bits, in which only the boundary bucket is refined. Documents are never
sorted, and samples are nested: a larger budget includes everything that a smaller one does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemill.frames import union_by_name
from lakemill.llm.steps import store, store_and_measure
from lakemill.llm.text import word_count
from lakemill.operators.joins import lookup
from lakemill.operators.sequences import partition_by_range
from lakemill.workspace import scratch_scope

DEFAULT_WEIGHTS = (5, 2, 1)

SAMPLING_HASH_BITS = 60
HISTOGRAM_BITS = 12

# Tables with one row per source are broadcast up to this size, and shuffled beyond it.
LARGEST_BROADCAST_BYTES = 16 << 20


def plan_mix(
    documents: DataFrame,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A document's size is its word count, 0 for a null text. `weights` are assigned round-robin to sources in code point
    order, nulls last. The budget, `budget_share` of the total size, is allocated by weight. Each target is capped at
    `max_epochs` times its source's size, and the excess is redistributed to the other sources by weight. Documents
    are never split, so a source misses its target by at most half a document.

    Returns one row per input row: `doc_id`, `source`, `size`, `source_size`, `target`, `copies`, and the words
    `taken`. Rows of a source with the same id, including null, are sampled together. Other columns are ignored.
    """
    doc_sizes = _compute_document_sizes(documents)
    quotas = _compute_source_quotas(doc_sizes, weights, budget_share, max_epochs, seed)
    copies = _copy_count(F.col("doc_id"), seed)
    return lookup(doc_sizes, quotas, "source", "inner", nulls_match=True).select(
        *doc_sizes.columns,
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix_documents(
    documents: DataFrame,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row, with all columns unchanged, repeated as many times as `plan_mix` specifies."""
    quotas = _compute_source_quotas(
        _compute_document_sizes(documents), weights, budget_share, max_epochs, seed
    )
    rows = lookup(
        documents.select("source", F.struct("*").alias("row")),
        quotas,
        "source",
        "inner",
        nulls_match=True,
    )
    return rows.select(
        "row",
        F.explode(F.array_repeat(F.lit(0), _copy_count(F.col("row.doc_id"), seed))),
    ).select("row.*")


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    return store(documents.select("doc_id", "source", word_count("text").alias("size")))


def _sampling_hash(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), doc_id), 64 - SAMPLING_HASH_BITS
    )


def _copy_count(doc_id: Column, seed: int) -> Column:
    return (
        F.col("epochs")
        + (_sampling_hash(doc_id, seed) < F.col("threshold")).cast("int")
    ).cast("int")


def _compute_source_quotas(
    doc_sizes: DataFrame,
    weights: Sequence[float],
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return each source's size, target, full `epochs` and the hash `threshold` below which an extra copy is sampled."""
    if not weights or min(weights) <= 0 or budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "Weights and max_epochs must be positive, and the budget must not be negative."
        )
    with scratch_scope() as outer_scope:
        sources, totals = store_and_measure(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            size=F.sum("source_size"),
            sources=F.count("*"),
            bytes=F.sum(F.zeroifnull(F.octet_length("source")) + 64),
        )
        maybe_broadcast = (
            F.broadcast if totals["bytes"] <= LARGEST_BROADCAST_BYTES else lambda df: df
        )
        targets = _targets(
            sources,
            totals["sources"],
            weights,
            totals["size"] * budget_share,
            max_epochs,
        )
        epochs = F.expr("if(source_size = 0, 0, bigint(round(target)) div source_size)")
        targets = store(targets.withColumn("epochs", epochs))

        remainder_expr = "bigint(round(target)) - epochs * source_size AS rest"
        boundaries = targets.selectExpr("source", "0L AS bucket", remainder_expr)
        hashed_docs = doc_sizes.where("size > 0").select(
            "source", "size", _sampling_hash(F.col("doc_id"), seed).alias("ticket")
        )
        thresholds = []
        for remaining_bits in range(SAMPLING_HASH_BITS, 0, -HISTOGRAM_BITS):
            refined = _refine_thresholds(
                hashed_docs, maybe_broadcast(boundaries), remaining_bits
            )
            refined, metrics = store_and_measure(
                refined, open=F.count_if(F.col("threshold").isNull())
            )
            thresholds.append(
                refined.where("threshold IS NOT NULL").select("source", "threshold")
            )
            boundaries = refined.where("threshold IS NULL").drop("threshold")
            if not metrics["open"]:
                break
        quotas = lookup(
            targets, union_by_name(thresholds), "source", nulls_match=True
        ).fillna(0, ["threshold"])
        return maybe_broadcast(outer_scope.run(store, quotas))


def _targets(
    sources: DataFrame,
    count: int,
    weights: Sequence[float],
    budget: float,
    max_epochs: int,
) -> DataFrame:
    """Allocate the budget by weight, up to each source's cap (water-filling).

    Sources saturate in order of cap per unit of weight. Assuming that exactly the first n are saturated gives a
    candidate target per unit of weight for the rest; the correct value is the maximum over all n.
    """
    by_name = partition_by_range(
        sources.withColumn("unnamed", F.col("source").isNull()),
        [],
        ["unnamed", "source"],
    )
    weighted = by_name.with_sum_before("turn", F.lit(1)).rows.select(
        "source",
        "source_size",
        F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("turn") % len(weights)).cast("int"),
        ).alias("weight"),
        (F.col("source_size") * max_epochs).alias("most"),
    )
    by_saturation = partition_by_range(
        weighted.withColumn("full_at", F.expr("most / weight")),
        [],
        ["full_at", "source"],
    )
    prefix_sums = (
        by_saturation.with_sum_before("used", F.col("most"))
        .with_sum_before("used_weight", F.col("weight"))
        .rows
    )
    total_weight = count // len(weights) * sum(weights) + sum(
        weights[: count % len(weights)]
    )
    target_per_weight = prefix_sums.agg(
        F.max((budget - F.col("used")) / (total_weight - F.col("used_weight")))
    ).first()[0]
    target = F.least(
        F.col("most").cast("double"), F.col("weight") * (target_per_weight or 0.0)
    )
    return by_saturation.rows.select("source", "source_size", target.alias("target"))


def _refine_thresholds(
    hashed_docs: DataFrame, boundaries: DataFrame, remaining_bits: int
) -> DataFrame:
    """Split each source's boundary `bucket` and find the sub-bucket that exhausts its remaining budget (`rest`).

    If that sub-bucket has a single hash, the `threshold` is resolved: the hash is included if that is closer to target.
    """
    bucketed = hashed_docs.withColumn("bucket", F.shiftright("ticket", remaining_bits))
    histogram = (
        lookup(bucketed, boundaries, ["source", "bucket"], "inner", nulls_match=True)
        .groupBy(
            "source",
            "rest",
            F.shiftright("ticket", remaining_bits - HISTOGRAM_BITS).alias("part"),
        )
        .agg(
            F.sum("size").alias("size"),
            F.min("ticket").alias("lowest"),
            F.max("ticket").alias("highest"),
        )
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("part")
    ) - F.col("size")
    boundary = histogram.withColumn("rest", F.col("rest") - preceding_size).where(
        "rest >= 0 AND rest < size"
    )
    return boundary.selectExpr(
        "source",
        "part AS bucket",
        "rest",
        "if(lowest = highest, lowest + int(2 * rest >= size), NULL) AS threshold",
    )
