"""Find vector pairs above a cosine similarity threshold using NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a list of its nearest neighbours so far. A neighbour's neighbour is likely to be a neighbour too,
so each iteration groups every vector's neighbourhood into a cell, compares the members pairwise, and updates their
lists. Random hyperplane cells initialize the search, and new ones are added each iteration to escape local optima.
A link is a pair that meets the threshold. A list filled with links doubles in capacity, and is marked full once it
cannot grow further. Neighbourhoods formed only from full lists are skipped. Recall is estimated against a
brute-force search on a sample.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemill.frames import empty_dataframe
from lakemill.llm.arrays import runs
from lakemill.llm.components import spanning_stars
from lakemill.llm.steps import required_partitions, store, store_and_measure
from lakemill.llm.vectors import random_directions, to_normalized_matrix
from lakemill.operators.joins import lookup
from lakemill.workspace import scratch_scope

logger = logging.getLogger(__name__)

# Target size of a hyperplane cell, and the size above which any cell is split at random.
HYPERPLANE_CELL_SIZE = 64
MAX_CELL_SIZE = 192

VALUES_PER_BUCKET = 1 << 20
_MAX_HYPERPLANES = 40

# A pair's `margin` is its cosine similarity minus the threshold, quantized to this many steps per unit. It is
# negative unless the pair is a link. This is enough to rank neighbours and compresses far better than the raw cosine.
_MARGIN_STEPS = 1 << 15
_MARGIN_SENTINEL = 3 * _MARGIN_STEPS

_NEIGHBOUR_SCHEMA = "vec_id long, neighbour long, margin int"


@dataclass(frozen=True)
class DescentSettings:
    """Configuration for NN-descent.

    Neighbour lists start with a capacity of `neighbours` and double up to `most_neighbours`. Each iteration adds
    `partitions` random partitions of the vector space (twice as many in the first). The search converges when an
    iteration adds almost no links and a sample of `audited` vectors reaches `target_recall`. Otherwise it stops with
    a warning after `most_rounds`. Large near-duplicate clusters fill their lists immediately, so both criteria must
    also hold for the vectors whose lists are not full of links.
    """

    neighbours: int = 6
    most_neighbours: int = 24
    partitions: int = 4
    audited: int = 1000
    target_recall: float = 0.98
    most_rounds: int = 30
    seed: int = 0


def run_neighbour_descent(
    nodes: DataFrame,
    ground_truth: DataFrame,
    min_cosine: float,
    settings: DescentSettings,
) -> tuple[DataFrame, DataFrame]:
    """Run NN-descent on `nodes`, which have a unique `vec_id`, an `embedding` and a `scope` to compare within.

    Returns the links in the final neighbour lists, once per direction, and the connectivity edges: for each linked
    group found in an iteration, every member has the smallest id as its `neighbour`. Only a vector with
    `most_neighbours` links can have had its list truncated. `ground_truth` is the output of `count_true_links`,
    used to estimate recall.
    """
    spark = nodes.sparkSession
    bits = F.least(
        F.ceil(F.log2(F.greatest(F.count("*") / HYPERPLANE_CELL_SIZE, F.lit(1)))),
        F.lit(_MAX_HYPERPLANES),
    )
    nodes, node_stats = store_and_measure(
        lookup(
            nodes,
            nodes.groupBy("scope").agg(bits.alias("hyperplanes")),
            "scope",
            "inner",
        ),
        nodes=F.count("*"),
        dimensions=F.max(F.size("embedding")),
    )
    is_non_full_link = _is_link() & ~F.col("full")
    metrics = {
        "entries": F.count("*"),
        "links": F.count_if(_is_link()),
        "uncrowded": F.count_if(is_non_full_link),
    }
    neighbours = empty_dataframe(spark, f"{_NEIGHBOUR_SCHEMA}, full boolean")
    stats = {"entries": 0, "links": 0}
    connections = neighbours.select("vec_id", "neighbour")
    for iteration in range(settings.most_rounds):
        num_partitions = settings.partitions * (1 if iteration else 2)
        seed = settings.seed * settings.most_rounds + iteration
        num_rows = node_stats["nodes"] * (num_partitions + 1) + 2 * stats["entries"]
        prev_link_count = stats["links"]
        with scratch_scope() as outer_scope:
            members = _assign_cell_members(
                nodes, neighbours, num_partitions, seed, settings
            )
            num_buckets = required_partitions(
                num_rows * node_stats["dimensions"], VALUES_PER_BUCKET
            )
            candidates = store(
                _compare_within_cells(members, num_buckets, min_cosine, settings)
            )
            merged_connections = connections.union(
                candidates.where("margin IS NULL").drop("margin")
            ).distinct()
            top_neighbours = _select_top_neighbours(
                neighbours.drop("full").union(candidates.where("margin IS NOT NULL")),
                settings,
            )
            connections = outer_scope.run(store, merged_connections)
            neighbours, stats = outer_scope.run(
                store_and_measure, top_neighbours, **metrics
            )
        links = _symmetrize_pairs(neighbours.where(_is_link())).distinct()
        if (
            iteration
            and stats["links"] - prev_link_count
            <= (1 - settings.target_recall) * stats["uncrowded"]
        ):
            recall = _estimate_recall(links, ground_truth, settings)
            logger.info(
                "Round %d: %d list entries are links, audited recall %.4f.",
                iteration + 1,
                stats["links"],
                recall,
            )
            if recall >= settings.target_recall:
                return links, connections
    logger.warning(
        "The neighbour search ran out of rounds at a recall of %.4f.",
        _estimate_recall(links, ground_truth, settings),
    )
    return links, connections


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, vec_id, neighbour, neighbour, vec_id) AS (vec_id, neighbour)"
    )


def _is_link() -> Column:
    return F.col("margin") >= 0


def _list_capacity(link_count: Column, settings: DescentSettings) -> Column:
    """Return a neighbour list's capacity, doubled until it exceeds `link_count` or reaches the maximum."""
    doublings = F.floor(
        F.log2(
            F.greatest(2 * F.floor(link_count / settings.neighbours), F.lit(1)) + 0.5
        )
    )
    return F.least(
        F.pow(2.0, doublings) * settings.neighbours, F.lit(settings.most_neighbours)
    ).cast("int")


def _select_top_neighbours(
    candidates: DataFrame, settings: DescentSettings
) -> DataFrame:
    """Return each vector's top neighbours, flagged `full` if links fill the list at its maximum capacity.

    Duplicate candidates share a rank, so a single shuffle is enough, with each task keeping only its local top-k first.
    """
    by_vector = Window.partitionBy("vec_id")
    rank = F.dense_rank().over(
        by_vector.orderBy(F.desc("margin"), F.expr("vec_id ^ neighbour"))
    )
    ranked = (
        candidates.withColumn("rank", rank)
        .where(F.col("rank") <= settings.most_neighbours)
        .distinct()
    )
    with_counts = ranked.withColumn("links", F.count_if(_is_link()).over(by_vector))
    link_count = F.col("links")
    top_neighbours = with_counts.where(
        F.col("rank") <= _list_capacity(link_count, settings)
    )
    return top_neighbours.select(
        *candidates.columns, (link_count == settings.most_neighbours).alias("full")
    )


def _assign_cell_members(
    nodes: DataFrame,
    neighbours: DataFrame,
    num_partitions: int,
    seed: int,
    settings: DescentSettings,
) -> DataFrame:
    """Return one row per `cell` and member, with its list `capacity` and the margin `floor` a candidate must exceed."""

    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        codes = np.zeros((len(embeddings), num_partitions), np.int64)
        lengths = embeddings.value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            normals = random_directions(num_partitions * _MAX_HYPERPLANES, length, seed)
            sign_bits = (
                to_normalized_matrix(embeddings.filter(lengths == length)) @ normals.T
                > 0
            )
            codes[lengths == length] = sign_bits.reshape(
                len(sign_bits), num_partitions, -1
            ) @ (1 << np.arange(_MAX_HYPERPLANES))
        return pa.ListArray.from_arrays(
            np.arange(0, codes.size + 1, num_partitions), codes.ravel()
        )

    hashed = nodes.select(
        "*",
        F.posexplode(F.arrow_udf(hash_embeddings, "array<long>")("embedding")).alias(
            "partition", "code"
        ),
    )
    hyperplane_cells = hashed.selectExpr(
        "xxhash64(scope, partition, code % shiftleft(1L, int(hyperplanes))) AS cell",
        "vec_id",
    )
    neighbourhood_expr = "stack(3, vec_id, vec_id, vec_id, neighbour, neighbour, vec_id) AS (cell, vec_id)"
    neighbour_cells = (
        neighbours.selectExpr(neighbourhood_expr, "full")
        .groupBy("cell", "vec_id")
        .agg(F.bool_and("full").alias("full"))
    )
    members = store(
        hyperplane_cells.withColumn("full", F.lit(False)).union(neighbour_cells)
    )
    num_splits = F.when(F.bool_and("full"), 0).otherwise(
        F.ceil(F.count("*") / MAX_CELL_SIZE)
    )
    split_counts = (
        members.groupBy("cell").agg(num_splits.alias("parts")).where("parts != 1")
    )
    members = (
        lookup(members, split_counts, "cell").fillna({"parts": 1}).where("parts > 0")
    )
    salt = F.pmod(F.xxhash64("cell", "vec_id", F.lit(seed)), "parts")
    members = members.select(F.xxhash64("cell", salt).alias("cell"), "vec_id")

    capacity = _list_capacity(F.count_if(_is_link()), settings)
    floor = F.when(F.bool_and("full"), _MARGIN_SENTINEL).when(
        F.count("*") == capacity, F.min("margin")
    )
    list_limits = neighbours.groupBy("vec_id").agg(
        capacity.alias("capacity"), floor.alias("floor")
    )
    nodes_with_limits = nodes.select("vec_id", "embedding").join(
        list_limits, "vec_id", "left"
    )
    default_limits = {"capacity": settings.neighbours, "floor": -_MARGIN_SENTINEL}
    return lookup(members, nodes_with_limits.fillna(default_limits), "vec_id", "inner")


def _compare_within_cells(
    members: DataFrame, num_buckets: int, min_cosine: float, settings: DescentSettings
) -> DataFrame:
    """Return each member's nearest candidates within its cell. Rows with a null margin are connectivity edges.

    Links are emitted up to the maximum list capacity, regardless of the current one, so only full lists lose links.
    """

    def compare_cells(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
        ids, capacity, floor = (
            table[name].to_numpy() for name in ("vec_id", "capacity", "floor")
        )
        vectors, (starts, sizes) = to_normalized_matrix(table["embedding"]), runs(
            table["cell"].to_numpy()
        )
        candidates = []
        for size in np.unique(sizes).tolist():
            cells = starts[sizes == size, None] + np.arange(size)
            cosines = (
                vectors[cells] @ vectors[cells].transpose(0, 2, 1) - 4 * np.eye(size)
            ).reshape(-1, size)
            member_rows = cells.ravel()
            cell_starts = np.repeat(cells[:, 0], size)
            row, col = np.nonzero(cosines >= min_cosine)
            star_edges = spanning_stars(
                ids[member_rows[row]], ids[cell_starts[row] + col]
            )
            candidates.append((*star_edges, np.full(len(star_edges[0]), np.nan)))

            top_indices = np.argsort(-cosines, axis=1)[:, : settings.most_neighbours]
            raw_margins = np.take_along_axis(cosines, top_indices, axis=1) - min_cosine
            margins = np.rint(raw_margins * _MARGIN_STEPS) - (raw_margins < 0)
            is_eligible = (margins >= 0) | (
                np.arange(top_indices.shape[1]) < capacity[member_rows, None]
            )
            row, rank = np.nonzero((margins > floor[member_rows, None]) & is_eligible)
            candidates.append(
                (
                    ids[member_rows[row]],
                    ids[cell_starts[row] + top_indices[row, rank]],
                    margins[row, rank],
                )
            )
        *pairs, margins = (
            pa.array(np.concatenate(parts), from_pandas=True)
            for parts in zip(*candidates)
        )
        return pa.table(
            [*pairs, margins.cast(pa.int32())], names=["vec_id", "neighbour", "margin"]
        )

    bucketed = members.withColumns(
        {"bucket": F.pmod("cell", F.lit(num_buckets)), "length": F.size("embedding")}
    )
    return bucketed.groupBy("bucket", "length").applyInArrow(
        compare_cells, _NEIGHBOUR_SCHEMA
    )


def count_true_links(
    nodes: DataFrame, min_cosine: float, settings: DescentSettings
) -> DataFrame:
    """Count `true_links` by brute force for a bounded sample of vectors, omitting those with no links.

    `true_copies` is the sum of `copies` over the linked vectors.
    """
    nodes = nodes.select("vec_id", "scope", "embedding", "copies")
    sample = (
        nodes.orderBy(F.xxhash64("vec_id", F.lit(settings.seed)))
        .limit(settings.audited)
        .toArrow()
    )
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(
        dict(_group_by_scope(sample))
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(max_chunksize=2048)
        ):
            for scope, (ids, vectors, copies) in _group_by_scope(block):
                if scope in broadcast_sample.value:
                    sampled_ids, sampled_vectors, _ = broadcast_sample.value[scope]
                    is_linked = (sampled_vectors @ vectors.T >= min_cosine) & (
                        sampled_ids[:, None] != ids
                    )
                    counts = {
                        "vec_id": sampled_ids,
                        "links": is_linked.sum(axis=1),
                        "copies": is_linked @ copies,
                    }
                    yield pa.record_batch(counts).filter(counts["links"] > 0)

    counts = nodes.mapInArrow(count_links, "vec_id long, links long, copies long")
    return counts.groupBy("vec_id").agg(
        F.sum("links").alias("true_links"), F.sum("copies").alias("true_copies")
    )


def _group_by_scope(
    nodes: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    nodes = nodes.sort_by("scope")
    for start, size in zip(*runs(nodes["scope"].to_numpy())):
        group = nodes.slice(start, size)
        yield group["scope"][0].as_py(), (
            group["vec_id"].to_numpy(),
            to_normalized_matrix(group["embedding"]),
            group["copies"].to_numpy(),
        )


def _estimate_recall(
    links: DataFrame, ground_truth: DataFrame, settings: DescentSettings
) -> float:
    """Estimate recall. Vectors with enough links to fill a list score 1, as they are counted exactly elsewhere."""
    with_counts = ground_truth.join(links.groupBy("vec_id").count(), "vec_id", "left")
    recall = F.when(F.col("count") >= settings.most_neighbours, 1.0).otherwise(
        F.expr("zeroifnull(count) / true_links")
    )
    return mean_recall(with_counts, recall, settings)


def mean_recall(
    ground_truth: DataFrame, recall: Column, settings: DescentSettings
) -> float:
    """Average the per-vector `recall` over the sampled vectors.

    Vectors with enough links to fill a list are averaged separately from the rest, and the lower mean is returned.
    """
    means = ground_truth.groupBy(F.col("true_links") >= settings.most_neighbours).agg(
        F.avg(recall).alias("recall")
    )
    return min((row.recall for row in means.collect()), default=1.0)
