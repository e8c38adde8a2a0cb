"""Group near-duplicate embeddings using the similarity graph built by `neighbour_descent`.

Exact duplicates are collapsed into one representative so that they do not displace other neighbours. Neighbour lists
are capped, because a large group of near-duplicates would otherwise produce a link (edge) for every pair.

Vectors whose lists are still saturated at the cap form dense clusters with their neighbours; the `crowd` column holds
the cluster id. Links within a cluster are counted exactly without being materialized. So are links that leave a
cluster, by comparing its members with every vector close enough to match. Neighbour lists therefore supply only the
links with neither endpoint in a cluster. A sparse, chain-like component is not a cluster, regardless of its size.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.concurrency import run_concurrently
from lakemill.frames import union_by_name
from lakemill.llm.components import connected_components, spanning_stars
from lakemill.llm.neighbour_descent import (
    DescentSettings,
    run_neighbour_descent,
    mean_recall,
    count_true_links,
)
from lakemill.llm.steps import store
from lakemill.llm.vectors import is_valid_embedding, to_normalized_matrix
from lakemill.operators.joins import lookup
from lakemill.operators.latest import get_latest_per_key
from lakemill.workspace import scratch_scope, distribute_library

logger = logging.getLogger(__name__)

# Target number of vectors on each side of a pairwise comparison tile.
TILE_VECTORS = 1024

# Upper bound, in radians, on the rounding error of an angle computed from a cosine.
_ANGLE_TOLERANCE = 1e-6

_DEDUP_COLUMNS = ["scope", "embedding"]


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = None,
    settings: DescentSettings = DescentSettings(),
) -> DataFrame:
    """Link vectors with a double-precision cosine similarity of at least `min_cosine` and find connected components.

    If `within` is set, only rows with the same non-null value in that column are compared. Returns one row per
    `vec_id` with `n_links`, `component_id` (the smallest id in its component) and `kept` (true for that smallest id).
    There are no false positives, and no link with an endpoint in a dense cluster is missed. The audit configured in
    `settings` monitors how many other links are missed.

    An `embedding` that is null, all zeros, or contains a null or non-finite value gets no links, and only vectors of
    the same dimension are compared. Rows with a null id are dropped. Rows that share an id are deduplicated
    deterministically, preferring one that is eligible for linking. Other columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1.")
    distribute_library(embeddings.sparkSession)
    group_key = F.col(within) if within else F.lit(0)
    scope = F.when(
        group_key.isNotNull() & is_valid_embedding(),
        F.xxhash64(group_key, F.size("embedding")),
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"), scope.alias("scope"), "embedding"
    ).dropna(subset="vec_id")
    with scratch_scope() as outer_scope:
        vectors = store(get_latest_per_key(rows, ["vec_id"]))
        by_embedding = vectors.where("scope IS NOT NULL").groupBy(*_DEDUP_COLUMNS)
        distinct_vectors = store(
            by_embedding.agg(
                F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
            )
        )
        duplicates = distinct_vectors.where("copies > 1").withColumnRenamed(
            "vec_id", "original"
        )
        members = lookup(vectors, duplicates, _DEDUP_COLUMNS).withColumn(
            "original", F.coalesce("original", "vec_id")
        )
        linked = _link_distinct_vectors(
            distinct_vectors, min_cosine, settings
        ).withColumnRenamed("vec_id", "original")

        component_id = F.coalesce("component", "original")
        groups = lookup(members, linked, "original").select(
            "vec_id",
            F.expr("zeroifnull(links) + zeroifnull(copies - 1) AS n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
        return outer_scope.run(store, groups)


def _link_distinct_vectors(
    vectors: DataFrame, min_cosine: float, settings: DescentSettings
) -> DataFrame:
    """Return the `component` and `links` count, weighted by neighbours' `copies`, of each vector with a neighbour."""
    ground_truth = store(count_true_links(vectors, min_cosine, settings))
    links, connections = run_neighbour_descent(
        vectors.drop("copies"), ground_truth, min_cosine, settings
    )
    links = store(
        lookup(
            links,
            vectors.selectExpr("vec_id AS neighbour", "copies"),
            "neighbour",
            "inner",
        )
    )
    saturated_ids = (
        links.groupBy("vec_id")
        .count()
        .where(F.col("count") >= settings.most_neighbours)
        .select("vec_id")
    )
    cluster_links = lookup(
        connections.union(links.drop("copies")), saturated_ids, "vec_id", "left_semi"
    )
    clusters = connected_components(cluster_links).toDF("vec_id", "crowd")

    members, extents = _compute_cluster_extents(store(clusters.join(vectors, "vec_id")))
    cross_links = store(
        _find_cross_cluster_links(
            vectors.join(clusters, "vec_id", "left"), members, extents, min_cosine
        )
    )

    def compute_components() -> DataFrame:
        cross_connections = cross_links.where("neighbour IS NOT NULL").select(
            "vec_id", "neighbour"
        )
        return connected_components(connections.union(cross_connections)).toDF(
            "vec_id", "component"
        )

    def compute_link_counts() -> DataFrame:
        unclustered = lookup(links, clusters, "vec_id", "left_anti")
        unclustered = lookup(
            unclustered, clusters.toDF("neighbour", "crowd"), "neighbour", "left_anti"
        ).select("vec_id", "copies")
        exact_counts = _count_links(members, min_cosine).union(
            cross_links.where("links > 0").select("vec_id", "links")
        )
        link_counts = store(
            exact_counts.union(unclustered)
            .groupBy("vec_id")
            .agg(F.sum("links").alias("links"))
        )
        _report_total_recall(link_counts, ground_truth, settings)
        return link_counts

    components, link_counts = run_concurrently(
        vectors.sparkSession, compute_components, compute_link_counts
    )
    return components.join(link_counts, "vec_id", "left")


def _report_total_recall(
    link_counts: DataFrame, ground_truth: DataFrame, settings: DescentSettings
) -> None:
    """Log the recall of the final, uncapped link counts on the audit sample, warning if it is below the target."""
    recall = mean_recall(
        ground_truth.join(link_counts, "vec_id", "left"),
        F.expr("zeroifnull(links) / true_copies"),
        settings,
    )
    level = logging.INFO if recall >= settings.target_recall else logging.WARNING
    logger.log(level, "The final link counts have an audited recall of %.4f.", recall)


def _compute_cluster_extents(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return members with their `angle` to the cluster centre, and each cluster's `centre`, `radius` and `size`."""

    def compute_angles(embeddings: pa.Array, centres: pa.Array) -> pa.Array:
        cosines = np.zeros(len(embeddings))
        dims = embeddings.value_lengths().to_numpy()
        for mask in (dims == dim for dim in np.unique(dims)):
            cosines[mask] = np.vecdot(
                to_normalized_matrix(embeddings.filter(mask)),
                to_normalized_matrix(centres.filter(mask)),
            )
        return pa.array(np.arccos(cosines.clip(-1, 1)))

    exploded = members.select("crowd", F.posexplode("embedding").alias("axis", "value"))
    axis_sums = exploded.groupBy("crowd", "axis").agg(F.sum("value").alias("value"))
    centres = axis_sums.groupBy("crowd").agg(
        F.expr("sort_array(collect_list(struct(axis, value))).value AS centre")
    )
    # Fall back to all ones if the sum is zero or overflows. The triangle inequality holds for any choice of centre.
    centre = F.when(is_valid_embedding("centre"), F.col("centre")).otherwise(
        F.array_repeat(F.lit(1.0), F.size("centre"))
    )
    centres = store(centres.withColumn("centre", centre))
    angle = F.arrow_udf(compute_angles, "double")("embedding", "centre")
    members = store(
        lookup(members, centres, "crowd", "inner")
        .withColumn("angle", angle)
        .drop("centre")
    )
    extents = members.groupBy("scope", "crowd").agg(
        F.max("angle").alias("radius"), F.count("*").alias("size")
    )
    return members, extents.join(centres, "crowd")


def _count_links(members: DataFrame, min_cosine: float) -> DataFrame:
    """Return partial `links` counts that sum to each vector's exact intra-cluster total, weighted by `copies`.

    Vectors within half the threshold angle of the cluster centre form its core. By the triangle inequality, all core
    vectors are linked to each other, so only non-core vectors are compared with every member, in tiles.
    """

    def count_tile_links(rows: pa.Table, columns: pa.Table) -> pa.Table:
        row_ids = rows["vec_id"].to_numpy()
        column_ids = columns["vec_id"].to_numpy()
        is_linked = (
            _cosine_similarities(rows["embedding"], columns["embedding"]) >= min_cosine
        ) & (row_ids[:, None] != column_ids)
        row_counts = is_linked @ columns["copies"].to_numpy()
        column_counts = rows["copies"].to_numpy() @ is_linked
        counts = np.append(row_counts, column_counts * columns["in_core"].to_numpy())
        return pa.table({"vec_id": np.append(row_ids, column_ids), "links": counts})

    in_core = F.col("angle") < math.acos(min_cosine) / 2 - _ANGLE_TOLERANCE
    members = members.select(
        "crowd", "vec_id", "embedding", "copies", in_core.alias("in_core")
    )
    tile_counts = _compare_in_tiles(
        members.where("NOT in_core"),
        members,
        ["crowd"],
        count_tile_links,
        "vec_id long, links long",
    )
    core = members.where("in_core")
    core_with_size = lookup(
        core, core.groupBy("crowd").agg(F.sum("copies").alias("core")), "crowd", "inner"
    )
    return tile_counts.union(
        core_with_size.selectExpr("vec_id", "core - copies AS links")
    )


def _find_cross_cluster_links(
    vectors: DataFrame, members: DataFrame, extents: DataFrame, min_cosine: float
) -> DataFrame:
    """Find all links between a cluster's `members` and `vectors` outside it, counting each at both endpoints.

    Each output row has either a partial `links` count, to be summed per vector, or a `neighbour` reachable through
    these links. Only vectors within the cluster radius plus the threshold angle of the centre can match, so the rest
    are pruned. Small clusters are bucketed into a `block` of about one tile, so that a vector close to many of them
    is not shuffled once per cluster.
    """

    def find_candidate_blocks(rows: pa.Table, centres: pa.Table) -> pa.Table:
        max_angle = (
            centres["radius"].to_numpy() + math.acos(min_cosine) + _ANGLE_TOLERANCE
        )
        in_range = _cosine_similarities(
            rows["embedding"], centres["centre"]
        ) >= np.where(max_angle < math.pi, np.cos(max_angle), -np.inf)
        row_idx, centre_idx = np.nonzero(
            in_range & _is_cross_cluster_pair(rows, centres)
        )
        blocks, centre_to_block = np.unique(
            centres["block"].to_numpy(), return_inverse=True
        )
        is_candidate = np.zeros((len(rows), len(blocks)), bool)
        is_candidate[row_idx, centre_to_block[centre_idx]] = True
        row_idx, block_idx = np.nonzero(is_candidate)
        return pa.table(
            {"vec_id": rows["vec_id"].to_numpy()[row_idx], "block": blocks[block_idx]}
        )

    def find_tile_links(rows: pa.Table, columns: pa.Table) -> pa.Table:
        row_ids = rows["vec_id"].to_numpy()
        column_ids = columns["vec_id"].to_numpy()
        is_linked = (
            _cosine_similarities(rows["embedding"], columns["embedding"]) >= min_cosine
        ) & _is_cross_cluster_pair(rows, columns)
        counts = np.append(
            is_linked @ columns["copies"].to_numpy(),
            rows["copies"].to_numpy() @ is_linked,
        )
        link_counts = pa.table(
            {"vec_id": np.append(row_ids, column_ids), "links": counts}
        ).filter(counts > 0)
        row_idx, column_idx = np.nonzero(is_linked)
        stars = pa.table(
            list(spanning_stars(row_ids[row_idx], column_ids[column_idx])),
            names=["vec_id", "neighbour"],
        )
        return pa.concat_tables([link_counts, stars], promote_options="default")

    is_small = F.col("size") < TILE_VECTORS
    block_counts = (
        extents.where(is_small)
        .groupBy("scope")
        .agg(F.ceil(F.sum("size") / TILE_VECTORS).alias("blocks"))
    )
    block_id = F.when(is_small, F.pmod(F.xxhash64("crowd"), "blocks")).otherwise(
        F.col("crowd")
    )
    extents = store(
        lookup(extents, block_counts, "scope").select(
            "scope", "crowd", "centre", "radius", block_id.alias("block")
        )
    )
    # Using the block id as `vec_id` keeps a block's centres in one tile, which avoids duplicate (vector, block) pairs.
    centres = extents.withColumn("vec_id", F.col("block"))
    candidate_blocks = store(
        _compare_in_tiles(
            vectors.drop("copies"),
            centres,
            ["scope"],
            find_candidate_blocks,
            "vec_id long, block long",
        )
    )
    candidates = lookup(candidate_blocks, vectors, "vec_id", "inner")
    block_members = lookup(
        members.drop("angle"), extents.select("crowd", "block"), "crowd", "inner"
    )
    return _compare_in_tiles(
        candidates,
        block_members,
        ["scope", "block"],
        find_tile_links,
        "vec_id long, links long, neighbour long",
    )


def _is_cross_cluster_pair(rows: pa.Table, columns: pa.Table) -> np.ndarray:
    """Flag pairs where the row has no cluster or a higher cluster id, so each pair of clusters is counted only once."""
    return (
        rows["crowd"].fill_null(np.iinfo(np.int64).max).to_numpy()[:, None]
        > columns["crowd"].to_numpy()
    )


def _compare_in_tiles(
    rows: DataFrame,
    columns: DataFrame,
    join_keys: list[str],
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare_fn` to tiles bucketed by `vec_id`, covering each (row, column) pair with equal `join_keys` once."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare_fn(
            tile.filter(pc.field("is_row")), tile.filter(~pc.field("is_row"))
        )

    combined = union_by_name(
        [
            rows.withColumn("is_row", F.lit(True)),
            columns.withColumn("is_row", F.lit(False)),
        ]
    )
    sides = {"rows": F.col("is_row"), "columns": ~F.col("is_row")}
    bucket_counts = (
        F.ceil(F.count_if(on_side) / TILE_VECTORS).alias(side)
        for side, on_side in sides.items()
    )
    tiled = lookup(
        combined,
        combined.groupBy(*join_keys)
        .agg(*bucket_counts)
        .where("rows > 0 AND columns > 0"),
        join_keys,
        "inner",
    )
    for side, on_side in sides.items():
        hash_bucket = F.array(F.pmod(F.xxhash64("vec_id"), side))
        all_buckets = F.sequence(F.lit(0), F.col(side) - 1)
        tiled = tiled.withColumn(
            side, F.explode(F.when(on_side, hash_bucket).otherwise(all_buckets))
        )
    return tiled.groupBy(*join_keys, *sides).applyInArrow(compare_tile, schema)


def _cosine_similarities(rows: pa.ChunkedArray, columns: pa.ChunkedArray) -> np.ndarray:
    return (
        to_normalized_matrix(rows) @ to_normalized_matrix(columns).T
        if len(rows) and len(columns)
        else np.zeros((len(rows), len(columns)))
    )
