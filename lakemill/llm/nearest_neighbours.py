"""Approximate nearest neighbour search by inner product, using one `collision_index` per vector shard."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemill.llm.arrays import concat_ranges, runs
from lakemill.llm.collision_index import CollisionIndex, CollisionSettings
from lakemill.llm.steps import required_partitions, get_shuffle_partitions, spread
from lakemill.llm.vectors import is_valid_embedding, to_matrix
from lakemill.workspace import distribute_library

SHARD_VECTORS = 8192

# A task handles multiple shards, and as many query blocks, only if each side stays within this many elements.
TILE_NUMBERS = 1 << 23

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    settings: CollisionSettings = CollisionSettings(),
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """Find each query's approximate top `k` vectors by inner product, excluding vectors with the query's id.

    Both tables have `vec_id` and `embedding`; other columns are ignored. Returns `query_id`, a 1-based `rank`,
    `vec_id` and `score`, the exact inner product in double precision. Ties go to the smaller id, and a query gets
    all candidates if there are fewer than `k`.

    Rows with a null id, and vectors that are null, zero or have a null or non-finite component, are dropped.
    Only vectors of equal dimension are compared. Repeated id pairs are deduplicated, keeping the highest score.
    """
    return _search_shards(
        queries, vectors, partial(CollisionIndex, settings=settings), k, shard_vectors
    )


def measure_recall(
    results: DataFrame, queries: DataFrame, vectors: DataFrame, k: int = 20
) -> float:
    """Compute recall@k of `nearest_neighbours` results against a brute-force search for `queries`."""
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    compared = _search_shards(
        queries, vectors, _BruteForceIndex, k, SHARD_VECTORS
    ).join(hits, ["query_id", "vec_id"], "left")
    return compared.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


class _BruteForceIndex(NamedTuple):
    """An exact index that computes all inner products, with the same search interface as `CollisionIndex`."""

    ids: np.ndarray
    vectors: np.ndarray

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for query_id, query in zip(ids, queries):
            candidates = np.flatnonzero(self.ids != query_id)
            scores = np.einsum("ij,j->i", self.vectors, query)
            top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
            yield np.full(len(top_k), query_id), self.ids[top_k], scores[top_k]


def _search_shards(
    queries: DataFrame,
    vectors: DataFrame,
    index_factory: Callable[..., CollisionIndex | _BruteForceIndex],
    k: int,
    shard_size: int,
) -> DataFrame:
    """Search every vector shard with every query block, each of about `shard_size` rows, and merge the results.

    If there are more block-shard pairs than tasks, each task handles a square tile of them. This divides the number of
    vectors and results shuffled, and of indexes built, by the tile's side length without changing the output.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    spark = vectors.sparkSession
    distribute_library(spark)
    queries, vectors = (
        df.select(F.col("vec_id").cast("long"), "embedding").where(
            F.col("vec_id").isNotNull() & is_valid_embedding()
        )
        for df in (queries, vectors)
    )
    n_vectors, dimensions = vectors.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("embedding")))
    ).first()
    n_blocks = required_partitions(queries.count(), shard_size)
    n_shards = required_partitions(n_vectors, shard_size)
    max_tile_side = TILE_NUMBERS // (shard_size * (dimensions + k))
    tile_side = max(
        1,
        min(
            math.isqrt(n_blocks * n_shards // get_shuffle_partitions(spark)),
            max_tile_side,
        ),
    )
    n_tile_rows = required_partitions(n_blocks, tile_side)
    n_tile_cols = required_partitions(n_shards, tile_side)

    def replicate_to_tiles(df: DataFrame, is_query: bool) -> DataFrame:
        n_parts, n_replicas = (
            (n_blocks, n_tile_cols) if is_query else (n_shards, n_tile_rows)
        )
        part, replica = F.col("part"), F.col("copy")
        tile = (
            part % n_tile_rows * n_tile_cols + replica
            if is_query
            else replica * n_tile_cols + part % n_tile_cols
        )
        return (
            df.distinct()
            .withColumn(
                "part", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_parts))
            )
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))))
            .withColumns(
                {"tile": tile, "length": F.size("embedding"), "asks": F.lit(is_query)}
            )
            .drop("copy")
        )

    def search_tile(rows: pa.Table) -> pa.Table:
        query_blocks = list(_iter_vector_blocks(rows.filter(pc.field("asks"))))
        if not query_blocks:
            return _RESULT_SCHEMA.empty_table()
        top_k = [_RESULT_SCHEMA.empty_table()] * len(query_blocks)
        for shard in _iter_vector_blocks(rows.filter(~pc.field("asks"))):
            index = index_factory(*shard)
            for i, block in enumerate(query_blocks):
                shard_results = pa.table(
                    [
                        np.concatenate(chunks)
                        for chunks in zip(*index.search(*block, k))
                    ],
                    schema=_RESULT_SCHEMA,
                )
                top_k[i] = _keep_top_k(pa.concat_tables([top_k[i], shard_results]), k)
        return pa.concat_tables(top_k)

    tiles = spread(
        replicate_to_tiles(queries, True).union(replicate_to_tiles(vectors, False)),
        "tile",
    )
    candidates = tiles.groupBy("tile", "length").applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _iter_vector_blocks(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and vectors of each block or shard, sorted by id."""
    rows = rows.sort_by([("part", "ascending"), ("vec_id", "ascending")])
    for start, size in zip(*runs(rows["part"].to_numpy())):
        block = rows.slice(start, size)
        yield block["vec_id"].to_numpy(), to_matrix(block["embedding"])


def _keep_top_k(candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` distinct ids, each with its highest score."""
    pairs = candidates.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    pairs = pairs.select(["query_id", "vec_id", "score_max"]).rename_columns(
        _RESULT_SCHEMA.names
    )
    ranked = pairs.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    return ranked.filter(concat_ranges(0, runs(ranked["query_id"].to_numpy())[1]) < k)
