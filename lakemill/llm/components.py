"""Connected components of an undirected graph with integer node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm.steps import required_partitions, store, store_and_measure
from lakemill.operators.joins import lookup
from lakemill.workspace import scratch_scope, distribute_library

# Number of edges a task buffers before contracting them.
CONTRACTED_LINKS = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, the smallest node id reachable from it.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star, which takes
    a logarithmic number of iterations. Each step is an aggregation and a join, so no task has to collect a node's
    adjacency list. Before each iteration, every task contracts the edges in its own partition. Self-loops are ignored.
    """
    distribute_library(links.sparkSession)
    with scratch_scope() as outer_scope:
        while True:
            links, edge_metrics = store_and_measure(
                links.toDF("high", "low"), links=F.count("*")
            )
            coalesced = links.coalesce(
                required_partitions(edge_metrics["links"], CONTRACTED_LINKS)
            )
            links = store(coalesced.mapInArrow(_contract_edges, "high long, low long"))
            adjacency = links.selectExpr(
                "stack(2, high, low, low, high) AS (node, neighbour)"
            )
            bounds = adjacency.groupBy("node").agg(
                F.min("neighbour").alias("least"), F.max("neighbour").alias("most")
            )
            nodes, node_metrics = store_and_measure(
                bounds, inner=F.expr("count_if(least < node AND least != most)")
            )
            labels = nodes.select("node", F.least("node", "least").alias("component"))
            if not node_metrics["inner"]:
                return outer_scope.run(store, labels)
            large_star = lookup(
                links, labels.toDF("low", "centre"), "low", "inner"
            ).select("high", "centre")
            min_edges = large_star.groupBy("high").agg(F.min("centre").alias("low"))
            links = min_edges.union(
                lookup(large_star, min_edges, "high", "inner").select("centre", "low")
            ).distinct()


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with an edge from every other node to the component's smallest node id."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_batches(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy().astype(np.int64)
            for column in pa.Table.from_batches(edge_batches).columns
        )
        return pa.record_batch(list(spanning_stars(*endpoints)), names=["high", "low"])

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= CONTRACTED_LINKS:
            yield contract_batches(buffer)
            buffer = []
    if buffer:
        yield contract_batches(buffer)
