"""Iterative algorithms on a directed graph, given as a DataFrame of edges from `parent` to `child`.

Each iteration is a join followed by an aggregation with a map-side combine, so even a node on a third of
all edges is reduced before the shuffle. Each iteration's result is materialized in the shared folder, and a
count collected during that write decides whether to continue, so there is no depth limit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lakemill.frames import union_by_name
from lakemill.operators.joins import lookup
from lakemill.workspace import materialize, materialize_and_measure

# Pruning continues while an iteration retains at most this fraction of the edges.
_PRUNE_SHRINK_THRESHOLD = 0.75


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    return edges.withColumns({"parent": F.col("child"), "child": F.col("parent")})


def get_root_edges(edges: DataFrame) -> DataFrame:
    """Return the edges whose parent has no incoming edges."""
    return lookup(
        edges,
        edges.select(F.col("child").alias("parent")).distinct(),
        "parent",
        "left_anti",
    )


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` in a strongly connected component of two or more nodes.

    `loop` is the component's representative node. Under a fixed node ordering, each node is labelled with its
    minimum ancestor and minimum descendant; if both are the same node, it belongs to that node's component.
    Members of a component always share both labels, so edges between nodes with different labels are dropped
    and the search repeats on the unresolved nodes. The node pairs of a component are never enumerated.
    """
    memberships = [edges.selectExpr("parent AS node", "parent AS loop").limit(0)]
    remaining_edges = _prune_dangling_edges(
        edges.select("parent", "child").where("parent != child")
    )
    while remaining_edges is not None:
        labels, unresolved_count = _find_min_ancestor_and_descendant(remaining_edges)
        memberships.append(
            labels.where("above = below AND node != above").selectExpr(
                "node", "above AS loop"
            )
        )
        if not unresolved_count:
            break
        unresolved = labels.where("above != below")
        remaining_edges = _prune_dangling_edges(
            remaining_edges.join(
                unresolved.withColumnRenamed("node", "parent"), "parent"
            )
            .join(
                unresolved.withColumnRenamed("node", "child"),
                ["child", "above", "below"],
            )
            .select("parent", "child")
        )
    # A node labelled with itself is on a cycle only if it is also another node's representative.
    return (
        union_by_name(memberships)
        .selectExpr("explode(array(node, loop)) AS node", "loop")
        .distinct()
    )


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Return one row per edge endpoint: the `node`, its `neighbour`, and whether that is its parent (`is_above`)."""
    return edges.selectExpr(
        "stack(2, child, parent, true, parent, child, false) AS (node, neighbour, is_above)"
    )


def _prune_dangling_edges(edges: DataFrame) -> DataFrame | None:
    """Drop the edges of source and sink nodes until an iteration removes too few. Return None if no edges remain."""
    previous_count = math.inf
    while True:
        internal_nodes = (
            _to_bidirectional_edges(edges)
            .groupBy("node")
            .agg(F.expr("min(is_above) != max(is_above) AS ok"))
            .where("ok")
        )
        for endpoint in ("parent", "child"):
            edges = lookup(
                edges,
                internal_nodes.selectExpr(f"node AS {endpoint}"),
                endpoint,
                "left_semi",
            )
        edges, metrics = materialize_and_measure(edges, size=F.count("*"))
        if not metrics["size"]:
            return None
        if metrics["size"] > previous_count * _PRUNE_SHRINK_THRESHOLD:
            return edges
        previous_count = metrics["size"]


def _find_min_ancestor_and_descendant(edges: DataFrame) -> tuple[DataFrame, int]:
    """Label each `node` with its minimum ancestor (`above`) and minimum descendant (`below`), itself included.

    Also returns the number of nodes whose two labels differ. Each node receives labels from its neighbours and
    from the nodes its current labels point to (pointer jumping). Ordering the nodes by hash makes those
    shortcuts grow quickly on any long chain.
    """

    def aggregate_min_labels(candidates: DataFrame, *extra_aggs: Column) -> DataFrame:
        min_labels = (
            F.expr(f"min_by({side}, (xxhash64({side}), {side})) AS {side}")
            for side in ("above", "below")
        )
        return candidates.groupBy("node").agg(*min_labels, *extra_aggs)

    def build_candidates(messages: DataFrame, above: str, below: str) -> DataFrame:
        label_exprs = (
            f"if(is_above, {above}, node) AS above",
            f"if(is_above, node, {below}) AS below",
        )
        return messages.selectExpr("node", *label_exprs)

    neighbours = _to_bidirectional_edges(edges)
    labels = aggregate_min_labels(
        build_candidates(neighbours, "neighbour", "neighbour")
    )
    while True:
        shortcuts = labels.selectExpr(
            "node", "stack(2, above, true, below, false) AS (neighbour, is_above)"
        )
        messages = lookup(
            union_by_name([neighbours, shortcuts]),
            labels.withColumnRenamed("node", "neighbour"),
            "neighbour",
        )
        candidates = union_by_name(
            [
                labels.withColumn("_before", F.struct("above", "below")),
                build_candidates(messages, "above", "below"),
            ]
        )
        updated_labels, node_counts = materialize_and_measure(
            aggregate_min_labels(candidates, F.expr("max(_before) AS _before")),
            changed=F.expr("count_if((above, below) != _before)"),
            undecided=F.expr("count_if(above != below)"),
        )
        labels = updated_labels.drop("_before")
        if not node_counts["changed"]:
            return labels, node_counts["undecided"]


def flag_cycle_edges(edges: DataFrame) -> DataFrame:
    """Add an `on_loop` column that is true for edges that are part of a cycle."""
    components = find_strongly_connected_components(edges)
    labelled_edges = edges.join(
        components.toDF("parent", "_parent_loop"), "parent", "left"
    ).join(components.toDF("child", "_child_loop"), "child", "left")
    is_cycle_edge = (F.col("_parent_loop") == F.col("_child_loop")) | (
        F.col("parent") == F.col("child")
    )
    return labelled_edges.select(
        *edges.columns, F.coalesce(is_cycle_edge, F.lit(False)).alias("on_loop")
    )


def remove_cycle_edges(edges: DataFrame) -> DataFrame:
    """Drop the edges that are part of a cycle and materialize the result for reuse."""
    return materialize(flag_cycle_edges(edges).where("NOT on_loop").drop("on_loop"))


def propagate(
    edges: DataFrame,
    seeds: DataFrame,
    message_exprs: Mapping[str, Column],
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Propagate values along the edges, resolving each `node` in topological order (Kahn's algorithm).

    `seeds` holds initial values by `node`; a node may have any number of such rows. Once a node is
    resolved, each outgoing edge sends a message built from `message_exprs`, which can reference the node's
    values and the edge's columns. `agg_func` aggregates a node's seeds and messages, column by column.

    Nodes on or downstream of a cycle are never resolved and are omitted.
    """
    agg_exprs = [agg_func(name).alias(name) for name in seeds.columns if name != "node"]
    message_columns = [
        value.alias(name)
        for name, value in {
            "node": F.col("child"),
            "_waiting": F.lit(-1),
            **message_exprs,
        }.items()
    ]
    pending = [
        seeds.withColumn("_waiting", F.lit(0)),
        edges.selectExpr("stack(2, parent, 0, child, 1) AS (node, _waiting)"),
    ]
    resolved = []
    while True:
        state, node_counts = materialize_and_measure(
            union_by_name(pending)
            .groupBy("node")
            .agg(F.expr("sum(_waiting) AS _waiting"), *agg_exprs),
            ready=F.expr("count_if(_waiting = 0)"),
            blocked=F.expr("count_if(_waiting > 0)"),
        )
        resolved.append(state.where("_waiting = 0").drop("_waiting"))
        if not node_counts["ready"] or not node_counts["blocked"]:
            return union_by_name(resolved)
        messages = edges.join(
            resolved[-1].withColumnRenamed("node", "parent"), "parent"
        ).select(*message_columns)
        pending = [state.where("_waiting > 0"), messages]


def compute_shortest_distances(edges: DataFrame) -> DataFrame:
    """Compute the shortest path length (`distance`) from each `parent` to every other reachable node (`child`).

    Runs a breadth-first search from all nodes at once. Each iteration extends only the frontier by one edge,
    so every pair is extended once, regardless of cycles and cross edges. Most pairs end at a leaf, so leaves
    are excluded from the iterations and joined once at the end.
    """
    direct = edges.selectExpr("parent", "child", "1 AS distance")
    non_leaf_edges = materialize(
        lookup(
            direct, edges.selectExpr("parent AS child").distinct(), "child", "left_semi"
        ).distinct()
    )
    layers = [non_leaf_edges]
    while True:
        new_pairs = _aggregate_min_distances(
            union_by_name([*layers, _extend_paths(layers[-1], non_leaf_edges)])
        ).where(f"distance > {len(layers)}")
        frontier, metrics = materialize_and_measure(new_pairs, size=F.count("*"))
        if not metrics["size"]:
            return _aggregate_min_distances(
                union_by_name(
                    [
                        direct,
                        *layers,
                        _extend_paths(
                            union_by_name(layers), direct.subtract(non_leaf_edges)
                        ),
                    ]
                )
            )
        layers.append(frontier)


def _extend_paths(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    next_hops = edges.selectExpr("parent AS _via", "child")
    extended = lookup(
        pairs.selectExpr("parent", "child AS _via", "distance + 1 AS distance"),
        next_hops,
        "_via",
        "inner",
    )
    return extended.where("parent != child").drop("_via")


def _aggregate_min_distances(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("parent", "child").agg(F.expr("min(distance) AS distance"))


def traverse_from_roots(edges: DataFrame) -> DataFrame:
    """Traverse every simple path (no repeated nodes) from each root, multiplying `quantity` along the edges.

    Each row aggregates the `paths` of one `level` from a `root` to a `node`; that triple is not unique.
    Converging paths are merged at each iteration, so shared subgraphs are expanded at most once per root and
    level. A path can only revisit a node within one strongly connected component, so visited nodes are
    tracked only while it follows cycle edges.
    """
    flagged_edges = materialize(flag_cycle_edges(edges))
    next_hops = flagged_edges.selectExpr(
        "parent AS node", "child", "quantity AS _factor", "on_loop"
    )
    empty_visited = (
        F.array().cast(ArrayType(edges.schema["parent"].dataType)).alias("_trail")
    )
    visited = F.when(
        F.col("on_loop"), F.sort_array(F.array_append("_trail", F.col("node")))
    ).otherwise(empty_visited)
    group_keys = ["root", F.col("child").alias("node"), visited.alias("_trail")]
    agg_exprs = [
        F.sum(F.col("quantity") * F.col("_factor")).alias("quantity"),
        F.sum("paths").alias("paths"),
    ]

    paths = get_root_edges(flagged_edges).selectExpr(
        "parent AS root", "child AS node", "quantity", "1L AS paths"
    )
    paths = paths.select("*", empty_visited)
    levels: list[DataFrame] = []
    while True:
        frontier, metrics = materialize_and_measure(paths, size=F.count("*"))
        levels.append(
            frontier.drop("_trail").withColumn("level", F.lit(len(levels) + 1))
        )
        if not metrics["size"]:
            return union_by_name(levels)
        extended = frontier.join(next_hops, "node").where(
            "child != node AND NOT array_contains(_trail, child)"
        )
        paths = extended.groupBy(*group_keys).agg(*agg_exprs)
