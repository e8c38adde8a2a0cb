"""Multi-level bill of materials (BOM) analyses. BOMs may be nested to any depth and contain cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.bom.structure import build_bom_links
from lakemill.frames import project, union_by_name
from lakemill.functions.amounts import (
    clamp_to_non_negative,
    multiply,
    zero_if_null,
    total,
    widen,
)
from lakemill.operators import graph
from lakemill.operators.joins import lookup
from lakemill.operators.latest import get_current_versions, get_latest_per_key
from lakemill.reports.supply import get_stock_lots
from lakemill.sources.lake import Lake
from lakemill.sources.schemas import Sources
from lakemill.workspace import materialize


def _non_self_links(sources: Sources) -> DataFrame:
    """Return the BOM links without self-references, materialized because every step reads them."""
    return materialize(build_bom_links(sources).where("parent != child"))


def bom_explosion(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the total quantity of each component and subassembly per unit of each end product, excluding scrap.

    An end product is an assembly with no parent. Traversal stops before a path would revisit an item.
    """
    links = _non_self_links(Lake(spark, lake_dir)).withColumn(
        "quantity", F.col("quantity").cast("double")
    )
    return (
        graph.traverse_from_roots(links)
        .groupBy(F.col("root").alias("product"), F.col("node").alias("component"))
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("paths").alias("paths"),
            F.min("level").alias("min_level"),
            F.max("level").alias("max_level"),
        )
    )


def bom_where_used(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count the assemblies and end products that use each component, with the distance to the farthest one."""
    links = _non_self_links(Lake(spark, lake_dir))
    end_products = (
        graph.get_root_edges(links)
        .select("parent", F.lit(True).alias("is_end_product"))
        .distinct()
    )
    return (
        lookup(graph.compute_shortest_distances(links), end_products, "parent")
        .groupBy(F.col("child").alias("component"))
        .agg(
            F.count_if(F.col("distance") == 1).alias("direct_parents"),
            F.count("*").alias("assemblies"),
            F.count("is_end_product").alias("end_products"),
            F.max("distance").alias("farthest_level"),
        )
    )


def bom_low_level_codes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute each item's deepest level in any BOM, ignoring links in cycles. This gives the planning order."""
    links = _non_self_links(Lake(spark, lake_dir))
    items = links.select(
        F.explode(F.array("parent", "child")).alias("node"), F.lit(0).alias("low_level")
    )
    levels = graph.propagate(
        graph.remove_cycle_edges(links),
        items,
        {"low_level": F.col("low_level") + 1},
        F.max,
    )
    return levels.withColumnRenamed("node", "item")


def bom_cycles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find items that appear in their own BOM, directly or transitively, grouped by cycle.

    Each cycle is identified by its smallest item code. Items that only lead into or out of a cycle are excluded.
    """
    links = materialize(
        build_bom_links(Lake(spark, lake_dir)).select("parent", "child")
    )
    self_loops = links.where("parent = child").selectExpr(
        "parent AS node", "true AS direct"
    )
    members = (
        union_by_name([graph.find_strongly_connected_components(links), self_loops])
        .groupBy("node")
        .agg(
            F.coalesce(F.max("loop"), "node").alias("loop"),
            (F.count("direct") > 0).alias("lists_itself"),
        )
    )
    cycles = members.groupBy("loop").agg(
        F.min("node").alias("loop_id"), F.count("*").alias("loop_size")
    )
    return lookup(members, cycles, "loop").selectExpr(
        "node AS item", "loop_id", "loop_size", "lists_itself"
    )


def bom_weight_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Roll up part weights for each assembly and return the total alongside its item master weight.

    A part with no master weight counts as 0. The rolled-up weight is null for assemblies in or above a cycle.
    """
    lake = Lake(spark, lake_dir)
    links = _non_self_links(lake)
    item_master = (
        lake["tcibd001"]
        .groupBy(F.col("item").alias("node"))
        .agg(F.max("wght").alias("master_weight"))
    )
    assemblies = links.select(F.col("parent").alias("node")).distinct()
    leaf_parts = item_master.join(assemblies, "node", "left_anti").selectExpr(
        "node", "double(master_weight) AS weight"
    )
    contribution = F.zeroifnull("weight") * F.col("quantity").cast("double")
    rolled_up_weights = graph.propagate(
        graph.reverse_edges(links), leaf_parts, {"weight": contribution}
    )
    return (
        assemblies.join(item_master, "node", "left")
        .join(rolled_up_weights, "node", "left")
        .selectExpr("node AS item", "master_weight", "weight AS rolled_weight")
    )


def bom_lead_times(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the cumulative lead time for one unit of each assembly, a lower bound for any promised date.

    `own_minutes` is the setup and run time of the item's highest routing revision, or 0 if it has no routing.
    Components are made in parallel, so `lead_minutes` adds their longest lead time. Links in cycles are ignored.
    """
    lake = Lake(spark, lake_dir)
    revisions = (
        get_current_versions(
            lake["tirou401"], ["mitm", "rorv", "opno"], ["prtm", "rutm"]
        )
        .groupBy(F.col("mitm").alias("node"), "rorv")
        .agg(clamp_to_non_negative(total("prtm") + total("rutm")).alias("own"))
    )
    seeds = get_latest_per_key(revisions, ["node"], ["rorv"]).select(
        "node", "own", widen(F.lit(0)).alias("below")
    )
    links = _non_self_links(lake)
    lead_time = widen(zero_if_null("own") + zero_if_null("below"))
    timings = graph.propagate(
        graph.reverse_edges(graph.remove_cycle_edges(links)),
        seeds,
        {"below": lead_time},
        F.max,
    )
    assemblies = timings.join(links.selectExpr("parent AS node").distinct(), "node")
    return project(
        assemblies, item="node", own_minutes=zero_if_null("own"), lead_minutes=lead_time
    )


def multilevel_net_requirements(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute net requirements for all undelivered sales lines, as in material requirements planning (MRP).

    An item's `gross` requirement is its sales demand plus the dependent demand from its parents' `net` requirements.
    Stock is netted at each level before the remainder is propagated down. Links in cycles are ignored.
    """
    lake = Lake(spark, lake_dir)
    sales_demand = (
        lake["tdsls401"]
        .groupBy("orno", "pono", F.col("item").alias("node"))
        .agg(widen(F.min("qoor") - total("qidl")).alias("gross"))
        .where(F.col("gross") > 0)
        .select("node", "gross")
    )
    seeds = union_by_name(
        [sales_demand, get_stock_lots(lake).toDF("node", "stock")]
    ).where(F.col("node").isNotNull())
    net = clamp_to_non_negative(F.col("gross") - zero_if_null("stock"))
    links = graph.remove_cycle_edges(_non_self_links(lake))
    return (
        graph.propagate(links, seeds, {"gross": multiply(net, F.col("quantity"))})
        .where(F.col("gross") > 0)
        .select(
            F.col("node").alias("item"),
            "gross",
            zero_if_null("stock").alias("stock"),
            net.alias("net"),
        )
    )
