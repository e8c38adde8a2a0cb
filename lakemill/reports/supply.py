"""Reports comparing material demand with stock and open purchase orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemill import business
from lakemill.frames import project, union_by_name
from lakemill.functions.amounts import clamp_to_non_negative, multiply, total, widen
from lakemill.functions.codes import part_number
from lakemill.operators.joins import lookup
from lakemill.operators.sequences import allocate_fifo
from lakemill.plans.materials import get_unissued_materials
from lakemill.sources.lake import Lake
from lakemill.sources.schemas import Sources


def get_open_orders(sources: Sources) -> DataFrame:
    """Return each production order `pdno` whose versions are all open, with its earliest requested date as `at`."""
    return (
        sources["tisfc001"]
        .groupBy("pdno")
        .agg(F.max("osta").alias("osta"), F.min("rdld").alias("at"))
        .where(F.col("osta") <= business.LAST_OPEN_ORDER_STATUS)
    )


def get_open_demand(sources: Sources) -> DataFrame:
    """Return unissued material lines of open orders as `pdno`, `item`, `quantity` and `at` (the requested date)."""
    lines_df = lookup(
        get_unissued_materials(sources), get_open_orders(sources), "pdno", "inner"
    )
    return lines_df.selectExpr(
        "pdno", "sitm AS item", "open_quantity AS quantity", "at"
    )


def get_stock_lots(sources: Sources) -> DataFrame:
    """Return the `item` and `quantity` of each lot with positive stock, across all warehouses."""
    return (
        sources["whinr140"]
        .where(F.col("qhnd") > 0)
        .selectExpr("item", "qhnd AS quantity")
    )


def get_expected_receipts(sources: Sources) -> DataFrame:
    """Return undelivered lines of open purchase orders as `orno`, `item`, `quantity` (in stock units) and `at`.

    Lines are dropped if their unit is not a stock unit of the item and has no conversion factor.
    """
    open_orders_df = (
        sources["tdpur400"]
        .groupBy("orno")
        .agg(F.max("hdst").alias("hdst"))
        .where(F.col("hdst") < business.FIRST_CLOSED_PURCHASE_STATUS)
    )
    stock_units_df = sources["tcibd001"].selectExpr(
        "item", "cuni AS cuqp", "true AS is_stock_unit"
    )
    conversions_df = sources["tcibd003"].selectExpr("item", "unit AS cuqp", "conv")
    factors_df = (
        union_by_name([stock_units_df, conversions_df])
        .groupBy("item", "cuqp")
        .agg(
            F.when(F.bool_or("is_stock_unit"), 1)
            .otherwise(F.max("conv"))
            .alias("factor")
        )
        .dropna()
    )
    lines_df = (
        sources["tdpur401"]
        .where(F.col("qoor") > F.col("qidl"))
        .transform(lookup, open_orders_df, "orno", "left_semi")
        .transform(lookup, factors_df, ["item", "cuqp"], "inner")
    )
    outstanding_qty = multiply(F.col("qoor") - F.col("qidl"), F.col("factor"))
    return project(
        lines_df, orno="orno", item="item", quantity=outstanding_qty, at="ddtb"
    )


def material_shortages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Calculate the shortage per required part: open and planned order demand net of stock and open purchases."""
    lake = Lake(spark, lake_dir)
    planned_demand_df = (
        lake["cprrp010"]
        .where((F.col("kotr") == business.PLANNED_DEMAND_KIND) & (F.col("qana") > 0))
        .selectExpr("sitm AS item", "qana AS quantity")
    )
    measure_sources = (
        ("demand", get_open_demand(lake)),
        ("demand", planned_demand_df),
        ("stock", get_stock_lots(lake)),
        ("on_order", get_expected_receipts(lake)),
    )
    return (
        union_by_name(
            df.selectExpr("item", f"quantity AS {name}") for name, df in measure_sources
        )
        .where(F.col("item").isNotNull())
        .groupBy(part_number("item").alias("part_no"))
        .agg(*(total(name).alias(name) for name in ("demand", "stock", "on_order")))
        .where(F.col("demand") > 0)
        .withColumn(
            "shortage",
            clamp_to_non_negative(F.col("demand") - F.col("stock") - F.col("on_order")),
        )
    )


def planning_day(now: datetime) -> Column:
    """Return the date of `at` as `day`, using the date of `now` for overdue or undated movements."""
    return F.greatest(F.col("at").cast("date"), F.lit(now.date())).alias("day")


def projected_stock(
    spark: SparkSession, lake_dir: str, *, now: datetime = business.REPORT_DATE
) -> DataFrame:
    """Return each material's issues, receipts and projected balance for every day with a stock movement.

    Overdue and undated movements are assigned the date of `now`. The running sum is computed after the daily
    aggregation, so each window partition has at most one row per day, even for high-volume items.
    """
    lake = Lake(spark, lake_dir)
    day = planning_day(now)
    # Opening stock has a null `day`, so it sorts before every movement.
    movements_df = union_by_name(
        [
            get_open_demand(lake).select(
                "item", day, F.col("quantity").alias("issues")
            ),
            get_expected_receipts(lake).select(
                "item", day, F.col("quantity").alias("receipts")
            ),
            get_stock_lots(lake).withColumnRenamed("quantity", "opening"),
        ]
    )
    cumulative_window = (
        Window.partitionBy("item")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        movements_df.where(F.col("item").isNotNull())
        .groupBy("item", "day")
        .agg(*(total(name).alias(name) for name in ("issues", "receipts", "opening")))
        .withColumn(
            "balance",
            widen(
                F.sum(F.col("opening") + F.col("receipts") - F.col("issues")).over(
                    cumulative_window
                )
            ),
        )
        .where(F.col("day").isNotNull())
        .drop("opening")
    )


def peg_supply_to_orders(
    spark: SparkSession, lake_dir: str, *, now: datetime = business.REPORT_DATE
) -> DataFrame:
    """Peg the material demand of each open production order to stock or purchase orders.

    Demand is filled in required date order, first from stock and then from purchases by expected date.
    `covered_by` is `stock`, `purchase`, or `nothing` for a shortage. `days_late` shows buyers which
    purchases to expedite. Overdue and undated demand and receipts are assigned the date of `now`.
    """
    lake = Lake(spark, lake_dir)
    demand_df = get_open_demand(lake).select(
        "item", planning_day(now), "pdno", "quantity"
    )
    receipts_df = get_expected_receipts(lake).select(
        "item", planning_day(now), "orno", "quantity"
    )

    def sum_quantities(df: DataFrame, order_id_col: str) -> DataFrame:
        valid_df = df.where(F.col("item").isNotNull() & (F.col("quantity") > 0))
        return valid_df.groupBy("item", "day", order_id_col).agg(
            total("quantity").alias("quantity")
        )

    # Stock has a null `day`, so it is allocated first.
    supply_df = union_by_name([get_stock_lots(lake), receipts_df])
    return project(
        allocate_fifo(
            sum_quantities(demand_df, "pdno"),
            sum_quantities(supply_df, "orno"),
            ["item"],
            ["day", "pdno", "orno"],
        ),
        item="item",
        pdno="need.pdno",
        needed_on="need.day",
        covered_by=F.when(F.isnull("lot"), "nothing")
        .when(F.isnull("lot.orno"), "stock")
        .otherwise("purchase"),
        orno="lot.orno",
        expected_on="lot.day",
        quantity=widen("quantity"),
        days_late=F.when(
            F.col("lot").isNotNull(),
            F.greatest(F.datediff("lot.day", "need.day"), F.lit(0)),
        ),
    )
