"""Reports on sales orders and delivery addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill import business
from lakemill.frames import project
from lakemill.functions.amounts import clamp_to_non_negative, total, widen
from lakemill.functions.codes import is_set
from lakemill.operators.cleaning import fill_null_codes
from lakemill.operators.history import build_scd2_history
from lakemill.operators.joins import lookup
from lakemill.operators.latest import get_current_versions, get_latest_per_key
from lakemill.operators.sequences import as_of_join, partition_by_range
from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sources.lake import Lake


def sales_order_history(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each sales order's status, amount and due date.

    The replica overwrites earlier versions, so this history is stored in the `sales_order_periods` table.
    """
    table = ParquetWarehouse(spark, target_dir).table("sales_order_periods")
    table.overwrite(
        build_scd2_history(
            Lake(spark, lake_dir)["tdsls400"],
            ["orno"],
            "timestamp",
            ["hdst", "oamt", "ddat"],
        )
    )
    return table.read()


def allocate_stock_to_backlog(
    spark: SparkSession, lake_dir: str, *, warehouse: str = business.MAIN_WAREHOUSE
) -> DataFrame:
    """Allocate each item's stock to its open sales lines in due date order, with null due dates last."""
    lake = Lake(spark, lake_dir)
    open_orders_df = (
        lake["tdsls400"]
        .groupBy("orno")
        .agg(F.max("hdst").alias("hdst"))
        .where(F.col("hdst") < business.FIRST_CLOSED_SALES_STATUS)
    )
    stock_df = (
        lake["whinr140"]
        .where(F.col("cwar") == warehouse)
        .groupBy("item")
        .agg(F.sum("qhnd").alias("on_hand"))
    )
    lines_df = (
        lake["tdsls401"]
        .dropna(subset=["orno", "pono", "item"])
        .groupBy("orno", "pono", "item")
        .agg(
            F.min("ddta").alias("due"),
            widen(F.min("qoor") - total("qidl")).alias("open_qty"),
        )
        .where(F.col("open_qty") > 0)
        .transform(lookup, open_orders_df, "orno", "left_semi")
        .withColumn("undated", F.isnull("due"))
    )
    backlog = partition_by_range(
        lines_df, ["item"], ["undated", "due", "orno", "pono"]
    ).with_sum_before("ahead", F.col("open_qty"))
    return (
        lookup(backlog.rows, stock_df, "item")
        .withColumn(
            "allocated",
            F.least(
                "open_qty", clamp_to_non_negative(F.col("on_hand") - F.col("ahead"))
            ),
        )
        .withColumn("short_qty", widen(F.col("open_qty") - F.col("allocated")))
        .select("orno", "pono", "item", "due", "open_qty", "allocated", "short_qty")
    )


def sales_price_at_order_time(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Join each sales line to the item's list price as of the order time, without converting either price."""
    lake = Lake(spark, lake_dir)
    lines_df = get_current_versions(
        lake["tdsls401"], ["orno", "pono"], ["item", "odat", "pric"]
    )
    prices_df = project(
        lake["tdisa001"],
        item="item",
        list_price="pris",
        list_currency="ccur",
        list_since="timestamp",
    )
    return as_of_join(
        lines_df,
        get_latest_per_key(prices_df, ["item", "list_since"]),
        ["item"],
        at="odat",
        since="list_since",
    )


def _first_non_empty(*columns: str) -> Column:
    return F.coalesce(*(F.nullif(column, F.lit("")) for column in columns))


def order_delivery_terms(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each sales order's delivery terms and address, falling back to the customer's defaults when unset."""
    lake = Lake(spark, lake_dir)
    orders_df = get_current_versions(
        lake["tdsls400"], ["orno"], ["ofbp", "cdec", "stad"]
    )
    defaults_df = lake["tccom110"].selectExpr(
        "ofbp", "stdt", "cdec AS usual_terms", "cadr", "osno"
    )
    terms_source = (
        F.when(is_set(F.col("cdec")), "order")
        .when(is_set(F.col("usual_terms")), "partner")
        .otherwise("none")
    )
    return lookup(orders_df, get_latest_per_key(defaults_df, ["ofbp"]), "ofbp").select(
        "orno",
        "ofbp",
        _first_non_empty("cdec", "usual_terms").alias("terms"),
        terms_source.alias("terms_from"),
        _first_non_empty("stad", "cadr").alias("address"),
        F.col("osno").alias("supplier_no"),
    )


def address_city_lookup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Resolve addresses to city names, joining on country, province and city as city codes repeat across provinces."""
    lake = Lake(spark, lake_dir)
    join_keys = ["ccty", "cste", "ccit"]
    addresses_df = (
        fill_null_codes(lake["tccom130"], join_keys)
        .select("cadr", *join_keys)
        .dropna()
        .distinct()
    )
    cities_df = (
        fill_null_codes(lake["tccom139"].withColumnRenamed("city", "ccit"), join_keys)
        .groupBy(*join_keys)
        .agg(F.lit(True).alias("matched"), F.max("dsca_bg_bg").alias("city_name"))
    )
    return lookup(addresses_df, cities_df, join_keys).fillna({"matched": False})
