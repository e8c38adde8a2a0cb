"""Reports on sales and purchase invoices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill import business
from lakemill.frames import union_by_name
from lakemill.functions.amounts import TOLERANCE, multiply, total
from lakemill.functions.codes import is_set
from lakemill.functions.times import is_unset
from lakemill.operators.joins import lookup
from lakemill.operators.sequences import with_descending_rank
from lakemill.sources.lake import Lake
from lakemill.workspace import materialize


def receivables_ageing(
    spark: SparkSession, lake_dir: str, *, now: datetime = business.REPORT_DATE
) -> DataFrame:
    """Aggregate unpaid balances per payer and currency into ageing buckets by days overdue as of `now`.

    Duplicate invoice records are counted once. Credit notes reduce the balance of their bucket.
    """
    days_overdue_expr = F.when(
        ~is_unset(F.col("dued")),
        F.datediff(F.lit(now.date()), F.col("dued").cast("date")),
    )
    days_overdue = F.col("days_overdue")
    ageing_buckets = {
        "undated": days_overdue.isNull(),
        "not_due": days_overdue <= 0,
        "days_1_30": days_overdue.between(1, 30),
        "days_31_60": days_overdue.between(31, 60),
        "days_61_90": days_overdue.between(61, 90),
        "days_over_90": days_overdue > 90,
    }
    return (
        Lake(spark, lake_dir)["tfacr200"]
        .where(
            (F.col("vaty") >= business.FIRST_SALES_INVOICE_YEAR) & (F.col("balc") != 0)
        )
        .select("ninv", "itbp", "ccur", "dued", "balc")
        .distinct()
        .withColumn("days_overdue", days_overdue_expr)
        .groupBy("itbp", "ccur")
        .agg(
            F.count("*").alias("open_items"),
            total("balc").alias("total"),
            *(
                total(F.when(condition, F.col("balc"))).alias(bucket)
                for bucket, condition in ageing_buckets.items()
            ),
        )
    )


def _differs_beyond_tolerance(left_col: str, right_col: str) -> Column:
    return F.abs(F.col(left_col) - F.col(right_col)) > TOLERANCE


def purchase_invoice_match(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Reconcile supplier invoices with receipts valued at the order price, per order and item.

    Both sides are unioned and aggregated in a single shuffle; two aggregations and a join would need more.
    """
    lake = Lake(spark, lake_dir)
    received_df = lake["tdpur401"].select(
        "orno",
        "item",
        F.lit(True).alias("is_order_line"),
        F.col("qidl").alias("received_qty"),
        multiply(F.col("qidl"), F.col("pric")).alias("received_value"),
    )
    invoiced_df = (
        lake["tfacp256"]
        .where(F.col("ityp") == business.PURCHASE_INVOICE_TYPE)
        .selectExpr(
            "orno",
            "item",
            "false AS is_order_line",
            "iqan AS invoiced_qty",
            "iamt AS invoiced_value",
        )
    )
    measures = ["received_qty", "received_value", "invoiced_qty", "invoiced_value"]
    match_status = (
        F.when(~F.col("any_order_line"), "no_order")
        .when(F.col("only_order_lines"), "not_invoiced")
        .when(_differs_beyond_tolerance("received_qty", "invoiced_qty"), "quantity")
        .when(_differs_beyond_tolerance("received_value", "invoiced_value"), "price")
        .otherwise("matched")
    )
    return (
        union_by_name([received_df, invoiced_df])
        .where(is_set(F.col("orno")) & is_set(F.col("item")))
        .groupBy("orno", "item")
        .agg(
            *(total(name).alias(name) for name in measures),
            F.bool_or("is_order_line").alias("any_order_line"),
            F.bool_and("is_order_line").alias("only_order_lines"),
        )
        .select("orno", "item", *measures, match_status.alias("verdict"))
    )


def supplier_spend_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Aggregate purchase invoices by supplier, fiscal year and currency, with subtotals and supplier ranks.

    `level` distinguishes subtotal rows (`year` or `currency`) from `supplier` rows with a null supplier.
    """
    lake = Lake(spark, lake_dir)
    suppliers_df = lake["tdpur400"].groupBy("orno").agg(F.max("otbp").alias("supplier"))
    spend_df = materialize(
        lake["tfacp256"]
        .where(F.col("ityp") == business.PURCHASE_INVOICE_TYPE)
        .where(F.col("apry") >= business.FIRST_PURCHASE_INVOICE_YEAR)
        .transform(lookup, suppliers_df, "orno")
        .groupBy(
            F.col("icur").alias("currency"),
            F.col("apry").alias("fiscal_year"),
            "supplier",
        )
        .agg(F.count("*").alias("line_count"), total("iamt").alias("spend"))
    )
    ranked_df = with_descending_rank(
        spend_df, ["currency", "fiscal_year"], "spend", "spend_rank"
    )
    subtotals_df = spend_df.groupingSets(
        [["currency", "fiscal_year"], ["currency"]], "currency", "fiscal_year"
    ).agg(
        F.when(F.grouping("fiscal_year") == 0, "year")
        .otherwise("currency")
        .alias("level"),
        F.sum("line_count").alias("line_count"),
        total("spend").alias("spend"),
    )
    return union_by_name(
        [ranked_df.select(F.lit("supplier").alias("level"), "*"), subtotals_df]
    )
