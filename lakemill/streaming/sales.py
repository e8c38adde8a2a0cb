"""Streaming job that joins the sales order line and header streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.frames import union_by_name
from lakemill.sinks.table import Warehouse
from lakemill.sources.lake import Lake
from lakemill.streaming.job import TableStream, batch_time

# Each order's lines are hashed into this many state rows, with the header replicated to every bucket.
# Changing this value requires a new checkpoint.
BUCKETS_PER_ORDER = 8

_JOINED_SCHEMA = "orno string, pono int, item string, qoor decimal(19,6), has_header boolean, hdst int, ofbp string, ccur string"


class LinesWithHeaders(TableStream):
    """Joins each sales line to its order's latest header, regardless of arrival order.

    Stream-stream joins are append-only, so lines and headers are combined in a stateful aggregation instead.
    A new or updated header, however late, upserts all of the order's lines; a new line upserts only that line.
    """

    def __init__(self, warehouse: Warehouse, folder: str | None = None):
        super().__init__(warehouse, "sales_lines_with_headers", _JOINED_SCHEMA, folder)

    def changes(self, lake: Lake) -> DataFrame:
        """Return all line versions in each updated order bucket, with the order's latest header."""
        lines_df = lake["tdsls401"].dropna(subset=["orno", "pono", "timestamp"])
        line = F.struct("pono", "timestamp", "item", "qoor", batch_time()).alias("line")
        headers_df = lake["tdsls400"].dropna(subset=["orno", "timestamp"])
        header = F.struct("timestamp", "hdst", "ofbp", "ccur", batch_time()).alias(
            "header"
        )
        bucketed_dfs = [
            lines_df.select(
                "orno",
                F.pmod(F.hash("pono"), F.lit(BUCKETS_PER_ORDER)).alias("part"),
                line,
            ),
            headers_df.select(
                "orno",
                F.explode(F.lit(list(range(BUCKETS_PER_ORDER)))).alias("part"),
                header,
            ),
        ]
        order_buckets = union_by_name(bucketed_dfs).groupBy("orno", "part")
        orders_df = order_buckets.agg(
            F.max("header").alias("header"), F.collect_set("line").alias("lines")
        )
        return orders_df.select(
            "orno", "header", F.explode("lines").alias("line"), batch_time()
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        latest_df = batch_df.groupBy("orno", "line.pono").agg(
            F.max("line").alias("line"),
            F.max("header").alias("header"),
            F.expr(
                "bool_or(batch_time IN (line.batch_time, header.batch_time)) AS touched"
            ),
        )
        updates_df = latest_df.where("touched").selectExpr(
            *("orno", "pono", "line.item", "line.qoor"),
            *(
                "header IS NOT NULL AS has_header",
                "header.hdst",
                "header.ofbp",
                "header.ccur",
            ),
        )
        self.table.merge(updates_df, ["orno", "pono"])
