"""Streaming job that derives status transitions from production order versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemill.sinks.table import Warehouse
from lakemill.sources.lake import Lake
from lakemill.streaming.job import TableStream

_SCHEMA = "pdno string, changed_at timestamp_ntz, from_status int, to_status int, previous_change_at timestamp_ntz"


class ProductionStatusChanges(TableStream):
    """Maintains one row per production order status transition, in version order rather than arrival order.

    A late-arriving version can add a transition or invalidate an existing one. The state therefore holds each
    order's distinct (timestamp, status) pairs, which must fit in one row, and all transitions for an updated
    order are replaced together.
    """

    def __init__(self, warehouse: Warehouse, folder: str | None = None):
        super().__init__(warehouse, "production_status_changes", _SCHEMA, folder)

    def changes(self, lake: Lake) -> DataFrame:
        versions_df = (
            lake["tisfc001"]
            .select("pdno", F.col("timestamp").alias("changed_at"), "osta")
            .dropna()
        )
        return versions_df.groupBy("pdno").agg(
            F.collect_set(F.struct("changed_at", "osta")).alias("versions")
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        order_window = Window.partitionBy("pdno").orderBy("changed_at")
        transitions_df = (
            batch_df.select("pdno", F.inline("versions"))
            .groupBy("pdno", "changed_at")
            .agg(F.max("osta").alias("to_status"))
            .select(
                "pdno",
                "changed_at",
                F.lag("to_status").over(order_window).alias("from_status"),
                "to_status",
            )
            .where("NOT from_status <=> to_status")
            .withColumn("previous_change_at", F.lag("changed_at").over(order_window))
        )
        self.table.replace_groups(transitions_df, ["pdno"])
