"""Planning extracts for material requirements, stock and open purchase orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill import business
from lakemill.frames import project
from lakemill.functions.amounts import TOLERANCE, multiply, widen
from lakemill.functions.codes import order_line_id, part_number
from lakemill.functions.times import clamp_to_earliest, utc_now
from lakemill.operators.joins import lookup
from lakemill.sources.schemas import Sources


def get_unissued_materials(sources: Sources) -> DataFrame:
    """Return production order material lines that are not fully issued, with their `open_quantity`."""
    lines = sources["ticst001"].withColumn(
        "open_quantity", F.col("ques") - F.col("qucs")
    )
    return lines.where(F.col("open_quantity") > TOLERANCE)


def get_required_items(sources: Sources, last_operation_status: int) -> DataFrame:
    """Return distinct items still to be issued to orders with an operation at or below the given status."""
    orders = (
        sources["tisfc010"]
        .where(F.col("opst") <= last_operation_status)
        .select("pdno")
        .distinct()
    )
    return (
        lookup(get_unissued_materials(sources), orders, "pdno", "left_semi")
        .selectExpr("sitm AS item")
        .distinct()
    )


def material_requirements(
    sources: Sources, *, last_order_status: int = business.LAST_OPEN_ORDER_STATUS
) -> DataFrame:
    """Return outstanding material requirements for actual and planned production orders, one row per join match.

    Note that the description, catalogue code and area come from the product for actual orders, but from
    the material for planned orders.
    """
    items = sources["tcibd001"]
    orders = sources["tisfc001"].where(F.col("osta") <= last_order_status)
    actual = (
        get_unissued_materials(sources)
        .join(orders.join(items, F.col("mitm") == F.col("item")), "pdno")
        .where(part_number("mitm") != part_number("sitm"))
        .withColumn(
            "opno",
            F.when(F.col("opno") == 0, business.DEFAULT_OPERATION).otherwise(
                F.col("opno")
            ),
        )
    )
    planned = (
        sources["cprrp010"]
        .where(F.col("kotr") == business.PLANNED_DEMAND_KIND)
        .join(items, part_number("sitm") == part_number("item"))
    )
    return _select_requirements(
        actual, order="pdno", quantity="open_quantity", catalogue_code="cdf_adal_bg_bg"
    ).unionByName(
        _select_requirements(
            planned, order="orno", quantity="qana", catalogue_code="cdf_adal"
        )
    )


def _select_requirements(
    lines: DataFrame, order: str, quantity: str, catalogue_code: str
) -> DataFrame:
    return project(
        lines,
        OrderNo=order,
        MainItem=part_number("mitm"),
        RequiredItem=part_number("sitm"),
        RequiredMaterial="dsca_bg_bg",
        OpNo="opno",
        RequiredQuantity=widen(quantity),
        AdalCode=catalogue_code,
        ItemSquare="cdf_quad",
    )


def needed_stock(
    sources: Sources,
    *,
    last_operation_status: int = business.LAST_STOCK_HOLDING_OPERATION_STATUS,
) -> DataFrame:
    """Return the positive stock of required materials by raw item code, description and warehouse.

    Each lot is counted once per matching item master row. To avoid join fan-out, both sides are
    pre-aggregated and the stock total is multiplied by the master row count.
    """
    stock = (
        sources["whinr140"]
        .where(F.col("qhnd") > 0)
        .groupBy("item", "cwar")
        .agg(F.sum("qhnd").alias("on_hand"))
    )
    descriptions = (
        sources["tcibd001"]
        .groupBy("item", "dsca_bg_bg")
        .agg(F.count("*").alias("master_rows"))
    )
    required_stock = stock.join(
        get_required_items(sources, last_operation_status), "item", "left_semi"
    )
    return project(
        required_stock.join(descriptions, "item"),
        PartNo=part_number("item"),
        Product="dsca_bg_bg",
        Quantity=widen(F.col("on_hand") * F.col("master_rows")),
        Warehouse="cwar",
    )


def open_purchases(
    sources: Sources,
    *,
    now: datetime | None = None,
    last_operation_status: int = business.LAST_OPEN_OPERATION_STATUS,
    first_closed_status: int = business.FIRST_CLOSED_PURCHASE_STATUS,
) -> DataFrame:
    """Return undelivered purchase lines for required materials.

    Overdue dates are clamped to `now` (default: the current UTC time). `Quantity` is in stock units, or null
    if the purchase unit has no conversion. `Amount` is the full line amount. Duplicate headers, items and
    conversions each duplicate the line.
    """
    headers = (
        sources["tdpur400"]
        .where(F.col("hdst") < first_closed_status)
        .select("orno", "ccur", "hdst")
    )
    materials = sources["tcibd001"].join(
        get_required_items(sources, last_operation_status), "item", "left_semi"
    )
    lines = (
        sources["tdpur401"]
        .where(F.col("qoor") > F.col("qidl"))
        .join(headers, "orno")
        .transform(lookup, materials, "item", "inner")
        .join(
            sources["tcibd003"].withColumnRenamed("unit", "cuqp"),
            ["item", "cuqp"],
            "left",
        )
    )
    conversion_factor = F.when(F.col("cuqp") == F.col("cuni"), 1).otherwise(
        F.col("conv")
    )
    return project(
        lines,
        OrderNo=order_line_id(F.col("orno"), F.col("pono")),
        PartNo=part_number("item"),
        Product="dsca_bg_bg",
        Quantity=multiply(F.col("qoor") - F.col("qidl"), conversion_factor),
        DeliveryDate=clamp_to_earliest(F.col("ddtb"), now or utc_now()),
        Amount="oamt",
        Currency="ccur",
        Status="hdst",
    )
