"""Planning extracts for production orders and their operations.

Like all extracts, these read every version of a source row. Both return distinct combinations, so inputs
with many rows per combination, such as versioned tables, are deduplicated before joining.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill import business
from lakemill.frames import project
from lakemill.functions.amounts import widen
from lakemill.functions.codes import drawing_number, part_number
from lakemill.functions.times import due_date, is_unset, time_literal
from lakemill.operators.joins import skew_safe_left_join, lookup
from lakemill.sources.schemas import Sources

# Labels that the planning tool expects: "order without operations", its plural, and "time per batch".
NO_OPERATION = "Поръчка без операции"
NO_OPERATION_GROUP = "Поръчки без операции"
TIME_PER_BATCH = "Време за Партида"

# Task number for placeholder operations.
DEFAULT_TASK = "10"

# An order's main material is the line at this position. It is reported only if it belongs to this item group.
MAIN_MATERIAL_POSITION = 10
MAIN_MATERIAL_GROUP = "301"

EARLIEST_REQUESTED_DATE = datetime(2023, 1, 1)


def production_operations(
    sources: Sources,
    *,
    last_order_status: int = business.LAST_OPEN_ORDER_STATUS,
    last_operation_status: int = business.LAST_OPEN_OPERATION_STATUS,
    requested_after: datetime = EARLIEST_REQUESTED_DATE,
) -> DataFrame:
    """Return the open operations of open production orders, with a placeholder row for each order that has none.

    Operations with no remaining quantity are included, so `RemainingQuantity` can be zero or negative.
    """
    orders = (
        sources["tisfc001"]
        .where(
            (F.col("osta") <= last_order_status)
            & (F.col("rdld") > time_literal(requested_after))
        )
        .select("pdno", "mitm", "cprj", "rgrp", "qrdr", "qdlv", "cdld", "rdld")
        .distinct()
    )
    projects = sources["tcmcs052"].selectExpr(
        "cprj", "dsca_bg_bg AS project_name", "seab"
    )
    joined = (
        skew_safe_left_join(
            orders, _get_open_operations(sources, last_operation_status), "pdno"
        )
        .join(_get_products(sources), "mitm")
        .join(projects, "cprj", "left")
        .transform(lookup, _get_main_materials(sources), "pdno")
    )
    remaining = F.when(F.isnull("qpli"), F.col("qrdr") - F.col("qdlv")).otherwise(
        F.col("qpli") - F.col("qcmp")
    )
    return project(
        joined,
        OrderNo="pdno",
        Project="cprj",
        ProjectDescription="project_name",
        PartNo=part_number("mitm"),
        Product="product_name",
        DueDate=due_date(F.col("cdld"), F.col("rdld")),
        OpNo=F.coalesce("opno", F.lit(business.DEFAULT_OPERATION)),
        TaskNo=F.coalesce("tano", F.lit(DEFAULT_TASK)),
        Operation=F.coalesce("task_name", F.lit(NO_OPERATION)),
        ResourceGroup=F.coalesce("cwoc", F.lit(business.UNASSIGNED_WORK_CENTRE)),
        OrderedQuantity=F.coalesce("qpli", "qrdr"),
        RemainingQuantity=widen(remaining),
        RemainingTime="rutm",
        MoveTime=F.zeroifnull("mvtm").cast("double") / 24,
        ResourceGroupName=F.coalesce("centre_name", F.lit(NO_OPERATION_GROUP)),
        TimeType=F.lit(TIME_PER_BATCH),
        Drawing=drawing_number("mitm"),
        NumOfOp=F.zeroifnull("mopr"),
        Weight="wght",
        CoverType="product_line",
        MaterialType="material",
        Thickness="thickness",
        ConfirmedDeliveryDate="cdld",
        ConfirmedDeliveryDateFromLN=F.when(is_unset(F.col("cdld")), 0).otherwise(1),
        RoutingGroup="rgrp",
        PlannedOrder=F.lit(0),
        Dscb="grade",
        Seab="seab",
        Status="opst",
    ).distinct()


def _select_code_names(
    lookup_table: DataFrame, code: str, output_col: str
) -> DataFrame:
    return lookup_table.select(code, F.col("dsca_bg_bg").alias(output_col))


def _get_products(sources: Sources) -> DataFrame:
    items = sources["tcibd001"].selectExpr(
        "item AS mitm", "dsca_bg_bg AS product_name", "wght", "cpln"
    )
    return items.join(
        _select_code_names(sources["tcmcs061"], "cpln", "product_line"), "cpln", "left"
    )


def _get_open_operations(sources: Sources, max_status: int) -> DataFrame:
    return (
        sources["tisfc010"]
        .where(F.col("opst") <= max_status)
        .select(
            "pdno",
            "opno",
            "opst",
            "tano",
            "cwoc",
            "qpli",
            "qcmp",
            "rutm",
            "mvtm",
            "mopr",
        )
        .distinct()
        .join(
            _select_code_names(sources["tirou003"], "tano", "task_name"), "tano", "left"
        )
        .join(
            _select_code_names(sources["tirou001"], "cwoc", "centre_name"),
            "cwoc",
            "left",
        )
    )


def _get_main_materials(sources: Sources) -> DataFrame:
    material_attributes = (
        sources["tcibd001"]
        .where(F.col("citg") == MAIN_MATERIAL_GROUP)
        .selectExpr(
            "item AS sitm",
            "item AS material",
            "seab_bg_bg AS thickness",
            "dscb_bg_bg AS grade",
        )
    )
    lines = sources["ticst001"].where(F.col("pono") == MAIN_MATERIAL_POSITION)
    return (
        lines.join(material_attributes, "sitm", "left")
        .select("pdno", "material", "thickness", "grade")
        .distinct()
    )


def open_operations_with_sales(
    sources: Sources,
    *,
    first_finished_status: int = business.FIRST_FINISHED_OPERATION_STATUS,
) -> DataFrame:
    """Return unfinished operations, with one row per partner item code for the product's drawing.

    Item codes are trimmed before matching. `corn_bg_bg` is the maximum customer order number across all
    of the product's sales lines, open or closed. Sales are pre-aggregated per product to avoid a
    many-to-many join between a popular product's operations and its sales lines.
    """
    orders = (
        sources["tisfc001"]
        .select("pdno", "cprj", "mitm", "cdld", "rdld", "qoor")
        .distinct()
    )
    unfinished = sources["tisfc010"].where(F.col("opst") < first_finished_status)
    operations = unfinished.select("pdno", "opno", "opst", "refo").distinct()
    items = sources["tcibd001"].where("item IS NOT NULL")
    descriptions = items.select(
        F.trim("item").alias("product_code"), "dsca_bg_bg"
    ).distinct()
    sales = (
        sources["tdsls401"]
        .groupBy(F.trim("item").alias("product_code"))
        .agg(F.max("corn_bg_bg").alias("sale"))
    )
    partner_codes = (
        items.select("item")
        .distinct()
        .join(
            sources["tcibd004"].select("item", "aitc_bg_bg").distinct(), "item", "left"
        )
        .select(F.trim("item").alias("drawing_code"), "aitc_bg_bg")
        .distinct()
    )
    joined = (
        orders.join(operations, "pdno")
        .withColumns(
            {
                "product_code": F.trim("mitm"),
                "drawing_code": F.trim(drawing_number("mitm")),
            }
        )
        .transform(
            lookup, descriptions.join(sales, "product_code", "full"), "product_code"
        )
        .join(partner_codes, "drawing_code", "left")
    )
    return project(
        joined,
        OrderNo="pdno",
        OpNo=F.coalesce("opno", F.lit(business.DEFAULT_OPERATION)),
        refo="refo",
        Status="opst",
        Project="cprj",
        DueDate=due_date(F.col("cdld"), F.col("rdld")),
        Drawing=drawing_number("mitm"),
        PartNo=part_number("mitm"),
        OrderedQuantity="qoor",
        Product="dsca_bg_bg",
        corn_bg_bg="sale",
        aitc_bg_bg="aitc_bg_bg",
    )
