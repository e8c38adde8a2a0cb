"""Build parent-child links between items from BOM headers and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.business import APPROVED_BOM_STATUS, SALES_ITEM_PREFIX
from lakemill.functions.amounts import total
from lakemill.operators.joins import lookup
from lakemill.sources.schemas import Sources

# Codes are not trimmed, so a code with spaces before the sales prefix passes these filters.
APPROVED_HEADER_FILTER = (
    f"bmst = {APPROVED_BOM_STATUS} AND NOT startswith(mitm, '{SALES_ITEM_PREFIX}')"
)
COMPONENT_LINE_FILTER = f"NOT startswith(sitm, '{SALES_ITEM_PREFIX}')"


def lines_of_current_revision(lines: DataFrame, sources: Sources) -> DataFrame:
    """Filter lines to each model's highest approved revision. Revisions are compared as strings, so '9' > '10'."""
    revisions = (
        sources["tibom300"]
        .where(APPROVED_HEADER_FILTER)
        .groupBy("bmdl")
        .agg(F.max("bmrv").alias("bmrv"))
    )
    return lookup(lines, revisions, ["bmdl", "bmrv"], "left_semi")


def build_bom_links(sources: Sources) -> DataFrame:
    """Return one row per assembly (`parent`) and direct component (`child`), with the `quantity` per unit.

    Positions are deduplicated by taking the maximum quantity, then summed across positions and models.
    Self-references are included.
    """
    products = (
        sources["tibom300"]
        .where(APPROVED_HEADER_FILTER)
        .select("bmdl", "mitm")
        .distinct()
    )
    positions = (
        lines_of_current_revision(
            sources["tibom310"].where(COMPONENT_LINE_FILTER), sources
        )
        .groupBy("bmdl", "pono", "sitm")
        .agg(F.max("qana").alias("qana"))
    )
    return (
        positions.join(products, "bmdl")
        .groupBy(F.col("mitm").alias("parent"), F.col("sitm").alias("child"))
        .agg(total("qana").alias("quantity"))
    )
