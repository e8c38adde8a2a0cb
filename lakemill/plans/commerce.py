"""Planning extracts for sales and invoices. Duplicate rows and older versions are included and fan out in joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill import business
from lakemill.frames import project
from lakemill.functions.amounts import widen
from lakemill.functions.codes import has_prefix, part_number
from lakemill.operators.joins import lookup
from lakemill.sources.schemas import Sources

# Part number prefixes excluded from the sales backlog.
UNPLANNED_PART_PREFIXES = ("3", "6")


def sales_backlog(
    sources: Sources,
    *,
    first_closed_status: int = business.FIRST_CLOSED_SALES_STATUS,
    warehouse: str = business.MAIN_WAREHOUSE,
    excluded_prefixes: Sequence[str] = UNPLANNED_PART_PREFIXES,
    stock_of_standard_items: bool = False,
) -> DataFrame:
    """Return undelivered lines of open sales orders, with their customer, product and stock.

    Deliveries are aggregated to one row per line and price. `Amount` is that price, not the line total.
    `Stock` is the item's total stock in `warehouse`, repeated on each of its lines. For standard items
    (blank prefix), it is populated only if `stock_of_standard_items` is set.
    """
    deliveries = sources["tdsls401"]
    for prefix in excluded_prefixes:
        deliveries = deliveries.where(~part_number("item").startswith(prefix))
    lines = (
        deliveries.groupBy("orno", "pono", "item", "pric")
        .agg(
            F.min("ddta").alias("due"),
            (F.min("qoor") - F.sum("qidl")).alias("undelivered"),
        )
        .where(F.col("undelivered") > 0)
    )
    orders = (
        sources["tdsls400"]
        .where(F.col("hdst") < first_closed_status)
        .join(sources["tccom100"], F.col("ofbp") == F.col("bpid"))
    )
    stock = (
        sources["whinr140"]
        .where(
            (F.col("cwar") == warehouse)
            & (has_prefix("item") | stock_of_standard_items)
        )
        .groupBy("item")
        .agg(F.sum("qhnd").alias("on_hand"))
    )
    products = sources["tcibd001"].where("item IS NOT NULL").join(stock, "item", "left")
    return project(
        lookup(lines.join(orders, "orno"), products, "item", "inner"),
        OrderNo="orno",
        PoNo="pono",
        Customer="nama_bg_bg",
        SalesDueDate="ddat",
        DueDate="due",
        PartNo=part_number("item"),
        Quantity=widen("undelivered"),
        Stock=widen("on_hand"),
        Product="dsca_bg_bg",
        Status="hdst",
        Currency="ccur",
        Amount="pric",
    )


def sales_invoices(
    sources: Sources, *, first_year: int = business.FIRST_SALES_INVOICE_YEAR
) -> DataFrame:
    """Return paid and unpaid sales invoices, with the payer's name where available."""
    invoices = sources["tfacr200"].where(F.col("vaty") >= first_year)
    return project(
        invoices.join(sources["tccom100"], F.col("itbp") == F.col("bpid"), "left"),
        inv_type="ttyp",
        inv_number="ninv",
        business_partner="nama_bg_bg",
        inv_date="docd",
        currency="ccur",
        amount="amnt",
        tax="vata",
        maturity_date="dued",
        inv_balance="balc",
        order_num="orno",
        fiscal_year="vaty",
    )


def purchase_invoices(
    sources: Sources,
    *,
    invoice_type: str = business.PURCHASE_INVOICE_TYPE,
    first_year: int = business.FIRST_PURCHASE_INVOICE_YEAR,
) -> DataFrame:
    """Return purchase invoice lines with the item description and the order's supplier.

    `bp_id` and `bp_name` are both null if either the order or its supplier is unknown.
    """
    invoices = sources["tfacp256"].where(
        (F.col("ityp") == invoice_type) & (F.col("apry") >= first_year)
    )
    suppliers = sources["tdpur400"].join(
        sources["tccom100"], F.col("otbp") == F.col("bpid"), "left"
    )
    return project(
        invoices.join(suppliers, "orno", "left").join(
            sources["tcibd001"], "item", "left"
        ),
        idoc="idoc",
        amount="iamt",
        currency="icur",
        inv_type="ityp",
        item="item",
        item_desc="dsca_bg_bg",
        order_num="orno",
        quantity="iqan",
        approval_date="data",
        fiscal_year="apry",
        bp_id="bpid",
        bp_name="nama_bg_bg",
    )
