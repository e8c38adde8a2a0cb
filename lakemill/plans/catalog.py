"""All standard jobs, and the batches they run in."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from lakemill.plans import commerce, materials, production
from lakemill.plans.definitions import Extract, Job
from lakemill.plans.replicas import ITEM_MASTER, REPLICAS


def planning_extracts(now: datetime | None = None) -> tuple[Extract, ...]:
    """Return the eight planning extracts. Overdue checks use `now`, which defaults to the time of each run."""
    return (
        Extract(
            "planning_production",
            "LNProductionOrders",
            production.production_operations,
        ),
        Extract("planning_bom", "LNBOM", materials.material_requirements),
        Extract("planning_sales", "LNSalesOrders", commerce.sales_backlog),
        Extract("planning_stock", "LNStock", materials.needed_stock),
        Extract(
            "planning_purchase",
            "LNPurchaseOrders",
            partial(materials.open_purchases, now=now),
        ),
        Extract("planning_invoices", "LNInvoices", commerce.sales_invoices),
        Extract(
            "planning_purchase_invoices",
            "LNPurchaseInvoices",
            commerce.purchase_invoices,
        ),
        Extract(
            "planning_open_sales",
            "ProdOrderWithOpenSls",
            production.open_operations_with_sales,
        ),
    )


def standard_jobs(now: datetime | None = None) -> tuple[Job, ...]:
    """Return the twenty replicas and the eight planning extracts."""
    return (*REPLICAS, *planning_extracts(now))


# Job keys for each daily batch. The item master needs a full load on every run, so the midday batch skips it.
BATCHES = {
    "night": tuple(job.key for job in planning_extracts()),
    "morning": tuple(job.key for job in REPLICAS),
    "midday": tuple(job.key for job in REPLICAS if job is not ITEM_MASTER),
}
