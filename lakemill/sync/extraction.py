"""Entry points for the planning extracts. Each overwrites its table, logs the run and returns the stored rows.

If `target_dir` is omitted, the table and the log are written to a new folder under the session's shared folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakemill.business import REPORT_DATE
from lakemill.plans.catalog import planning_extracts
from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sources.lake import Lake
from lakemill.sync.runner import Synchronizer


def _publish(
    spark: SparkSession,
    lake_dir: str,
    target_dir: str | None,
    job_key: str,
    now: datetime | None = None,
) -> DataFrame:
    synchronizer = Synchronizer(
        Lake(spark, lake_dir),
        ParquetWarehouse(spark, target_dir),
        planning_extracts(now),
    )
    synchronizer.sync(job_key)
    return synchronizer.read(job_key)


def extract_production_operations(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the open operations of open production orders as `LNProductionOrders`."""
    return _publish(spark, lake_dir, target_dir, "planning_production")


def extract_material_requirements(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the outstanding material requirements of actual and planned production orders as `LNBOM`."""
    return _publish(spark, lake_dir, target_dir, "planning_bom")


def extract_sales_backlog(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish undelivered sales lines, enriched with customer, product and stock data, as `LNSalesOrders`."""
    return _publish(spark, lake_dir, target_dir, "planning_sales")


def extract_needed_stock(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish per-warehouse stock levels of the materials required for production as `LNStock`."""
    return _publish(spark, lake_dir, target_dir, "planning_stock")


def extract_open_purchases(
    spark: SparkSession,
    lake_dir: str,
    target_dir: str | None = None,
    *,
    now: datetime = REPORT_DATE,
) -> DataFrame:
    """Publish undelivered purchases of required materials as `LNPurchaseOrders`. Overdue ones are expected at `now`."""
    return _publish(spark, lake_dir, target_dir, "planning_purchase", now)


def extract_sales_invoices(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish sales invoices with payer names as `LNInvoices`."""
    return _publish(spark, lake_dir, target_dir, "planning_invoices")


def extract_purchase_invoices(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish purchase invoice lines with their items and suppliers as `LNPurchaseInvoices`."""
    return _publish(spark, lake_dir, target_dir, "planning_purchase_invoices")


def extract_open_operations_with_sales(
    spark: SparkSession, lake_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish unfinished operations with customer order numbers and item codes as `ProdOrderWithOpenSls`."""
    return _publish(spark, lake_dir, target_dir, "planning_open_sales")
