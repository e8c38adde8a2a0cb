"""Report model evaluation metrics on holdout data."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from lakemill.frames import from_records
from lakemill.sinks.table import Warehouse

logger = logging.getLogger(__name__)

# Default train/test cutoff: models are trained on earlier data and evaluated on the rest.
HOLD_OUT_FROM = datetime(2024, 7, 1)

METRICS_TABLE = "model_metrics"


def report_metrics(
    warehouse: Warehouse, model: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's metrics and upsert them into `model_metrics`. Metrics that could not be computed are null."""
    logger.info(
        "Model %s: %s.",
        model,
        ", ".join(f"{name} {value}" for name, value in metrics.items()),
    )
    records = (
        {"model": model, "metric": name, "value": value}
        for name, value in metrics.items()
    )
    metrics_df = from_records(
        warehouse.spark, records, "model string, metric string, value double"
    )
    warehouse.table(METRICS_TABLE).merge(metrics_df, ["model", "metric"])
