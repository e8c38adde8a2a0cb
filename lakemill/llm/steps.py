"""Materialization of intermediate results, so that they are not recomputed and survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from lakemill.workspace import materialize, materialize_and_measure

_STEP_SETTINGS = {
    # Shuffle files are as large as the corpus and are never read again once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # A row may hold a whole document or automaton, so limit the Arrow batches sent to Python by byte size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_lock = Lock()
_settings_to_restore: dict[SparkSession, list[dict[str, str]]] = {}


def store(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder, clean up their shuffle files, and read them back."""
    with _apply_step_settings(rows.sparkSession):
        return materialize(rows)


def store_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` like `store` and also return numeric aggregates, which are 0 for empty input."""
    with _apply_step_settings(rows.sparkSession):
        materialized, metrics = materialize_and_measure(rows, **aggregates)
    return materialized, {name: value or 0 for name, value in metrics.items()}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit partition count, so AQE does not coalesce it."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def required_partitions(total: float, target_size: int) -> int:
    """Return the number of partitions (at least one) needed to keep their mean size at or below `target_size`."""
    return max(1, int(-(-total // target_size)))


@contextmanager
def _apply_step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the step settings, restoring the originals when the session's last concurrent step ends."""
    with _lock:
        _settings_to_restore.setdefault(spark, []).append(
            {name: spark.conf.get(name) for name in _STEP_SETTINGS}
        )
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            for name, value in _settings_to_restore[spark].pop().items():
                spark.conf.set(name, value)
