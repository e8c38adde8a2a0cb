"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import io
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from functools import cache
from importlib import resources
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakemill.files import TempFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TempFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's configured folder for shared state.

    In local mode, fall back to a temporary folder if none is configured. On a cluster it is required,
    because executors cannot access each other's temporary folders.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="lakemill-")


def create_work_folder(spark: SparkSession, purpose: str) -> TempFolder:
    """Create a temporary folder under the shared folder. It is deleted when the application exits."""
    folder = TempFolder(spark, get_shared_folder(spark), purpose)
    folder.remove_on_exit()
    return folder


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors so that Python tasks can import it where it is not installed."""
    _distribute_library(spark, spark.sparkContext.applicationId)


@cache
def _distribute_library(spark: SparkSession, application_id: str) -> None:
    zip_buffer = io.BytesIO()
    pending = [(__package__, resources.files(__package__))]
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        while pending:
            path, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{path}/{child.name}", child) for child in entry.iterdir()
                ]
            elif path.endswith((".py", ".json")):
                archive.writestr(path, entry.read_bytes())
    folder = create_work_folder(spark, f"library-{application_id}")
    folder.create_file(f"{folder.name}.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{folder.name}.zip")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write the result to Parquet and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing join strategies.
    The files are deleted when the enclosing `scratch_scope` exits, or at application exit if there is no scope.
    """
    spark = rows.sparkSession
    folder = TempFolder(spark, get_shared_folder(spark), "scratch")
    scope_folders = _scoped_folders.get()
    if scope_folders is not None:
        scope_folders.append(folder)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(folder.path)
    if scope_folders is None:
        folder.remove_on_exit()
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return global aggregates observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


@contextmanager
def scratch_scope() -> Iterator[Context]:
    """On exit, delete the files that `materialize` wrote inside the block.

    Yields the outer context. Use `outer_context.run(materialize, rows)` to keep a result after the block exits.
    """
    folders: list[TempFolder] = []
    outer_context = copy_context()
    token = _scoped_folders.set(folders)
    try:
        yield outer_context
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
