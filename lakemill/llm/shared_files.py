"""Direct task I/O for custom-format files in a folder shared by all executors."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from lakemill.files import Folder

_WRITE_BUFFER_BYTES = 1 << 20


def require_empty_folder(spark: SparkSession, path: str) -> Folder:
    """Return the folder at `path`, which must be missing or empty to avoid overwriting data."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty.")
    return folder


def create_file(folder_uri: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file from within a task and return its name and output stream.

    File names are unique to each task attempt. A file is used only after Spark commits the row that
    references it, so orphan files from lost executors or speculative attempts are never read.
    """
    filesystem, root = FileSystem.from_uri(folder_uri)
    filesystem.create_dir(root)
    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    return name, filesystem.open_output_stream(
        f"{root}/{name}", compression=None, buffer_size=_WRITE_BUFFER_BYTES
    )


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for range reads."""
    filesystem, root = FileSystem.from_uri(folder_uri)
    return filesystem.open_input_file(f"{root}/{name}")
