"""File system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so it resolves the same way on every node."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory is missing. Other errors propagate."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def last_folder_with(self, file_name: str) -> str | None:
        """Return the name of the last subdirectory, in sort order, that contains `file_name`, or None."""
        matches = self._files.globStatus(
            self._hadoop_path(self._root, f"*/{file_name}")
        )
        return matches[-1].getPath().getParent().getName() if matches else None

    def newest_file(self, **partition_filters: str) -> tuple[str, int] | None:
        """Return the path and modification time of the most recently modified data file at any depth, or None.

        Filters apply only to columns that the directory is partitioned by.
        """
        entries = self._files.listStatus(self._root)
        if (
            len(entries) == 1
            and entries[0].isFile()
            and entries[0].getPath().getName().endswith(".parquet")
        ):
            return entries[0].getPath().toString(), entries[0].getModificationTime()
        files = self._spark.read.format("binaryFile").load(self.path)
        for name in partition_filters.keys() & files.columns:
            files = files.where(files[name] == partition_filters[name])
        return files.selectExpr(
            "max_by((path, unix_millis(modificationTime)), (modificationTime, path))"
        ).first()[0]

    def holds_file(self, name: str) -> bool:
        """Return whether the entry exists and is a file rather than a directory."""
        entry = self._hadoop_path(self._root, name)
        return self._files.exists(entry) and self._files.getFileStatus(entry).isFile()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._files.open(self._hadoop_path(self._root, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_file(self, name: str, contents: bytes) -> None:
        """Create a small file atomically. Raises `FileExistsError` if the path already exists."""
        temp_path = self._hadoop_path(self._root, f".draft-{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self._root, name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(contents)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def new_child(self, prefix: str) -> TempFolder:
        """Return a handle to a uniquely named subdirectory."""
        return TempFolder(self._spark, self.path, prefix)


class TempFolder(Folder):
    """A randomly named directory owned by the current run, and therefore the only kind it may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._root, True)

    def remove_on_exit(self) -> None:
        """Create the directory if needed and mark it for deletion when the application exits."""
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)
