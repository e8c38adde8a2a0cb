"""Tests for the common target table contract and for Parquet- and catalog-specific behaviour."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakemill.files import Folder
from lakemill.sinks import parquet
from lakemill.sinks.catalog import CatalogWarehouse
from lakemill.sinks.parquet import ConcurrentWriteError, ParquetWarehouse
from tests.support.catalog import register_memory_catalog
from tests.support.compare import assert_rows
from tests.support.lakes import parse_timestamp

CODE_AMOUNT_SCHEMA = "code string, amount int"
VERSIONED_SCHEMA = "code string, amount int, timestamp timestamp_ntz"
OLD = parse_timestamp("2024-01-01")
NEW = parse_timestamp("2024-03-10 02:30:00.000001")


def with_failing_column(df):
    return df.withColumn("amount", F.raise_error("disk full").cast("int"))


@pytest.fixture(scope="session")
def namespace(spark, tmp_path_factory):
    return register_memory_catalog(spark, tmp_path_factory.mktemp("build"))


class TestParquetTable:
    @pytest.fixture
    def table(self, warehouse):
        return warehouse.table("target")

    def test_reading_missing_table_fails(self, table):
        with pytest.raises(FileNotFoundError):
            table.read()

    def test_readers_have_snapshot_isolation(self, table, frame):
        table.replace(frame(CODE_AMOUNT_SCHEMA, ("a", 1)))
        previous_df = table.read()
        previous_snapshot_dir = table.current_folder()
        table.replace(previous_df.withColumn("amount", F.lit(2)))

        assert_rows(previous_df, ("a", 1))
        assert_rows(table.read(), ("a", 2))
        assert table.unused_folders() == [previous_snapshot_dir]

    def test_uncommitted_write_is_never_read(self, table, frame, warehouse):
        table.replace(frame(CODE_AMOUNT_SCHEMA, ("a", 1)))
        frame(CODE_AMOUNT_SCHEMA, ("half", 0)).write.parquet(
            f"{warehouse.path}/target/v00000002-abandoned"
        )
        table.merge(frame(CODE_AMOUNT_SCHEMA, ("b", 2)), ["code"])
        assert_rows(table.read(), ("a", 1), ("b", 2))

    def test_failed_and_empty_writes_leave_no_orphan_directories(self, table, frame):
        table.replace(frame(CODE_AMOUNT_SCHEMA))
        with pytest.raises(PySparkException):
            table.replace(with_failing_column(frame(CODE_AMOUNT_SCHEMA, ("a", 1))))
        assert table.unused_folders() == []

    def test_concurrent_write_conflict_rejects_later_commit(
        self, table, frame, monkeypatch
    ):
        def inject_concurrent_write(folder, prefix):
            monkeypatch.undo()
            table.replace(frame(CODE_AMOUNT_SCHEMA, ("faster", 1)))
            return folder.new_child(prefix)

        monkeypatch.setattr(Folder, "new_child", inject_concurrent_write)
        with pytest.raises(ConcurrentWriteError):
            table.replace(frame(CODE_AMOUNT_SCHEMA, ("slower", 2)))
        assert_rows(table.read(), ("faster", 1))
        assert table.unused_folders() == []

    def test_current_snapshot_is_plain_parquet_after_merge(self, spark, table, frame):
        table.merge(frame(CODE_AMOUNT_SCHEMA, ("a", 1), ("b", 2)), ["code"])
        table.merge(frame(CODE_AMOUNT_SCHEMA, ("b", 3), ("c", 4)), ["code"])
        assert_rows(
            spark.read.parquet(table.current_folder()), ("a", 1), ("b", 3), ("c", 4)
        )

    def test_retention_expires_only_snapshots_from_current_run(
        self, spark, warehouse, frame
    ):
        table = ParquetWarehouse(spark, warehouse.path, keep_snapshots=2).table(
            "target"
        )
        snapshot_dirs = []
        for amount in range(5):
            table.replace(frame(CODE_AMOUNT_SCHEMA, ("a", amount)))
            snapshot_dirs.append(table.current_folder())
            if amount == 0:
                parquet._owned_snapshots.clear()
        assert table.unused_folders() == [snapshot_dirs[0], snapshot_dirs[3]]

    def test_overwrite_with_empty_input_truncates_table(self, table, frame):
        table.replace(frame(CODE_AMOUNT_SCHEMA, ("a", 1)))
        table.overwrite(frame(CODE_AMOUNT_SCHEMA))
        assert table.is_empty()
        assert_rows(table.read())


class TestCatalogTable:
    """Tests against Spark's built-in session catalog, which does not support row-level updates."""

    @pytest.fixture
    def table(self, spark):
        return CatalogWarehouse(spark, "spark_catalog.default").table(
            f"target_{uuid.uuid4().hex}"
        )

    def test_first_batch_creates_table_and_replace_resolves_columns_by_name(
        self, table, frame
    ):
        assert table.is_empty()
        table.merge(frame(CODE_AMOUNT_SCHEMA, ("a", 1)), ["code"])
        table.replace(frame("amount int, code string", (2, "b")))
        table.replace(frame(CODE_AMOUNT_SCHEMA))
        assert_rows(table.read(), ("b", 2))

    def test_unsupported_merge_fails_and_leaves_table_unchanged(self, table, frame):
        table.replace(frame(CODE_AMOUNT_SCHEMA, ("a", 1)))
        with pytest.raises(PySparkException, match="does not support MERGE INTO"):
            table.merge(frame(CODE_AMOUNT_SCHEMA, ("a", 2)), ["code"], nulls_match=True)
        assert_rows(table.read(), ("a", 1))
