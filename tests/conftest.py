"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakemill.concurrency import map_concurrently
from lakemill.frames import from_records
from lakemill.session import build_session
from lakemill.sinks.parquet import ParquetWarehouse
from lakemill.sources.lake import Lake
from tests.support.compare import assert_matches_sql
from tests.support.lakes import generate_dirty_sources, write_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with task retries and a daylight-saving time zone. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Hundreds of tiny jobs run faster without checksum files, large memory pages or the optimizing JIT compiler.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn384m"
        ),
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings: dict[str, str] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build a DataFrame from a schema and tuples."""

    def build_df(schema: str, *rows: tuple) -> DataFrame:
        row_type = StructType.fromDDL(schema)
        return from_records(
            spark,
            (dict(zip(row_type.names, row, strict=True)) for row in rows),
            row_type,
        )

    return build_df


@pytest.fixture
def make_lake(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Lake]:
    """Build a lake from a list of records per source. Omitted sources are empty and omitted columns are null."""
    return lambda **sources: Lake(
        spark, write_lake(tmp_path_factory.mktemp("lake"), sources)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> ParquetWarehouse:
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_lake_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_lake_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def messy_lake_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_lake(tmp_path_factory.mktemp("messy"), generate_dirty_sources(seed=1))


@pytest.fixture(params=["sample", "messy"])
def lake_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample lake and a small lake with many nulls, duplicates, ties and boundary values."""
    return request.getfixturevalue(f"{request.param}_lake_dir")


@pytest.fixture(scope="session")
def check_against_sql(
    spark: SparkSession,
    sample_lake_dir: str,
    messy_lake_dir: str,
    tmp_path_factory: pytest.TempPathFactory,
) -> Callable[..., None]:
    """Compare a query with its reference SQL concurrently on the sample, messy, empty and any additional lakes."""
    empty_lake_dir = write_lake(tmp_path_factory.mktemp("empty"), {})

    def check_query(
        query: Callable[[SparkSession, str], DataFrame], sql: str, *other_lake_dirs: str
    ) -> None:
        lake_dirs = [empty_lake_dir, sample_lake_dir, messy_lake_dir, *other_lake_dirs]
        _, *counts = map_concurrently(
            spark,
            lambda path: assert_matches_sql(query(spark, path), path, sql),
            lake_dirs,
        )
        assert all(counts), "Only the empty lake may leave nothing to compare."

    return check_query
