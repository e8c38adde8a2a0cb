"""Fixtures for small corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row size bucket count start length ids spans variant digest original score copies epochs threshold target "
    "component component_id scope cell place key file others n_words removed_spans"
).split()


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build a multi-partition DataFrame with extra columns whose names collide with those used by the operators."""

    def build_df(
        rows: Sequence[tuple], schema: str = "doc_id long, text string"
    ) -> DataFrame:
        pa_schema = to_arrow_schema(StructType.fromDDL(schema))
        df = spark.createDataFrame(
            pa.Table.from_pylist(
                [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
            )
        )
        return df.repartition(3).withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
        )

    return build_df


@pytest.fixture
def prose() -> Callable[[int], list[str]]:
    """Generate random words with a fixed seed for reproducibility."""
    rng = random.Random(1)
    vocabulary = [
        f"{stem}{number}"
        for stem in ("a", "Word", "дума", "extraordinarily-long-")
        for number in range(500)
    ]
    return lambda count: rng.choices(vocabulary, k=count)
