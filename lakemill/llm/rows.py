"""Stream partitions to record-oriented file readers and writers, using Arrow for data transfer."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

_ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}

# Rows may contain entire pages, so limit how many are materialized as Python objects at a time.
_BATCH_SIZE = 512


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[Sequence]],
    columns: Mapping[str, str],
) -> DataFrame:
    """Stream each partition's rows through `func`. `columns` maps the output column names to their types."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), _BATCH_SIZE)
        )
        results = func(
            row for chunk in chunks for row in zip(*chunk.to_pydict().values())
        )
        while output_rows := list(islice(results, _BATCH_SIZE)):
            yield pa.record_batch(list(zip(*output_rows)), schema=schema)

    return df.mapInArrow(
        map_partition,
        ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items()),
    )
