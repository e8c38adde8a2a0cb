"""Store a corpus as a single stream of token ids, ordered by `doc_id`, in `plane_format` files.

The output folder contains the token files and `manifest`, a Parquet table with each file's offset in the stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.files import Folder
from lakemill.llm.arrays import runs
from lakemill.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from lakemill.llm.shared_files import create_file, require_empty_folder, open_file
from lakemill.llm.steps import store
from lakemill.llm.text import binary_array
from lakemill.llm.tokenization import (
    sanitize_texts,
    encode_batches,
    resolve_vocabulary_path,
)
from lakemill.operators.sequences import partition_by_range
from lakemill.workspace import scratch_scope, distribute_library

_FILE_SCHEMA = (
    "file string, part int, first_doc_id long, last_doc_id long, n_tokens long"
)
_TOKENS_PER_READ = 1 << 21


def write_token_files(
    documents: DataFrame,
    path: str,
    end_id: int,
    vocabulary: str | None = None,
    layout: PlaneLayout = PlaneLayout(),
    file_tokens: int = 1 << 28,
) -> None:
    """Tokenize each `text`, append `end_id` and write to an empty folder, rolling files over at `file_tokens`.

    Sorting happens before tokenization because texts are smaller than their token ids. Texts may be any length,
    and null is treated as empty. Rows with a null `doc_id` are dropped. Rows with a duplicate `doc_id` are all
    written, ordered by text hash. Other columns are ignored.
    """
    spark = documents.sparkSession
    distribute_library(spark)
    folder, vocabulary = require_empty_folder(spark, path).uri, resolve_vocabulary_path(
        vocabulary
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            (doc_ids.to_numpy(), np.diff(offsets), ids)
            for doc_ids, ids, offsets in encode_batches(batches, vocabulary, end_id)
        )
        for part, first_batch in enumerate(encoded_batches):
            file_name, stream = create_file(folder, ".planes")
            with stream:
                writer = PlaneWriter(stream, layout)
                writer.add(*first_batch)
                while writer.n_tokens < file_tokens and (
                    next_batch := next(encoded_batches, None)
                ):
                    writer.add(*next_batch)
                written_ids = writer.finish()
            entry = [
                [file_name],
                pa.array([part], pa.int32()),
                written_ids[:1],
                written_ids[-1:],
                [writer.n_tokens],
            ]
            yield pa.record_batch(
                entry, names=["file", "part", "first_doc_id", "last_doc_id", "n_tokens"]
            )

    texts = sanitize_texts(documents).where("doc_id IS NOT NULL")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text")
    )
    with scratch_scope():
        files = partition_by_range(
            store(ordered.mapInArrow(write_partition, _FILE_SCHEMA)),
            [],
            ["first_doc_id", "part"],
        )
        files.with_sum_before("start", F.col("n_tokens")).rows.write.parquet(
            f"{path}/manifest"
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (token offset in the stream), `n_tokens` and `ids`."""
    distribute_library(spark)
    folder = Folder(spark, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_file(folder, entry["file"]) as file:
                reader = PlaneReader(file)
                for first_doc, doc_count in zip(
                    *runs(reader.offsets[:-1] // _TOKENS_PER_READ)
                ):
                    offsets = reader.offsets[first_doc : first_doc + doc_count + 1]
                    documents = {
                        "doc_id": reader.doc_ids[first_doc : first_doc + doc_count],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_array(
                            reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                    yield pa.record_batch(documents)

    manifest = spark.read.schema(f"{_FILE_SCHEMA}, start long").parquet(
        f"{path}/manifest"
    )
    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
