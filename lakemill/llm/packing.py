"""Pack tokenized documents into fixed-capacity training sequences.

Each document fills as many complete sequences as it can. The remainders are hash-partitioned into groups of
bounded size, and each group is bin-packed into windows by multiway differencing (see `differencing`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm.arrays import sizes_to_offsets, concat_ranges, sizes_to_row_indices
from lakemill.llm.differencing import pack_windows_with_splitting
from lakemill.llm.steps import required_partitions, spread, store, store_and_measure
from lakemill.llm.tokenization import ID_TYPE
from lakemill.operators.joins import lookup
from lakemill.operators.sequences import partition_by_range
from lakemill.workspace import scratch_scope, distribute_library

PIECES_PER_GROUP = 512

_PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
    "copy",
    "ids",
]


def pack_sequences(
    tokenized: DataFrame, capacity: int = 1024, max_padding_ratio: float = 0.02
) -> DataFrame:
    """Assign every token in `tokenized` (the output of `tokenize`) to exactly one sequence of up to `capacity` tokens.

    A document is split wherever it fills a sequence. Its remainder is split further only if more than
    `max_padding_ratio` of a sequence would otherwise be empty. `max_padding_ratio=1` disables these extra splits
    at the cost of more padding.

    Returns one row per piece: `doc_id`, `copy`, `start` (token offset in the document), `length`, `ids`, `ids_crc32`,
    `doc_tokens`, `sequence_id` and `offset` (within the sequence). The last two are zero-based and contiguous.
    All rows are packed, including those with a null id; `copy` numbers rows with the same id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    distribute_library(tokenized.sparkSession)
    doc_tokens = F.expr(f"octet_length(ids) div {ID_TYPE.itemsize} AS doc_tokens")
    body_bytes = F.expr(f"doc_tokens div {capacity} * {capacity}") * ID_TYPE.itemsize
    documents, stats = store_and_measure(
        tokenized.select("doc_id", "ids", doc_tokens).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "doc_tokens",
            F.crc32("ids").alias("checksum"),
            F.substring("ids", F.lit(1), body_bytes.cast("int")).alias("body"),
            F.substr("ids", (body_bytes + 1).cast("int")).alias("tail"),
        ),
        rows=F.count("*"),
        whole=F.sum(F.expr(f"doc_tokens div {capacity}")),
    )
    num_groups = required_partitions(stats["rows"], PIECES_PER_GROUP)
    num_full_sequences = stats["whole"]
    with scratch_scope() as outer_scope:
        numbered = outer_scope.run(
            store, _assign_sequence_numbers(documents.drop("body", "tail"), capacity)
        )
        placements = outer_scope.run(
            store, _pack_remainders(numbered, num_groups, capacity, max_padding_ratio)
        )

    def with_token_ids(
        pieces: DataFrame, source_col: str, start_expr: str
    ) -> DataFrame:
        ids = F.expr(
            f"substring({source_col}, int({start_expr} * {ID_TYPE.itemsize} + 1), int(length * {ID_TYPE.itemsize}))"
        )
        return pieces.withColumn("ids", ids).withColumn("ids_crc32", F.crc32("ids"))

    # Slice full-length pieces before the join, so callers that select only their checksums never shuffle the token ids.
    starts = F.expr(
        f"explode(sequence(0L, doc_tokens - {capacity}, {capacity})) AS start"
    )
    long_documents = documents.where(F.col("doc_tokens") >= capacity).select(
        "row", "body", starts
    )
    full_pieces = (
        with_token_ids(
            long_documents.withColumn("length", F.lit(capacity).cast("long")),
            "body",
            "start",
        )
        .join(numbered.hint("merge"), "row")
        .withColumns(
            {
                "sequence_id": F.expr(f"first_sequence + start div {capacity}"),
                "offset": F.expr("0L"),
            }
        )
    )
    remainders = documents.select("row", "tail").join(placements.hint("merge"), "row")
    remainder_pieces = with_token_ids(
        remainders, "tail", f"start % {capacity}"
    ).withColumn("sequence_id", F.col("window") + num_full_sequences)
    return full_pieces.select(*_PIECE_COLUMNS).union(
        remainder_pieces.select(*_PIECE_COLUMNS)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate `pack_sequences` output into one row per `sequence_id`, with `n_tokens`, `doc_ids`, `offsets` and `ids`.

    `ids` is padded to `capacity` with `pad_id`, unless the number of tokens is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    n_tokens = F.col("n_tokens")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.rpad(
                concatenated_ids,
                padded_length * ID_TYPE.itemsize,
                F.lit(np.array(pad_id, ID_TYPE).tobytes()),
            ).alias("ids"),
        )
    )


def _assign_sequence_numbers(documents: DataFrame, capacity: int) -> DataFrame:
    """Add each row's `copy` number and `first_sequence`, the id of the first sequence it fills completely."""
    with_copy_numbers = (
        partition_by_range(documents, ["doc_id"], ["checksum", "row"])
        .with_sum_before("copy", F.lit(1))
        .rows
    )
    ordered = partition_by_range(
        with_copy_numbers.drop("checksum"), [], ["doc_id", "copy"]
    )
    return ordered.with_sum_before(
        "first_sequence", F.expr(f"doc_tokens div {capacity}")
    ).rows


def _pack_remainders(
    documents: DataFrame, num_groups: int, capacity: int, max_padding_ratio: float
) -> DataFrame:
    """Pack document remainders into windows, returning each piece with its zero-based `window` and `offset` in it."""

    def pack_group(remainders: pa.Table) -> pa.Table:
        remainders = remainders.sort_by(
            [("doc_id", "ascending"), ("copy", "ascending")]
        )
        full_sequence_counts, lengths = np.divmod(
            remainders["doc_tokens"].to_numpy(), capacity
        )
        windows = pack_windows_with_splitting(
            lengths.tolist(), capacity, max_padding_ratio
        )
        row_indices, start, length = np.array(
            [piece for window in windows for piece in sorted(window)]
        ).T
        piece_counts = np.array([len(window) for window in windows])
        offsets = sizes_to_offsets(length)[:-1]
        placement = {
            "start": full_sequence_counts[row_indices] * capacity + start,
            "length": length,
            "window": sizes_to_row_indices(piece_counts),
            "offset": offsets
            - offsets[np.arange(len(row_indices)) - concat_ranges(0, piece_counts)],
        }
        return pa.table(
            dict(zip(remainders.column_names, remainders.take(row_indices).columns))
            | placement
        )

    remainders = documents.where(F.col("doc_tokens") % capacity > 0).select(
        F.pmod(F.xxhash64("doc_id", "copy"), F.lit(num_groups)).alias("group"),
        "row",
        "doc_id",
        "copy",
        "doc_tokens",
    )
    schema = ", ".join(
        f"`{name}` long"
        for name in [*remainders.columns, "start", "length", "window", "offset"]
    )
    placements = store(
        spread(remainders, "group").groupBy("group").applyInArrow(pack_group, schema)
    )
    window_counts = placements.groupBy("group").agg(
        (F.max("window") + 1).alias("windows")
    )
    group_offsets = (
        partition_by_range(window_counts, [], ["group"])
        .with_sum_before("first_window", F.col("windows"))
        .rows
    )
    numbered = lookup(placements, group_offsets, "group", "inner").withColumn(
        "window", F.col("first_window") + F.col("window")
    )
    return numbered.drop("group", "windows", "first_window")
