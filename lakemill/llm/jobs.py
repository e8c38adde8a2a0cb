"""Jobs that run each operator with its production settings on a full table in a corpus directory.

The directory contains `documents.parquet`, `labels.parquet`, `pages.parquet` and `embeddings.parquet`. Where an
operator produces texts or token ids, these jobs report their digests, so that runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm.embedding_dedup import group_similar_embeddings
from lakemill.llm.jaccard_join import near_duplicate_groups
from lakemill.llm.mixing import plan_mix
from lakemill.llm.nearest_neighbours import nearest_neighbours
from lakemill.llm.packing import pack_sequences
from lakemill.llm.quality import QualityModel, train_quality_model
from lakemill.llm.substring_dedup import remove_repeated_passages
from lakemill.llm.suffix_array_dedup import remove_repeated_bytes
from lakemill.llm.text import to_utf8_bytes
from lakemill.llm.token_files import read_token_files, write_token_files
from lakemill.llm.tokenization import tokenize
from lakemill.llm.web_archive import WebArchive
from lakemill.workspace import create_work_folder

MIN_QUALITY_SCORE = 0.7

# End-of-document token ids for packed sequences and token files.
PACKING_EOS_ID = 0
TOKEN_FILE_EOS_ID = 2

# Every vector whose id is divisible by this is a query.
QUERY_STRIDE = 20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Check whether `doc_id` is in the 25% holdout set excluded from quality model training; false for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_corpus_quality_model(
    spark: SparkSession, documents: DataFrame, corpus_dir: str
) -> QualityModel:
    """Train a quality model on `documents` using the corpus labels, excluding the holdout set."""
    return train_quality_model(
        documents, read_table(spark, corpus_dir, "labels").where(~is_held_out())
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in 50-word spans seen in an earlier document, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    single_spaced = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte spans seen in an earlier document, and hash the remaining bytes."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.octet_length(to_utf8_bytes("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and return each record's metadata, read back through the URL index."""
    pages = read_table(spark, corpus_dir, "pages")
    archive = WebArchive(spark, create_work_folder(spark, "web-archive").path)
    archive.write(pages)
    return archive.lookup(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, corpus_dir, "documents")
    score = train_corpus_quality_model(spark, documents, corpus_dir).score(
        spark, "text"
    )
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    return pack_documents(read_table(spark, corpus_dir, "documents")).drop(
        "copy", "ids"
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Tokenize documents and pack them into sequences; see `pack_sequences`."""
    return pack_sequences(tokenize(documents, PACKING_EOS_ID))


def stored_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents as token files in the shared folder, then read them back and return per-document metadata."""
    folder = create_work_folder(spark, "tokens")
    write_token_files(
        read_table(spark, corpus_dir, "documents"), folder.path, TOKEN_FILE_EOS_ID
    )
    return read_token_files(spark, folder.path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth id, excluding self-matches."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(
        embeddings.where(F.col("vec_id") % QUERY_STRIDE == 0), embeddings
    )


def duplicate_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each vector's matches and duplicate group within its label, at a cosine similarity threshold of 0.93."""
    return group_similar_embeddings(
        read_table(spark, corpus_dir, "embeddings"), within="label"
    )


def duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a Jaccard similarity threshold of 0.75 on 5-word shingles."""
    return near_duplicate_groups(read_table(spark, corpus_dir, "documents"))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with round-robin source weights of 5, 2 and 1."""
    mix_plan = plan_mix(read_table(spark, corpus_dir, "documents"))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
