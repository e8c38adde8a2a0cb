"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns. An empty input produces an empty result.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm.jaccard_join import drop_near_duplicates
from lakemill.llm.jobs import (
    MIN_QUALITY_SCORE,
    train_corpus_quality_model,
    pack_documents,
    read_table,
)
from lakemill.llm.mixing import mix_documents
from lakemill.llm.packing import assemble_sequences
from lakemill.llm.steps import store
from lakemill.llm.substring_dedup import remove_repeated_passages
from lakemill.session import build_session
from lakemill.workspace import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Null text is scored as empty."""
    return train_corpus_quality_model(spark, docs, sf_dir).keep_good(
        docs, MIN_QUALITY_SCORE
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per group. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, update `n_chars`, and drop documents that lose every word.

    All other rows, including those with null or empty text, are unchanged.
    """
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(
            columns["n_chars"]
        )
    return (
        deduped.where("n_removed = 0 OR n_removed < n_words")
        .select(*columns.values())
        .toDF(*columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. Upsampled rows keep their id, and null counts as a source."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks, with their token `ids` and positions in 1,024-token sequences.

    `copy` distinguishes repeats of a document. Null text is packed as an empty string.
    """
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage's output is written to the shared directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as outer_context:
            docs = outer_context.run(store, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    assemble_sequences(run(build_session(), arguments.corpus)).write.parquet(
        arguments.output
    )
