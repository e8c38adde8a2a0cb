"""Score text quality with a calibrated classifier (`network`) over `random_indexing` vectors pooled per document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm.network import Network, train_network
from lakemill.llm.random_indexing import WordVectors, learn_word_vectors
from lakemill.llm.text import binary_array, slice_batches, to_utf8_bytes
from lakemill.workspace import distribute_library


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier whose only input is the text. Its size is fixed by its settings, about 5 MB by default."""

    vectors: WordVectors
    network: Network

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability of label 1 for a text of any length. Null is scored as an empty string."""
        distribute_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        def score_texts(texts: pa.Array) -> pa.Array:
            pooled = (
                broadcast_model.value.vectors.pool(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})])
            )
            return pa.array(
                np.concatenate(
                    [[], *map(broadcast_model.value.network.probabilities, pooled)]
                )
            )

        return F.arrow_udf(score_texts, "double")(to_utf8_bytes(text))

    def keep_good(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Return the rows whose `text` scores at least `min_score`, unchanged. Each row is scored independently."""
        return documents.where(self.score(documents.sparkSession, "text") >= min_score)


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = 30_000
) -> QualityModel:
    """Learn word vectors from every `text`, then train the classifier on documents with a `quality` in `labels`.

    The classifier is trained on the driver, on at most `max_training_rows` labelled documents sampled by a hash of
    `doc_id`. Labels other than 0 and 1, or with no matching document, are ignored. Each id is deduplicated to its
    lowest label and one deterministically chosen text. If either class is missing, all texts get the same score.
    """
    vectors = learn_word_vectors(documents)
    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_training_rows)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            pooled = broadcast_vectors.value.pool(batch["text"])
            features = binary_array(
                pooled.ravel(), np.arange(len(batch) + 1) * pooled.shape[1]
            )
            yield batch.drop_columns("text").append_column("features", features)

    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(vectors)
    texts = documents.select("doc_id", to_utf8_bytes("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = texts.select("lot", "label", "text").mapInArrow(
        extract_features, "lot long, label int, features binary"
    )
    rows = sorted(
        examples.groupBy("lot", "label")
        .agg(F.max("features").alias("features"))
        .collect()
    )
    broadcast_vectors.unpersist()
    features = np.frombuffer(
        b"".join(row.features for row in rows), np.float32
    ).reshape(-1, vectors.pooled_width)
    return QualityModel(
        vectors, train_network(features, np.array([row.label for row in rows]))
    )
