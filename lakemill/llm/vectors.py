"""Shared helpers for embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_embedding(embedding: str = "embedding") -> Column:
    """Check that all components of a vector are finite and at least one is nonzero."""
    all_finite = F.forall(
        embedding, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return F.coalesce(
        all_finite & F.exists(embedding, lambda value: value != 0), F.lit(False)
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix with one row per vector."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def to_normalized_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors with `to_matrix` and L2-normalize each row."""
    vectors = to_matrix(column)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors


def random_directions(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Generate a random projection matrix, scaled so that a unit vector's projections have variance 1.

    Rows are orthogonal within each block of `dimensions` rows.
    """
    rng = np.random.default_rng(seed)
    shape = (dimensions, min(count, dimensions))
    bases = [
        np.linalg.qr(rng.standard_normal(shape))[0].T
        for _ in range(-(-count // dimensions))
    ]
    return np.concatenate(bases)[:count] * np.sqrt(dimensions)
