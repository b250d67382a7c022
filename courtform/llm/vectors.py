"""Vector utilities shared by the embedding operators."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, coalesce, exists, isnull, lit


def is_finite_nonzero(vector: Column | str) -> Column:
    """Check that the vector is non-null, non-zero and finite, so cosine similarity is defined."""
    min_value = array_min(vector)
    max_value = array_max(vector)
    # Spark orders NaN above infinity, so the upper bound also excludes NaN.
    is_finite = (
        (min_value > -math.inf) & (max_value < math.inf) & ~exists(vector, isnull)
    )
    return coalesce(is_finite & ((min_value != 0) | (max_value != 0)), lit(False))


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert finite, non-zero vectors of equal dimension to a float64 matrix of L2-normalised rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return normalise_rows(matrix)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, without overflow for any finite values. Zero rows remain zero."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix / np.maximum(
        np.sqrt((matrix * matrix).sum(axis=1, keepdims=True)), 0.25
    )
