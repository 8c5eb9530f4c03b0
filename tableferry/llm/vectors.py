"""Spark and NumPy helpers for embedding columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_nonzero(vector: Column) -> Column:
    """Return whether a vector is non-null, nonzero and finite in every component."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(all_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(vectors.flatten()).astype(np.float64).reshape(len(vectors), -1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale to unit L2 norm along the last axis, avoiding overflow and underflow when squaring."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    scaled = np.ldexp(vectors, -exponent)
    return scaled / np.sqrt((scaled * scaled).sum(axis=-1, keepdims=True))
