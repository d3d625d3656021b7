"""Shared vector utilities for the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, nonzero and entirely finite. Never returns null."""
    all_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row, scaling first to avoid overflow and underflow."""
    scale = np.maximum(np.abs(matrix).max(axis=1), np.finfo(np.float64).tiny)
    return scale * np.linalg.norm(matrix / scale[:, None], axis=1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = row_norms(matrix)
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def normalize_and_resize(
    vectors: pa.Array, target_dim: int | None = None
) -> np.ndarray:
    """L2-normalize vectors, then truncate or zero-pad them to ``target_dim``.

    ``target_dim`` defaults to the most common dimension, with a minimum of 2.
    """
    dims = pc.list_value_length(vectors).to_numpy()
    target_dim = target_dim or max(2, np.bincount(dims).argmax())
    normalized = np.zeros((len(vectors), target_dim))
    for dim in np.unique(dims):
        normalized[dims == dim, :dim] = normalize_rows(
            to_matrix(vectors.filter(dims == dim))
        )[:, :target_dim]
    return normalized
