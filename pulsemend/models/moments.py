"""Sufficient statistics (means and covariances) for fitting linear models."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsemend.functions.values import total


@dataclass(frozen=True)
class Moments:
    """The count, mean vector and scatter matrix (centred sums of products) of a sample."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def pooled(
        cls, counts: np.ndarray, means: np.ndarray, scatters: np.ndarray
    ) -> Moments:
        """Merge per-group moments into the moments of the combined sample."""
        mean = counts @ means / counts.sum()
        offsets = means - mean
        return cls(
            counts.sum(), mean, scatters.sum(axis=0) + (counts * offsets.T) @ offsets
        )

    def regress(
        self, target: int, features: Sequence[int]
    ) -> tuple[float, np.ndarray, float]:
        """Fit least squares and return the intercept, weights and residual variance."""
        features = list(features)
        weights = np.zeros(len(self.mean))
        if features:
            covariances = self.scatter[features, target]
            weights[features] = (
                pseudo_inverse(self.scatter[np.ix_(features, features)]) @ covariances
            )
        residual_ss = self.scatter[target, target] - weights @ self.scatter[target]
        return (
            self.mean[target] - weights @ self.mean,
            weights,
            max(residual_ss, 0.0) / self.n,
        )


def moment_aggregates(variables: Sequence[Column]) -> dict[str, Column]:
    """Build ``n``, ``mean`` and ``scatter`` (upper triangle) aggregates for non-null variables.

    Uses plain sums, which are fast but need values of moderate magnitude. Rounding error left by
    cancellation is set to 0, so constant variables have exactly zero variance.
    """
    n, scatter = F.count("*"), []
    for a, b in combinations_with_replacement(variables, 2):
        product_sum = F.sum(a * b)
        centred = product_sum - F.try_divide(F.sum(a) * F.sum(b), n)
        scatter.append(
            F.when(F.abs(centred) > 1e-10 * F.abs(product_sum), centred).otherwise(0.0)
        )
    means = [F.try_divide(F.sum(variable), n) for variable in variables]
    return {"n": n, "mean": F.array(*means), "scatter": F.array(*scatter)}


def symmetric(upper_triangle: Sequence[float]) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle in row-major order."""
    size = int(np.sqrt(2 * len(upper_triangle)))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = np.array(upper_triangle, dtype=float)
    return matrix + np.triu(matrix, 1).T


def pseudo_inverse(scatter: np.ndarray) -> np.ndarray:
    """Compute a pseudo-inverse that handles constant and collinear variables at any scale."""
    norms = np.sqrt(np.maximum(np.diag(scatter), 0.0))
    scale = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 1e-9)
    scale_matrix = np.outer(scale, scale)
    return (
        np.linalg.pinv(scatter * scale_matrix, rcond=1e-9, hermitian=True)
        * scale_matrix
    )


def dot(weights: Column, variables: Sequence[Column]) -> Column:
    """Return the dot product of ``variables`` and the leading elements of ``weights``."""
    return total(weights[i] * variable for i, variable in enumerate(variables))


def inner(left: Column, right: Column) -> Column:
    """Return the arrays' inner product. Slower per row than ``dot`` but generates far less code."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def array_literal(values: np.ndarray) -> Column:
    """Convert a NumPy array of any rank to a literal column, avoiding one call per element."""
    schema = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), schema)
