"""Multivariate outlier detection, for example readings with distance but no steps."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemend.functions.values import all_not_null, total
from pulsemend.models.moments import array_literal, dot, symmetric
from pulsemend.models.storage import load_arrays, save_arrays
from pulsemend.operators.conform import normalize_missing_values
from pulsemend.operators.shaping import aggregate

FEATURE_COLUMNS = ("calories", "distance", "bpm", "steps")
# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_THRESHOLD = 18.467

# A correlation matrix with an eigenvalue below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class MahalanobisModel:
    """Mean and sample covariance of ``FEATURE_COLUMNS``; all zeros if fitted on too few rows."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, readings: DataFrame) -> MahalanobisModel:
        """Fit the model on readings with no missing features, in a single aggregation."""
        n_features = len(FEATURE_COLUMNS)
        pairs = combinations_with_replacement(FEATURE_COLUMNS, 2)
        n, mean, covariances = aggregate(
            _filter_complete_rows(readings),
            [],
            n=F.count("*"),
            mean=F.array(*map(F.avg, FEATURE_COLUMNS)),
            covariances=F.array(*[F.covar_samp(a, b) for a, b in pairs]),
        ).first()
        if n <= n_features:
            return cls(np.zeros(n_features), np.zeros((n_features, n_features)))
        return cls(np.array(mean), symmetric(covariances))

    def score(self, readings: DataFrame) -> DataFrame:
        """Return complete readings with ``score`` and ``is_outlier``; null for a singular model."""
        scored_df = _filter_complete_rows(readings).withColumn(
            "score", self._squared_distance()
        )
        return scored_df.withColumn("is_outlier", F.col("score") > OUTLIER_THRESHOLD)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        save_arrays(spark, path, mean=self.mean, covariance=self.covariance)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MahalanobisModel:
        """Load a saved model."""
        return cls(**load_arrays(spark, path))

    def _squared_distance(self) -> Column:
        """Sum the squared whitened features, so the distance is non-negative and unitless."""
        null_score = F.lit(None).cast("double")
        stddev = np.sqrt(np.diag(self.covariance))
        if not (np.isfinite(self.covariance).all() and stddev.all()):
            return null_score
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.covariance / np.outer(stddev, stddev)
        )
        if eigenvalues.min() < _SINGULARITY_TOLERANCE:
            return null_score
        whitening = array_literal((eigenvectors / np.sqrt(eigenvalues)).T / stddev)
        centred = [
            F.col(name) - float(mean) for name, mean in zip(FEATURE_COLUMNS, self.mean)
        ]
        components = [
            dot(whitening[axis], centred) for axis in range(len(FEATURE_COLUMNS))
        ]
        return total(component * component for component in components)


def _filter_complete_rows(readings: DataFrame) -> DataFrame:
    return normalize_missing_values(readings).filter(all_not_null(FEATURE_COLUMNS))
