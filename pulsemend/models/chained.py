"""Chained regression imputation: iteratively predict each incomplete variable from all the others.

Rows with the same missingness pattern are imputed by the same linear map. A single aggregation of
the moments per pattern is therefore enough to run any number of iterations exactly, without
rescanning the data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemend.functions.values import clamp, count_true, total
from pulsemend.models.moments import (
    Moments,
    array_literal,
    inner,
    moment_aggregates,
    symmetric,
)
from pulsemend.operators.conform import normalize_missing_values
from pulsemend.operators.quantiles import compute_histogram_quantiles
from pulsemend.operators.shaping import aggregate
from pulsemend.rules import STANDARD_RULES
from pulsemend.schema import MEASURES

Range = tuple[float, float]

_MAX_ITERATIONS = 200
# Sums of squares of values up to this magnitude do not overflow.
_MAX_MAGNITUDE = 1e100


def compute_plausible_ranges(
    df: DataFrame, measures: Sequence[str]
) -> dict[str, Range]:
    """Compute ranges that extend twice as far from the median as the 1st and 99th percentiles.

    If a measure's 1st percentile is non-negative, so is its lower bound. A measure with no values
    gets (0, 0).
    """
    quantiles_by_measure = compute_histogram_quantiles(
        df, measures, {"low": 1, "median": 50, "high": 99}
    )
    ranges = dict.fromkeys(measures, (0.0, 0.0))
    for name, quantiles in quantiles_by_measure.items():
        low = 2 * quantiles["low"] - quantiles["median"]
        high = 2 * quantiles["high"] - quantiles["median"]
        # A histogram quantile is its bucket's lower edge; add a margin to cover the whole bucket.
        high += 0.02 * (1 + abs(quantiles["high"]))
        ranges[name] = (
            max(low, 0.0 if quantiles["low"] >= 0 else -_MAX_MAGNITUDE),
            min(high, _MAX_MAGNITUDE),
        )
    return ranges


def null_if_out_of_range(measure: str, ranges: Mapping[str, Range]) -> Column:
    """Replace values outside the measure's plausible range (sensor faults) with null."""
    return F.when(F.col(measure).between(*ranges[measure]), F.col(measure))


def missingness_pattern(variables: Sequence[Column]) -> Column:
    """Return a bitmask in which bit ``i`` is set if variable ``i`` is null."""
    return total(
        variable.isNull().cast("int") * 2**i for i, variable in enumerate(variables)
    )


def fit_joint_moments(df: DataFrame, variables: Sequence[Column]) -> Moments:
    """Estimate the joint moments of the variables after chained regression imputation."""
    n_variables = len(variables)
    variables_df = df.select(
        *[variable.alias(f"x{i}") for i, variable in enumerate(variables)]
    )
    columns = [*map(F.col, variables_df.columns)]
    encoded_df = variables_df.withColumn(
        "pattern", missingness_pattern(columns)
    ).fillna(0.0)
    # Safe to collect: there are at most 2 ** n_variables patterns, regardless of the row count.
    pattern_rows = aggregate(
        encoded_df, ["pattern"], **moment_aggregates(columns)
    ).collect()
    if not pattern_rows:
        return Moments(1, np.zeros(n_variables), np.zeros((n_variables, n_variables)))
    patterns, counts, means, packed_scatters = map(np.array, zip(*sorted(pattern_rows)))
    pattern_moments = _MissingPatternMoments(
        patterns, counts, means, np.array([*map(symmetric, packed_scatters)])
    )

    moments = pattern_moments.sweep(use_others=False)
    for _ in range(_MAX_ITERATIONS):
        previous = moments
        moments = pattern_moments.sweep()
        if np.allclose(previous.scatter, moments.scatter, rtol=1e-10):
            break
    return moments


def impute_jointly(
    readings: DataFrame, key: str = "reading_id", seed: int = 0
) -> DataFrame:
    """Impute the five measures by stochastic regression, preserving variances and correlations.

    A row's missing values are imputed sequentially, each conditioned on the row's in-range values
    and earlier imputations. The noise is deterministic given ``key`` and ``seed``. Observed values
    are never changed, and ``n_filled`` counts the imputed ones.
    """
    df = normalize_missing_values(readings)
    ranges = compute_plausible_ranges(df, MEASURES)
    # A square-root transform makes the skewed measures approximately normal, and keeps their noise
    # appropriately small at rest and large during activity.
    lower_bounds = {name: ranges[name][0] for name in STANDARD_RULES.iqr_measures}

    def transform(name: str) -> Column:
        value = null_if_out_of_range(name, ranges)
        return F.sqrt(value - lower_bounds[name]) if name in lower_bounds else value

    def inverse_transform(name: str) -> Column:
        value = F.col(f"_{name}")
        if name in lower_bounds:
            value = lower_bounds[name] + F.greatest(value, F.lit(0.0)) ** 2
        return clamp(value, *ranges[name])

    variables = [transform(name) for name in MEASURES]
    moments = fit_joint_moments(df, variables)

    temp_columns = [f"_{name}" for name in MEASURES]
    df = df.withColumns(
        {
            **dict(zip(temp_columns, variables)),
            "_pattern": missingness_pattern(variables),
            "n_filled": count_true(map(F.isnull, MEASURES)),
        }
    )
    for target, name in enumerate(MEASURES):
        zero_filled = [F.coalesce(column, F.lit(0.0)) for column in temp_columns]
        weights = array_literal(_imputation_coefficients(moments, target))[
            F.col("_pattern")
        ]
        sample = inner(
            weights,
            F.array(F.lit(1.0), _standard_normal(key, seed, name), *zero_filled),
        )
        df = df.withColumn(
            temp_columns[target], F.coalesce(temp_columns[target], sample)
        )
    imputed = {name: F.coalesce(name, inverse_transform(name)) for name in MEASURES}
    return df.withColumns(imputed).drop("_pattern", *temp_columns)


@dataclass
class _MissingPatternMoments:
    """The moments of each missingness pattern under the current imputations."""

    patterns: np.ndarray
    counts: np.ndarray
    means: np.ndarray
    scatters: np.ndarray

    def sweep(self, use_others: bool = True) -> Moments:
        """Refit each variable where observed, re-impute it where missing, and pool the moments."""
        variables = range(self.means.shape[1])
        for target in variables:
            is_observed = self.patterns >> target & 1 == 0
            if is_observed.any():
                observed_stats = (
                    self.counts[is_observed],
                    self.means[is_observed],
                    self.scatters[is_observed],
                )
                predictors = [i for i in variables if use_others and i != target]
                self._refill(
                    ~is_observed,
                    target,
                    *Moments.pooled(*observed_stats).regress(target, predictors),
                )
        return Moments.pooled(self.counts, self.means, self.scatters)

    def _refill(
        self,
        is_missing: np.ndarray,
        target: int,
        intercept: float,
        weights: np.ndarray,
        variance: float,
    ) -> None:
        """Update the masked patterns' moments as if ``target`` were set to prediction plus noise."""
        linear_map = np.eye(len(weights))
        linear_map[target] = weights
        self.means[is_missing, target] = self.means[is_missing] @ weights + intercept
        self.scatters[is_missing] = (
            linear_map @ self.scatters[is_missing] @ linear_map.T
        )
        self.scatters[is_missing, target, target] += self.counts[is_missing] * variance


def _imputation_coefficients(moments: Moments, target: int) -> np.ndarray:
    """Return the intercept, residual standard deviation and weights per missingness pattern."""
    n_variables = len(moments.mean)
    coefficients = []
    for pattern in range(2**n_variables):
        predictors = [
            i
            for i in range(n_variables)
            if i < target or (i > target and not pattern >> i & 1)
        ]
        intercept, weights, variance = moments.regress(target, predictors)
        coefficients.append([intercept, math.sqrt(variance), *weights])
    return np.array(coefficients)


def _standard_normal(key: str, seed: int, stream: str) -> Column:
    """Return a Box-Muller normal sample that, unlike ``randn``, is deterministic per row key."""

    def sample_uniform(index: int) -> Column:
        bits = F.xxhash64(F.lit(seed), F.lit(stream), F.lit(index), key)
        return (F.shiftrightunsigned(bits, 12) + 0.5) / 2.0**52

    return F.sqrt(-2 * F.log(sample_uniform(0))) * F.cos(
        2 * math.pi * sample_uniform(1)
    )
