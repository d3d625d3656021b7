"""Predict calories from a reading's other columns, to improve on mean imputation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemend.models.chained import (
    Range,
    fit_joint_moments,
    missingness_pattern,
    compute_plausible_ranges,
    null_if_out_of_range,
)
from pulsemend.models.features import band_value, is_male
from pulsemend.models.moments import array_literal, dot
from pulsemend.models.storage import load_arrays, report_evaluation, save_arrays
from pulsemend.operators.conform import normalize_missing_values
from pulsemend.operators.shaping import aggregate
from pulsemend.schema import MEASURES


@dataclass(frozen=True, eq=False)
class CalorieModel:
    """A linear regression for each missingness pattern of the features.

    Out-of-range features are treated as missing, so sensor spikes do not affect the prediction.

    Attributes:
        ranges: The plausible range of each measure.
        weights: The intercept and feature weights for each ``missingness_pattern``.
    """

    ranges: dict[str, Range]
    weights: np.ndarray

    @classmethod
    def fit(cls, train_df: DataFrame) -> CalorieModel:
        """Fit in two scans. Missing values must be null. A model fitted on no rows predicts 0."""
        ranges = compute_plausible_ranges(train_df, MEASURES)
        features = _feature_columns(ranges)
        moments = fit_joint_moments(
            train_df, [*features, null_if_out_of_range("calories", ranges)]
        )
        target, coefficients = len(features), []
        for pattern in range(2**target):
            predictors = [i for i in range(target) if not pattern >> i & 1]
            intercept, weights, _ = moments.regress(target, predictors)
            coefficients.append([intercept, *weights[:target]])
        # Round for reproducibility, since floating-point sums depend on the order of addition.
        return cls(ranges, np.round(coefficients, 6))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a finite, non-negative ``predicted`` column. Missing values must be null."""
        features = {
            f"_input_{i}": value
            for i, value in enumerate(_feature_columns(self.ranges))
        }
        weights = array_literal(self.weights)[
            missingness_pattern([*map(F.col, features)])
        ]
        zero_filled = [F.coalesce(name, F.lit(0.0)) for name in features]
        prediction = F.greatest(dot(weights, [F.lit(1.0), *zero_filled]), F.lit(0.0))
        return (
            df.withColumns(features).withColumn("predicted", prediction).drop(*features)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new location."""
        ranges = np.array([self.ranges[name] for name in MEASURES])
        save_arrays(spark, path, ranges=ranges, weights=self.weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CalorieModel:
        """Read a saved model."""
        arrays = load_arrays(spark, path)
        return cls(
            dict(zip(MEASURES, map(tuple, arrays["ranges"].tolist()))),
            arrays["weights"],
        )


def with_split_role(df: DataFrame) -> DataFrame:
    """Add ``role``: ``fill`` if calories is null, ``test`` on the last 25% of dates, else ``train``."""
    day = F.unix_date("date")
    # Safe to collect: there is at most one row per calendar day.
    days = sorted(epoch_day for (epoch_day,) in df.select(day).distinct().collect())
    n_held_out = len(days) // 4
    is_held_out = day >= days[-n_held_out] if n_held_out else F.lit(False)
    role = (
        F.when(F.isnull("calories"), "fill")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    return df.withColumn("role", role)


def compute_test_errors(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the test set size and the test MAE of the model and of mean imputation."""
    calories = F.col("calories")
    train_mean = (
        predictions_df.filter(F.col("role") == "train").agg(F.avg(calories)).scalar()
    )
    return aggregate(
        predictions_df.filter(F.col("role") == "test"),
        [],
        n_test=F.count("*"),
        model_error=F.avg(F.abs(calories - F.col("predicted"))),
        mean_fill_error=F.avg(F.abs(calories - train_mean)),
    )


def predict_calories(readings: DataFrame, path: str) -> DataFrame:
    """Fit a model, and add ``role`` and ``predicted`` to every row.

    The model is saved to ``path/model`` and reloaded for prediction. Its test errors are written
    to ``path/evaluation``.
    """
    spark = readings.sparkSession
    model_path = f"{path}/model"
    df = with_split_role(normalize_missing_values(readings))
    CalorieModel.fit(df.filter(F.col("role") == "train")).save(spark, model_path)
    predictions_df = CalorieModel.load(spark, model_path).predict(df)
    report_evaluation(compute_test_errors(predictions_df), f"{path}/evaluation")
    return predictions_df


def _feature_columns(ranges: dict[str, Range]) -> list[Column]:
    measures = [
        null_if_out_of_range(name, ranges) for name in MEASURES if name != "calories"
    ]
    return [*measures, is_male(), band_value("bmi")]
