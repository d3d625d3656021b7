"""Predict a subject's BMI band from energy expenditure using linear discriminant analysis (LDA).

Resting calories and calories per step correlate with body weight, and stride length with height.
Subjects are hashed into folds by id, and each fold is predicted by a model trained on the other
folds, so a subject's own label never leaks into their prediction.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemend.functions.values import finite
from pulsemend.models.features import band_value, is_male
from pulsemend.models.moments import (
    array_literal,
    inner,
    moment_aggregates,
    pseudo_inverse,
    symmetric,
)
from pulsemend.operators.conform import normalize_missing_values
from pulsemend.operators.groups import join_group_statistics
from pulsemend.operators.labels import label_mode, count_labels
from pulsemend.operators.quantiles import exact_quantiles
from pulsemend.operators.repair import fill_mean
from pulsemend.operators.shaping import aggregate
from pulsemend.session import reliable_checkpoint

MIN_READINGS = 24

_FOLDS = 5
_FEATURES = ("resting_burn", "step_burn", "stride", "resting_bpm", "male", "years")
# Hourly step count above which a reading is informative about stride length and effort.
_WALKING_STEPS = 200


def predict_bmi_bands(
    readings: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Return ``id``, ``known_bmi`` and ``predicted_bmi`` for each subject with enough readings."""
    subjects_df = reliable_checkpoint(
        _build_subject_features(normalize_missing_values(readings), min_readings)
    )
    subjects_df = fill_mean(subjects_df, (), _FEATURES).select(
        "id",
        "known_bmi",
        F.pmod(F.xxhash64("id"), F.lit(_FOLDS)).cast("int").alias("fold"),
        F.array(*_FEATURES).alias("features"),
    )
    score = inner(F.col("weights"), F.col("features")) + F.col("bias")
    best_band_df = aggregate(
        join_group_statistics(subjects_df, _fit_discriminants(subjects_df), ["fold"]),
        ["id", "known_bmi"],
        band=F.min_by("band", F.struct(-F.round(score, 6), "band")),
    )
    prediction = F.coalesce("band", _fallback_band(subjects_df))
    return best_band_df.select("id", "known_bmi", prediction.alias("predicted_bmi"))


def accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the accuracy on labeled subjects and the majority-class baseline."""
    band_counts_df = aggregate(
        predictions_df.filter(F.isnotnull("known_bmi")),
        ["known_bmi"],
        n=F.count("*"),
        right=F.count_if(F.col("predicted_bmi") == F.col("known_bmi")),
    )
    n = F.sum("n")
    return aggregate(
        band_counts_df,
        [],
        accuracy=F.sum("right") / n,
        commonest_band_share=F.max("n") / n,
    )


def _build_subject_features(df: DataFrame, min_readings: int) -> DataFrame:
    """Build one feature row per subject, using medians for robustness to sensor faults."""
    steps = F.col("steps")
    is_resting = steps == 0
    is_walking = steps > _WALKING_STEPS
    signals = {
        "rest_calories": F.when(is_resting, F.col("calories")),
        "rest_bpm": F.when(is_resting, F.col("bpm")),
        "walk_calories": F.when(is_walking, F.col("calories")),
        "walk_steps": F.when(is_walking & F.isnotnull("calories"), steps),
        "step_length": F.when(is_walking, F.col("distance") / steps),
    }
    medians_df = exact_quantiles(
        df.withColumns(signals),
        ["id"],
        list(signals),
        {"median": 50},
        n_rows=F.count("*"),
        male=F.avg(is_male()),
        years=F.avg(band_value("age")),
    )
    median = {name: F.col(f"{name}_median") for name in signals}
    active_calories = median["walk_calories"] - median["rest_calories"]
    calories_per_step = F.try_divide(active_calories, median["walk_steps"])
    raw_features = {
        "resting_burn": median["rest_calories"],
        "step_burn": calories_per_step,
        "stride": median["step_length"],
        "resting_bpm": median["rest_bpm"],
    }
    labels_df = aggregate(
        count_labels(df, ["id"], ["bmi"]), ["id"], known_bmi=label_mode()
    )
    return (
        medians_df.filter(F.col("n_rows") >= min_readings)
        .withColumns(
            {name: finite(F.log(value)) for name, value in raw_features.items()}
        )
        .join(labels_df, "id")
        .select("id", "known_bmi", *_FEATURES)
    )


def _fit_discriminants(subjects_df: DataFrame) -> DataFrame:
    """Fit ``weights`` and ``bias`` for each ``fold`` and ``band``, training on the other folds."""
    other_folds = F.array_remove(F.sequence(F.lit(0), F.lit(_FOLDS - 1)), F.col("fold"))
    train_df = subjects_df.filter(F.isnotnull("known_bmi")).select(
        F.explode(other_folds).alias("fold"),
        F.col("known_bmi").alias("band"),
        "features",
    )
    n_features = len(_FEATURES)
    moments = moment_aggregates([F.col("features")[i] for i in range(n_features)])
    band_moments_df = reliable_checkpoint(
        aggregate(train_df, ["fold", "band"], **moments)
    )

    pooled_covariance = [
        F.sum(F.col("scatter")[i]) / F.sum("n")
        for i in range(n_features * (n_features + 1) // 2)
    ]
    precisions = np.zeros((_FOLDS, n_features, n_features))
    for fold, covariance in (
        band_moments_df.groupBy("fold").agg(F.array(*pooled_covariance)).collect()
    ):
        precisions[fold] = pseudo_inverse(symmetric(covariance))

    mean = F.col("mean")
    precision = array_literal(precisions)[F.col("fold")]
    weights_df = band_moments_df.withColumn(
        "weights", F.transform(precision, lambda row: inner(row, mean))
    )
    bias = F.log("n") - inner(F.col("weights"), mean) / 2
    return weights_df.select("fold", "band", "weights", bias.alias("bias"))


def _fallback_band(subjects_df: DataFrame) -> Column:
    """Return another subject's band, for use when the other folds have no labels to train on."""
    labeled_rows = subjects_df.filter(F.isnotnull("known_bmi")).orderBy("id").take(2)
    candidates = [
        F.when(F.col("id") != row["id"], row["known_bmi"]) for row in labeled_rows
    ]
    return F.coalesce(*candidates, F.lit(None).cast("string"))
