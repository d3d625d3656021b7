"""Query plans for model-based imputation, clustering and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemend.models import bmi, rhythms
from pulsemend.models.calories import predict_calories
from pulsemend.models.chained import impute_jointly
from pulsemend.models.clipping import clip_until_stable
from pulsemend.models.effects import impute_from_effects
from pulsemend.models.mahalanobis import MahalanobisModel
from pulsemend.models.storage import report_evaluation
from pulsemend.operators.shaping import aggregate
from pulsemend.schema import MEASURES
from pulsemend.session import reliable_checkpoint, new_folder
from pulsemend.sources.files import write_table
from pulsemend.sources.tables import read_table


def sigma_clip_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heart-rate outlier bounds per micro-batch by sigma clipping until convergence."""
    return clip_until_stable(_read_batch_readings(spark, data_dir), ["batch_id"])


def subject_hour_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing heart rates from subject and hourly slot effects."""
    readings = _read_batch_readings(spark, data_dir).select(
        "reading_id", "id", "time", "bpm"
    )
    return impute_from_effects(readings).drop("bpm")


def chained_regression_fill(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Impute the five measures by chained regression, preserving variance and correlations."""
    return impute_jointly(
        _read_batch_readings(spark, data_dir).select("reading_id", *MEASURES), seed=seed
    )


def learned_calorie_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict calories for every reading, holding out the latest dates from training."""
    predictions = predict_calories(
        _read_batch_readings(spark, data_dir), new_folder(spark, "calorie-model")
    )
    return predictions.select("reading_id", "role", "calories", "predicted")


def learned_bmi_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each subject's BMI band from their readings, training on other subjects' labels."""
    predictions = reliable_checkpoint(
        bmi.predict_bmi_bands(_read_batch_readings(spark, data_dir))
    )
    report_evaluation(bmi.accuracy(predictions), new_folder(spark, "bmi-evaluation"))
    return predictions


def daily_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign subjects to four clusters by hourly activity and write each cluster's mean profile."""
    assignments = rhythms.cluster_profiles(
        rhythms.build_activity_profiles(_read_batch_readings(spark, data_dir))
    )
    clusters = aggregate(
        assignments, ["cluster", "mean_profile"], n_subjects=F.count("*")
    )
    write_table(clusters, new_folder(spark, "rhythms"))
    return assignments.select("id", "n_rows", "cluster", "sq_distance")


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a Mahalanobis model on stored readings, then score complete batch readings."""
    model = MahalanobisModel.fit(read_table(spark, data_dir, "stored_readings"))
    model.save(spark, new_folder(spark, "outlier-model"))
    return model.score(_read_batch_readings(spark, data_dir)).select(
        "reading_id", "score", "is_outlier"
    )


def _read_batch_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_readings")
