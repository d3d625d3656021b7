"""Outlier capping and imputation at various grouping levels, and reports on their effects."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pulsemend.functions.values import floor_double
from pulsemend.jobs import repair as jobs
from pulsemend.operators import labels, repair, repair_reports, series
from pulsemend.operators.drift import compute_daily_drift
from pulsemend.rules import STANDARD_RULES
from pulsemend.schema import LABELS, MEASURES, TIMED_FIELDS
from pulsemend.session import new_folder
from pulsemend.sources.tables import read_table

_APPROX_QUARTILE_RULES = replace(STANDARD_RULES, exact_quartiles=False)


def repair_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each recorded micro-batch using its own statistics and return the output table."""
    readings = read_table(spark, data_dir, "batch_readings")
    return jobs.append_repaired_batches(readings, new_folder(spark, "repaired"))


def backfill_clean_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the clean table from the raw records, repairing each day separately."""
    records = read_table(spark, data_dir, "wire_readings")
    return jobs.backfill_days(records, new_folder(spark, "clean-by-day"))


def repair_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair all readings as one batch, using approximate quartiles (within 1% rank error)."""
    return repair.repair(
        _read_batch_readings(spark, data_dir, "reading_id", *TIMED_FIELDS),
        (),
        _APPROX_QUARTILE_RULES,
    )


def repair_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair readings using per-subject statistics."""
    return repair.repair(
        _read_batch_readings(spark, data_dir, "reading_id", *TIMED_FIELDS), ["id"]
    )


def repair_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every measure imputed or capped by micro-batch repair."""
    readings = _read_batch_readings(
        spark, data_dir, "reading_id", "batch_id", *TIMED_FIELDS
    )
    return jobs.repair_with_audit(readings, new_folder(spark, "audited"))


def repair_scope_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repair by micro-batch with repair by hour slot, per date and measure."""
    readings = read_table(spark, data_dir, "batch_readings")
    return repair_reports.compare_repair_scopes(
        readings, ["batch_id"], ["time"], ["date"]
    )


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each micro-batch's size and the means, modes and BMI bands used for imputation."""
    readings = _read_batch_readings(spark, data_dir, "batch_id", *MEASURES, *LABELS)
    return repair_reports.profile(
        repair.repair_statistics(readings, ["batch_id"]), ["batch_id"]
    )


def quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts per date and overall (``all``)."""
    return repair_reports.build_fence_report(
        read_table(spark, data_dir, "batch_readings"), "date"
    )


def quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per micro-batch in a single pass, within 1% rank error."""
    readings = read_table(spark, data_dir, "batch_readings")
    return repair_reports.build_quartile_report(
        readings, ["batch_id"], _APPROX_QUARTILE_RULES
    )


def cap_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap calories, distance and steps at the IQR fences of their hour slot."""
    readings = _read_batch_readings(
        spark, data_dir, "reading_id", "time", *STANDARD_RULES.iqr_measures
    )
    return repair.cap_iqr(readings, ["time"])


def cap_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap heart rates at three standard deviations from their age and gender cohort's mean."""
    readings = _read_batch_readings(
        spark, data_dir, "reading_id", "bpm", "age", "gender"
    )
    capped = repair.cap_sigma(readings, ["age", "gender"]).drop("age", "gender")
    return capped.withColumnsRenamed(
        {"bpm_mean": "cohort_mean", "bpm_stddev": "cohort_stddev"}
    )


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with the uncapped mean of their hour slot."""
    readings = _read_batch_readings(spark, data_dir, "reading_id", "time", *MEASURES)
    return repair.fill_mean(readings, ["time"]).drop("time")


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace nulls and missing-value markers in age and gender with the mode for that date."""
    readings = _read_batch_readings(
        spark, data_dir, "reading_id", "date", "age", "gender"
    )
    return labels.fill_mode(readings, ["date"]).drop("date")


def fill_random_category(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Impute missing BMI bands with one seeded random sample per hour slot."""
    readings = _read_batch_readings(spark, data_dir, "reading_id", "time", "bmi")
    return labels.fill_with_random_label(
        readings, ["time"], "bmi", replace(STANDARD_RULES, seed=seed)
    )


def fill_labels_from_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, missing labels within each subject's readings."""
    readings = _read_batch_readings(
        spark, data_dir, "reading_id", "id", "date", "hour", *LABELS
    )
    return labels.fill_labels_by_subject(readings).drop("date", "hour")


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank age, gender and BMI values by frequency per date, including non-standard spellings."""
    return labels.compute_label_frequencies(
        _read_batch_readings(spark, data_dir, "id", "date", *LABELS), ["date"]
    )


def fill_by_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly heart-rate series per subject, linearly interpolating short gaps."""
    return series.interpolate_hourly(read_table(spark, data_dir, "batch_readings"))


def fill_method_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest mean imputation by batch, by subject, and by subject and hour of day."""
    readings = read_table(spark, data_dir, "batch_readings")
    scopes = {
        "batch": ["batch_id"],
        "subject": ["id"],
        "subject_hour": ["id", "whole_hour"],
    }
    readings_with_hour = readings.withColumn("whole_hour", floor_double("hour"))
    return repair_reports.backtest_mean_fills(readings_with_hour, scopes)


def trailing_bpm_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heart rates over three standard deviations from the subject's trailing 72-hour mean."""
    return series.find_trailing_outliers(
        _read_batch_readings(spark, data_dir, "reading_id", "id", "time", "bpm")
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution drift of each new day's measures against the stored history."""
    readings = read_table(spark, data_dir, "batch_readings")
    return compute_daily_drift(readings, read_table(spark, data_dir, "stored_readings"))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures before and after micro-batch repair."""
    readings = _read_batch_readings(spark, data_dir, "batch_id", *MEASURES)
    return repair_reports.compute_correlations(
        repair_reports.repair_with_raw_values(readings, ["batch_id"])
    )


def _read_batch_readings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "batch_readings").select(*columns)
