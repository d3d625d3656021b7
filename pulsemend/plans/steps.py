"""Individual cleaner and publisher steps, for inspecting the output of each transformation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemend.functions.values import without_gaps
from pulsemend.operators import (
    conform,
    history,
    labels,
    messages,
    repair,
    repair_reports,
)
from pulsemend.operators.packing import pack_by_size
from pulsemend.schema import FIELDS, LABELS, MEASURES
from pulsemend.session import stage_to_parquet
from pulsemend.sources.services import as_keyed_records
from pulsemend.sources.tables import read_table


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's text length and record count; null where decoding or parsing fails."""
    raw_messages = read_table(spark, data_dir, "topic_messages")
    parsed = messages.with_text(messages.with_records(raw_messages))
    n_records = F.array_size("records").alias("n_records")
    return parsed.select("message_id", F.length("text").alias("n_chars"), n_records)


def unnest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode messages into one row per record, leaving the fields as strings."""
    return messages.explode_records(read_table(spark, data_dir, "topic_messages"))


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all missing-value markers in the raw records to null."""
    return _read_wire_readings(spark, data_dir).withColumns(
        {name: without_gaps(name) for name in FIELDS}
    )


def cast_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all raw records to their target types without filtering out invalid ones."""
    return conform.cast_fields(_read_wire_readings(spark, data_dir))


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep typed records with at least five of the eleven fields populated."""
    return conform.drop_sparse(cast_readings(spark, data_dir))


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep typed records with a non-null id, date and hour."""
    return conform.drop_missing_keys(cast_readings(spark, data_dir))


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw record's event time from its date and hour."""
    timestamped = conform.with_time(cast_readings(spark, data_dir))
    return timestamped.select("record_id", "date", "hour", "time")


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and filter the raw records, then repair them per hour slot, without deduplicating."""
    return repair.repair(
        stage_to_parquet(
            conform.conform(_read_wire_readings(spark, data_dir)), "conformed"
        ),
        ["time"],
    )


def batch_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles used for each micro-batch's IQR fences."""
    readings = read_table(spark, data_dir, "batch_readings")
    return repair_reports.build_quartile_report(readings, ["batch_id"])


def batch_repair_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each micro-batch's row count and the outlier fences and fill values for its repair."""
    readings = read_table(spark, data_dir, "batch_readings").select(
        "batch_id", *MEASURES, *LABELS
    )
    capped_measures = ("calories", "distance", "steps", "bpm")
    return repair.repair_statistics(readings, ["batch_id"]).select(
        "batch_id",
        "n_rows",
        "bpm_mean",
        "bpm_stddev",
        *[f"{name}_{bound}" for name in capped_measures for bound in ("low", "high")],
        *[f"{name}_fill" for name in (*MEASURES, *LABELS)],
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each label value, including null, per micro-batch."""
    readings = conform.normalize_missing_values(
        read_table(spark, data_dir, "batch_readings")
    )
    return labels.count_labels(readings, ["batch_id"])


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nullable slot and the eleven reading fields from every history row."""
    history_rows = history.with_slot(read_table(spark, data_dir, "history_rows"))
    return history.select_reading_fields(history_rows, keep=["slot"])


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the history as broker records, with the slot as key and JSON as value."""
    history_rows = history.filter_valid_slots(
        read_table(spark, data_dir, "history_rows")
    )
    records = as_keyed_records(pack_by_size(history_rows))
    return records.withColumn("value", F.col("value").cast("string"))


def _read_wire_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wire_readings").select("record_id", *FIELDS)
