"""Query plans for decoding, validating and auditing incoming messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemend.jobs.ingest import (
    enqueue_recovered_messages,
    enqueue_skipped_messages,
    split_records,
)
from pulsemend.operators import ingest_reports, offsets
from pulsemend.operators.conform import conform
from pulsemend.operators.messages import decode, explode_records
from pulsemend.schema import FIELDS
from pulsemend.session import new_folder
from pulsemend.sources.tables import read_for_parsing, read_table


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record in each decodable message, regardless of its JSON dialect."""
    return decode(read_for_parsing(spark, data_dir, "topic_messages"))


def conform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw text records, drop invalid ones, and add the hourly timestamp."""
    return conform(
        read_table(spark, data_dir, "wire_readings").select("record_id", *FIELDS)
    )


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw records into accepted and rejected, and return rejected records with the reason."""
    work_dir = new_folder(spark, "validation")
    records = read_table(spark, data_dir, "wire_readings")
    rejected = split_records(records, f"{work_dir}/accepted", f"{work_dir}/quarantine")
    return rejected.select("record_id", "reason", "n_present", *FIELDS)


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and records by topic and day, including those dropped at each stage."""
    messages = read_for_parsing(spark, data_dir, "topic_messages")
    messages_with_date = messages.withColumn("sent_date", F.col("sent_at").cast("date"))
    return ingest_reports.compute_ingest_funnel(
        messages_with_date, ["topic", "sent_date"]
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types observed in each topic, including unknown fields."""
    messages = read_for_parsing(spark, data_dir, "topic_messages")
    return ingest_reports.profile_json_fields(messages, ["topic"])


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values (by marker) and unparseable values per arrival date and field."""
    records = read_table(spark, data_dir, "wire_readings")
    records_with_date = records.withColumn(
        "received_date", F.col("received_at").cast("date")
    )
    return ingest_reports.profile_missing_values(records_with_date, ["received_date"])


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the message log."""
    return offsets.offset_gaps(read_table(spark, data_dir, "topic_messages"))


def replay_skipped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages not consumed exactly once, and enqueue the skipped ones for replay."""
    messages = read_table(spark, data_dir, "topic_messages")
    consumed_ranges = read_table(spark, data_dir, "consumed_ranges")
    return enqueue_skipped_messages(
        messages, consumed_ranges, new_folder(spark, "replay")
    )


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaner's consumer lag: sent, processed and pending messages by topic and hour."""
    messages = read_table(spark, data_dir, "topic_messages")
    return offsets.compute_hourly_backlog(
        messages, read_table(spark, data_dir, "consumed_ranges")
    )


def recover_cut_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue complete records from truncated messages and return the valid readings among them."""
    messages = read_for_parsing(spark, data_dir, "topic_messages")
    return conform(
        explode_records(
            enqueue_recovered_messages(messages, new_folder(spark, "salvaged"))
        )
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of distinct hourly slots and the arrival lag for each micro-batch."""
    return ingest_reports.compute_arrival_lateness(
        read_table(spark, data_dir, "batch_readings"), ["batch_id"]
    )
