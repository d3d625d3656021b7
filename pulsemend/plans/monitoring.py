"""Query plans for live views. Each streams a table to completion and returns the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsemend.schema import MEASURES, WIRE_RECORD_SCHEMA
from pulsemend.session import new_folder
from pulsemend.sources.files import read_or_empty
from pulsemend.sources.sinks import BatchPartitionedTable
from pulsemend.sources.tables import read_table, stream_table
from pulsemend.streaming import landing, monitors, periods, repair


def stream_slot_rerepair(
    spark: SparkSession, data_dir: str, min_batches: int = 3
) -> DataFrame:
    """Maintain a clean table, reprocessing each hourly slot whenever it receives new readings."""
    output_path, checkpoint = _make_stream_paths(spark, "slots")
    readings = stream_table(spark, data_dir, "batch_readings", min_batches)
    raw_path = new_folder(spark, "raw-slots")
    repair.keep_slots_repaired(
        readings, raw_path, output_path, checkpoint
    ).awaitTermination()
    return repair.slot_table(output_path).read(spark)


def stream_repair_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap and impute streaming measures using an hour-of-day baseline from stored readings."""
    output_path, checkpoint = _make_stream_paths(spark, "from-baseline")
    baseline_path = new_folder(spark, "baseline")
    repair.save_baseline(read_table(spark, data_dir, "stored_readings"), baseline_path)
    readings = stream_table(spark, data_dir, "batch_readings")
    repair.repair_from_baseline(
        readings, baseline_path, output_path, checkpoint
    ).awaitTermination()
    column_defs = ["reading_id bigint", *[f"{name} double" for name in MEASURES]]
    return read_or_empty(spark, output_path, ", ".join(column_defs))


def stream_hourly_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and heart-rate statistics by event-time hour, with a six-hour grace period."""
    output_path, checkpoint = _make_stream_paths(spark, "hourly")
    readings = stream_table(spark, data_dir, "batch_readings")
    monitors.track_hourly_vitals(readings, output_path, checkpoint).awaitTermination()
    return monitors.hourly_vitals_table(output_path).read(spark)


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each subject's activity over 24-hour windows that slide every six hours."""
    output_path, checkpoint = _make_stream_paths(spark, "sliding")
    readings = stream_table(spark, data_dir, "batch_readings")
    monitors.track_sliding_activity(
        readings, output_path, checkpoint
    ).awaitTermination()
    return monitors.sliding_activity_table(output_path).read(spark)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records, dropping redeliveries and resends."""
    output_path, checkpoint = _make_stream_paths(spark, "first-copies")
    records = stream_table(spark, data_dir, "wire_readings")
    landing.append_deduplicated(records, output_path, checkpoint).awaitTermination()
    return BatchPartitionedTable(output_path).read(spark, WIRE_RECORD_SCHEMA)


def stream_latest_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each subject's latest heart rate and temperature; older events never overwrite them."""
    output_path, checkpoint = _make_stream_paths(spark, "latest")
    readings = stream_table(spark, data_dir, "batch_readings")
    monitors.track_latest_vitals(readings, output_path, checkpoint).awaitTermination()
    return monitors.latest_vitals_table(output_path).read(spark)


def stream_wear_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each subject's readings, starting a new wear session after gaps over two hours."""
    output_path, checkpoint = _make_stream_paths(spark, "sessions")
    readings = stream_table(spark, data_dir, "batch_readings")
    periods.track_wear_sessions(readings, output_path, checkpoint).awaitTermination()
    return periods.read_wear_sessions(spark, output_path)


def stream_bpm_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heart rates above a subject's threshold for two or more consecutive hours."""
    output_path, checkpoint = _make_stream_paths(spark, "alerts")
    readings = stream_table(spark, data_dir, "batch_readings")
    stored_readings = read_table(spark, data_dir, "stored_readings")
    periods.track_bpm_alerts(
        readings, stored_readings, output_path, checkpoint
    ).awaitTermination()
    return periods.read_bpm_alerts(spark, output_path)


def stream_join_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of the heart and sleep topics, aggregated by subject and hour."""
    output_path, checkpoint = _make_stream_paths(spark, "paired")
    messages = stream_table(spark, data_dir, "topic_messages")
    monitors.track_paired_topics(messages, output_path, checkpoint).awaitTermination()
    return monitors.paired_topics_table(output_path).read(spark)


def _make_stream_paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    work_dir = new_folder(spark, purpose)
    return f"{work_dir}/table", f"{work_dir}/checkpoint"
