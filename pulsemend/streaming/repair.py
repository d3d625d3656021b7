"""Streaming repairs of typed readings, with results independent of micro-batch size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemend.functions.clock import hour_of_day
from pulsemend.operators.conform import normalize_missing_values
from pulsemend.operators.groups import broadcast_if_small
from pulsemend.operators.repair import apply_statistics, repair, repair_statistics
from pulsemend.rules import STANDARD_RULES, CleaningRules
from pulsemend.schema import CLEAN_READING_SCHEMA, MEASURES, TIMED_FIELDS
from pulsemend.session import temporary_settings
from pulsemend.sources.files import (
    KeyedTable,
    day_partition,
    hour_partition,
    read_partitions,
    replace_partitions,
    write_table,
)
from pulsemend.sources.sinks import MicroBatch, StreamSink
from pulsemend.streaming.landing import append_writer
from pulsemend.streaming.runner import for_each_batch, start

# Even a small batch can span many output partitions, whose files one task would write sequentially.
_MAX_PARALLELISM_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}


def slot_table(path: str, partition_by_hour: bool = True) -> KeyedTable:
    """Return the output table of ``keep_slots_repaired``. Updates replace entire time slots."""
    partition = hour_partition("time") if partition_by_hour else day_partition("time")
    return KeyedTable(
        path, ["time"], partition, f"reading_id bigint, {CLEAN_READING_SCHEMA}"
    )


def keep_slots_repaired(
    readings: DataFrame,
    raw_path: str,
    clean_path: str,
    checkpoint: str,
    *,
    partition_by_hour: bool = True,
    rules: CleaningRules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table in which each hourly slot is repaired using all of its readings so far.

    Each micro-batch is added to the append-only table at ``raw_path``, partitioned by day. The
    affected hours are then recomputed from their raw values, and only their partitions are
    overwritten in ``clean_path``. If the table is too small to fill a file per hour, create it
    with ``partition_by_hour=False`` to partition and recompute by day.
    """
    table = slot_table(clean_path, partition_by_hour)

    def repair_affected_slots(batch_df: DataFrame, batch: MicroBatch) -> None:
        spark = batch_df.sparkSession
        new_readings = batch_df.withColumn("folder", table.partition)
        partition_days = _append_to_raw(new_readings, raw_path, batch)
        raw_df = read_partitions(
            spark,
            raw_path,
            new_readings.schema,
            "day",
            sorted(set(partition_days.values())),
        )
        affected_df = raw_df.filter(F.col("folder").isin(list(partition_days))).drop(
            "folder"
        )
        with temporary_settings(spark, _MAX_PARALLELISM_CONF):
            repaired = repair(affected_df, ["time"], rules, folder=table.partition)
            table.overwrite_partitions(repaired, clustered_by="folder")

    projected = readings.select("reading_id", *TIMED_FIELDS)
    return for_each_batch(projected, repair_affected_slots, checkpoint, every)


def save_baseline(
    documents: DataFrame, path: str, rules: CleaningRules = STANDARD_RULES
) -> None:
    """Compute and save outlier bounds and fill values per hour of day from stored readings."""
    by_hour = documents.select(hour_of_day("hour").alias("hour_of_day"), *MEASURES)
    valid_readings = by_hour.filter(F.isnotnull("hour_of_day"))
    write_table(repair_statistics(valid_readings, ["hour_of_day"], rules), path)


def repair_from_baseline(
    readings: DataFrame,
    baseline_path: str,
    table: StreamSink | str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Cap outliers and impute missing measures from a saved baseline, then append the readings.

    If a reading's hour has no baseline, existing values are kept and missing values become 0.
    """
    statistics = broadcast_if_small(readings.sparkSession.read.parquet(baseline_path))
    normalized = normalize_missing_values(readings)
    joined = normalized.join(
        statistics, hour_of_day("hour") == F.col("hour_of_day"), "left"
    )
    repaired = apply_statistics(joined, normalized.columns).fillna(0.0, list(MEASURES))
    return start(append_writer(repaired, table), checkpoint, every)


def _append_to_raw(
    new_readings: DataFrame, raw_path: str, batch: MicroBatch
) -> dict[str, str]:
    """Write a micro-batch and return the ``folder`` to ``day`` mapping observed while writing."""
    partition_columns = {"day": day_partition("time"), "micro_batch": F.lit(str(batch))}
    observation = Observation()
    metric = F.collect_set(F.struct("folder", "day")).alias("folders")
    # Observe after the shuffle: Spark prunes an empty shuffle and everything upstream of it.
    by_day = (
        new_readings.withColumns(partition_columns)
        .hint("rebalance", *partition_columns)
        .observe(observation, metric)
    )
    replace_partitions(
        by_day, raw_path, list(partition_columns), sort_by=["folder"], clustered=True
    )
    return dict(observation.get["folders"])
