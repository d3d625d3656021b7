"""Wear sessions and heart-rate alerts, stored as periods that late readings can extend or merge.

Spark's session windows need a watermark to emit results, which would drop late data. Instead, each
micro-batch is sessionized independently and its periods are merged into the stored ones. Earlier
readings are never reprocessed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemend.functions.clock import SECONDS_PER_HOUR, seconds_between, start_of_hour
from pulsemend.functions.values import finite
from pulsemend.operators.groups import broadcast_if_small
from pulsemend.operators.series import merge_periods, filter_valid_points
from pulsemend.operators.shaping import aggregate, aggregate_per_measure
from pulsemend.rules import MIN_SIGMA_VALUES, STANDARD_RULES, CleaningRules
from pulsemend.session import reliable_checkpoint, stage_to_parquet, temporary_settings
from pulsemend.sources.files import KeyedTable, day_partition
from pulsemend.sources.sinks import MicroBatch
from pulsemend.streaming.runner import for_each_batch

MAX_SESSION_GAP_HOURS = 2

_PERIOD_SCHEMA = "id string, first_time timestamp_ntz, last_time timestamp_ntz"
# Longer blocks shuffle fewer rows, but waste memory in tasks with few readings per block.
_SPANS_PER_BLOCK = 4


def track_wear_sessions(
    readings: DataFrame, path: str, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain each subject's wear sessions, which end at a gap of more than two hours.

    Stored sessions are split at midnight, so a micro-batch rewrites only the days it has readings
    for, regardless of session or history length. ``read_wear_sessions`` merges them across days.
    """
    table = _session_table(path)
    day_keys = ["id", "day"]

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        def merge_with_existing(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            # Totals are additive, so a replay must skip days it already merged or it double counts.
            already_merged = F.max(F.col("merged_batch").eqNullSafe(str(batch)))
            periods = (
                existing_df.unionByName(new_df, allowMissingColumns=True)
                .withColumn("day", F.col("first_time").cast("date"))
                .withColumn(
                    "reached", already_merged.over(Window.partitionBy(*day_keys))
                )
                .filter(F.isnotnull("merged_batch") | ~F.col("reached"))
            )
            return _merge_sessions(periods, day_keys).withColumn(
                "merged_batch", F.lit(str(batch))
            )

        with temporary_settings(
            batch_df.sparkSession, _small_partition_conf(batch_df.sparkSession)
        ):
            wear_periods = reliable_checkpoint(_build_wear_periods(batch_df))
        table.merge(wear_periods, merge_with_existing)

    valid_readings = readings.filter(F.isnotnull("time")).select("id", "time", "steps")
    return for_each_batch(valid_readings, process_batch, checkpoint, every)


def read_wear_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the sessions written by ``track_wear_sessions``, merged across day boundaries."""
    return _merge_sessions(_session_table(path).read(spark), ["id"])


def track_bpm_alerts(
    readings: DataFrame,
    documents: DataFrame,
    path: str,
    checkpoint: str,
    *,
    rules: CleaningRules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each subject's runs of consecutive hours with a heart rate above their limit.

    The limit is the upper sigma bound of the subject's stored ``documents``, or the global bound
    if the subject has too few values. Single-hour runs are stored too, since a late reading for an
    adjacent hour may extend them into an alert. Like sessions, stored runs are split at midnight.
    """
    bpm = finite("bpm")
    upper_bound = F.avg(bpm) + rules.sigma_factor * F.stddev_samp(bpm)
    global_limit = F.lit(documents.agg(upper_bound).first()[0]).cast("double")
    subject_stats = aggregate(documents, ["id"], own_limit=upper_bound, n=F.count(bpm))
    eligible_subjects = subject_stats.filter(F.col("n") >= MIN_SIGMA_VALUES).drop("n")
    subject_limits = broadcast_if_small(
        stage_to_parquet(eligible_subjects, "bpm-limits")
    )
    table = _run_table(path)

    def merge_with_existing(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        periods = existing_df.unionByName(new_df).withColumn(
            "day", F.col("first_time").cast("date")
        )
        return _merge_runs(periods, ["id", "day"])

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        hour = start_of_hour("time").alias("first_time")
        high_bpm_hours = (
            aggregate(batch_df, ["id", hour], bpm_peak=F.max("bpm"))
            .join(subject_limits, "id", "left")
            .withColumn("bpm_limit", F.coalesce("own_limit", global_limit))
            .filter(F.col("bpm_peak") > F.col("bpm_limit"))
            .withColumn("last_time", F.col("first_time"))
            .drop("own_limit")
        )
        table.merge(reliable_checkpoint(high_bpm_hours), merge_with_existing)

    valid_readings = filter_valid_points(readings, "bpm").select("id", "time", "bpm")
    return for_each_batch(valid_readings, process_batch, checkpoint, every)


def read_bpm_alerts(spark: SparkSession, path: str, min_hours: int = 2) -> DataFrame:
    """Read the runs written by ``track_bpm_alerts`` that last at least ``min_hours``."""
    n_hours = (seconds_between("first_time", "last_time") / SECONDS_PER_HOUR).cast(
        "bigint"
    ) + 1
    runs = _merge_runs(_run_table(path).read(spark), ["id"])
    return runs.filter(n_hours >= min_hours).select(
        "id",
        F.col("first_time").alias("first_hour"),
        F.col("last_time").alias("last_hour"),
        n_hours.alias("n_hours"),
        "bpm_peak",
        "bpm_limit",
    )


def _build_wear_periods(readings: DataFrame) -> DataFrame:
    """Sessionize the given readings, splitting sessions into blocks of a few hours within a day.

    A span of ``MAX_SESSION_GAP_HOURS`` is too short to contain a session-ending gap, so only its
    bounds and totals are needed. A block's spans are aggregated as separate columns, so each task
    shuffles one row per subject and block, regardless of the number of readings.
    """
    span_of_day = F.floor(F.hour("time") / MAX_SESSION_GAP_HOURS)
    binned = readings.withColumns(
        {
            "day": F.col("time").cast("date"),
            "block": F.floor(span_of_day / _SPANS_PER_BLOCK),
            "span": span_of_day % _SPANS_PER_BLOCK,
        }
    )
    block_keys = ["id", "day", "block"]
    aggregations = {}
    for span in range(_SPANS_PER_BLOCK):
        in_span = F.col("span") == span
        aggregations[f"span{span}"] = {
            "first_time": F.min(F.when(in_span, F.col("time"))),
            "last_time": F.max(F.when(in_span, F.col("time"))),
            "n_rows": F.count_if(in_span),
            "steps_total": F.sum(F.when(in_span, F.col("steps"))),
        }
    spans = aggregate_per_measure(binned, block_keys, aggregations).filter(
        F.col("n_rows") > 0
    )
    return _merge_sessions(spans, block_keys).drop("day", "block")


def _small_partition_conf(spark: SparkSession) -> dict[str, object]:
    """Return small-partition settings, as unpacked blocks use more memory than Spark estimates."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 2
        * shuffle_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }


def _merge_sessions(periods: DataFrame, group_by: Sequence[str]) -> DataFrame:
    aggregations = {"n_rows": F.sum("n_rows"), "steps_total": F.sum("steps_total")}
    return merge_periods(periods, group_by, MAX_SESSION_GAP_HOURS, **aggregations)


def _merge_runs(periods: DataFrame, group_by: Sequence[str]) -> DataFrame:
    aggregations = {"bpm_peak": F.max("bpm_peak"), "bpm_limit": F.min("bpm_limit")}
    return merge_periods(periods, group_by, max_gap_hours=1, **aggregations)


def _session_table(path: str) -> KeyedTable:
    schema = f"{_PERIOD_SCHEMA}, n_rows bigint, steps_total bigint, merged_batch string"
    return KeyedTable(path, ["id", "first_time"], day_partition("first_time"), schema)


def _run_table(path: str) -> KeyedTable:
    schema = f"{_PERIOD_SCHEMA}, bpm_peak double, bpm_limit double"
    return KeyedTable(path, ["id", "first_time"], day_partition("first_time"), schema)
