"""Live views maintained by stateful aggregations.

Each micro-batch writes the full new value of every changed key, so replays are idempotent. Small
views are rewritten in place. Views that grow with the number of subjects use a
``UpdateLog``, so a few late readings only require writing a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulsemend.operators import monitors
from pulsemend.sources.files import KeyedTable, month_partition
from pulsemend.sources.sinks import UpdateLog
from pulsemend.streaming.runner import for_each_update

_HOURLY_VITALS_SCHEMA = (
    "window_start timestamp_ntz, n_rows bigint, n_too_late bigint, bpm_mean double, "
    "bpm_stddev double, steps_total bigint, calories_total double"
)
_LATEST_VITALS_SCHEMA = (
    "id string, n_rows bigint, last_time timestamp_ntz, bpm double, bpm_time timestamp_ntz, "
    "temperature double, temperature_time timestamp_ntz"
)
_SLIDING_ACTIVITY_SCHEMA = (
    "id string, window_start timestamp_ntz, n_rows bigint, steps_total bigint, "
    "calories_total double, bpm_max double"
)
_PAIRED_TOPICS_SCHEMA = (
    "id string, time timestamp_ntz, n_heart bigint, n_sleep bigint, heart_bpm double, "
    "sleep_temperature double, sleep_steps double"
)


def hourly_vitals_table(path: str) -> KeyedTable:
    """Return the output table of ``track_hourly_vitals``."""
    return KeyedTable(
        path, ["window_start"], month_partition("window_start"), _HOURLY_VITALS_SCHEMA
    )


def track_hourly_vitals(
    readings: DataFrame, path: str, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert the hourly aggregates that changed in each micro-batch."""
    view = monitors.aggregate_hourly_vitals(readings)
    table = hourly_vitals_table(path)
    return for_each_update(
        view, lambda updates, _: table.upsert(updates), checkpoint, every
    )


def latest_vitals_table(path: str) -> UpdateLog:
    """Return the output table of ``track_latest_vitals``."""
    return UpdateLog(path, ["id"], _LATEST_VITALS_SCHEMA)


def track_latest_vitals(
    readings: DataFrame, path: str, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest vitals for every subject in each micro-batch."""
    view = monitors.get_latest_vitals(readings)
    return for_each_update(view, latest_vitals_table(path).write, checkpoint, every)


def sliding_activity_table(path: str) -> UpdateLog:
    """Return the output table of ``track_sliding_activity``."""
    return UpdateLog(path, ["id", "window_start"], _SLIDING_ACTIVITY_SCHEMA)


def track_sliding_activity(
    readings: DataFrame, path: str, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert each subject's 24-hour windows as they change."""
    windows = monitors.aggregate_sliding_activity(readings)
    return for_each_update(
        windows, sliding_activity_table(path).write, checkpoint, every
    )


def paired_topics_table(path: str) -> UpdateLog:
    """Return the output table of ``track_paired_topics``."""
    return UpdateLog(path, ["id", "time"], _PAIRED_TOPICS_SCHEMA)


def track_paired_topics(
    messages: DataFrame, path: str, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert the combined view of the heart and sleep topics as it changes."""
    pairs = monitors.combine_topics_by_hour(messages)
    return for_each_update(pairs, paired_topics_table(path).write, checkpoint, every)
