"""Order-independent aggregations for the live views, supporting both batch and streaming.

All of them use map-side partial aggregation, so a skewed id or hour shuffles only one row per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemend.functions.clock import hours_interval, start_of_hour
from pulsemend.functions.values import finite
from pulsemend.operators.conform import conform
from pulsemend.operators.messages import explode_records
from pulsemend.operators.shaping import aggregate


def aggregate_hourly_vitals(readings: DataFrame, grace_hours: int = 6) -> DataFrame:
    """Compute totals and heart-rate statistics for each clock hour.

    A reading received more than ``grace_hours`` after its hour ended only counts in ``n_too_late``.
    Unlike a watermark, this rule is evaluated per row and is independent of arrival order.
    """
    hour = start_of_hour("time")
    is_on_time = F.col("received_at") <= hour + hours_interval(1 + grace_hours)
    bpm = F.when(is_on_time, finite("bpm"))
    return aggregate(
        _drop_null_times(readings),
        [hour.alias("window_start")],
        n_rows=F.count_if(is_on_time),
        n_too_late=F.count_if(~is_on_time),
        bpm_mean=F.avg(bpm),
        bpm_stddev=F.stddev_samp(bpm),
        steps_total=F.sum(F.when(is_on_time, F.col("steps"))),
        calories_total=F.sum(F.when(is_on_time, finite("calories"))),
    )


def aggregate_sliding_activity(
    readings: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Aggregate each subject's activity over sliding windows aligned to midnight."""
    windowed_df = aggregate(
        _drop_null_times(readings),
        ["id", F.window("time", window_duration, slide_duration)],
        n_rows=F.count("*"),
        steps_total=F.sum("steps"),
        calories_total=F.sum(finite("calories")),
        bpm_max=F.max(finite("bpm")),
    )
    start = F.col("window.start").alias("window_start")
    return windowed_df.select(
        "id", start, "n_rows", "steps_total", "calories_total", "bpm_max"
    )


def get_latest_vitals(readings: DataFrame) -> DataFrame:
    """Return each subject's latest finite heart rate and temperature by event time."""
    agg_exprs = {"n_rows": F.count("*"), "last_time": F.max("time")}
    for name in ("bpm", "temperature"):
        reading = F.struct("time", "received_at", "reading_id", name)
        latest = F.max(F.when(finite(name).isNotNull(), reading))
        agg_exprs |= {name: latest[name], f"{name}_time": latest["time"]}
    return aggregate(_drop_null_times(readings), ["id"], **agg_exprs)


def combine_topics_by_hour(
    messages: DataFrame, heart_topic: str = "heart", sleep_topic: str = "sleep"
) -> DataFrame:
    """Return one row per subject and hour present in either topic, with metrics from both.

    The topics are aggregated together. A stream-stream outer join would need a watermark, which
    drops late matches, and would fan out when both sides contain duplicates.
    """
    filtered_df = messages.filter(F.col("topic").isin(heart_topic, sleep_topic))
    is_heart = F.col("topic") == heart_topic
    is_sleep = F.col("topic") == sleep_topic
    return aggregate(
        _drop_null_times(conform(explode_records(filtered_df, ["topic"]))),
        ["id", "time"],
        n_heart=F.count_if(is_heart),
        n_sleep=F.count_if(is_sleep),
        heart_bpm=F.avg(F.when(is_heart, F.col("bpm"))),
        sleep_temperature=F.avg(F.when(is_sleep, F.col("temperature"))),
        sleep_steps=F.avg(F.when(is_sleep, F.col("steps"))),
    )


def _drop_null_times(readings: DataFrame) -> DataFrame:
    return readings.filter(F.isnotnull("time"))
