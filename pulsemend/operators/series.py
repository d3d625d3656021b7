"""Time series operations on each subject's readings.

Readings for a hot key (an id shared by thousands of devices) are pre-aggregated to one row per hour
before being shuffled to a single task, so the window size is bounded by the time range of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemend.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_microseconds,
    hours_interval,
    seconds_between,
    start_of_hour,
)
from pulsemend.functions.values import finite
from pulsemend.operators.groups import join_group_statistics, apply_by_group_size
from pulsemend.operators.shaping import aggregate
from pulsemend.rules import MIN_SIGMA_VALUES, EPSILON

# If only a few ids have more readings than this, they are likely shared by many devices.
_HOURS_IN_A_YEAR = 366 * 24


def filter_valid_points(readings: DataFrame, measure: str) -> DataFrame:
    """Return the readings with a non-null time and a finite ``measure``."""
    return readings.filter(F.isnotnull("time") & finite(measure).isNotNull())


def interpolate_hourly(
    readings: DataFrame, measure: str = "bpm", max_hours: int = 6
) -> DataFrame:
    """Compute each subject's hourly means and fill missing hours by linear interpolation.

    Interpolates only between means that are at most ``max_hours`` apart.
    """
    hour = start_of_hour("time").alias("time")
    hourly_means = aggregate(
        filter_valid_points(readings, measure), ["id", hour], value=F.avg(measure)
    )
    ordered_window = Window.partitionBy("id").orderBy("time")
    span_hours = (
        seconds_between("time", F.lead("time").over(ordered_window)) / SECONDS_PER_HOUR
    ).cast("int")
    segments = hourly_means.withColumns(
        {
            "span": span_hours,
            "rise": F.lead("value").over(ordered_window) - F.col("value"),
        }
    )
    last_step = F.when(F.col("span") <= max_hours, F.col("span") - 1).otherwise(0)
    step = F.col("step")
    delta = F.when(step > 0, F.col("rise") * step / F.col("span")).otherwise(0.0)
    return segments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), last_step))
    ).select(
        "id",
        (F.col("time") + hours_interval(step)).alias("time"),
        (F.col("value") + delta).alias(measure),
        (step > 0).alias("interpolated"),
    )


def find_trailing_outliers(
    readings: DataFrame,
    measure: str = "bpm",
    trailing_hours: int = 72,
    sigma_factor: float = 3.0,
    min_values: int = MIN_SIGMA_VALUES,
) -> DataFrame:
    """Return readings more than ``sigma_factor`` stddevs from their subject's trailing mean.

    Adds ``n_baseline``, ``baseline_mean`` and ``baseline_stddev``. Only the few hours whose minimum
    or maximum is out of bounds are joined back to the readings.

    Most subjects have about one reading per hour, so pre-aggregation would only widen their rows.
    Subjects that fit in a task are shuffled once as is, and only large ones are pre-aggregated.
    """
    metrics = {
        "n": F.count("*"),
        "mean": F.avg(measure),
        "variance": F.var_pop(measure),
        "lowest": F.min(measure),
        "highest": F.max(measure),
    }
    epoch_micros = epoch_microseconds("time")

    def is_outlier(column: str) -> Column:
        threshold = sigma_factor * F.col("baseline_stddev") + EPSILON
        return F.abs(F.col(column) - F.col("baseline_mean")) > threshold

    def find_outlier_slots(slots: DataFrame) -> DataFrame:
        return (
            _with_trailing_moments(slots, trailing_hours)
            .filter(F.col("n_baseline") >= min_values)
            .filter(is_outlier("lowest") | is_outlier("highest"))
            .select("id", "time", "n_baseline", "baseline_mean", "baseline_stddev")
        )

    def process_small_groups(df: DataFrame) -> DataFrame:
        ordered_window = Window.partitionBy("id").orderBy("clock")
        slot_window = ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
        slot_metrics = {name: expr.over(slot_window) for name, expr in metrics.items()}
        is_first_in_slot = ~F.lag("time").over(ordered_window).eqNullSafe(F.col("time"))
        partitioned = (
            filter_valid_points(df, measure)
            .repartition("id")
            .withColumn("clock", epoch_micros)
        )
        return find_outlier_slots(
            partitioned.withColumns(slot_metrics | {"opens": is_first_in_slot}).filter(
                "opens"
            )
        )

    def process_large_groups(df: DataFrame) -> DataFrame:
        slots = aggregate(filter_valid_points(df, measure), ["id", "time"], **metrics)
        return find_outlier_slots(slots.withColumn("clock", epoch_micros))

    outlier_slots = apply_by_group_size(
        readings,
        ["id"],
        process_small_groups,
        process_large_groups,
        crowded_rows=_HOURS_IN_A_YEAR,
    )
    valid_readings = filter_valid_points(readings, measure)
    return join_group_statistics(
        valid_readings, outlier_slots, ["id", "time"], "inner"
    ).filter(is_outlier(measure))


def merge_periods(
    periods: DataFrame, by: Sequence[str], max_gap_hours: int, **aggregates: Column
) -> DataFrame:
    """Merge each group's periods that overlap or are at most ``max_gap_hours`` apart.

    A period runs from ``first_time`` to ``last_time``; ``aggregates`` combine the other columns.
    Merging incrementally gives the same result as merging all periods at once.
    """
    ordered_window = Window.partitionBy(*by).orderBy("first_time", "last_time")
    max_previous_end = F.max("last_time").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_flag = F.when(
        F.col("first_time") <= max_previous_end + hours_interval(max_gap_hours), 0
    ).otherwise(1)
    flagged = periods.withColumn("_opens", new_run_flag)
    with_run_id = flagged.withColumn("_run", F.sum("_opens").over(ordered_window))
    bounds = {"first_time": F.min("first_time"), "last_time": F.max("last_time")}
    return aggregate(with_run_id, [*by, "_run"], **bounds, **aggregates).drop("_run")


def _with_trailing_moments(slots: DataFrame, trailing_hours: int) -> DataFrame:
    """Add pooled moments over the preceding ``trailing_hours``, excluding the current slot.

    All windows are ordered by ``clock`` (epoch microseconds) so that they share one sort.
    """
    ordered_window = Window.partitionBy("id").orderBy("clock")
    subject_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trailing_window = ordered_window.rangeBetween(
        -trailing_hours * SECONDS_PER_HOUR * 1_000_000, -1
    )
    # Centre on the subject's median before squaring for numerical stability.
    centred = slots.withColumn(
        "centre", F.percentile_approx("mean", 0.5, 100).over(subject_window)
    )
    n = F.col("n")
    offset = F.col("mean") - F.col("centre")
    with_sums = centred.withColumns(
        {
            "n_baseline": F.sum(n).over(trailing_window),
            "offsets": F.sum(n * offset).over(trailing_window),
            "squares": F.sum(n * (F.col("variance") + offset * offset)).over(
                trailing_window
            ),
        }
    )
    mean_offset = F.col("offsets") / F.col("n_baseline")
    raw_sum_sq_dev = F.col("squares") - F.col("offsets") * mean_offset
    # For a stuck sensor the two terms cancel; zero the rounding error, which sqrt would amplify.
    sum_sq_dev = F.when(
        raw_sum_sq_dev > 1e-13 * F.col("squares"), raw_sum_sq_dev
    ).otherwise(0.0)
    return with_sums.withColumns(
        {
            "baseline_mean": F.col("centre") + mean_offset,
            "baseline_stddev": F.sqrt(
                F.try_divide(sum_sq_dev, F.col("n_baseline") - 1)
            ),
        }
    )
