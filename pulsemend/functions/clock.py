"""Hour arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
in a daylight saving gap. These expressions use intervals instead and are time zone independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsemend.functions.values import as_column, parse_day

SECONDS_PER_HOUR = 3600


def hours_interval(n_hours: Column | int) -> Column:
    """Return an interval of ``n_hours`` whole hours."""
    return F.make_dt_interval(F.lit(0), F.lit(n_hours).cast("int"))


def hour_of_day(hour: Column | str) -> Column:
    """Return ``floor(hour)`` as an integer, or null if it is outside 0-23."""
    hour = as_column(hour)
    return F.when((hour >= 0) & (hour < 24), hour.try_cast("int"))


def reading_time(day: Column | str, hour: Column | str) -> Column:
    """Return the start of a reading's hour, or null if ``floor(hour)`` is outside 0-23."""
    return as_column(day).cast("timestamp_ntz") + hours_interval(hour_of_day(hour))


def history_slot(day_text: Column | str, hour: Column | str) -> Column:
    """Return an exported row's hourly slot. Exports truncate toward zero, so -0.5 is midnight."""
    return reading_time(parse_day(day_text), as_column(hour).try_cast("int"))


def start_of_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    timestamp = as_column(timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + hours_interval(
        F.hour(timestamp)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(19,6)").cast("double")


def epoch_microseconds(timestamp: Column | str) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    return ((as_column(timestamp) - _epoch()).cast("decimal(19,6)") * 1_000_000).cast(
        "bigint"
    )


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a time zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return _epoch() + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
