"""DuckDB SQL reference queries for the final states of the ``plans.monitoring`` streams."""

from pulsemend.plans.sql_parts import (
    DOCUMENTS,
    FIELD_LIST,
    READINGS,
    RECORDS,
    conformed,
    expand_template,
    repaired,
    with_statistics,
)

_TIMED_READINGS = f"(FROM {READINGS} WHERE time IS NOT NULL)"

STREAM_SLOT_REREPAIR = (
    f"SELECT reading_id, {FIELD_LIST}, time FROM {repaired(READINGS, 'time')}"
)

_DOCUMENTS_WITH_HOUR = (
    f"(SELECT *, floor(hour) AS whole FROM {DOCUMENTS} WHERE whole BETWEEN 0 AND 23)"
)
_BASELINE_REPAIR_TEMPLATE = """coalesce(
    CASE WHEN r.@ > @_high THEN @_high WHEN r.@ < @_low THEN @_low ELSE r.@ END, @_fill, 0) AS @"""

STREAM_REPAIR_FROM_BASELINE = f"""
SELECT reading_id, coalesce(r.temperature, temperature_fill, 0) AS temperature,
    {expand_template(_BASELINE_REPAIR_TEMPLATE, ["calories", "distance", "bpm", "steps"])}
FROM {READINGS} r
LEFT JOIN (SELECT DISTINCT ON (whole) * FROM {with_statistics(_DOCUMENTS_WITH_HOUR, "whole")})
    ON floor(r.hour) = whole
"""

STREAM_HOURLY_VITALS = f"""
SELECT window_start, count(*) FILTER (in_time) AS n_rows,
    count(*) FILTER (NOT in_time) AS n_too_late, avg(bpm) FILTER (in_time) AS bpm_mean,
    stddev_samp(bpm) FILTER (in_time) AS bpm_stddev,
    (sum(steps) FILTER (in_time))::BIGINT AS steps_total,
    sum(calories) FILTER (in_time) AS calories_total
FROM (
    SELECT *, date_trunc('hour', time) AS window_start,
        received_at <= window_start + INTERVAL 7 HOUR AS in_time
    FROM {_TIMED_READINGS})
GROUP BY window_start
"""

STREAM_SLIDING_ACTIVITY = f"""
SELECT id, time_bucket(INTERVAL 6 HOUR, time) - to_hours(back) AS window_start, count(*) AS n_rows,
    sum(steps)::BIGINT AS steps_total, sum(calories) AS calories_total, max(bpm) AS bpm_max
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM {_TIMED_READINGS}) GROUP BY 1, 2
"""

STREAM_DROP_RESENDS = f"SELECT DISTINCT {FIELD_LIST} FROM wire_readings"

_LATEST_NON_NULL_CLAUSE = (
    "ORDER BY time DESC, received_at DESC, reading_id DESC) FILTER (r.@ IS NOT NULL)"
)

STREAM_LATEST_PER_SUBJECT = f"""
SELECT id, count(*) AS n_rows, max(time) AS last_time,
    {expand_template(f"first(r.@ {_LATEST_NON_NULL_CLAUSE} AS @, first(time {_LATEST_NON_NULL_CLAUSE} AS @_time", ["bpm", "temperature"])}
FROM {_TIMED_READINGS} r GROUP BY id
"""

STREAM_WEAR_SESSIONS = f"""
SELECT id, min(time) AS first_time, max(time) AS last_time, count(*) AS n_rows,
    sum(steps)::BIGINT AS steps_total
FROM (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY id ORDER BY time) AS session_no
    FROM (
        SELECT *, time > lag(time) OVER (PARTITION BY id ORDER BY time) + INTERVAL 2 HOUR
            AS after_silence
        FROM {_TIMED_READINGS}))
GROUP BY id, session_no
"""

STREAM_BPM_ALERTS = f"""
WITH own AS (
    SELECT id, avg(bpm) + 3 * stddev_samp(bpm) AS own_limit FROM {DOCUMENTS}
    GROUP BY id HAVING count(bpm) >= 11),
peaks AS (
    SELECT id, date_trunc('hour', time) AS start, max(bpm) AS peak FROM {_TIMED_READINGS} GROUP BY 1, 2),
high AS (
    SELECT *, start - to_hours(row_number() OVER (PARTITION BY id ORDER BY start)) AS run
    FROM (
        SELECT *, coalesce(own_limit, (SELECT avg(bpm) + 3 * stddev_samp(bpm) FROM {DOCUMENTS}))
            AS bpm_limit
        FROM peaks LEFT JOIN own USING (id))
    WHERE peak > bpm_limit)
SELECT id, min(start) AS first_hour, max(start) AS last_hour, count(*) AS n_hours,
    max(peak) AS bpm_peak, bpm_limit
FROM high GROUP BY id, run, bpm_limit HAVING n_hours >= 2
"""

STREAM_JOIN_TOPICS = f"""
WITH timed AS MATERIALIZED (FROM {conformed(RECORDS)} WHERE time IS NOT NULL),
heart AS (
    SELECT id, time, count(*) AS n, avg(bpm) AS heart_bpm FROM timed
    WHERE topic = 'heart' GROUP BY id, time),
sleep AS (
    SELECT id, time, count(*) AS n, avg(temperature) AS sleep_temperature,
        avg(steps) AS sleep_steps
    FROM timed WHERE topic = 'sleep' GROUP BY id, time)
SELECT id, time, coalesce(heart.n, 0) AS n_heart, coalesce(sleep.n, 0) AS n_sleep,
    heart_bpm, sleep_temperature, sleep_steps
FROM heart FULL JOIN sleep USING (id, time)
"""
