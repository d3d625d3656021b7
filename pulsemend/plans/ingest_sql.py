"""DuckDB SQL reference queries for ``plans.ingest``."""

from pulsemend.plans.sql_parts import (
    ELEMENTS,
    FIELD_LIST,
    FIELDS,
    MISSING_MARKER_LIST,
    MEASURES,
    MESSAGES,
    RECORDS,
    nearest_rank_quantile,
    conformed,
    expand_template,
    cast_and_validate,
    number,
    typed,
)

DECODE_MESSAGES = f"""
SELECT * EXCLUDE (topic, sent_at) REPLACE ({expand_template(f"{number('@')} AS @", ["hour", *MEASURES])})
FROM {RECORDS}
"""

CONFORM_READINGS = (
    f"SELECT record_id, {FIELD_LIST}, time FROM {conformed('wire_readings')}"
)

_N_PRESENT = " + ".join(f"({typed(name)} IS NOT NULL)::INTEGER" for name in FIELDS)

QUARANTINE_READINGS = f"""
SELECT record_id, reason, n_present, {FIELD_LIST}
FROM (
    SELECT *, {_N_PRESENT} AS n_present,
        CASE WHEN n_present < 5 THEN 'sparse'
            WHEN {typed("id")} IS NULL THEN 'no_id'
            WHEN {typed("date")} IS NULL THEN 'no_date'
            WHEN {typed("hour")} IS NULL THEN 'no_hour' END AS reason
    FROM wire_readings)
WHERE reason IS NOT NULL
"""

INGEST_FUNNEL = f"""
SELECT m.topic, m.sent_at::DATE AS sent_date, count(DISTINCT m.message_id) AS n_messages,
    count(DISTINCT m.message_id) FILTER (undecodable) AS n_undecodable,
    count(pos) AS n_records,
    count(*) FILTER (n_present < 5) AS n_sparse,
    count(*) FILTER (n_present >= 5 AND NOT has_keys) AS n_keyless,
    count(*) FILTER (n_present >= 5 AND has_keys) AS n_kept,
    count(*) FILTER (n_present >= 5 AND has_keys AND time IS NULL) AS n_no_time
FROM (SELECT message_id, topic, sent_at, elements IS NULL AS undecodable FROM {MESSAGES}) m
LEFT JOIN {cast_and_validate(RECORDS)} r ON m.message_id = r.message_id
GROUP BY ALL
"""

MESSAGE_SCHEMA_DRIFT = f"""
SELECT topic, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS n_records, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
    field IN ({expand_template("'@'", FIELDS)}) AS known
FROM (
    SELECT topic, sent_at, unnest(json_keys(element)) AS field,
        unnest(json_type(element, '$.*')) AS kind
    FROM {ELEMENTS})
GROUP BY ALL
"""

_RAW_VALUES = " UNION ALL ".join(
    f"""SELECT received_at, '{name}' AS field, {name} AS raw, {typed(name)} IS NOT NULL AS valid
    FROM wire_readings"""
    for name in FIELDS
)

MISSING_VALUE_PROFILE = f"""
SELECT received_at::DATE AS received_date, field,
    count(*) FILTER (raw IS NULL) AS n_null, count(*) FILTER (raw = '') AS n_empty,
    count(*) FILTER (raw = 'NaN') AS n_nan, count(*) FILTER (raw = '"NaN"') AS n_quoted_nan,
    count(*) FILTER (NOT valid AND raw NOT IN {MISSING_MARKER_LIST}) AS n_unreadable,
    count(*) FILTER (valid) AS n_valid
FROM ({_RAW_VALUES}) GROUP BY ALL
"""

OFFSET_GAPS = """
SELECT topic, partition_no, lag(offset_no) OVER log + 1 AS first_missing,
    offset_no - 1 AS last_missing, offset_no - lag(offset_no) OVER log - 1 AS n_missing,
    lag(sent_at) OVER log AS sent_before, sent_at AS sent_after
FROM topic_messages
WINDOW log AS (PARTITION BY topic, partition_no ORDER BY offset_no, message_id)
QUALIFY n_missing > 0
"""

REPLAY_SKIPPED_MESSAGES = """
SELECT message_id, m.topic, m.partition_no, offset_no,
    count(*) FILTER (from_offset <= offset_no AND offset_no < until_offset) AS n_reads,
    CASE WHEN n_reads > 1 THEN 'repeated' WHEN max(from_offset) > offset_no THEN 'skipped'
        ELSE 'pending' END AS status
FROM topic_messages m
LEFT JOIN (FROM consumed_ranges WHERE committed_at IS NOT NULL AND from_offset < until_offset) r
    ON m.topic = r.topic AND m.partition_no = r.partition_no
GROUP BY message_id, m.topic, m.partition_no, offset_no HAVING n_reads <> 1
"""

CONSUMER_BACKLOG = """
WITH timed AS (
    SELECT topic, sent_at, (
        SELECT min(greatest(committed_at, m.sent_at)) FROM consumed_ranges r
        WHERE r.topic = m.topic AND r.partition_no = m.partition_no AND committed_at IS NOT NULL
            AND from_offset <= offset_no AND offset_no < until_offset) AS done_at,
        date_trunc('hour', sent_at) AS sent_hour
    FROM topic_messages m),
hours AS (
    SELECT topic, sent_hour AS hour_start FROM timed
    UNION SELECT topic, date_trunc('hour', done_at) FROM timed WHERE done_at IS NOT NULL)
SELECT topic, hour_start, count(*) FILTER (sent_hour = hour_start) AS n_sent,
    count(*) FILTER (done_now) AS n_done, count(*) FILTER (waits) AS n_waiting,
    min(sent_at) FILTER (waits) AS oldest_waiting,
    max((epoch_us(done_at) - epoch_us(sent_at)) / 1e6) FILTER (done_now) AS max_delay
FROM (
    SELECT *, date_trunc('hour', done_at) = hour_start AS done_now,
        sent_hour <= hour_start AND coalesce(done_at >= hour_start + INTERVAL 1 HOUR, true) AS waits
    FROM hours JOIN timed USING (topic))
GROUP BY topic, hour_start
"""

ARRIVAL_LATENESS = f"""
SELECT batch_id, count(*) AS n_rows, count(DISTINCT time) AS n_slots,
    count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay > 3600) AS n_late,
    {nearest_rank_quantile("delay", 1, 2)} AS lag_median, {nearest_rank_quantile("delay", 95, 100)} AS lag_p95,
    max(delay) AS lag_max
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us(time + INTERVAL 1 HOUR)) / 1e6 AS delay
    FROM batch_readings)
GROUP BY batch_id
"""
