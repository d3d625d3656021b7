"""DuckDB SQL reference queries for ``plans.cleaning``."""

from pulsemend.plans.sql_parts import (
    FIELD_LIST,
    LABELS,
    MEASURES,
    MESSAGES,
    RECORDS,
    conformed,
    expand_template,
    repaired,
)

STREAM_CLEAN_TO_STORE = f"""
SELECT message_id, pos, {FIELD_LIST}, time FROM {repaired(conformed(RECORDS), "message_id")}
"""

_BLANK_ONLY_OVERRIDES = {"id": "id"} | {name: f"nullif({name}, '')" for name in LABELS}

STREAM_CLEAN_BLANK_LABELS = f"""
SELECT message_id, pos, {FIELD_LIST}, time
FROM {repaired(conformed(RECORDS, _BLANK_ONLY_OVERRIDES), "message_id", "less30", True)}
"""

STREAM_RESUME_AFTER_STOP = f"""
SELECT message_id, count(*) AS n_rows, {expand_template("sum(@) AS @_sum", MEASURES)}
FROM ({STREAM_CLEAN_TO_STORE}) GROUP BY message_id
"""

STREAM_APPEND_CONFORMED = (
    f"SELECT message_id, pos, {FIELD_LIST}, time FROM {conformed(RECORDS)}"
)

STREAM_ARCHIVE_TOPICS = """
SELECT topic, sent_at::DATE AS sent_date, count(*) AS n_messages,
    count(*) - count(value) AS n_null, count(DISTINCT value) AS n_payloads,
    sum(coalesce(octet_length(value), 0))::BIGINT AS n_bytes,
    max(coalesce(octet_length(value), 0)) AS max_bytes
FROM topic_messages GROUP BY ALL
"""

DEAD_LETTER_MESSAGES = f"""
SELECT message_id, topic, partition_no, offset_no,
    CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'no_value'
        WHEN text IS NULL THEN 'not_utf8'
        WHEN elements IS NULL THEN 'malformed'
        WHEN len(elements) = 0 THEN 'empty_array'
        ELSE 'no_usable_record' END AS reason,
    coalesce(octet_length(value), 0) AS n_bytes
FROM {MESSAGES} WHERE message_id NOT IN (SELECT message_id FROM {conformed(RECORDS)})
"""

STREAM_FEED_TO_DASHBOARD = f"""
SELECT date, age, gender, count(*) AS n_readings, count(DISTINCT id) AS n_subjects,
    {expand_template("sum(@) AS @_total", ["steps", "distance", "calories"])},
    avg(bpm) AS bpm_mean, avg(temperature) AS temperature_mean, max(bpm) AS bpm_max
FROM (
    FROM ({STREAM_CLEAN_TO_STORE}) JOIN topic_messages USING (message_id)
    QUALIFY row_number() OVER (
        PARTITION BY id, date, hour ORDER BY sent_at DESC, message_id DESC, pos DESC) = 1)
GROUP BY date, age, gender
"""
