"""DuckDB SQL reference queries for ``plans.store``."""

from pulsemend.plans.sql_parts import (
    DOCUMENTS,
    LABELS,
    MEASURES,
    READINGS,
    timestamp_at_hour,
    nearest_rank_quantile,
    expand_template,
    finite_or_null,
    unpivot,
)

_EXPECTED_TIME = timestamp_at_hour("date", "floor(hour)")
_NORMALIZED_DOCUMENTS = (
    f"(SELECT * REPLACE (if(age = 'less30', '<30', age) AS age) FROM {DOCUMENTS})"
)
_IS_LATEST = (
    "row_number() OVER (PARTITION BY @ ORDER BY stored_at DESC, doc_id DESC) = 1"
)

STORE_COMPACT_DUPLICATES = f"""
SELECT doc_id, id, date, hour, stored_at, min(stored_at) OVER copies AS first_stored_at,
    count(*) OVER copies AS n_copies
FROM stored_readings WINDOW copies AS (PARTITION BY id, date, hour)
QUALIFY {expand_template(_IS_LATEST, ["id, date, hour"])}
"""

STORE_MIGRATE_VARIANTS = f"""
SELECT later.*, {expand_template("earlier.@ IS DISTINCT FROM later.@", [*LABELS, "time"], " OR ")} AS changed
FROM (SELECT doc_id, age, gender, bmi, {_EXPECTED_TIME} AS time FROM {_NORMALIZED_DOCUMENTS}) later
JOIN stored_readings earlier USING (doc_id)
"""

_RULE_RESULTS = f"""(
    SELECT doc_id, date, {expand_template("@ IS NULL", MEASURES, " OR ")} AS measure_missing,
        {expand_template("@ IS NULL", LABELS, " OR ")} AS label_missing, time IS NULL AS time_missing,
        time IS NOT NULL AND time IS DISTINCT FROM {_EXPECTED_TIME} AS time_mismatch,
        count(*) OVER (PARTITION BY id, date, hour) > 1 AS repeated
    FROM {DOCUMENTS})"""
_RULE_NAMES = [
    "measure_missing",
    "label_missing",
    "time_missing",
    "time_mismatch",
    "repeated",
]

STORE_VALIDATE = f"""
SELECT date, rule, count(*) AS n_docs, count(*) FILTER (failed) AS n_failed,
    min(doc_id) FILTER (failed) AS first_doc_id
FROM {unpivot(_RULE_RESULTS, _RULE_NAMES, "rule", "failed")} GROUP BY date, rule
"""

RECONCILE_FEED_WITH_STORE = """
SELECT date, coalesce(sum(fed), 0)::BIGINT AS n_feed_rows,
    coalesce(sum(held), 0)::BIGINT AS n_store_rows, count(fed + held) AS n_both,
    count(*) FILTER (held IS NULL) AS n_feed_only, count(*) FILTER (fed IS NULL) AS n_store_only,
    sum(greatest(held - fed, 0))::BIGINT AS n_surplus
FROM (SELECT id, date, hour, count(*) AS fed FROM batch_readings GROUP BY ALL)
FULL JOIN (SELECT id, date, hour, count(*) AS held FROM stored_readings GROUP BY ALL)
    USING (id, date, hour)
GROUP BY date
"""

KEYED_TABLE_UPSERT = f"""
WITH held AS (FROM stored_readings WHERE time IS NOT NULL QUALIFY {expand_template(_IS_LATEST, ["id, time"])}),
fed AS (
    FROM batch_readings WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY batch_id DESC, reading_id DESC) = 1)
SELECT id, time, {expand_template(f"{finite_or_null('if(reading_id IS NULL, held.@, fed.@)')} AS @", MEASURES)},
    {expand_template("if(reading_id IS NULL, held.@, fed.@) AS @", LABELS)},
    CASE WHEN reading_id IS NULL THEN 'kept' WHEN doc_id IS NULL THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM held FULL JOIN fed USING (id, time)
"""

_DOCUMENTS_AND_READINGS = f"(FROM {DOCUMENTS} UNION ALL BY NAME FROM {READINGS})"

DAILY_ROLLUP_MERGE = f"""
SELECT date, measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS minimum, max(value) AS maximum
FROM {unpivot(_DOCUMENTS_AND_READINGS, MEASURES, "measure", "value")}
WHERE value IS NOT NULL GROUP BY date, measure
"""

SUBJECT_LABEL_HISTORY = f"""
WITH days AS (
    SELECT id, field, date, label FROM {unpivot(_NORMALIZED_DOCUMENTS, LABELS, "field", "label")}
    WHERE label IS NOT NULL GROUP BY id, field, date, label
    QUALIFY row_number() OVER (PARTITION BY id, field, date ORDER BY count(*) DESC, label) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY id, field ORDER BY date)
        - row_number() OVER (PARTITION BY id, field, label ORDER BY date) AS run
    FROM days)
SELECT id, field, min(date) AS valid_from,
    lead(min(date)) OVER (PARTITION BY id, field ORDER BY min(date)) AS valid_to,
    label, count(*) AS n_days
FROM runs GROUP BY id, field, label, run
"""

DAILY_SUBJECT_SUMMARY = f"""
SELECT *,
    avg(steps_total) OVER (PARTITION BY id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
        AS steps_week_mean,
    CASE WHEN steps_total IS NOT NULL THEN
        rank() OVER (PARTITION BY date ORDER BY round(steps_total, 3) DESC NULLS LAST) END
        AS steps_rank
FROM (
    SELECT id, date, count(*) AS n_readings, sum(steps) AS steps_total,
        sum(distance) AS distance_total, sum(calories) AS calories_total, avg(bpm) AS bpm_mean,
        max(bpm) AS bpm_max, avg(temperature) AS temperature_mean
    FROM (FROM {DOCUMENTS} QUALIFY {expand_template(_IS_LATEST, ["id, date, hour"])}) GROUP BY id, date)
"""

COHORT_CUBE = f"""
SELECT grouping(d.age, d.gender, d.bmi)::INTEGER AS level,
    {expand_template("coalesce(d.@, 'all') AS @", LABELS)}, count(*) AS n_docs,
    count(DISTINCT id) AS n_subjects, {expand_template("avg(@) AS @_mean", MEASURES)}
FROM (SELECT * REPLACE ({expand_template("coalesce(@, 'unknown') AS @", LABELS)}) FROM {_NORMALIZED_DOCUMENTS}) d
GROUP BY CUBE (d.age, d.gender, d.bmi) HAVING n_docs > 0
"""

WEEKDAY_HOUR_PROFILE = f"""
SELECT isodow(date)::INTEGER AS weekday, floor(hour)::INTEGER AS hour_of_day, count(*) AS n_docs,
    avg(steps) AS steps_mean, avg(calories) AS calories_mean,
    avg((steps > 0)::INTEGER) AS active_share, {nearest_rank_quantile("bpm", 1, 4)} AS bpm_q1,
    {nearest_rank_quantile("bpm", 1, 2)} AS bpm_median, {nearest_rank_quantile("bpm", 3, 4)} AS bpm_q3
FROM {DOCUMENTS} WHERE floor(hour) BETWEEN 0 AND 23 GROUP BY 1, 2
"""
