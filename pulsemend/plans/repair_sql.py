"""DuckDB SQL reference queries for ``plans.repair``."""

from pulsemend.plans.sql_parts import (
    DOCUMENTS,
    FIELD_LIST,
    LABELS,
    MEASURES,
    READINGS,
    SKEWED_MEASURES,
    nearest_rank_quantile,
    conformed,
    expand_template,
    repaired,
    unpivot,
    with_statistics,
)

_MEASURE_VALUES = unpivot(READINGS, MEASURES, "measure", "value")
_READINGS_WITH_NULL_ROW = (
    f"(FROM {READINGS} UNION ALL BY NAME SELECT NULL AS reading_id)"
)
_REPAIRED_BY_BATCH = repaired(READINGS, "batch_id")
_REPAIRED_VALUES_BY_BATCH = unpivot(_REPAIRED_BY_BATCH, MEASURES, "measure", "value")

REPAIR_BATCHES = (
    f"SELECT reading_id, batch_id, {FIELD_LIST}, time FROM {_REPAIRED_BY_BATCH}"
)

BACKFILL_CLEAN_BY_DAY = f"""
SELECT record_id, {FIELD_LIST}, time
FROM {repaired(conformed("(SELECT DISTINCT ON (record_id) * FROM wire_readings)"), "date")}
"""

REPAIR_PER_SUBJECT = (
    f"SELECT reading_id, {FIELD_LIST}, time FROM {repaired(READINGS, 'id')}"
)

REPAIR_AUDIT_LOG = f"""
SELECT reading_id, measure, earlier.batch_id,
    CASE WHEN earlier.value IS NULL THEN 'fill' WHEN later.value < earlier.value THEN 'cap_high'
        ELSE 'cap_low' END AS action,
    earlier.value AS old_value, later.value AS new_value
FROM {_MEASURE_VALUES} earlier JOIN {_REPAIRED_VALUES_BY_BATCH} later USING (reading_id, measure)
WHERE earlier.value IS NULL OR abs(later.value - earlier.value) > 0.000001
"""

REPAIR_SCOPE_COMPARISON = f"""
SELECT date, measure, count(*) AS n_rows, count(*) FILTER (difference > 0) AS n_differ,
    avg(difference) AS mean_diff, max(difference) AS max_diff
FROM (
    SELECT a.date, measure,
        CASE WHEN abs(a.value - b.value) > 0.000001 THEN abs(a.value - b.value) ELSE 0 END
            AS difference
    FROM {_REPAIRED_VALUES_BY_BATCH} a
    JOIN {unpivot(repaired(READINGS, "time"), MEASURES, "measure", "value")} b
        USING (reading_id, measure))
GROUP BY date, measure
"""

BATCH_PROFILE = f"""
WITH bands AS (
    SELECT batch_id, first(bmi ORDER BY n DESC, bmi) AS top, list(bmi ORDER BY bmi) AS domain
    FROM (SELECT batch_id, bmi, count(*) AS n FROM {READINGS} WHERE bmi IS NOT NULL GROUP BY ALL)
    GROUP BY batch_id)
SELECT DISTINCT ON (batch_id) batch_id, n_rows, {expand_template("@_fill AS @_mean", MEASURES)}, bpm_stddev,
    age_fill AS age_mode, gender_fill AS gender_mode, coalesce(top, '<30') AS bmi_mode,
    coalesce(domain, []) AS bmi_values
FROM {with_statistics(READINGS, "batch_id")} LEFT JOIN bands USING (batch_id)
"""

QUARTILE_FENCES = f"""
WITH scoped AS (
    SELECT unnest([date::VARCHAR, 'all']) AS scope, measure, value
    FROM {unpivot(_READINGS_WITH_NULL_ROW, SKEWED_MEASURES, "measure", "value")}),
fences AS (
    SELECT scope, measure, count(value) AS n,
        {nearest_rank_quantile("value", 1, 4)} AS q1, {nearest_rank_quantile("value", 3, 4)} AS q3,
        q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
    FROM scoped GROUP BY scope, measure)
SELECT fences.*, count(*) FILTER (value < low_fence) AS n_low,
    count(*) FILTER (value > high_fence) AS n_high
FROM fences JOIN scoped USING (scope, measure) GROUP BY ALL
"""

CAP_IQR = f"""
SELECT reading_id, time, {expand_template("@_capped AS @", SKEWED_MEASURES)} FROM {with_statistics(READINGS, "time")}
"""

CAP_SIGMA = f"""
SELECT reading_id,
    CASE WHEN bpm > cohort_mean + 3 * cohort_stddev THEN cohort_mean + 3 * cohort_stddev
        WHEN bpm < cohort_mean - 3 * cohort_stddev THEN cohort_mean - 3 * cohort_stddev
        ELSE bpm END AS bpm,
    cohort_mean, cohort_stddev
FROM (
    SELECT *, avg(bpm) OVER cohort AS cohort_mean, stddev_samp(bpm) OVER cohort AS cohort_stddev
    FROM {READINGS} WINDOW cohort AS (PARTITION BY age, gender))
"""

FILL_MEAN = f"""
SELECT reading_id, {expand_template("coalesce(r.@, avg(r.@) OVER (PARTITION BY time), 0) AS @", MEASURES)},
    {expand_template("(r.@ IS NULL)::INTEGER", MEASURES, " + ")} AS n_filled
FROM {READINGS} r
"""

FILL_MODE = f"""
SELECT reading_id, coalesce(r.age, age_fill) AS age, coalesce(r.gender, gender_fill) AS gender,
    r.age IS NULL AS age_filled, r.gender IS NULL AS gender_filled
FROM {with_statistics(READINGS, "date")} r
"""

FILL_RANDOM_CATEGORY = f"""
SELECT reading_id, time, coalesce(r.bmi, bmi_fill) AS bmi,
    r.bmi IS NULL AND bmi_fill IS NOT NULL AS was_filled,
    count(DISTINCT r.bmi) OVER (PARTITION BY time) AS n_candidates
FROM {with_statistics(READINGS, "time")} r
"""

_NEAREST_LABEL = """coalesce(last_value(@ IGNORE NULLS) OVER up_to_here,
    first_value(@ IGNORE NULLS) OVER from_here) AS nearest_@"""

FILL_LABELS_FROM_SUBJECT = f"""
SELECT reading_id, id, {expand_template("nearest_@ AS @", LABELS)},
    {expand_template("(r.@ IS NULL AND nearest_@ IS NOT NULL)::INTEGER", LABELS, " + ")} AS n_filled
FROM (
    SELECT *, {expand_template(_NEAREST_LABEL, LABELS)} FROM {READINGS}
    WINDOW up_to_here AS (PARTITION BY id ORDER BY date, hour, reading_id),
        from_here AS (PARTITION BY id ORDER BY date, hour, reading_id
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) r
"""

CATEGORY_FREQUENCIES = f"""
SELECT date, field,
    row_number() OVER (PARTITION BY date, field ORDER BY count(*) DESC, label NULLS LAST)
        AS freq_rank,
    label, count(*) AS n_rows, count(DISTINCT id) AS n_subjects,
    count(*) / sum(count(*)) OVER (PARTITION BY date, field) AS share
FROM {unpivot(READINGS, LABELS, "field", "label")} GROUP BY date, field, label
"""

FILL_BY_INTERPOLATION = f"""
WITH points AS (
    SELECT id, date_trunc('hour', time) AS time, avg(bpm) AS bpm FROM {READINGS}
    WHERE time IS NOT NULL AND bpm IS NOT NULL GROUP BY 1, 2),
legs AS (
    SELECT *, lead(bpm) OVER series AS next_bpm,
        date_diff('hour', time, lead(time) OVER series) AS span
    FROM points WINDOW series AS (PARTITION BY id ORDER BY time))
SELECT id, time, bpm, false AS interpolated FROM points
UNION ALL
SELECT id, time + to_hours(step), bpm + (next_bpm - bpm) * step / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM legs WHERE span BETWEEN 2 AND 6)
"""

_SCOPES = {"batch": "batch_id", "subject": "id", "subject_hour": "id, floor(hour)"}
_LEAVE_ONE_OUT_ERRORS = " UNION ALL ".join(
    f"""SELECT measure, '{scope}' AS scope, value - avg(value) OVER (PARTITION BY measure, {keys}
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS miss
    FROM {unpivot(_READINGS_WITH_NULL_ROW, MEASURES, "measure", "value")}"""
    for scope, keys in _SCOPES.items()
)

FILL_METHOD_BACKTEST = f"""
SELECT measure, scope, count(miss) AS n_scored, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM ({_LEAVE_ONE_OUT_ERRORS}) GROUP BY measure, scope
"""

TRAILING_BPM_OUTLIERS = f"""
SELECT reading_id, id, time, bpm, count(*) OVER baseline AS n_baseline,
    avg(bpm) OVER baseline AS baseline_mean, stddev_samp(bpm) OVER baseline AS baseline_stddev
FROM {READINGS} WHERE time IS NOT NULL AND bpm IS NOT NULL
WINDOW baseline AS (PARTITION BY id ORDER BY time
    RANGE BETWEEN INTERVAL 72 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY n_baseline >= 11 AND abs(bpm - baseline_mean) > 3 * baseline_stddev + 0.000001
"""

DISTRIBUTION_DRIFT = f"""
WITH fresh AS (SELECT date, measure, value FROM {_MEASURE_VALUES}),
pooled AS (
    SELECT date, measure, value, value AS of_day, NULL AS of_baseline FROM fresh
    UNION ALL
    SELECT days.date, measure, value, NULL, value
    FROM (SELECT DISTINCT date, measure FROM fresh) days
    JOIN {unpivot(DOCUMENTS, MEASURES, "measure", "value")} USING (measure)),
shares AS (
    SELECT *, count(of_day) OVER up_to / nullif(count(of_day) OVER whole, 0)
        - count(of_baseline) OVER up_to / nullif(count(of_baseline) OVER whole, 0) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY date, measure),
        up_to AS (PARTITION BY date, measure ORDER BY value))
SELECT date, measure, count(of_day) AS n_day, count(of_baseline) AS n_baseline,
    max(abs(gap)) AS ks_distance
FROM shares GROUP BY date, measure
"""

MEASURE_CORRELATIONS = f"WITH fixed AS MATERIALIZED (FROM {_REPAIRED_BY_BATCH})" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(raw_{a} + raw_{b}) AS n_pairs,
        nullif(corr(raw_{a}, raw_{b}), 'NaN') AS corr_raw,
        nullif(corr({a}, {b}), 'NaN') AS corr_repaired
    FROM fixed""" for a in MEASURES for b in MEASURES if a < b
)
