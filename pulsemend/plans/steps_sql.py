"""DuckDB SQL reference queries for ``plans.steps``."""

from pulsemend.plans.history_sql import SLOTTED_HISTORY
from pulsemend.plans.sql_parts import (
    FIELD_LIST,
    FIELDS,
    LABELS,
    MEASURES,
    MESSAGES,
    READINGS,
    SKEWED_MEASURES,
    nearest_rank_quantile,
    conformed,
    expand_template,
    cast_and_validate,
    null_if_missing,
    repaired,
    unpivot,
    with_statistics,
)

PARSE_MESSAGES = f"""
SELECT message_id, length(text)::INTEGER AS n_chars, len(elements)::INTEGER AS n_records
FROM {MESSAGES}
"""

NORMALIZE_MISSING = f"""
SELECT record_id, {expand_template(f"{null_if_missing('@')} AS @", FIELDS)} FROM wire_readings
"""

CAST_READINGS = (
    f"SELECT record_id, {FIELD_LIST} FROM {cast_and_validate('wire_readings')}"
)

DROP_SPARSE_ROWS = f"{CAST_READINGS} WHERE n_present >= 5"

REQUIRE_KEYS = f"{CAST_READINGS} WHERE has_keys"

EVENT_TIME = (
    f"SELECT record_id, date, hour, time FROM {cast_and_validate('wire_readings')}"
)

CLEAN_READINGS = f"""
SELECT record_id, {FIELD_LIST}, time FROM {repaired(conformed("wire_readings"), "time")}
"""

BATCH_QUARTILES = f"""
SELECT batch_id, measure, count(value) AS n,
    {nearest_rank_quantile("value", 1, 4)} AS q1, {nearest_rank_quantile("value", 3, 4)} AS q3
FROM {unpivot(READINGS, SKEWED_MEASURES, "measure", "value")} GROUP BY batch_id, measure
"""

BATCH_REPAIR_STATISTICS = f"""
SELECT DISTINCT ON (batch_id) batch_id, n_rows, bpm_mean, bpm_stddev,
    {expand_template("@_low, @_high", [*SKEWED_MEASURES, "bpm"])}, {expand_template("@_fill", [*MEASURES, *LABELS])}
FROM {with_statistics(READINGS, "batch_id")}
"""

CATEGORY_COUNTS = f"""
SELECT batch_id, field, label, count(*) AS n_rows
FROM {unpivot(READINGS, LABELS, "field", "label")} GROUP BY batch_id, field, label
"""

PROJECT_READINGS = f"SELECT slot, {FIELD_LIST} FROM {SLOTTED_HISTORY}"
