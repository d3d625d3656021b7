"""DuckDB SQL reference queries for ``plans.history``."""

from pulsemend.plans.sql_parts import (
    FIELD_LIST,
    FIELDS,
    MEASURES,
    SLOT,
    conformed,
    expand_template,
    number,
    repaired,
)
from pulsemend.schema import EXPORT_COLUMNS

_EXPORT_TABLES = ("export_lines", "mixed_export_lines")
_CELL_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

# Split a CSV line into a list of unquoted cells.
_UNQUOTED_CELLS = f"""list_transform(
    regexp_extract_all(line || ',', '{_CELL_PATTERN},', 1),
    lambda c: CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END)"""

# Parse each well-formed data line into cells, converting missing-value markers to null.
_CELLS = f"""(
    SELECT list_transform({_UNQUOTED_CELLS},
        lambda c: CASE WHEN c NOT IN ('', 'NaN', 'NA') THEN c END) AS cells
    FROM export_lines
    WHERE line NOT LIKE ',id,%' AND regexp_full_match(line || ',', '({_CELL_PATTERN},){{20}}'))"""

_CAST_TEMPLATES = {
    "string": "@",
    "double": number("@"),
    "bigint": r"CASE WHEN regexp_full_match(@, '[+-]?\d+') THEN TRY_CAST(@ AS BIGINT) END",
    "boolean": "CASE @ WHEN 'True' THEN true WHEN 'False' THEN false END",
}

_TYPED_CELLS = ", ".join(
    f"{expand_template(_CAST_TEMPLATES[dtype], [f'cells[{position}]'])} AS {name}"
    for position, (name, dtype) in enumerate(EXPORT_COLUMNS.items(), start=1)
)

CSV_SCAN = f"SELECT {_TYPED_CELLS} FROM {_CELLS}"

CSV_SCAN_BY_HEADER = f"""
WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '({_CELL_PATTERN},)+') THEN {_UNQUOTED_CELLS} END AS cells
    FROM (
        SELECT * REPLACE (CASE WHEN line[1] = chr(65279) THEN line[2:] ELSE line END AS line)
        FROM ({expand_template("SELECT '@' AS source_table, * FROM @", _EXPORT_TABLES, " UNION ALL ")}))
    WHERE line <> ''),
headers AS (
    SELECT source_table, file_name, line AS header, list_reduce(
        list_transform(cells, lambda c, i: [CASE c WHEN '' THEN 'Unnamed: ' || i - 1 ELSE c END]),
        lambda taken, own: list_append(taken, list_filter(
            own || list_transform(range(1, len(taken) + 1), lambda n: own[1] || '.' || n),
            lambda name: NOT list_contains(taken, name))[1])) AS names
    FROM lines QUALIFY line_id = min(line_id) OVER (PARTITION BY source_table, file_name)),
filled AS (
    SELECT *, {expand_template(_CAST_TEMPLATES["bigint"], ["cell"])} AS whole, {number("cell")} AS number,
        {expand_template(_CAST_TEMPLATES["boolean"], ["cell"])} AS flag
    FROM (
        SELECT source_table, line_id, unnest(names) AS column_name, unnest(cells) AS cell
        FROM lines JOIN headers USING (source_table, file_name)
        WHERE line <> header AND len(cells) = len(names))
    WHERE cell NOT IN ('', 'NaN', 'NA'))
SELECT source_table, line_id, column_name, if(kind = 1, whole, NULL) AS bigint_value,
    if(kind = 2, number, NULL) AS double_value, if(kind = 3, flag, NULL) AS boolean_value,
    if(kind = 4, cell, NULL) AS string_value
FROM (
    SELECT *, CASE count(*) OVER named WHEN count(whole) OVER named THEN 1
        WHEN count(number) OVER named THEN 2 WHEN count(flag) OVER named THEN 3 ELSE 4 END AS kind
    FROM filled WINDOW named AS (PARTITION BY source_table, column_name))
"""

CSV_INFER_TYPES = f"""
SELECT pos, column_name, count(cell) AS n_filled, count({number("cell")}) AS n_numeric,
    CASE n_filled WHEN 0 THEN 'empty'
        WHEN count({expand_template(_CAST_TEMPLATES["bigint"], ["cell"])}) THEN 'bigint'
        WHEN n_numeric THEN 'double'
        WHEN count({expand_template(_CAST_TEMPLATES["boolean"], ["cell"])}) THEN 'boolean'
        ELSE 'string' END AS inferred_type
FROM (
    SELECT unnest(range(20))::INTEGER AS pos,
        unnest([{expand_template("'@'", EXPORT_COLUMNS)}]) AS column_name)
LEFT JOIN (SELECT unnest(range(20)) AS place, unnest(cells) AS cell FROM {_CELLS}) ON pos = place
GROUP BY pos, column_name
"""

PUBLISH_HISTORY_MESSAGES = f"""
WITH slotted AS MATERIALIZED (SELECT {SLOT} AS slot, {FIELD_LIST} FROM ({CSV_SCAN}))
SELECT * REPLACE (hour(slot)::INTEGER AS hour) FROM slotted
WHERE slot >= (SELECT min(slot) FROM slotted WHERE calories IS NOT NULL)
"""

_PUBLISHED_TEXT = f"(SELECT {expand_template('@::VARCHAR AS @', FIELDS)} FROM ({PUBLISH_HISTORY_MESSAGES}))"

HISTORY_TO_STORE = (
    f"SELECT {FIELD_LIST}, time FROM {repaired(conformed(_PUBLISHED_TEXT), 'time')}"
)

_IS_FILLED = {
    name: (
        f"coalesce(NOT isnan({name}), false)"
        if dtype == "double"
        else f"{name} IS NOT NULL"
    )
    for name, dtype in EXPORT_COLUMNS.items()
    if name != "row_index"
}

_FILLED_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER ({predicate}) AS n_filled
    FROM history_rows"""
    for name, predicate in _IS_FILLED.items()
)

DROP_SPARSE_COLUMNS = f"""
SELECT *, 10 * n_filled >= 3 * n_rows AS kept, column_name IN ({expand_template("'@'", FIELDS)}) AS required
FROM ({_FILLED_COUNTS})
"""

_PRESENCE_PATTERN = " || ".join(
    f"({_IS_FILLED[name]})::INTEGER::VARCHAR" for name in FIELDS
)

MISSING_FIELD_PATTERNS = f"""
SELECT pattern, length(replace(pattern, '0', ''))::INTEGER AS n_present, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER () AS share, count(DISTINCT id) AS n_subjects,
    n_present >= 5 AND pattern LIKE '1_11%' AS passes
FROM (SELECT id, {_PRESENCE_PATTERN} AS pattern FROM history_rows) GROUP BY pattern
"""

# All history rows with their slot and the eleven reading fields, with NaN converted to null.
SLOTTED_HISTORY = f"""(
    SELECT * REPLACE ({expand_template("CASE WHEN NOT isnan(@) THEN @ END AS @", ["hour", *MEASURES])})
    FROM (SELECT row_index, {SLOT} AS slot, {FIELD_LIST} FROM history_rows))"""

TRIM_LEAD_IN = f"""
SELECT * FROM {SLOTTED_HISTORY} QUALIFY slot >= min(slot) FILTER (calories IS NOT NULL) OVER ()
"""

TRIM_LEAD_IN_PER_SUBJECT = f"""
SELECT id, min(slot) AS first_slot, cutoff, count(*) FILTER (slot >= cutoff) AS n_kept,
    count(*) - n_kept AS n_trimmed
FROM (
    SELECT *, min(slot) FILTER (calories IS NOT NULL) OVER (PARTITION BY id) AS cutoff
    FROM {SLOTTED_HISTORY} WHERE slot IS NOT NULL AND id IS NOT NULL)
GROUP BY id, cutoff
"""

SORT_CHRONOLOGICAL = f"""
SELECT row_index, row_number() OVER (ORDER BY slot NULLS LAST, row_index) AS seq_no, slot, id
FROM {SLOTTED_HISTORY}
"""

HOUR_SLOT_COVERAGE = f"""
SELECT slot, row_number() OVER (ORDER BY slot) AS slot_no, count(*) AS n_rows,
    count(DISTINCT id) AS n_subjects, count(DISTINCT id) FILTER (slot = debut) AS n_new_subjects,
    coalesce(date_diff('hour', lag(slot) OVER (ORDER BY slot), slot) - 1, 0) AS empty_hours_before
FROM (
    SELECT *, min(slot) OVER (PARTITION BY id) AS debut FROM {SLOTTED_HISTORY}
    WHERE slot IS NOT NULL)
GROUP BY slot
"""
