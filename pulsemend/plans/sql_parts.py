"""DuckDB SQL fragments shared by the ``*_sql`` modules.

These implement the rules independently and import nothing from the operators, so a bug in one
implementation does not carry over to the other.
"""

from __future__ import annotations

from collections.abc import Iterable

FIELDS = "id temperature date hour calories distance bpm steps age gender bmi".split()
MEASURES = "temperature calories distance bpm steps".split()
SKEWED_MEASURES = "calories distance steps".split()
LABELS = "age gender bmi".split()

FIELD_LIST = ", ".join(FIELDS)
MISSING_MARKER_LIST = """('', 'NaN', '"NaN"')"""


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template for each name, substituting it for every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def finite_or_null(expr: str) -> str:
    """Cast to double, converting NaN and infinities to null."""
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def null_if_missing(expr: str) -> str:
    """Convert missing-value markers to null."""
    return f"CASE WHEN {expr} NOT IN {MISSING_MARKER_LIST} THEN {expr} END"


def number(expr: str) -> str:
    """Parse a decimal string as a finite double, or null if invalid."""
    decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = finite_or_null(f"TRY_CAST({expr} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{decimal_pattern}') THEN {value} END"


def day(expr: str) -> str:
    """Parse the ISO date at the start of a string, or null if invalid."""
    date_pattern = r"^\d{4}-\d\d-\d\d([ T]|$)"
    return f"""CASE WHEN regexp_matches({expr}, '{date_pattern}') AND {expr} NOT LIKE '0000%'
        THEN TRY_CAST(left({expr}, 10) AS DATE) END"""


def timestamp_at_hour(date: str, whole_hour: str) -> str:
    """Combine a date and a whole hour into a timestamp, or null if the hour is outside 0-23."""
    return f"""CASE WHEN {whole_hour} BETWEEN 0 AND 23
        THEN ({date})::TIMESTAMP + to_hours(TRY_CAST({whole_hour} AS INTEGER)) END"""


def nearest_rank_quantile(column: str, numerator: int, denominator: int) -> str:
    """Build an aggregate for the value at ascending rank ``ceil(n * numerator / denominator)``."""
    rank = f"(count({column}) * {numerator} + {denominator - 1}) // {denominator}"
    return f"list_sort(list({column}), 'ASC', 'NULLS LAST')[{rank}]"


def typed(name: str) -> str:
    """Cast one of the eleven raw string fields to its target type."""
    if name == "date":
        return day(name)
    if name == "steps":
        return f"TRY_CAST(trunc({number(name)}) AS INTEGER)"
    return number(name) if name in ("hour", *MEASURES) else null_if_missing(name)


def cast_and_validate(relation: str, overrides: dict[str, str] | None = None) -> str:
    """Cast raw string records and add ``n_present``, ``has_keys`` and ``time``."""
    field_exprs = {name: typed(name) for name in FIELDS} | (overrides or {})
    replacements = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    return f"""(
        SELECT *, {expand_template("(@ IS NOT NULL)::INTEGER", FIELDS, " + ")} AS n_present,
            id IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL AS has_keys,
            {timestamp_at_hour("date", "floor(hour)")} AS time
        FROM (SELECT * REPLACE ({replacements}) FROM {relation}))"""


def conformed(relation: str, overrides: dict[str, str] | None = None) -> str:
    """Cast records, add ``time``, and keep those with all keys and five or more non-null fields."""
    return f"""(SELECT * EXCLUDE (n_present, has_keys) FROM {cast_and_validate(relation, overrides)}
        WHERE n_present >= 5 AND has_keys)"""


def normalize_nulls(relation: str) -> str:
    """Convert non-finite measures and missing-label markers in typed readings to null."""
    measures = expand_template(f"{finite_or_null('@')} AS @", MEASURES)
    labels = expand_template(f"{null_if_missing('@')} AS @", LABELS)
    return f"(SELECT * REPLACE ({measures}, {labels}) FROM {relation})"


def unpivot(
    relation: str, columns: Iterable[str], name_column: str, value_column: str
) -> str:
    """Unpivot ``columns`` into name/value rows, retaining all original columns."""
    select_template = (
        f"SELECT *, '@' AS {name_column}, @ AS {value_column} FROM stacked_rows"
    )
    return f"(WITH stacked_rows AS (FROM {relation}) {expand_template(select_template, columns, ' UNION ALL ')})"


def with_statistics(
    relation: str, key: str, default_age: str = "<30", include_nulls: bool = False
) -> str:
    """Add outlier fences and fill values per ``key``. Missing values must already be null."""

    def join_top_label(label: str, order_by: str) -> str:
        candidate_filter = "true" if include_nulls else f"{label} IS NOT NULL"
        return f"""LEFT JOIN (
            SELECT {key} AS {label}_key, {label} AS {label}_pick FROM given WHERE {candidate_filter}
            GROUP BY {key}, {label}
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1
        ) ON {key} IS NOT DISTINCT FROM {label}_key"""

    quartiles = expand_template(
        f"{nearest_rank_quantile('@', 1, 4)}::DOUBLE AS @_q1, {nearest_rank_quantile('@', 3, 4)} AS @_q3",
        SKEWED_MEASURES,
    )
    fence_template = (
        "@_q1 - 3 * (@_q3 - @_q1) AS @_low, @_q3 + 3 * (@_q3 - @_q1) AS @_high"
    )
    cap_template = "CASE WHEN @ > @_high THEN @_high WHEN @ < @_low THEN @_low ELSE @ END AS @_capped"
    return f"""(
        WITH given AS MATERIALIZED (FROM {relation}),
        fences AS (
            SELECT *, {expand_template(fence_template, SKEWED_MEASURES)},
                bpm_mean - 3 * bpm_stddev AS bpm_low, bpm_mean + 3 * bpm_stddev AS bpm_high
            FROM (
                SELECT {key} AS fence_key, count(*) AS n_rows, {quartiles},
                    avg(bpm) AS bpm_mean, stddev_samp(bpm) AS bpm_stddev
                FROM given GROUP BY {key})),
        capped AS (
            SELECT *, temperature AS temperature_capped, {expand_template(cap_template, [*SKEWED_MEASURES, "bpm"])}
            FROM given JOIN fences ON {key} IS NOT DISTINCT FROM fence_key)
        SELECT *,
            {expand_template(f"coalesce(avg(@_capped) OVER (PARTITION BY {key}), 0) AS @_fill", MEASURES)},
            coalesce(age_pick, '{default_age}') AS age_fill,
            coalesce(gender_pick, 'MALE') AS gender_fill, bmi_pick AS bmi_fill
        FROM capped
        {join_top_label("age", "count(*) DESC, age NULLS LAST")}
        {join_top_label("gender", "count(*) DESC, gender NULLS LAST")}
        {join_top_label("bmi", f"md5(concat_ws('|', '0', {key}::VARCHAR, bmi))")})"""


def repaired(
    relation: str, key: str, default_age: str = "<30", include_nulls: bool = False
) -> str:
    """Repair readings per ``key``, keeping the original measures as ``raw_<measure>``."""
    return f"""(
        SELECT * REPLACE ({expand_template("coalesce(@_capped, @_fill) AS @", MEASURES)},
            {expand_template("coalesce(@, @_fill) AS @", LABELS)}), {expand_template("s.@ AS raw_@", MEASURES)}
        FROM {with_statistics(relation, key, default_age, include_nulls)} s)"""


READINGS = normalize_nulls("batch_readings")
DOCUMENTS = normalize_nulls("stored_readings")
SLOT = timestamp_at_hour(day("date"), "trunc(hour)")

# Every message with its text and, if it is decodable, the list of its elements.
MESSAGES = """(
    SELECT *, CASE
        WHEN len(list_filter(parts, lambda p: json_type(p) NOT IN ('OBJECT', 'NULL'))) = 0
        THEN parts END AS elements
    FROM (
        SELECT *, CASE json_type(body) WHEN 'OBJECT' THEN [body]
            WHEN 'ARRAY' THEN json_extract(body, '$[*]') END AS parts
        FROM (SELECT *, TRY(decode(value)) AS text, TRY_CAST(text AS JSON) AS body
            FROM topic_messages)))"""

ELEMENTS = f"""(
    SELECT message_id, topic, sent_at, unnest(range(len(elements)))::INTEGER AS pos,
        unnest(elements) AS element
    FROM {MESSAGES})"""

_RAW_FIELD_TEMPLATE = """CASE WHEN json_extract(element, '$.@')::VARCHAR = 'NaN' THEN '"NaN"'
    ELSE json_extract_string(element, '$.@') END AS @"""

RECORDS = f"(SELECT message_id, topic, sent_at, pos, {expand_template(_RAW_FIELD_TEMPLATE, FIELDS)} FROM {ELEMENTS})"
