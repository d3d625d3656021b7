"""Parse and validate raw string records. All operations are row-wise, so they support streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemend.functions.clock import reading_time
from pulsemend.functions.values import (
    all_not_null,
    count_true,
    finite,
    parse_count,
    parse_day,
    parse_number,
    without_gaps,
)
from pulsemend.operators.shaping import with_columns_no_pushdown
from pulsemend.rules import STANDARD_RULES, CleaningRules
from pulsemend.schema import FIELDS, KEY_FIELDS, LABELS, MEASURES


def cast_field(
    name: str, rules: CleaningRules = STANDARD_RULES, record: Column | None = None
) -> Column:
    """Cast a string field of the row or of ``record``; return null if missing or unparseable."""
    raw = F.col(name) if record is None else record[name]
    if name == "id":
        return without_gaps(raw, rules.id_gaps)
    if name in LABELS:
        return without_gaps(raw, rules.label_gaps)
    if name == "date":
        return parse_day(raw)
    return parse_count(raw) if name == "steps" else parse_number(raw)


def is_valid_record(
    rules: CleaningRules = STANDARD_RULES, record: Column | None = None
) -> Column:
    """Return whether the raw row, or the struct ``record``, passes the filters in ``conform``."""
    present = {name: cast_field(name, rules, record).isNotNull() for name in FIELDS}
    n_required = rules.min_fields - len(KEY_FIELDS)
    n_labels, n_measures = (
        count_true(present[name] for name in names) for names in (LABELS, MEASURES)
    )
    # The labels alone usually meet the threshold, which short-circuits parsing the measures.
    has_min_fields = (n_labels >= n_required) | (n_labels + n_measures >= n_required)
    return present["id"] & present["date"] & present["hour"] & has_min_fields


def cast_fields(records: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Cast the eleven string fields to their target types. Malformed values never raise."""
    return with_columns_no_pushdown(
        records, {name: cast_field(name, rules) for name in FIELDS}
    )


def drop_sparse(
    readings: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Drop readings with too few non-null fields, since most values would have to be imputed."""
    return readings.dropna(thresh=rules.min_fields, subset=list(FIELDS))


def drop_missing_keys(readings: DataFrame) -> DataFrame:
    """Drop readings with a null subject ID, date or hour."""
    return readings.filter(all_not_null(KEY_FIELDS))


def with_time(readings: DataFrame) -> DataFrame:
    """Add ``time``, the start of the reading's hour, or null if the hour is invalid."""
    return readings.withColumn("time", reading_time("date", "hour"))


def conform(records: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Cast raw records, drop invalid ones and add ``time``. Other columns pass through."""
    return with_time(drop_missing_keys(drop_sparse(cast_fields(records, rules), rules)))


def with_validation_result(
    records: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Validate raw records as ``conform`` does, without dropping or modifying them.

    Adds ``typed`` (a struct of the typed fields), ``n_present`` and ``reason``, which is null for
    a valid record or else the first failed check: ``sparse``, ``no_id``, ``no_date``, ``no_hour``.
    """
    fields = F.struct(*[cast_field(name, rules).alias(name) for name in FIELDS])
    typed = F.col("typed")
    n_present = count_true(typed[name].isNotNull() for name in FIELDS)
    reason = F.when(n_present < rules.min_fields, "sparse")
    for name in KEY_FIELDS:
        reason = reason.when(typed[name].isNull(), f"no_{name}")
    typed_df = with_columns_no_pushdown(records, {"typed": fields})
    return typed_df.withColumns({"reason": reason, "n_present": n_present})


def normalize_missing_values(
    readings: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Replace missing-value markers with null in any typed measure and label columns present.

    Measures are cast to double, with NaN and infinities replaced by null.
    """
    columns = readings.columns
    measures = {name: finite(name) for name in MEASURES if name in columns}
    labels = {
        name: without_gaps(name, rules.label_gaps) for name in LABELS if name in columns
    }
    return readings.withColumns(measures | labels)
