"""Prepare a wide history export for replay: prune columns, assign slots and trim the lead-in."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from pulsemend.functions.clock import SECONDS_PER_HOUR, history_slot, seconds_between
from pulsemend.functions.values import (
    all_not_null,
    column_named,
    count_true,
    nan_to_null,
)
from pulsemend.operators.groups import join_group_statistics
from pulsemend.operators.ordering import with_row_number
from pulsemend.operators.shaping import aggregate, stack
from pulsemend.rules import STANDARD_RULES, CleaningRules
from pulsemend.schema import FIELDS, KEY_FIELDS

MIN_FILLED_PERCENT = 30


def with_slot(history: DataFrame) -> DataFrame:
    """Add ``slot``, the row's hourly time bucket, or null if its date or hour is invalid."""
    return history.withColumn("slot", history_slot("date", "hour"))


def filter_valid_slots(history: DataFrame) -> DataFrame:
    """Add ``slot`` and drop rows where it is null."""
    return with_slot(history).filter(F.isnotnull("slot"))


def select_reading_fields(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep``, then the eleven reading fields in schema order with NaN replaced by null."""
    return history.select(
        *keep, *[_value(history, name).alias(name) for name in FIELDS]
    )


def profile_column_completeness(
    df: DataFrame, min_percent: int = MIN_FILLED_PERCENT
) -> DataFrame:
    """Count non-missing values per column, flagging required and sufficiently complete columns."""
    names = df.columns
    non_null_counts = F.array(*[F.count(_value(df, name)) for name in names])
    counts_df = aggregate(df, [], n_rows=F.count("*"), filled=non_null_counts)
    column_stats = {
        name: {"n_filled": F.col("filled")[i]} for i, name in enumerate(names)
    }
    return counts_df.select("n_rows", stack("column_name", column_stats)).select(
        "column_name",
        "n_rows",
        "n_filled",
        (F.col("n_filled") * 100 >= F.col("n_rows") * min_percent).alias("kept"),
        F.col("column_name").isin(*FIELDS).alias("required"),
    )


def collect_publishable_slots(df: DataFrame) -> tuple[list[Row], tuple[str, ...]]:
    """Return the sorted slots after the lead-in (``slot``, ``n_rows``) and the sparse column names.

    Collects one row per calendar hour to the driver, regardless of the number of readings.
    """
    names = [name for name in df.columns if name != "slot"]
    non_null_counts = F.array(*[F.count(_value(df, name)) for name in names])
    slot_stats = aggregate(
        df, ["slot"], n_rows=F.count("*"), filled=non_null_counts
    ).collect()
    threshold = MIN_FILLED_PERCENT * sum(row.n_rows for row in slot_stats)
    totals = map(sum, zip(*(row.filled for row in slot_stats)))
    sparse_columns = tuple(
        name for name, total in zip(names, totals) if 100 * total < threshold
    )
    slots = sorted(row for row in slot_stats if row.slot is not None)
    calories_idx = names.index("calories")
    return (
        list(dropwhile(lambda row: not row.filled[calories_idx], slots)),
        sparse_columns,
    )


def count_missing_patterns(
    history: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Count rows per missing-value pattern, a string of eleven flags (1 present, 0 missing)."""
    values = {name: _value(history, name) for name in FIELDS}
    flags = [value.isNotNull() for value in values.values()]
    has_keys = all_not_null(values[name] for name in KEY_FIELDS)
    keys = [
        F.concat(*[F.when(flag, "1").otherwise("0") for flag in flags]).alias(
            "pattern"
        ),
        count_true(flags).alias("n_present"),
        has_keys.alias("has_keys"),
    ]
    patterns = aggregate(
        history, keys, n_rows=F.count("*"), n_subjects=F.count_distinct("id")
    )
    return patterns.select(
        "pattern",
        "n_present",
        "n_rows",
        (F.col("n_rows") / history.agg(F.count("*")).scalar()).alias("share"),
        "n_subjects",
        (F.col("has_keys") & (F.col("n_present") >= rules.min_fields)).alias("passes"),
    )


def trim_lead_in(df: DataFrame, measure: str = "calories") -> DataFrame:
    """Drop slots before the first recorded ``measure``, or all rows if it was never recorded."""
    cutoff_df = with_lead_in_cutoff(df, (), measure)
    return cutoff_df.filter(F.col("slot") >= F.col("cutoff")).select(
        *map(column_named, df.columns)
    )


def with_lead_in_cutoff(
    df: DataFrame, keys: Sequence[str], measure: str = "calories"
) -> DataFrame:
    """Add a per-group ``cutoff`` slot and an ``in_lead_in`` flag for the rows before it."""
    cutoffs = aggregate(df, keys, cutoff=_first_recorded_slot(measure))
    in_lead_in = F.coalesce(F.col("slot") < F.col("cutoff"), F.lit(True))
    return join_group_statistics(df, cutoffs, keys).withColumn("in_lead_in", in_lead_in)


def sort_by_slot(history: DataFrame) -> DataFrame:
    """Add ``slot`` and ``seq_no``, leaving partitions sorted in that order with null slots last."""
    df = with_slot(history).withColumn("_no_slot", F.isnull("slot"))
    return with_row_number(df, [], ["_no_slot", "slot", "row_index"], "seq_no").drop(
        "_no_slot"
    )


def compute_slot_coverage(df: DataFrame) -> DataFrame:
    """Number each slot and count its rows, subjects, new subjects and preceding empty hours."""
    subject_slots = aggregate(df, ["slot", "id"], n_rows=F.count("*"))
    counts = aggregate(
        subject_slots, ["slot"], n_rows=F.sum("n_rows"), n_subjects=F.count("id")
    )
    first_slots = aggregate(df.filter(F.isnotnull("id")), ["id"], slot=F.min("slot"))
    new_subjects = aggregate(first_slots, ["slot"], n_new_subjects=F.count("*"))
    # An unpartitioned window is safe: one row per hour (under 9,000 a year) at any data volume.
    slot_window = Window.orderBy("slot")
    hours_since_prev = (
        seconds_between(F.lag("slot").over(slot_window), "slot") / SECONDS_PER_HOUR
    )
    return counts.join(new_subjects, "slot", "left").select(
        "slot",
        F.row_number().over(slot_window).cast("bigint").alias("slot_no"),
        "n_rows",
        "n_subjects",
        F.coalesce("n_new_subjects", F.lit(0)).alias("n_new_subjects"),
        F.coalesce(hours_since_prev.cast("bigint") - 1, F.lit(0)).alias(
            "empty_hours_before"
        ),
    )


def _first_recorded_slot(measure: str) -> Column:
    return F.min(F.when(nan_to_null(measure).isNotNull(), F.col("slot")))


def _value(df: DataFrame, name: str) -> Column:
    is_floating = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
    return nan_to_null(column_named(name)) if is_floating else column_named(name)
