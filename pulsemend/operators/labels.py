"""Statistics and imputation for the categorical labels ``age``, ``gender`` and ``bmi``.

Statistics are derived from counts per group and value, so large groups and high-cardinality
columns are never collected in one place. All missing-value markers are treated as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemend.functions.values import as_column, count_true
from pulsemend.operators.conform import normalize_missing_values
from pulsemend.operators.groups import join_group_statistics
from pulsemend.operators.ordering import with_previous_values
from pulsemend.operators.shaping import aggregate
from pulsemend.rules import STANDARD_RULES, CleaningRules
from pulsemend.schema import LABELS

MODE_FILLED_LABELS = ("age", "gender")
RANDOM_FILLED_LABEL = "bmi"


def count_labels(
    df: DataFrame, by: Sequence[str], labels: Sequence[str] = LABELS
) -> DataFrame:
    """Return ``n_rows`` per group, ``field`` and ``label``, using labels as is, including nulls."""
    unpivoted_df = df.unpivot(list(by), list(labels), "field", "label")
    return aggregate(unpivoted_df, [*by, "field", "label"], n_rows=F.count("*"))


def label_mode(field: str | None = None, include_nulls: bool = False) -> Column:
    """Aggregate ``count_labels`` output to the most frequent label, taking the lowest on a tie.

    With ``include_nulls``, null is also a candidate but ranks last in ties.
    """
    label = F.col("label")
    sort_key = F.struct(-F.col("n_rows"), label.isNull(), label)
    return F.min_by(label, F.when(_is_mode_candidate(field, include_nulls), sort_key))


def drawn(field: str, by: Sequence[str], rules: CleaningRules) -> Column:
    """Aggregate ``count_labels`` output to one label sampled uniformly from the distinct labels."""
    label_hash = seeded_label_hash("label", by, rules.seed)
    return F.min_by(
        "label", F.when(_is_mode_candidate(field, rules.gaps_compete), label_hash)
    )


def seeded_label_hash(
    label: Column | str, by: Sequence[str], seed: int | str
) -> Column:
    """Hash the seed, group key and label. Sampling selects the lowest hash in each group.

    The hash is deterministic, so sampling ignores label frequency and is stable across task
    retries. MD5 is used so that any SQL engine can reproduce the sample.
    """
    parts = [F.lit(seed), *map(F.col, by), as_column(label)]
    return F.md5(F.concat_ws("|", *[part.cast("string") for part in parts]))


def label_statistics_exprs(
    labels: Sequence[str], by: Sequence[str], rules: CleaningRules
) -> dict[str, Column]:
    """Build ``<label>_mode``, ``<label>_fill`` and ``bmi_values`` aggregates over ``count_labels``.

    The fill value is the mode for age and gender, and a sample from the sorted values for bmi.
    """
    agg_exprs = {}
    for label in labels:
        agg_exprs[f"{label}_mode"] = agg_exprs[f"{label}_fill"] = _mode(label, rules)
    if RANDOM_FILLED_LABEL in labels:
        values = F.collect_list(
            F.when(F.col("field") == RANDOM_FILLED_LABEL, F.col("label"))
        )
        agg_exprs[f"{RANDOM_FILLED_LABEL}_values"] = F.sort_array(values)
        agg_exprs[f"{RANDOM_FILLED_LABEL}_fill"] = drawn(RANDOM_FILLED_LABEL, by, rules)
    return agg_exprs


def fill_mode(
    df: DataFrame,
    by: Sequence[str] = (),
    labels: Sequence[str] = MODE_FILLED_LABELS,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Fill missing labels with the group mode and flag them in ``<label>_filled``."""
    df = normalize_missing_values(df, rules)
    mode_exprs = {f"_{label}": _mode(label, rules) for label in labels}
    flag_exprs = {f"{label}_filled": F.col(label).isNull() for label in labels}
    fill_exprs = {label: F.coalesce(label, f"_{label}") for label in labels}
    modes_df = aggregate(count_labels(df, by, labels), by, **mode_exprs)
    return (
        join_group_statistics(df, modes_df, by)
        .withColumns(flag_exprs | fill_exprs)
        .drop(*mode_exprs)
    )


def fill_with_random_label(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = RANDOM_FILLED_LABEL,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Impute a label with one seeded sample per group. Adds ``was_filled`` and ``n_candidates``."""
    df = normalize_missing_values(df, rules)
    counts_df = count_labels(df, by, [label])
    samples_df = aggregate(
        counts_df, by, _drawn=drawn(label, by, rules), n_candidates=F.count("label")
    )
    was_filled = F.col(label).isNull() & F.col("_drawn").isNotNull()
    fill_exprs = {"was_filled": was_filled, label: F.coalesce(label, "_drawn")}
    filled_df = join_group_statistics(df, samples_df, by).withColumns(fill_exprs)
    return filled_df.select(*df.columns, "was_filled", "n_candidates")


def fill_labels_by_subject(
    df: DataFrame, order_by: Sequence[str] = ("date", "hour", "reading_id")
) -> DataFrame:
    """Forward-fill missing labels per subject, then backward-fill any leading nulls.

    Adds ``n_filled``, the number of labels filled in each row.
    """
    source_cols = {f"_known_{label}": label for label in LABELS}
    previous_df = with_previous_values(
        normalize_missing_values(df), ["id"], order_by, source_cols, or_first=True
    )
    n_filled = count_true(
        F.isnull(label) & F.isnotnull(name) for name, label in source_cols.items()
    )
    fill_exprs = {label: F.coalesce(label, name) for name, label in source_cols.items()}
    return previous_df.withColumns({"n_filled": n_filled, **fill_exprs}).drop(
        *source_cols
    )


def compute_label_frequencies(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute row count, subject count, ``share`` and ``freq_rank`` for each label in each group.

    The window runs over one row per distinct label rather than one per reading.
    """
    counts_df = aggregate(
        count_labels(normalize_missing_values(df), [*by, "id"]),
        [*by, "field", "label"],
        n_rows=F.sum("n_rows"),
        n_subjects=F.count("id"),
    )
    field_window = Window.partitionBy(*by, "field")
    rank_window = field_window.orderBy(F.desc("n_rows"), F.asc_nulls_last("label"))
    return counts_df.select(
        *by,
        "field",
        F.row_number().over(rank_window).cast("bigint").alias("freq_rank"),
        "label",
        "n_rows",
        "n_subjects",
        (F.col("n_rows") / F.sum("n_rows").over(field_window)).alias("share"),
    )


def build_label_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 subject dimension, with a new row whenever a label's daily mode changes.

    The windows run over one row per subject, field and date, regardless of the number of readings.
    """
    counts_df = count_labels(normalize_missing_values(df), ["id", "date"]).filter(
        F.col("label").isNotNull()
    )
    daily_modes_df = aggregate(counts_df, ["id", "field", "date"], label=label_mode())
    history_window = Window.partitionBy("id", "field").orderBy("date")
    full_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes_df = daily_modes_df.withColumns(
        {
            "changed": ~F.lag("label").over(history_window).eqNullSafe(F.col("label")),
            "day_no": F.row_number().over(history_window),
            "past_end": F.count("*").over(full_window) + 1,
        }
    ).filter("changed")
    run_end = F.coalesce(F.lead("day_no").over(history_window), "past_end")
    return changes_df.select(
        "id",
        "field",
        F.col("date").alias("valid_from"),
        F.lead("date").over(history_window).alias("valid_to"),
        "label",
        (run_end - F.col("day_no")).alias("n_days"),
    )


def _mode(field: str, rules: CleaningRules) -> Column:
    return F.coalesce(
        label_mode(field, rules.gaps_compete), F.lit(rules.default_label(field))
    )


def _is_mode_candidate(field: str | None, include_nulls: bool) -> Column:
    is_eligible = F.lit(True) if include_nulls else F.col("label").isNotNull()
    return is_eligible & (F.col("field") == field) if field else is_eligible
