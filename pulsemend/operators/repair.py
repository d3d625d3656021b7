"""Outlier capping and missing-value imputation using per-group statistics.

``by`` lists the grouping columns. Null is a valid group key, and an empty ``by`` treats all rows
as one group. ``repair`` runs the full pipeline, while ``cap_iqr``, ``cap_sigma`` and ``fill_mean``
run individual steps. Each applies ``normalize_missing_values`` first, and none adds or removes
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulsemend.functions.values import clamp, count_true
from pulsemend.operators.conform import normalize_missing_values
from pulsemend.operators.groups import (
    GroupStatsLookup,
    Transform,
    join_group_statistics,
    apply_by_group_size,
)
from pulsemend.operators.labels import (
    RANDOM_FILLED_LABEL,
    label_statistics_exprs,
    seeded_label_hash,
)
from pulsemend.operators.quantiles import (
    QUARTILES,
    approx_quantile_exprs,
    exact_quantiles,
    selected_quantiles,
    window_quantiles,
)
from pulsemend.operators.shaping import aggregate
from pulsemend.rules import STANDARD_RULES, CleaningRules
from pulsemend.schema import LABELS, MEASURES

_FENCE_AND_FILL_COLUMNS = {
    f"{name}_{suffix}"
    for name in (*MEASURES, *LABELS)
    for suffix in ("low", "high", "fill")
}
_DISTRIBUTION_COLUMNS = {
    f"{name}_{suffix}" for name in MEASURES for suffix in (*QUARTILES, "mean", "stddev")
}


def repair(
    rows: DataFrame,
    by: Sequence[str] = (),
    rules: CleaningRules = STANDARD_RULES,
    *,
    folder: Column | None = None,
) -> DataFrame:
    """Cap outliers, then impute measures with capped means and labels with modes or random values.

    ``rows`` must contain at least one measure. All measures and labels present are repaired, and
    other columns pass through. Small groups are shuffled once and repaired with window functions.
    Rows in large groups are not shuffled: their statistics are aggregated and joined back.

    ``folder`` is an expression that derives the output partition from the group keys. If given, it
    is added as a ``folder`` column and the result is clustered for writing. Since this requires a
    shuffle anyway, a large table of small groups is repaired in that shuffle to avoid extra passes.
    """

    def repair_small_groups(df: DataFrame) -> DataFrame:
        return repair_bounded_groups(df, by, rules)

    def repair_large_groups(df: DataFrame) -> DataFrame:
        return repair_with_statistics(
            df, repair_statistics(df, by, rules, all_large=True), by, rules
        )

    if folder is None:
        return _route_by_group_size(
            rows, by, rules, repair_small_groups, repair_large_groups
        )

    def with_rebalance(transform: Transform) -> Transform:
        return (
            lambda df: transform(df)
            .withColumn("folder", folder)
            .hint("rebalance", "folder")
        )

    def repair_in_one_shuffle(df: DataFrame) -> DataFrame:
        # Unlike rebalance, repartition cannot split a partition, so few groups should hash to each.
        num_partitions = 4 * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        clustered = df.repartition(num_partitions, *by).withColumn("folder", folder)
        return repair_bounded_groups(clustered, by, rules, within=["folder"])

    return _route_by_group_size(
        rows,
        by,
        rules,
        with_rebalance(repair_small_groups),
        with_rebalance(repair_large_groups),
        repair_in_one_shuffle,
    )


def repair_bounded_groups(
    rows: DataFrame,
    by: Sequence[str],
    rules: CleaningRules = STANDARD_RULES,
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Run ``repair`` in a single pass for groups known to be small, such as one message.

    Quartiles are always exact here. ``within`` lists columns that are constant within each group.
    They do not affect any value, but each task's output is sorted by them, saving a sort on write.
    """
    return apply_statistics(
        _with_window_statistics(_prepared(rows, rules), by, rules, within), rows.columns
    )


def repair_statistics(
    rows: DataFrame,
    by: Sequence[str] = (),
    rules: CleaningRules = STANDARD_RULES,
    *,
    all_large: bool = False,
) -> DataFrame:
    """Compute one row of ``repair`` statistics per group: fences, then fill values in one scan.

    The columns are ``n_rows``; ``<measure>_low`` and ``_high``, with the ``_q1`` and ``_q3`` or the
    ``_mean`` and ``_stddev`` they are derived from; ``<measure>_fill``; and the columns from
    ``label_statistics_exprs``. See ``compute_quartiles`` for ``all_large``.
    """
    rows = _prepared(rows, rules)
    iqr_measures = _existing_columns(rows, rules.iqr_measures)
    sigma_measures = _existing_columns(rows, rules.sigma_measures)
    moments = {"n_rows": F.count("*"), **mean_stddev_exprs(sigma_measures)}
    distribution_stats = compute_quartiles(
        rows, by, iqr_measures, rules, all_large=all_large, **moments
    )
    fence_exprs = iqr_fence_exprs(iqr_measures, rules) | sigma_fence_exprs(
        sigma_measures, rules
    )
    fence_lookup = GroupStatsLookup(distribution_stats.withColumns(fence_exprs), by)
    capped_exprs = _capped_measure_exprs(rows, iqr_measures + sigma_measures)
    return fence_lookup.onto_even(
        _compute_fill_values(fence_lookup.onto(rows), by, capped_exprs, rules)
    )


def repair_with_statistics(
    rows: DataFrame,
    statistics: DataFrame,
    by: Sequence[str] = (),
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Repair rows using precomputed ``repair_statistics``, which may come from another dataset."""
    stat_columns = [
        name for name in statistics.columns if name in _FENCE_AND_FILL_COLUMNS
    ]
    with_stats = join_group_statistics(
        _prepared(rows, rules), statistics.select(*by, *stat_columns), by
    )
    return apply_statistics(with_stats, rows.columns)


def apply_statistics(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, capping and imputing each with its fence and fill columns, if present."""
    stat_columns = _FENCE_AND_FILL_COLUMNS.intersection(rows.columns)

    def repair_column(name: str) -> Column:
        value = _capped(name) if f"{name}_low" in stat_columns else F.col(name)
        return (
            F.coalesce(value, f"{name}_fill")
            if f"{name}_fill" in stat_columns
            else value
        )

    return rows.select(*[repair_column(name).alias(name) for name in columns])


def cap_iqr(
    rows: DataFrame, by: Sequence[str] = (), rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Cap the skewed measures at their group's IQR fences."""
    rows = _prepared(rows, rules)

    def cap_outliers(with_quartiles: DataFrame) -> DataFrame:
        with_fences = with_quartiles.withColumns(
            iqr_fence_exprs(rules.iqr_measures, rules)
        )
        return apply_statistics(with_fences, rows.columns)

    def cap_small_groups(df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*by)
        return cap_outliers(
            _with_window_quartiles(df, group_window, rules.iqr_measures, {})
        )

    def cap_large_groups(df: DataFrame) -> DataFrame:
        quartiles = compute_quartiles(df, by, rules.iqr_measures, rules, all_large=True)
        return cap_outliers(join_group_statistics(df, quartiles, by))

    return _route_by_group_size(rows, by, rules, cap_small_groups, cap_large_groups)


def cap_sigma(
    rows: DataFrame, by: Sequence[str] = (), rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Cap the normally distributed measures at the sigma fences around their group's mean.

    Adds ``<measure>_mean`` and ``<measure>_stddev``, both computed before capping.
    """
    rows = _prepared(rows, rules)
    moments = mean_stddev_exprs(rules.sigma_measures)
    group_stats = aggregate(rows, by, **moments).withColumns(
        sigma_fence_exprs(rules.sigma_measures, rules)
    )
    return apply_statistics(
        join_group_statistics(rows, group_stats, by), [*rows.columns, *moments]
    )


def fill_mean(
    rows: DataFrame,
    by: Sequence[str] = (),
    measures: Sequence[str] = MEASURES,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Impute missing measures with the group mean (0 if none) and count them in ``n_filled``."""
    rows = _prepared(rows, rules)
    means = aggregate(
        rows, by, **{f"{name}_fill": _null_to_zero(F.avg(name)) for name in measures}
    )
    with_fill_count = rows.withColumn("n_filled", count_true(map(F.isnull, measures)))
    return apply_statistics(
        join_group_statistics(with_fill_count, means, by), with_fill_count.columns
    )


def compute_quartiles(
    rows: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    rules: CleaningRules = STANDARD_RULES,
    *,
    all_large: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Compute ``<measure>_q1``, ``<measure>_q3`` and any extra ``aggregates`` per group.

    ``rules`` selects exact or approximate quartiles. ``all_large`` treats every group as large,
    which skips counting group sizes without affecting the result.
    """
    if measures and rules.exact_quartiles:
        quantile_fn = selected_quantiles if all_large and by else exact_quantiles
        return quantile_fn(rows, by, measures, QUARTILES, **aggregates)
    for name in measures:
        aggregates |= approx_quantile_exprs(name, QUARTILES)
    return aggregate(rows, by, **aggregates)


def mean_stddev_exprs(measures: Sequence[str]) -> dict[str, Column]:
    """Build ``<measure>_mean`` and ``<measure>_stddev`` (sample standard deviation) aggregates."""
    moments = {}
    for name in measures:
        moments |= {f"{name}_mean": F.avg(name), f"{name}_stddev": F.stddev_samp(name)}
    return moments


def iqr_fence_exprs(measures: Sequence[str], rules: CleaningRules) -> dict[str, Column]:
    """Build ``<measure>_low`` and ``_high`` expressions from the quartile columns."""
    fences = {}
    for name in measures:
        q1, q3 = F.col(f"{name}_q1"), F.col(f"{name}_q3")
        margin = rules.iqr_factor * (q3 - q1)
        fences |= {f"{name}_low": q1 - margin, f"{name}_high": q3 + margin}
    return fences


def sigma_fence_exprs(
    measures: Sequence[str], rules: CleaningRules
) -> dict[str, Column]:
    """Build ``<measure>_low`` and ``_high`` expressions from the mean and standard deviation.

    Both are null for groups with fewer than two values.
    """
    fences = {}
    for name in measures:
        mean = F.col(f"{name}_mean")
        margin = rules.sigma_factor * F.col(f"{name}_stddev")
        fences |= {f"{name}_low": mean - margin, f"{name}_high": mean + margin}
    return fences


def _route_by_group_size(
    rows: DataFrame,
    by: Sequence[str],
    rules: CleaningRules,
    small_transform: Transform,
    large_transform: Transform,
    even_transform: Transform | None = None,
) -> DataFrame:
    """Route by group size only with exact quartiles, where both paths give the same result."""
    if not rules.exact_quartiles:
        return large_transform(rows)
    return apply_by_group_size(
        rows,
        by,
        small_transform,
        large_transform,
        large_saves_shuffle=True,
        large_rereads=True,
        even=even_transform,
    )


def _compute_fill_values(
    rows: DataFrame,
    by: Sequence[str],
    capped_exprs: dict[str, Column],
    rules: CleaningRules,
) -> DataFrame:
    """Compute capped means and label statistics, summing measures in the label-count aggregation."""
    if not (labels := _existing_columns(rows, LABELS)):
        means = {
            f"{name}_fill": _null_to_zero(F.avg(value))
            for name, value in capped_exprs.items()
        }
        return aggregate(rows, by, **means)
    partial_aggs = {}
    means = {}
    is_first_label = F.col("field") == labels[0]
    for name in capped_exprs:
        value = F.when(is_first_label, F.col(f"_{name}"))
        partial_aggs |= {f"_{name}_sum": F.sum(value), f"_{name}_n": F.count(value)}
        means[f"{name}_fill"] = _null_to_zero(
            F.try_divide(F.sum(f"_{name}_sum"), F.sum(f"_{name}_n"))
        )
    temp_columns = {f"_{name}": value for name, value in capped_exprs.items()}
    unpivoted = rows.withColumns(temp_columns).unpivot(
        [*by, *temp_columns], labels, "field", "label"
    )
    label_counts = aggregate(
        unpivoted, [*by, "field", "label"], n_rows=F.count("*"), **partial_aggs
    )
    return aggregate(
        label_counts, by, **means, **label_statistics_exprs(labels, by, rules)
    )


def _prepared(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    if conflicts := (_FENCE_AND_FILL_COLUMNS | _DISTRIBUTION_COLUMNS).intersection(
        rows.columns
    ):
        raise ValueError(
            f"these column names are needed for statistics: {sorted(conflicts)}"
        )
    return normalize_missing_values(rows, rules)


def _with_window_statistics(
    rows: DataFrame, by: Sequence[str], rules: CleaningRules, within: Sequence[str]
) -> DataFrame:
    """Add fence and fill columns to every row, using two windows that share one shuffle."""
    iqr_measures = _existing_columns(rows, rules.iqr_measures)
    sigma_measures = _existing_columns(rows, rules.sigma_measures)
    group_window = Window.partitionBy(*within, *by)
    pre_cap_exprs = {
        name: moment.over(group_window)
        for name, moment in mean_stddev_exprs(sigma_measures).items()
    }
    for label in _existing_columns(rows, LABELS):
        pre_cap_exprs[f"{label}_fill"] = _window_label_fill(
            label, by, group_window, rules
        )
    capped_exprs = _capped_measure_exprs(rows, iqr_measures + sigma_measures)
    mean_fill_exprs = {
        f"{name}_fill": _null_to_zero(F.avg(value).over(group_window))
        for name, value in capped_exprs.items()
    }
    return (
        _with_window_quartiles(rows, group_window, iqr_measures, pre_cap_exprs)
        .withColumns(
            iqr_fence_exprs(iqr_measures, rules)
            | sigma_fence_exprs(sigma_measures, rules)
        )
        .withColumns(mean_fill_exprs)
    )


def _with_window_quartiles(
    rows: DataFrame,
    group_window: WindowSpec,
    measures: Sequence[str],
    extra_exprs: dict[str, Column],
) -> DataFrame:
    """Add the quartile columns and ``extra_exprs`` in a single window operator."""
    quartile_arrays = {
        f"_{name}": window_quantiles(name, QUARTILES, group_window) for name in measures
    }
    quartile_columns = {
        f"{name}_{quartile}": F.col(f"_{name}")[i]
        for name in measures
        for i, quartile in enumerate(QUARTILES)
    }
    return (
        rows.withColumns(extra_exprs | quartile_arrays)
        .withColumns(quartile_columns)
        .drop(*quartile_arrays)
    )


def _window_label_fill(
    label: str, by: Sequence[str], group_window: WindowSpec, rules: CleaningRules
) -> Column:
    if label == RANDOM_FILLED_LABEL:
        is_eligible = F.isnotnull(label) | F.lit(rules.gaps_compete)
        return F.min_by(
            label, F.when(is_eligible, seeded_label_hash(label, by, rules.seed))
        ).over(group_window)
    if rules.gaps_compete:
        # ``mode`` ignores nulls, so encode them as "1", which sorts after every "0"-prefixed label.
        encoded_label = F.coalesce(F.concat(F.lit("0"), label), F.lit("1"))
        encoded_mode = F.mode(encoded_label, deterministic=True).over(group_window)
        mode = F.when(encoded_mode != "1", F.substr(encoded_mode, F.lit(2)))
    else:
        mode = F.mode(label, deterministic=True).over(group_window)
    return F.coalesce(mode, F.lit(rules.default_label(label)))


def _capped_measure_exprs(
    rows: DataFrame, measures_to_cap: Sequence[str]
) -> dict[str, Column]:
    measures = _existing_columns(rows, MEASURES)
    return {
        name: _capped(name) if name in measures_to_cap else F.col(name)
        for name in measures
    }


def _capped(name: str) -> Column:
    return clamp(name, F.col(f"{name}_low"), F.col(f"{name}_high"))


def _null_to_zero(mean: Column) -> Column:
    return F.coalesce(mean, F.lit(0.0))


def _existing_columns(rows: DataFrame, names: Sequence[str]) -> list[str]:
    columns = rows.columns
    return [name for name in names if name in columns]
