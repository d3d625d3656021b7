"""Reports that describe the changes made by a repair and evaluate its quality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemend.operators.conform import normalize_missing_values
from pulsemend.operators.groups import join_group_statistics, apply_by_group_size
from pulsemend.operators.repair import iqr_fence_exprs, compute_quartiles, repair
from pulsemend.operators.shaping import (
    aggregate,
    aggregate_per_measure,
    single_row_df,
    unpivot_measures,
    stack,
    append_null_row,
)
from pulsemend.rules import EPSILON, STANDARD_RULES, CleaningRules
from pulsemend.schema import LABELS, MEASURES


def profile(statistics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select row counts, means, stddevs, modes and BMI values from ``repair_statistics``."""
    means = [F.col(f"{name}_fill").alias(f"{name}_mean") for name in MEASURES]
    stddevs = [name for name in statistics.columns if name.endswith("_stddev")]
    modes = [f"{name}_mode" for name in LABELS]
    return statistics.select(*by, "n_rows", *means, *stddevs, *modes, "bmi_values")


def build_quartile_report(
    rows: DataFrame, by: Sequence[str], rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return ``n``, ``q1`` and ``q3`` for each group and skewed ``measure``."""
    measures = rules.iqr_measures
    counts = {f"{name}_n": F.count(name) for name in measures}
    wide_stats = compute_quartiles(
        normalize_missing_values(rows, rules), by, measures, rules, **counts
    )
    return wide_stats.select(*by, unpivot_measures(measures, ["n", "q1", "q3"]))


def build_fence_report(
    rows: DataFrame, key: str, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Extend ``build_quartile_report`` with IQR fences and counts of values strictly outside them.

    ``scope`` is either a ``key`` value cast to string or ``all``. Each row contributes to both of
    its scopes within the same three scans.
    """
    measures, by = rules.iqr_measures, ["scope"]
    scopes = F.explode(F.array(F.col(key).cast("string"), F.lit("all"))).alias("scope")
    # A placeholder row with null measures keeps the ``all`` scope present on empty input.
    placeholder = single_row_df(rows.sparkSession).select(F.lit("all").alias("scope"))
    rows = (
        normalize_missing_values(rows, rules)
        .select(scopes, *measures)
        .unionByName(placeholder, True)
    )
    quartiles = compute_quartiles(rows, by, measures, rules, all_large=True)
    fences = quartiles.withColumns(iqr_fence_exprs(measures, rules))
    metrics = {}
    for name in measures:
        value = F.col(name)
        low = F.col(f"{name}_low")
        high = F.col(f"{name}_high")
        metrics[name] = {
            "n": F.count(value),
            "q1": F.first(f"{name}_q1"),
            "q3": F.first(f"{name}_q3"),
            "low_fence": F.first(low),
            "high_fence": F.first(high),
            "n_low": F.count_if(value < low),
            "n_high": F.count_if(value > high),
        }
    return aggregate_per_measure(join_group_statistics(rows, fences, by), by, metrics)


def repair_with_raw_values(
    rows: DataFrame, by: Sequence[str], rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Run ``repair``, keeping each original value (null if missing) in ``raw_<measure>``."""
    raw_columns = {f"raw_{name}": F.col(name) for name in MEASURES}
    return repair(
        normalize_missing_values(rows, rules).withColumns(raw_columns), by, rules
    )


def audit_log(repaired: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per value that ``repair_with_raw_values`` imputed or capped.

    Capping that changes a value by at most ``EPSILON`` is ignored.
    """
    values = {
        name: {"old_value": F.col(f"raw_{name}"), "new_value": F.col(name)}
        for name in MEASURES
    }
    delta = F.col("new_value") - F.col("old_value")
    action = (
        F.when(F.isnull("old_value"), "fill")
        .when(delta < -EPSILON, "cap_high")
        .when(delta > EPSILON, "cap_low")
    )
    entries = repaired.select(*keep_columns, stack("measure", values)).withColumn(
        "action", action
    )
    return entries.filter(F.isnotnull("action"))


def compare_repair_scopes(
    rows: DataFrame,
    first_keys: Sequence[str],
    second_keys: Sequence[str],
    by: Sequence[str],
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Compare the repaired measures when grouping by ``first_keys`` versus ``second_keys``.

    The first result is carried through the second repair as extra columns to avoid a join.
    """
    projected = rows.select(*dict.fromkeys([*first_keys, *second_keys, *by, *MEASURES]))
    swap_exprs = {f"first_{name}": F.col(name) for name in MEASURES}
    swap_exprs |= {name: F.col(f"raw_{name}") for name in MEASURES}
    both_repairs = repair(
        repair_with_raw_values(projected, first_keys, rules).withColumns(swap_exprs),
        second_keys,
        rules,
    )
    metrics = {}
    for name in MEASURES:
        abs_diff = F.abs(F.col(name) - F.col(f"first_{name}"))
        difference = F.when(abs_diff > EPSILON, abs_diff).otherwise(0.0)
        metrics[name] = {
            "n_rows": F.count("*"),
            "n_differ": F.count_if(difference > 0),
            "mean_diff": F.avg(difference),
            "max_diff": F.max(difference),
        }
    return aggregate_per_measure(both_repairs, by, metrics)


def backtest_mean_fills(
    rows: DataFrame, scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the leave-one-out error of group-mean imputation over all non-missing values.

    Returns one row per measure and named scope. Groups with a single value are not scored.
    """
    rows = normalize_missing_values(rows)
    totals, metrics = {}, {}
    for name in MEASURES:
        totals |= {f"{name}_sum": F.sum(name), f"{name}_n": F.count(name)}
        value = F.col(name)
        n_others = F.col(f"{name}_n") - 1
        error = value - F.try_divide(F.col(f"{name}_sum") - value, n_others)
        metrics[name] = {
            "n_scored": F.count(error),
            "mae": F.avg(F.abs(error)),
            "rmse": F.sqrt(F.avg(error * error)),
        }

    def score_scope(scope: str, by: Sequence[str]) -> DataFrame:
        group_window = Window.partitionBy(*by)
        with_totals = apply_by_group_size(
            rows.select(*by, *MEASURES),
            by,
            lambda df: df.withColumns(
                {name: expr.over(group_window) for name, expr in totals.items()}
            ),
            lambda df: join_group_statistics(df, aggregate(df, by, **totals), by),
            large_saves_shuffle=True,
        )
        return aggregate_per_measure(with_totals, [], metrics).withColumn(
            "scope", F.lit(scope)
        )

    results = reduce(
        DataFrame.union, [score_scope(scope, by) for scope, by in scopes.items()]
    )
    return results.select("measure", "scope", "n_scored", "mae", "rmse")


def compute_correlations(repaired: DataFrame) -> DataFrame:
    """Compute Pearson correlations for the ten measure pairs, before and after repair."""
    pairs = list(combinations(sorted(MEASURES), 2))
    pair_columns = {
        i: {
            "a": F.col(a),
            "b": F.col(b),
            "raw_a": F.col(f"raw_{a}"),
            "raw_b": F.col(f"raw_{b}"),
        }
        for i, (a, b) in enumerate(pairs)
    }
    # In wide format, the ten pairs would need too many aggregates for whole-stage code generation.
    correlations = aggregate(
        append_null_row(repaired).select(stack("pair", pair_columns)),
        ["pair"],
        n_pairs=F.regr_count("raw_a", "raw_b"),
        corr_raw=_safe_corr("raw_a", "raw_b"),
        corr_repaired=_safe_corr("a", "b"),
    )
    measure_a, measure_b = (F.lit(list(names))[F.col("pair")] for names in zip(*pairs))
    return correlations.select(
        measure_a.alias("measure_a"), measure_b.alias("measure_b"), "*"
    ).drop("pair")


def _safe_corr(a: str, b: str) -> Column:
    """Compute ``corr``, returning null for a constant measure instead of raising in ANSI mode.

    The check uses a tolerance, since mean imputation can add rounding error to a constant measure.
    """
    n = F.regr_count(a, b)
    spread_a = F.sqrt(F.regr_syy(a, b))
    spread_b = F.sqrt(F.regr_sxx(a, b))
    a_varies = spread_a > 1e-12 * F.sqrt(n) * F.abs(F.regr_avgy(a, b))
    b_varies = spread_b > 1e-12 * F.sqrt(n) * F.abs(F.regr_avgx(a, b))
    return F.when(
        a_varies & b_varies, F.try_divide(F.regr_sxy(a, b), spread_a * spread_b)
    )
