"""Per-group quantiles using the nearest-rank method, without interpolation.

The quantile of ``percent`` among n values is the one at ascending rank ``ceil(n * percent / 100)``.
Results are named ``<column>_<quantile>``. Inputs must be finite or null; nulls are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulsemend.operators.groups import join_group_statistics, apply_by_group_size
from pulsemend.operators.ordering import with_running_totals
from pulsemend.operators.shaping import aggregate, alias_columns, stack
from pulsemend.session import LARGE_GROUP_ROWS_CONF, reliable_checkpoint, limit

QUARTILES = {"q1": 25, "q3": 75}

# A rank error of 1/400 leaves enough margin to merge sketches within the 1% error bound.
_SKETCH_ACCURACY = 400
# Buckets are about 0.8% wide, so fewer than 200,000 cover the entire range of doubles.
_BUCKETS_PER_LOG_UNIT = 128


def approx_quantile_exprs(
    column: str, percents: Mapping[str, int]
) -> dict[str, Column]:
    """Build quantile aggregates with at most 1% rank error, sharing one bounded-size sketch."""
    fractions = [percent / 100 for percent in percents.values()]
    sketch = F.percentile_approx(column, fractions, _SKETCH_ACCURACY)
    return {f"{column}_{name}": sketch[i] for i, name in enumerate(percents)}


def window_quantiles(
    column: str, percents: Mapping[str, int], window: WindowSpec
) -> Column:
    """Return an array of exact quantiles over ``window`` for each row. Intended for small groups.

    With a rank error far below one row, the sketch retains every value. This is cheaper than
    ``percentile_disc``, which builds a hash table for each quantile. An epsilon is subtracted from
    each fraction so that floating-point error cannot round an integer rank up to the next one.
    """
    fractions = [percent / 100 - 1e-12 for percent in percents.values()]
    return F.percentile_approx(column, fractions, 2**31 - 1).over(window)


def exact_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    percents: Mapping[str, int] = QUARTILES,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per group with exact quantiles of ``columns`` and any extra ``aggregates``."""

    def compute_in_memory(subset_df: DataFrame) -> DataFrame:
        quantile_exprs = {}
        for column in columns:
            sorted_values = F.sort_array(F.collect_list(F.col(column).cast("double")))
            for name, percent in percents.items():
                rank = F.ceil(F.count(column) * percent / 100).cast("int")
                quantile_exprs[f"{column}_{name}"] = F.get(sorted_values, rank - 1)
        return aggregate(subset_df, by, **aggregates, **quantile_exprs)

    def compute_by_selection(subset_df: DataFrame) -> DataFrame:
        return selected_quantiles(subset_df, by, columns, percents, **aggregates)

    if not by and rows.count() <= limit(rows.sparkSession, LARGE_GROUP_ROWS_CONF):
        return compute_in_memory(rows)
    return apply_by_group_size(rows, by, compute_in_memory, compute_by_selection)


def selected_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    percents: Mapping[str, int] = QUARTILES,
    **aggregates: Column,
) -> DataFrame:
    """Compute ``exact_quantiles`` for large groups in two scans, without a full shuffle or sort.

    A histogram locates the bucket containing each target rank. Only the distinct values in those
    buckets are counted and sorted, which stays distributed even if all values fall in one bucket.
    """
    targets = {f"{column}_{name}": column for column in columns for name in percents}
    target_buckets_df = _locate_quantile_buckets(
        _bucketize_values(rows, by, columns), [*by, "_column"], percents
    )
    target_name = F.concat_ws("_", "_column", "_quantile")
    position_exprs = {
        f"_{target}{position_col}": F.min(
            F.when(target_name == target, F.col(position_col))
        )
        for target in targets
        for position_col in ("_bucket", "_rank")
    }

    # Emit each row once with an empty target for the aggregates, and once per matching target.
    stack_entries = {"": {"_rank": F.lit(None), "_value": F.lit(0.0)}}
    for target, column in targets.items():
        value = F.col(column).cast("double")
        matched_value = F.when(_log_bucket(value) == F.col(f"_{target}_bucket"), value)
        stack_entries[target] = {
            "_rank": F.col(f"_{target}_rank"),
            "_value": matched_value,
        }
    joined_df = join_group_statistics(
        rows, aggregate(target_buckets_df, by, **position_exprs), by
    )
    stacked_df = joined_df.select("*", stack("_target", stack_entries)).filter(
        F.isnotnull("_value")
    )
    keys = [*by, "_target", "_rank", "_value"]
    counts_df = reliable_checkpoint(
        aggregate(stacked_df, keys, _copies=F.count("*"), **aggregates)
    )

    cumulative_df = with_running_totals(
        counts_df, [*by, "_target"], ["_value"], {"_reached": "_copies"}
    )
    target, is_rank_reached = F.col("_target"), F.col("_reached") >= F.col("_rank")
    agg_exprs = {name: F.max(F.when(target == "", F.col(name))) for name in aggregates}
    for name in targets:
        agg_exprs[name] = F.min(
            F.when((target == name) & is_rank_reached, F.col("_value"))
        )
    if not by and aggregates and counts_df.isEmpty():
        null_quantiles = dict.fromkeys(targets, F.lit(None).cast("double"))
        return aggregate(rows, by, **aggregates).withColumns(null_quantiles)
    return aggregate(cumulative_df, by, **agg_exprs)


def compute_histogram_quantiles(
    rows: DataFrame, columns: Sequence[str], percents: Mapping[str, int]
) -> dict[str, dict[str, float]]:
    """Estimate global quantiles to within one histogram bucket in a single scan.

    Unlike a sketch, the result is independent of row order. Columns with no values are omitted.
    """
    target_buckets_df = _locate_quantile_buckets(
        _bucketize_values(rows, [], columns), ["_column"], percents
    )
    quantiles: dict[str, dict[str, float]] = {}
    for column, name, value in target_buckets_df.select(
        "_column", "_quantile", "_lowest"
    ).collect():
        quantiles.setdefault(column, {})[name] = value
    return quantiles


def _log_bucket(value: Column) -> Column:
    """Return a logarithmic bucket index that is monotonically non-decreasing in ``value``."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def _bucketize_values(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null value and add its ``_bucket``."""
    return (
        rows.select(
            *by,
            *alias_columns(
                {column: F.col(column).cast("double") for column in columns}
            ),
        )
        .unpivot(list(by), list(columns), "_column", "_value")
        .filter(F.isnotnull("_value"))
        .withColumn("_bucket", _log_bucket(F.col("_value")))
    )


def _locate_quantile_buckets(
    values_df: DataFrame, by: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    """Return the ``_bucket`` and the ``_rank`` within that bucket for each group and quantile."""
    histogram_df = aggregate(
        values_df, [*by, "_bucket"], _size=F.count("*"), _lowest=F.min("_value")
    )
    group_window = Window.partitionBy(*by)
    cumulative_df = histogram_df.withColumns(
        {
            "_n": F.sum("_size").over(group_window),
            "_below": F.sum("_size").over(group_window.orderBy("_bucket"))
            - F.col("_size"),
        }
    )
    rank_exprs = {
        name: F.expr(f"(_n * {p} + 99) div 100 - _below")
        for name, p in percents.items()
    }
    candidates_df = cumulative_df.unpivot(
        histogram_df.columns, alias_columns(rank_exprs), "_quantile", "_rank"
    )
    return candidates_df.filter(F.col("_rank").between(1, F.col("_size"))).drop("_size")
