"""Exact Kolmogorov-Smirnov distances between each day's readings and a baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemend.operators.conform import normalize_missing_values
from pulsemend.operators.groups import GroupStatsLookup, null_safe_join
from pulsemend.operators.ordering import (
    BLOCK_COLUMN,
    repartition_by_block,
    with_ordered_blocks,
)
from pulsemend.operators.shaping import aggregate, aggregate_per_measure
from pulsemend.schema import MEASURES

_SAMPLE_KEY = ("measure", "is_baseline", "date")


def compute_daily_drift(readings: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return ``n_day``, ``n_baseline`` and ``ks_distance`` for each ``date`` and ``measure``."""
    readings = normalize_missing_values(readings)
    baseline = normalize_missing_values(baseline)
    daily_counts = aggregate_per_measure(
        readings, ["date"], {m: {"n_day": F.count(m)} for m in MEASURES}
    )
    baseline_counts = aggregate_per_measure(
        baseline, [], {m: {"n_baseline": F.count(m)} for m in MEASURES}
    )
    # Safe to broadcast: ``baseline_counts`` has one row for each of the five measures.
    counts = daily_counts.join(F.broadcast(baseline_counts), "measure").select(
        *daily_counts.columns, "n_baseline"
    )
    return null_safe_join(counts, _distances(readings, baseline), ["date", "measure"])


def _distances(readings: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the maximum empirical CDF difference for each date and measure.

    The maximum occurs at or just before one of the day's values, so the baseline is not replicated
    per day. A cumulative count over all sorted distinct values gives its CDF at each day's values.
    """
    current_df = readings.select("date", F.lit(False).alias("is_baseline"), *MEASURES)
    baseline_df = baseline.select(F.lit(True).alias("is_baseline"), *MEASURES)
    values = (
        current_df.unionByName(baseline_df, allowMissingColumns=True)
        .unpivot(["date", "is_baseline"], list(MEASURES), "measure", "value")
        .filter(F.isnotnull("value"))
    )
    value_counts = aggregate(values, [*_SAMPLE_KEY, "value"], copies=F.count("*"))
    blocks = with_ordered_blocks(value_counts, ["measure", "value"])

    block_window = Window.partitionBy("measure", BLOCK_COLUMN).orderBy("value")
    block_counts = (
        repartition_by_block(blocks)
        .withColumns(
            {
                "old_so_far": F.sum(_baseline_count("copies")).over(block_window),
                "old_copies": F.sum(_baseline_count("copies")).over(
                    block_window.rangeBetween(0, 0)
                ),
            }
        )
        .filter(~F.col("is_baseline"))
    )
    daily_window = Window.partitionBy("measure", BLOCK_COLUMN, "date").orderBy("value")
    block_counts = block_counts.withColumn(
        "new_so_far", F.sum("copies").over(daily_window)
    )

    daily_cumsum = F.col("new_before") + F.col("new_so_far")
    baseline_cumsum = F.col("old_before") + F.col("old_so_far")
    diff_at_value = _cdf_difference(daily_cumsum, baseline_cumsum)
    diff_before_value = _cdf_difference(
        daily_cumsum - F.col("copies"), baseline_cumsum - F.col("old_copies")
    )
    joined_df = GroupStatsLookup(
        _block_offsets(blocks), [*_SAMPLE_KEY, BLOCK_COLUMN]
    ).onto_even(block_counts)
    max_diff = F.max(F.greatest(diff_at_value, diff_before_value))
    return aggregate(joined_df, ["date", "measure"], ks_distance=max_diff)


def _block_offsets(blocks: DataFrame) -> DataFrame:
    """Compute preceding-block and total value counts for each sample and its baseline."""
    sizes = aggregate(blocks, [*_SAMPLE_KEY, BLOCK_COLUMN], size=F.sum("copies"))
    offsets = {}
    for prefix, size, window in [
        ("new", F.col("size"), Window.partitionBy(*_SAMPLE_KEY)),
        ("old", _baseline_count("size"), Window.partitionBy("measure")),
    ]:
        preceding = window.orderBy(BLOCK_COLUMN).rangeBetween(
            Window.unboundedPreceding, -1
        )
        offsets[f"{prefix}_before"] = F.coalesce(F.sum(size).over(preceding), F.lit(0))
        offsets[f"{prefix}_total"] = F.sum(size).over(window)
    return sizes.withColumns(offsets).drop("size")


def _baseline_count(count_col: str) -> Column:
    return F.when(F.col("is_baseline"), F.col(count_col)).otherwise(0)


def _cdf_difference(daily_count: Column, baseline_count: Column) -> Column:
    return F.abs(
        daily_count / F.col("new_total") - F.try_divide(baseline_count, "old_total")
    )
