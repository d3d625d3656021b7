"""Iterative sigma clipping: remove outliers and recompute the bounds until they converge."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemend.functions.values import finite
from pulsemend.operators.groups import (
    broadcast_if_small,
    apply_by_group_size,
    null_safe_join,
)
from pulsemend.operators.shaping import aggregate
from pulsemend.rules import EPSILON
from pulsemend.session import reliable_checkpoint


def clip_until_stable(
    readings: DataFrame, by: Sequence[str], measure: str = "bpm", n_sigma: float = 3.0
) -> DataFrame:
    """Return each group's mean, standard deviation and bounds once no outliers remain.

    ``n_values`` and ``n_kept`` count the values before and after clipping, and ``n_rounds`` counts
    the iterations that removed at least one value. There is no iteration limit.
    """
    values_df = readings.select(*by, finite(measure).alias("value")).filter(
        F.isnotnull("value")
    )
    converged_df = apply_by_group_size(
        values_df,
        by,
        lambda df: _clip_in_memory(df, by, n_sigma),
        lambda df: _clip_distributed(df, by, n_sigma),
    )
    mean = F.col("mean")
    margin = n_sigma * F.col("stddev")
    return converged_df.select(
        *by,
        "n_values",
        "n_rounds",
        "n_kept",
        mean.alias(f"{measure}_mean"),
        F.col("stddev").alias(f"{measure}_stddev"),
        (mean - margin).alias("low_fence"),
        (mean + margin).alias("high_fence"),
    )


def _clip_in_memory(
    values_df: DataFrame, by: Sequence[str], n_sigma: float
) -> DataFrame:
    """Collect each small group into an array and clip it to convergence in a single task."""
    tolerance = EPSILON

    @F.arrow_udf(
        "n_values bigint, n_rounds int, n_kept bigint, mean double, stddev double"
    )
    def clip(groups: pa.Array) -> pa.Array:
        results = []
        for group in groups:
            inliers, n_rounds = group.values.to_numpy(), 0
            while True:
                mean = inliers.mean()
                stddev = inliers.std(ddof=1) if len(inliers) > 1 else None
                is_outlier = (
                    np.abs(inliers - mean) > n_sigma * (stddev or 0.0) + tolerance
                )
                if not is_outlier.any():
                    break
                inliers = inliers[~is_outlier]
                n_rounds = n_rounds + 1
            results.append((len(group), n_rounds, len(inliers), mean, stddev))
        count_fields = {
            "n_values": pa.int64(),
            "n_rounds": pa.int32(),
            "n_kept": pa.int64(),
        }
        moment_fields = {"mean": pa.float64(), "stddev": pa.float64()}
        return pa.array(results, pa.struct(count_fields | moment_fields))

    grouped_df = aggregate(values_df, by, values=F.collect_list("value"))
    return grouped_df.select(*by, clip("values").alias("result")).select(
        *by, "result.*"
    )


def _clip_distributed(
    values_df: DataFrame, by: Sequence[str], n_sigma: float
) -> DataFrame:
    """Clip large groups without collecting their values into a single task.

    A group's remaining values always form an interval, so each iteration is one scan that
    aggregates within the intervals of the groups that have not yet converged.
    """
    value = F.col("value")
    stat_aggs = {
        "n_kept": F.count(value),
        "mean": F.avg(value),
        "stddev": F.stddev_samp(value),
        "lowest": F.min(value),
        "highest": F.max(value),
    }
    threshold = n_sigma * F.col("stddev") + EPSILON
    max_deviation = F.greatest(
        F.col("mean") - F.col("lowest"), F.col("highest") - F.col("mean")
    )
    has_outliers = F.coalesce(max_deviation > threshold, F.lit(False))
    is_inlier = value.between(F.col("lowest"), F.col("highest"))
    is_inlier &= F.abs(value - F.col("mean")) <= threshold

    initial_stats_df = aggregate(values_df, by, n_values=F.count(value), **stat_aggs)
    stats_df = reliable_checkpoint(initial_stats_df.withColumn("n_rounds", F.lit(0)))
    while not stats_df.filter(has_outliers).isEmpty():
        unconverged_df = broadcast_if_small(stats_df.filter(has_outliers))
        inliers_df = null_safe_join(values_df, unconverged_df, by, "inner").filter(
            is_inlier
        )
        counter_aggs = {
            "n_values": F.first("n_values"),
            "n_rounds": F.first("n_rounds") + 1,
        }
        updated_stats_df = aggregate(inliers_df, by, **counter_aggs, **stat_aggs)
        stats_df = reliable_checkpoint(
            stats_df.filter(~has_outliers).unionByName(updated_stats_df)
        )
    return stats_df.drop("lowest", "highest")
