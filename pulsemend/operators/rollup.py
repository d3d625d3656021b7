"""Daily statistics that can be merged incrementally without rescanning the source readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemend.operators.conform import normalize_missing_values
from pulsemend.operators.shaping import aggregate, aggregate_per_measure
from pulsemend.schema import MEASURES

ROLLUP_KEY = ("date", "measure")
# ``scatter`` is the sum of squared deviations from the mean; ``batches`` lists the merged batch IDs.
ROLLUP_SCHEMA = (
    "date date, measure string, n bigint, mean double, scatter double, "
    "minimum double, maximum double, batches array<bigint>"
)


def build_initial_rollup(readings: DataFrame) -> DataFrame:
    """Build a rollup from readings that are not part of any batch."""
    return _compute_moments(readings, ["date"]).withColumn(
        "batches", F.array().cast("array<bigint>")
    )


def compute_batch_moments(readings: DataFrame) -> DataFrame:
    """Compute partial aggregates for each ``batch_id``, date and measure."""
    return _compute_moments(readings, ["date", "batch_id"])


def merge_batches(rollup: DataFrame, moments: DataFrame) -> DataFrame:
    """Merge ``compute_batch_moments`` output into a rollup, skipping batches a row already includes.

    Each row stores its batch IDs alongside its statistics, so the two stay consistent and
    increments may overlap or arrive out of order. The window holds one row per batch.
    """
    key_window = Window.partitionBy(*ROLLUP_KEY)
    already_merged = F.array_contains(
        F.first("batches", ignorenulls=True).over(key_window), F.col("batch_id")
    )
    partials = (
        rollup.unionByName(moments, allowMissingColumns=True)
        .withColumn("counted", F.coalesce(already_merged, F.lit(False)))
        .filter(~F.col("counted"))
    )
    n, mean = F.col("n"), F.col("mean")
    pooled = partials.withColumn(
        "pooled_mean", F.sum(n * mean).over(key_window) / F.sum(n).over(key_window)
    )
    batch_ids = F.concat(
        F.flatten(F.collect_list("batches")), F.collect_list("batch_id")
    )
    return aggregate(
        pooled.withColumn("between", n * (mean - F.col("pooled_mean")) ** 2),
        ROLLUP_KEY,
        n=F.sum(n),
        mean=F.first("pooled_mean"),
        scatter=F.sum(F.col("scatter") + F.col("between")),
        minimum=F.min("minimum"),
        maximum=F.max("maximum"),
        batches=F.sort_array(batch_ids),
    )


def build_rollup_report(rollup: DataFrame) -> DataFrame:
    """Select the rollup's reporting columns and derive the sample standard deviation."""
    stddev = F.sqrt(F.try_divide("scatter", F.col("n") - 1)).alias("stddev")
    return rollup.select(*ROLLUP_KEY, "n", "mean", stddev, "minimum", "maximum")


def _compute_moments(readings: DataFrame, by: Sequence[str]) -> DataFrame:
    metrics = {
        name: {
            "n": F.count(name),
            "mean": F.avg(name),
            "scatter": F.var_pop(name) * F.count(name),
            "minimum": F.min(name),
            "maximum": F.max(name),
        }
        for name in MEASURES
    }
    return aggregate_per_measure(
        normalize_missing_values(readings), by, metrics
    ).filter(F.col("n") > 0)
