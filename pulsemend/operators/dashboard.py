"""Aggregations for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemend.functions.clock import hour_of_day
from pulsemend.operators.conform import normalize_missing_values
from pulsemend.operators.ordering import with_rank
from pulsemend.operators.quantiles import exact_quantiles
from pulsemend.operators.shaping import aggregate, alias_columns
from pulsemend.operators.store import normalized_label_exprs, deduplicate_documents
from pulsemend.schema import KEY_FIELDS, LABELS, MEASURES
from pulsemend.session import reliable_checkpoint


def aggregate_subject_days(documents: DataFrame) -> DataFrame:
    """Compute daily totals, heart rate, 7-day rolling mean steps and step rank per subject.

    Readings are deduplicated first, keeping the latest version of each.
    """
    projected_df = documents.select("doc_id", "stored_at", *KEY_FIELDS, *MEASURES)
    daily_df = aggregate(
        normalize_missing_values(deduplicate_documents(projected_df)),
        ["id", "date"],
        n_readings=F.count("*"),
        steps_total=F.sum("steps"),
        distance_total=F.sum("distance"),
        calories_total=F.sum("calories"),
        bpm_mean=F.avg("bpm"),
        bpm_max=F.max("bpm"),
        temperature_mean=F.avg("temperature"),
    )
    week_window = (
        Window.partitionBy("id").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    )
    # Round totals to three decimals so that floating-point summation order cannot break ties.
    sort_keys = {
        "_no_steps": F.isnull("steps_total"),
        "_behind": -F.round("steps_total", 3),
    }
    rolling_df = daily_df.withColumns(
        {"steps_week_mean": F.avg("steps_total").over(week_window), **sort_keys}
    )
    ranked_df = with_rank(
        reliable_checkpoint(rolling_df), ["date"], list(sort_keys), "steps_rank"
    )
    steps_rank = F.when(~F.col("_no_steps"), F.col("steps_rank"))
    return ranked_df.withColumn("steps_rank", steps_rank).drop(*sort_keys)


def build_cohort_cube(documents: DataFrame) -> DataFrame:
    """Compute document counts, subject counts and measure means for every label combination.

    Documents are pre-aggregated by subject and labels before expanding to the eight grouping sets.
    """
    labels = {
        name: F.coalesce(value, F.lit("unknown"))
        for name, value in normalized_label_exprs().items()
    }
    sums, means = {}, {}
    for name in MEASURES:
        sums |= {f"{name}_sum": F.sum(name), f"{name}_n": F.count(name)}
        means[f"{name}_mean"] = F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n"))
    labelled_df = normalize_missing_values(documents).withColumns(labels)
    subjects = aggregate(labelled_df, [*LABELS, "id"], n_docs=F.count("*"), **sums)
    metrics = {"n_docs": F.sum("n_docs"), "n_subjects": F.count_distinct("id"), **means}
    cube = subjects.cube(*LABELS).agg(
        F.grouping_id().cast("int").alias("level"), *alias_columns(metrics)
    )
    dimensions = [F.coalesce(name, F.lit("all")).alias(name) for name in LABELS]
    return cube.select("level", *dimensions, *metrics)


def build_weekly_profile(documents: DataFrame) -> DataFrame:
    """Compute mean activity and heart rate quartiles per weekday (1 is Monday) and hour."""
    keys = {"weekday": F.weekday("date") + 1, "hour_of_day": hour_of_day("hour")}
    return exact_quantiles(
        normalize_missing_values(documents)
        .withColumns(keys)
        .filter(F.isnotnull("hour_of_day")),
        list(keys),
        ["bpm"],
        {"q1": 25, "median": 50, "q3": 75},
        n_docs=F.count("*"),
        steps_mean=F.avg("steps"),
        calories_mean=F.avg("calories"),
        active_share=F.avg((F.col("steps") > 0).cast("double")),
    )
