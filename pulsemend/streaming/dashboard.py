"""End-to-end monitoring pipeline: clean messages into the store, then aggregate daily metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemend.operators.messages import get_message_key_columns
from pulsemend.operators.shaping import aggregate, latest
from pulsemend.rules import STANDARD_RULES, CleaningRules
from pulsemend.schema import CLEAN_READING_SCHEMA, KEY_FIELDS
from pulsemend.sources.files import KeyedTable, day_partition
from pulsemend.sources.sinks import BatchPartitionedTable, MicroBatch
from pulsemend.streaming.cleaner import clean_per_message
from pulsemend.streaming.runner import for_each_batch

_DAILY_METRICS_SCHEMA = (
    "date date, age string, gender string, n_readings bigint, n_subjects bigint, "
    "steps_total double, distance_total double, calories_total double, bpm_mean double, "
    "temperature_mean double, bpm_max double"
)


def start_dashboard_streams(
    messages: DataFrame,
    path: str,
    *,
    rules: CleaningRules = STANDARD_RULES,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start the cleaning stream and a second stream that aggregates its output for the dashboard.

    The store, the tables and each stream's checkpoint are written under ``path``. Without
    ``every``, the second stream starts after the first has finished.
    """
    spark = messages.sparkSession
    store = BatchPartitionedTable(f"{path}/store")
    checkpoints = f"{path}/checkpoints"
    cleaner = clean_per_message(
        spark,
        messages,
        store,
        f"{checkpoints}/clean",
        keep=["sent_at"],
        rules=rules,
        every=every,
    )
    if every is None:
        cleaner.awaitTermination()
    metadata_schema = messages.select(
        "sent_at", *get_message_key_columns(messages)
    ).schema
    readings = store.follow(
        spark, f"{metadata_schema.toDDL()}, pos int, {CLEAN_READING_SCHEMA}"
    )
    order_by = [*metadata_schema.names, "pos"]
    return [
        cleaner,
        track_daily_metrics(
            readings, order_by, path, f"{checkpoints}/figures", every=every
        ),
    ]


def track_daily_metrics(
    readings: DataFrame,
    order_by: Sequence[str],
    path: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain metrics by date and cohort, using the latest record for each subject and hour.

    ``order_by`` determines which record is latest. An update can move a record to another cohort,
    and maxima and distinct counts cannot be retracted. The deduplicated records are therefore
    stored too, and each micro-batch recomputes its dates from them. Replays are idempotent.
    """
    records = readings.drop("bmi", "time")
    latest_table = KeyedTable(
        f"{path}/counting", KEY_FIELDS, day_partition("date"), records.schema
    )

    def update_metrics(batch_df: DataFrame, _: MicroBatch) -> None:
        latest_table.merge(
            batch_df,
            lambda old, new: latest(old.unionByName(new), KEY_FIELDS, order_by),
        )
        _dashboard_table(path).overwrite_partitions(
            _aggregate_daily_metrics(latest_table.read_around(batch_df))
        )

    return for_each_batch(records, update_metrics, checkpoint, every)


def read_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """Read the current metrics written by ``start_dashboard_streams``."""
    return _dashboard_table(path).read(spark)


def _aggregate_daily_metrics(records: DataFrame) -> DataFrame:
    return aggregate(
        records,
        ["date", "age", "gender"],
        n_readings=F.count("*"),
        n_subjects=F.count_distinct("id"),
        **{f"{name}_total": F.sum(name) for name in ("steps", "distance", "calories")},
        **{f"{name}_mean": F.avg(name) for name in ("bpm", "temperature")},
        bpm_max=F.max("bpm"),
    )


def _dashboard_table(path: str) -> KeyedTable:
    return KeyedTable(
        f"{path}/dashboard", ["date"], day_partition("date"), _DAILY_METRICS_SCHEMA
    )
