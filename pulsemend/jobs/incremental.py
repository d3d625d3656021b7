"""Tables initialised from the store and updated incrementally by merging new batches.

Merges are idempotent, so a failed run can safely be retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemend.functions.values import finite
from pulsemend.operators import rollup
from pulsemend.operators.shaping import latest
from pulsemend.schema import LABELS, MEASURES
from pulsemend.session import reliable_checkpoint
from pulsemend.sources.files import (
    KeyedTable,
    append_missing,
    day_partition,
    month_partition,
)

_HOUR_KEY = ("id", "time")
_WRITE_ORDER = ("batch_id", "reading_id")
# ``batch_id`` and ``reading_id`` identify the write that produced a row; null for the initial load.
_SUBJECT_HOUR_SCHEMA = (
    "id string, time timestamp_ntz, temperature double, calories double, distance double, "
    "bpm double, steps double, age string, gender string, bmi string, "
    "batch_id bigint, reading_id bigint, was_stored boolean"
)


def create_subject_hours(documents: DataFrame, path: str, quarantine: str) -> None:
    """Create the subject-hours table from the latest stored document per subject and hour."""
    valid_df = _quarantine_missing_time(documents, f"{quarantine}/documents", "doc_id")
    latest_df = latest(valid_df, _HOUR_KEY, ["stored_at", "doc_id"]).withColumns(
        {
            **{name: F.lit(None).cast("bigint") for name in _WRITE_ORDER},
            "was_stored": F.lit(True),
        }
    )
    _subject_hours_table(path).create(latest_df)


def upsert_subject_hours(readings: DataFrame, path: str, quarantine: str) -> None:
    """Upsert batches into the subject-hours table. The last write to a key replaces its whole row."""
    valid_df = _quarantine_missing_time(
        readings, f"{quarantine}/readings", "reading_id"
    )
    _subject_hours_table(path).merge(
        valid_df.withColumn("was_stored", F.lit(False)), _merge_last_write_wins
    )


def read_subject_hours(spark: SparkSession, path: str) -> DataFrame:
    """Read the subject-hours table with an ``outcome`` of ``kept``, ``inserted`` or ``updated``."""
    outcome = (
        F.when(F.isnull("batch_id"), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    df = _subject_hours_table(path).read(spark)
    return df.select(*_HOUR_KEY, *MEASURES, *LABELS, outcome.alias("outcome"))


def create_rollup(documents: DataFrame, path: str) -> None:
    """Create the daily rollup from the stored documents."""
    _rollup_table(path).create(rollup.build_initial_rollup(documents))


def add_to_rollup(readings: DataFrame, path: str) -> None:
    """Merge complete batches into the rollup, reading only those batches and the rollup."""
    _rollup_table(path).merge(
        reliable_checkpoint(rollup.compute_batch_moments(readings)),
        rollup.merge_batches,
    )


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Return the count, mean, standard deviation, min and max for each date and measure."""
    return rollup.build_rollup_report(_rollup_table(path).read(spark))


def _subject_hours_table(path: str) -> KeyedTable:
    return KeyedTable(path, _HOUR_KEY, day_partition("time"), _SUBJECT_HOUR_SCHEMA)


def _rollup_table(path: str) -> KeyedTable:
    return KeyedTable(
        path, rollup.ROLLUP_KEY, month_partition("date"), rollup.ROLLUP_SCHEMA
    )


def _quarantine_missing_time(df: DataFrame, quarantine: str, key: str) -> DataFrame:
    """Quarantine rows with a null ``time`` and return the rest with non-finite measures nulled."""
    append_missing(df.filter(F.isnull("time")), quarantine, [key])
    return df.filter(F.isnotnull("time")).withColumns(
        {name: finite(name) for name in MEASURES}
    )


def _merge_last_write_wins(stored: DataFrame, new: DataFrame) -> DataFrame:
    versions_df = stored.unionByName(new.select(*stored.columns))
    latest_df = latest(
        versions_df, _HOUR_KEY, _WRITE_ORDER, ever_stored=F.max("was_stored")
    )
    return latest_df.withColumn("was_stored", F.col("ever_stored"))
