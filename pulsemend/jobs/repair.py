"""Idempotent jobs that repair tables of readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemend.functions.values import parse_day
from pulsemend.operators.conform import conform
from pulsemend.operators.repair import repair
from pulsemend.operators.repair_reports import audit_log, repair_with_raw_values
from pulsemend.rules import STANDARD_RULES, CleaningRules
from pulsemend.schema import FIELDS, TIMED_FIELDS
from pulsemend.session import stage_to_parquet
from pulsemend.sources.files import (
    append_missing,
    truncate_partition,
    exists,
    glob_paths,
    read_or_empty,
    replace_partitions,
    write_table,
)


def append_repaired_batches(
    readings: DataFrame, path: str, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Repair each ``batch_id`` independently, append only new rows, and return the full table."""
    spark = readings.sparkSession
    repaired = repair(
        readings.select("reading_id", "batch_id", *TIMED_FIELDS), ["batch_id"], rules
    )
    batch_filter = None
    if exists(spark, path):
        min_batch_id, max_batch_id = readings.agg(
            F.min("batch_id"), F.max("batch_id")
        ).first()
        batch_filter = F.col("batch_id").between(min_batch_id, max_batch_id)
    append_missing(repaired, path, ["reading_id"], batch_filter)
    return read_or_empty(spark, path, repaired.schema)


def backfill_days(
    records: DataFrame,
    path: str,
    first_day: date | None = None,
    last_day: date | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Backfill the clean table's date partitions from raw text records and return the full table.

    Each day is repaired with its own statistics and overwrites only its own partition. The range
    is inclusive, and every day in it is rebuilt, even if that leaves it empty. If either bound is
    omitted, only days present in ``records`` are rebuilt. Redelivered records are deduplicated.
    """
    # Parseable dates start with an ISO date, so the range filter can be pushed down on raw strings.
    if first_day:
        records = records.filter(F.col("date") >= first_day.isoformat())
    if last_day:
        records = records.filter(
            F.col("date") < (last_day + timedelta(days=1)).isoformat()
        )
    deduped = records.select("record_id", *FIELDS).distinct()
    spark = records.sparkSession
    conformed = stage_to_parquet(conform(deduped, rules), "backfill")
    existing_days = {
        folder.rpartition("=")[2] for folder in glob_paths(spark, f"{path}/date=*")
    }
    repaired = repair(conformed, ["date"], rules)
    replace_partitions(repaired, path, ["date"])

    if existing_days and (
        unwritten_days := existing_days
        - _collect_distinct_days(conformed, F.col("date"))
    ):
        if first_day and last_day:
            stale_days = {
                day for day in unwritten_days if str(first_day) <= day <= str(last_day)
            }
        else:
            stale_days = unwritten_days & _collect_distinct_days(
                records, parse_day("date")
            )
        for day in stale_days:
            truncate_partition(spark, path, repaired.schema, date=day)
    return read_or_empty(spark, path, repaired.schema)


def repair_with_audit(
    readings: DataFrame,
    path: str,
    by: Sequence[str] = ("batch_id",),
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Write the ``repaired`` and ``audit_log`` tables under ``path`` and return the audit log.

    The repaired table keeps the original values in ``raw_`` columns. The log is derived from the
    written table, so the two are always consistent.
    """
    repaired = write_table(
        repair_with_raw_values(readings, by, rules), f"{path}/repaired"
    )
    entries = audit_log(repaired, ["reading_id", *by])
    columns = ["reading_id", "measure", *by, "action", "old_value", "new_value"]
    return write_table(entries.select(*columns), f"{path}/audit_log")


def _collect_distinct_days(df: DataFrame, day: Column) -> set[str | None]:
    return {
        day_str for (day_str,) in df.select(day.cast("string")).distinct().collect()
    }
