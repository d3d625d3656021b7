"""The streaming cleaner: decode messages, filter for valid readings, repair them and write them.

The three variants differ in how readings are grouped to compute statistics. In each, ``source`` is
a directory of Parquet messages, a ``KafkaSource`` or a streaming DataFrame, and ``store`` is a
directory or a ``Sink``. Malformed messages produce no rows and never fail the job;
``landing.append_dead_letters`` captures them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemend.operators.conform import conform
from pulsemend.operators.messages import get_message_key_columns, explode_records
from pulsemend.operators.repair import (
    repair,
    repair_bounded_groups,
    repair_statistics,
    repair_with_statistics,
)
from pulsemend.operators.repair_reports import profile
from pulsemend.rules import STANDARD_RULES, CleaningRules
from pulsemend.sources.services import Source, read_message_stream
from pulsemend.sources.sinks import MicroBatch, Sink, as_sink
from pulsemend.streaming.runner import cached, for_each_batch

ReportCallback = Callable[[MicroBatch, int], None]

log = logging.getLogger(__name__)


def log_row_count(batch: MicroBatch, n_rows: int) -> None:
    """Log a batch's row count. The default callback, run after the write and before the commit."""
    log.info("micro-batch %d stored %d readings", batch.number, n_rows)


def clean_per_message(
    spark: SparkSession,
    source: Source,
    store: Sink | str,
    checkpoint: str,
    *,
    keep: Sequence[str] = (),
    rules: CleaningRules = STANDARD_RULES,
    report: ReportCallback = log_row_count,
    every: str | None = None,
) -> StreamingQuery:
    """Repair each message independently, so results do not depend on micro-batch boundaries.

    Output rows include the message key (``get_message_key_columns``), the message columns listed
    in ``keep``, and ``pos``, the record's position in the message.
    """

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        readings = _parse_readings(messages, rules, keep)
        _write_and_report(
            repair_bounded_groups(readings, get_message_key_columns(messages), rules),
            store,
            batch,
            report,
        )

    messages = read_message_stream(spark, source)
    projected_df = messages.select(*get_message_key_columns(messages), *keep, "value")
    return for_each_batch(projected_df, process_batch, checkpoint, every)


def clean_per_trigger(
    spark: SparkSession,
    source: Source,
    store: Sink | str,
    checkpoint: str,
    *,
    profiles: Sink | str | None = None,
    limit_per_trigger: int | None = None,
    rules: CleaningRules = replace(STANDARD_RULES, exact_quartiles=False),
    report: ReportCallback = log_row_count,
    every: str | None = None,
) -> StreamingQuery:
    """Repair each micro-batch using statistics over all its readings, with no cross-batch state.

    Output rows include the message key (``get_message_key_columns``), ``pos`` and ``batch_id``.
    Each batch's row count and imputation values are written to ``profiles``. ``limit_per_trigger``
    counts messages for Kafka and files for a directory. It determines which readings share
    statistics, so no other limit is applied to a backlog. With the default rules, each batch runs
    two aggregations: one for the outlier bounds and one for the imputation values.
    """

    def process_batch(readings: DataFrame, batch: MicroBatch) -> None:
        batch_id = F.lit(batch.number).cast("bigint").alias("batch_id")
        seeded_rules = replace(rules, seed=f"{rules.seed}|{batch.number}")
        with cached(readings), cached(
            statistics := repair_statistics(readings, (), seeded_rules)
        ):
            if profiles:
                as_sink(profiles).write(
                    profile(statistics, ()).select(batch_id, "*"), batch
                )
            repaired_df = repair_with_statistics(readings, statistics, (), rules)
            _write_and_report(repaired_df.select(batch_id, "*"), store, batch, report)

    messages = read_message_stream(spark, source, limit_per_trigger, budgeted=False)
    return for_each_batch(
        _parse_readings(messages, rules), process_batch, checkpoint, every
    )


def clean_per_slot(
    spark: SparkSession,
    source: Source,
    store: Sink | str,
    checkpoint: str,
    *,
    rules: CleaningRules = STANDARD_RULES,
    report: ReportCallback = log_row_count,
    every: str | None = None,
) -> StreamingQuery:
    """Repair each micro-batch grouped by hourly slot, however many messages a slot spans.

    Use this for sources that deliver complete slots. For slots that arrive across multiple
    micro-batches, use ``repair.keep_slots_repaired``.
    """

    def process_batch(readings: DataFrame, batch: MicroBatch) -> None:
        with cached(readings):
            _write_and_report(repair(readings, ["time"], rules), store, batch, report)

    messages = read_message_stream(spark, source, budgeted=False)
    readings = conform(explode_records(messages, ()), rules).drop("pos")
    return for_each_batch(readings, process_batch, checkpoint, every)


def _parse_readings(
    messages: DataFrame, rules: CleaningRules, keep: Sequence[str] = ()
) -> DataFrame:
    """Repartition messages by key and parse them into conformed readings.

    Parsing costs ten times as much as a shuffle, so even a single-partition topic is spread across
    all cores. A downstream per-message window reuses this partitioning.
    """
    key_cols = get_message_key_columns(messages)
    return conform(
        explode_records(messages.repartition(*key_cols), [*key_cols, *keep]), rules
    )


def _write_and_report(
    rows: DataFrame, store: Sink | str, batch: MicroBatch, report: ReportCallback
) -> None:
    """Write the rows and report the row count, observed during the write to avoid a second pass."""
    observation = Observation()
    as_sink(store).write(rows.observe(observation, F.count("*").alias("n_rows")), batch)
    report(batch, observation.get["n_rows"])
