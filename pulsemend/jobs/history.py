"""Jobs that turn a CSV history export into tables, messages and finally clean readings."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from pulsemend.functions.values import column_named, typed_literal
from pulsemend.operators import history
from pulsemend.operators.packing import MAX_MESSAGE_BYTES, pack_by_size
from pulsemend.operators.shaping import aggregate, alias_columns, single_row_df
from pulsemend.rules import STANDARD_RULES, CleaningRules
from pulsemend.schema import (
    EXPORT_COLUMNS,
    EXPORT_LINE_SCHEMA,
    FIELDS,
    SLOT_MESSAGE_SCHEMA,
)
from pulsemend.session import reliable_checkpoint, stage_to_parquet
from pulsemend.sources.csv_export import Export, find_rejected_lines, parse_typed_cells
from pulsemend.sources.csv_headers import read_by_header
from pulsemend.sources.files import exists, glob_paths, read_or_empty, write_table
from pulsemend.sources.services import ConnectorSink
from pulsemend.sources.sinks import Sink
from pulsemend.streaming.cleaner import clean_per_slot

log = logging.getLogger(__name__)

# A topic directory is partitioned by delivery: a range of whole slots read as one micro-batch.
DELIVERY_ROWS = 100_000_000
_MIN_DELIVERIES = 3


@dataclass(frozen=True)
class PublishResult:
    """Result of ``publish_history``: the published slot count and columns under 30% populated."""

    n_slots: int
    sparse_columns: tuple[str, ...]


def load_export(
    spark: SparkSession,
    export: Export,
    quarantine: str,
    *,
    strict_headers: bool = False,
) -> DataFrame:
    """Load an export as typed rows, writing lines that do not match its layout to ``quarantine``.

    A header that differs from the schema is quarantined and logged, or with ``strict_headers``
    raises a ``ValueError``. An export without a layout is read by column name. Its reading fields
    keep their standard types, so that one non-numeric value does not make a measure a string.
    """
    lines = export.lines(spark)
    if export.layout is None:
        field_types = {name: EXPORT_COLUMNS[name] for name in FIELDS}
        typed_df = _parse_with_header(lines, quarantine, field_types).drop(
            "file_name", "line_id"
        )
        missing_columns = {
            n: F.lit(None).cast(data_type)
            for n, data_type in field_types.items()
            if n not in typed_df.columns
        }
        return typed_df.withColumns(missing_columns)
    rejected_df = write_table(
        find_rejected_lines(lines, export.layout, strict_headers), quarantine
    )
    wrong_header = rejected_df.filter(F.col("reason") == "wrong_header").first()
    if wrong_header:
        error_message = (
            f"the header of {wrong_header.file_name} does not match the declared schema"
        )
        if strict_headers:
            raise ValueError(error_message)
        log.warning("%s; see %s for all such lines", error_message, quarantine)
    return parse_typed_cells(lines, export.layout)


def convert_export(
    spark: SparkSession, source_path: str, table_path: str, quarantine: str
) -> DataFrame:
    """Infer an export's schema, write it as one table at ``table_path``, and return the table.

    ``source_path`` holds CSV files, or a table of their lines if it ends in ``.parquet``.
    """
    if source_path.rstrip("/").endswith(".parquet"):
        lines = spark.read.schema(EXPORT_LINE_SCHEMA).parquet(source_path)
    else:
        lines = Export(source_path, layout=None).lines(spark)
    return write_table(_parse_with_header(lines, quarantine), table_path)


def prune_columns(df: DataFrame, path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Write the table without its index and sparse columns, and return the completeness report.

    Columns in ``keep`` are written regardless of sparsity.
    """
    completeness_df = reliable_checkpoint(
        history.profile_column_completeness(df.drop("row_index"))
    )
    column_stats = completeness_df.collect()
    sparse_required = [
        row.column_name for row in column_stats if row.required and not row.kept
    ]
    if sparse_required:
        log.warning("required columns are too sparse: %s", ", ".join(sparse_required))
    selected_names = {row.column_name for row in column_stats if row.kept}.union(keep)
    if selected_names:
        columns = [column_named(name) for name in df.columns if name in selected_names]
        df.select(*columns).write.parquet(path)
    return completeness_df


def trim_subject_leading_rows(df: DataFrame, path: str) -> DataFrame:
    """Write the rows at or after each subject's cutoff, and return a per-subject summary."""
    valid_df = history.filter_valid_slots(df).filter(F.isnotnull("id"))
    flagged_df = history.with_lead_in_cutoff(valid_df, ["id"])
    is_kept = ~F.col("in_lead_in")
    write_table(flagged_df.filter(is_kept).select(*df.columns), path)
    return aggregate(
        flagged_df,
        ["id"],
        first_slot=F.min("slot"),
        cutoff=F.min("cutoff"),
        n_kept=F.count_if(is_kept),
        n_trimmed=F.count_if(~is_kept),
    )


def write_in_time_order(df: DataFrame, path: str) -> DataFrame:
    """Write the readings, with ``slot`` and ``seq_no``, to files whose paths sort in that order."""
    sorted_df = history.sort_by_slot(df.select("row_index", *FIELDS))
    output_df = sorted_df.withColumn("volume", task_directory(F.spark_partition_id()))
    writer = output_df.sortWithinPartitions("volume", "seq_no").write.partitionBy(
        "volume"
    )
    writer.option("maxRecordsPerFile", 0).parquet(path)
    return read_or_empty(df.sparkSession, path, sorted_df.schema)


def task_directory(partition_id: Column) -> Column:
    """Return the directory name for a task's output file.

    Spark pads partition IDs to only five digits. Within each directory they have the same length,
    so paths sort in partition order for any number of tasks.
    """
    return F.lpad(F.floor(partition_id / 100_000).cast("string"), 5, "0")


def publish_history(
    spark: SparkSession,
    export: Export,
    topic: ConnectorSink | str,
    quarantine: str,
    *,
    strict_headers: bool = True,
    max_bytes: int = MAX_MESSAGE_BYTES,
    delivery_rows: int = DELIVERY_ROWS,
) -> PublishResult:
    """Publish a CSV export as one JSON message per hour, starting at the first hour with calories.

    ``topic`` is a broker sink, or a directory that substitutes for one, with a partition for
    roughly every ``delivery_rows`` readings. Malformed lines and rows without a slot go to ``lines``
    and ``rows`` under ``quarantine``. The CSV is parsed once and then aggregated in a single pass.

    Raises:
        ValueError: If ``strict_headers`` is set and a header differs from the export's layout.
            Raised before anything is published.
    """
    typed_df = load_export(
        spark, export, f"{quarantine}/lines", strict_headers=strict_headers
    )
    staged_df = stage_to_parquet(history.with_slot(typed_df), "history")
    write_table(staged_df.filter(F.isnull("slot")).drop("slot"), f"{quarantine}/rows")

    slots, sparse_columns = history.collect_publishable_slots(
        staged_df.drop("row_index")
    )
    cutoff = _time(slots[0].slot if slots else None)
    messages = pack_by_size(
        staged_df.filter(F.col("slot") >= cutoff).select("slot", *FIELDS), max_bytes
    )
    if isinstance(topic, str):
        output_df = messages.withColumn(
            "delivery", _delivery_name(slots, delivery_rows)
        )
        output_df.write.partitionBy("delivery").parquet(topic)
    else:
        topic.write(messages)
    log.info(
        "published %d slots; sparse columns: %s",
        len(slots),
        ", ".join(sparse_columns) or "none",
    )
    return PublishResult(len(slots), sparse_columns)


def replay_history(
    spark: SparkSession,
    export: Export,
    store: Sink | str,
    work: str,
    *,
    rules: CleaningRules = STANDARD_RULES,
    **publish_options: int | bool,
) -> PublishResult:
    """Publish a CSV export and stream the messages through the cleaner, slot by slot, to ``store``.

    Each delivery is one micro-batch with its own checkpoint, so no slot spans batches and the
    result is independent of batch size. Messages, quarantined data and checkpoints are stored under
    ``work``. Once publishing is complete, an interrupted run resumes when given the same ``work``.
    ``publish_options`` are forwarded to ``publish_history``.
    """
    topic = f"{work}/topic"
    result_path = f"{work}/publication"
    if exists(spark, f"{result_path}/_SUCCESS"):
        n_slots, sparse_columns = spark.read.parquet(result_path).first()
        result = PublishResult(n_slots, tuple(sparse_columns))
    else:
        result = publish_history(
            spark, export, topic, f"{work}/quarantine", **publish_options
        )
        sparse_columns = F.lit(list(result.sparse_columns)).cast("array<string>")
        result_columns = alias_columns(
            {"n_slots": F.lit(result.n_slots), "sparse_columns": sparse_columns}
        )
        single_row_df(spark).select(*result_columns).write.parquet(result_path)
    for delivery_path in glob_paths(spark, f"{topic}/delivery=*"):
        messages = spark.readStream.schema(SLOT_MESSAGE_SCHEMA).parquet(delivery_path)
        checkpoint = f"{work}/checkpoints/{delivery_path.rpartition('=')[2]}"
        clean_per_slot(
            spark, messages, store, checkpoint, rules=rules
        ).awaitTermination()
    return result


def _delivery_name(slots: Sequence[Row], delivery_rows: int) -> Column:
    """Return the ``delivery`` partition value for each row's ``slot``. Values sort in time order."""
    total_rows = sum(slot.n_rows for slot in slots)
    n_deliveries = max(_MIN_DELIVERIES, math.ceil(total_rows / delivery_rows))
    start_slots, cumulative_rows = [], 0
    for index, slot in enumerate(slots):
        is_boundary = cumulative_rows * n_deliveries >= len(start_slots) * total_rows
        if is_boundary or len(slots) - index <= _MIN_DELIVERIES - len(start_slots):
            start_slots.append(_time(slot.slot))
        cumulative_rows += slot.n_rows
    delivery_id = F.size(
        F.filter(F.array(*start_slots), lambda start: start <= F.col("slot"))
    )
    return F.lpad(delivery_id.cast("string"), 8, "0")


def _time(slot: object) -> Column:
    return typed_literal(slot, TimestampNTZType())


def _parse_with_header(
    lines: DataFrame, quarantine: str, declared_types: Mapping[str, str] | None = None
) -> DataFrame:
    parsed = read_by_header(lines)
    write_table(parsed.rejected, quarantine)
    return parsed.typed(declared_types)
