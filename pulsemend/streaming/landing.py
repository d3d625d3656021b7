"""Ingestion streams that apply no repairs: archive, dead letters, typed rows and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulsemend.functions.payload import decode_payload
from pulsemend.operators.conform import conform
from pulsemend.operators.ingest_reports import dead_letters
from pulsemend.operators.messages import explode_records
from pulsemend.operators.shaping import aggregate
from pulsemend.rules import STANDARD_RULES, CleaningRules
from pulsemend.schema import FIELDS, MESSAGE_SCHEMA
from pulsemend.sources.files import safe_directory_name, read_or_empty
from pulsemend.sources.services import ConnectorSink, ConsoleSink
from pulsemend.sources.sinks import Sink, StreamSink, as_sink
from pulsemend.streaming.runner import for_each_update, start


def append_writer(df: DataFrame, target: StreamSink | str) -> DataStreamWriter:
    """Return a writer that appends to a connector, or exactly once to a Parquet path."""
    sink = (
        ConnectorSink("parquet", {"path": target})
        if isinstance(target, str)
        else target
    )
    return sink.stream_writer(df)


def append_conformed(
    messages: DataFrame,
    table: StreamSink | str,
    checkpoint: str,
    *,
    rules: CleaningRules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append typed, usable but unrepaired readings. Requires no shuffle, state or rewrites."""
    readings = conform(explode_records(messages), rules)
    return start(append_writer(readings, table), checkpoint, every)


def append_dead_letters(
    messages: DataFrame,
    table: StreamSink | str,
    checkpoint: str,
    *,
    rules: CleaningRules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append messages with no usable readings, including the raw payload and rejection reason."""
    return start(append_writer(dead_letters(messages, rules), table), checkpoint, every)


def archive_topics(
    messages: DataFrame,
    archive_path: str,
    checkpoint: str,
    *,
    preview: bool = False,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Archive every message byte for byte, partitioned by ``topic`` and ``sent_date``.

    With ``preview``, a second query prints the first rows of each batch to the console.
    """
    # Not every topic is a valid directory name, so keep the original in a separate column.
    partition_columns = {
        "topic": safe_directory_name("topic"),
        "sent_date": F.col("sent_at").cast("date"),
    }
    archive_df = messages.withColumns(
        {"exact_topic": F.col("topic"), **partition_columns}
    )
    writers = {
        "archive": append_writer(archive_df, archive_path).partitionBy(
            *partition_columns
        )
    }
    if preview:
        decoded = messages.withColumn("value", decode_payload("value"))
        writers["preview"] = ConsoleSink().stream_writer(decoded)
    return [
        start(writer, f"{checkpoint}/{name}", every) for name, writer in writers.items()
    ]


def read_archive(
    spark: SparkSession, archive_path: str, schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    """Read the archived messages, including the ``sent_date`` partition column."""
    archive_df = read_or_empty(
        spark, archive_path, f"{schema}, sent_date date, exact_topic string"
    )
    return archive_df.withColumn("topic", F.col("exact_topic")).drop("exact_topic")


def append_deduplicated(
    records: DataFrame, table: Sink | str, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate records on all eleven fields and append the first occurrence of each.

    ``dropDuplicates`` would shuffle every duplicate of a reading to one task, whereas aggregation
    combines them map-side. A reading is new if it has appeared in only one micro-batch.
    """
    timestamped = records.select(*FIELDS, F.current_timestamp().alias("batch_time"))
    seen_times = aggregate(
        timestamped, FIELDS, first=F.min("batch_time"), last=F.max("batch_time")
    )
    new_records = seen_times.filter(F.col("first") == F.col("last")).select(*FIELDS)
    return for_each_update(new_records, as_sink(table).write, checkpoint, every)
