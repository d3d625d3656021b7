"""Query plans for the streaming cleaner and other streams that consume raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemend.functions.clock import to_utc_ntz
from pulsemend.operators.ingest_reports import summarize_payload_volumes
from pulsemend.operators.messages import get_message_key_columns
from pulsemend.operators.shaping import aggregate
from pulsemend.rules import BLANK_LABEL_RULES, STANDARD_RULES, CleaningRules
from pulsemend.schema import CLEAN_READING_SCHEMA, MEASURES, TYPED_READING_SCHEMA
from pulsemend.session import new_folder
from pulsemend.sources.files import read_or_empty
from pulsemend.sources.services import JsonLinesSink, Source, read_message_stream
from pulsemend.sources.sinks import BatchPartitionedTable, Sink
from pulsemend.sources.tables import read_table, stream_table, table_path
from pulsemend.streaming import cleaner, dashboard, landing
from pulsemend.streaming.recovery import clean_with_restart

_RECORD_KEY_SCHEMA = "message_id bigint, pos int"


def stream_clean_to_store(
    spark: SparkSession, data_dir: str, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Run the main streaming job: repair each message independently and return the stored rows."""
    work_dir = new_folder(spark, "clean")
    messages = stream_table(spark, data_dir, "topic_messages")
    store = BatchPartitionedTable(f"{work_dir}/store")
    query = cleaner.clean_per_message(
        spark, messages, store, f"{work_dir}/checkpoint", rules=rules
    )
    query.awaitTermination()
    return store.read(spark, f"{_RECORD_KEY_SCHEMA}, {CLEAN_READING_SCHEMA}")


def stream_clean_blank_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job for producers that use ``less30`` and only blanks for missing labels."""
    return stream_clean_to_store(spark, data_dir, BLANK_LABEL_RULES)


def stream_clean_per_trigger(
    spark: SparkSession, data_dir: str, limit_per_trigger: int | None = None
) -> DataFrame:
    """Process the message backlog, repairing each micro-batch with batch-level statistics.

    ``limit_per_trigger`` is the maximum number of files per trigger. By default, each micro-batch
    is a third of the table, regardless of cluster size.
    """
    work_dir = new_folder(spark, "backlog")
    if limit_per_trigger:
        messages = read_message_stream(
            spark, table_path(data_dir, "topic_messages"), limit_per_trigger
        )
    else:
        messages = stream_table(spark, data_dir, "topic_messages", 3, budgeted=False)
    store = BatchPartitionedTable(f"{work_dir}/store")
    query = cleaner.clean_per_trigger(
        spark,
        messages,
        store,
        f"{work_dir}/checkpoint",
        profiles=f"{work_dir}/profiles",
    )
    query.awaitTermination()
    return store.read(
        spark, f"{_RECORD_KEY_SCHEMA}, batch_id bigint, {CLEAN_READING_SCHEMA}"
    )


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the cleaner, then return per-message totals to verify completeness."""
    work_dir = new_folder(spark, "recovery")
    messages = read_table(spark, data_dir, "topic_messages")
    store = BatchPartitionedTable(f"{work_dir}/store")
    clean_with_restart(messages, f"{work_dir}/inbox", store, f"{work_dir}/checkpoint")
    sum_exprs = {f"{name}_sum": F.sum(name) for name in MEASURES}
    stored_readings = store.read(spark, f"{_RECORD_KEY_SCHEMA}, {CLEAN_READING_SCHEMA}")
    return aggregate(stored_readings, ["message_id"], n_rows=F.count("*"), **sum_exprs)


def stream_clean_live_services(
    spark: SparkSession,
    data_dir: str,
    source: Source | None = None,
    store: Sink | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Clean messages from a broker into a database, defaulting to a file source and sink.

    ``source`` is a ``KafkaSource`` and ``store`` is a ``mongodb_sink`` or ``cassandra_sink``,
    configured with the caller's endpoints and credentials. Reuse ``checkpoint`` to resume from the
    previous run. Returns the number of readings written in each micro-batch.

    If ``source`` is omitted, the message table is streamed. If ``store`` is omitted, the documents
    are written to a directory and returned instead of the counts.
    """
    work_dir = new_folder(spark, "documents")
    batch_row_counts = {}
    messages_path = table_path(data_dir, "topic_messages")
    messages = read_message_stream(spark, messages_path if source is None else source)
    key_schema = messages.select(*get_message_key_columns(messages)).schema
    file_sink = JsonLinesSink(f"{work_dir}/collection", (*key_schema.names, "pos"))
    cleaner.clean_per_message(
        spark,
        messages,
        store or file_sink,
        checkpoint or f"{work_dir}/checkpoint",
        report=lambda batch, n_rows: batch_row_counts.update({batch.number: n_rows}),
    ).awaitTermination()
    if store:
        return spark.createDataFrame(
            list(batch_row_counts.items()), "batch_id bigint, n_rows bigint"
        )
    reading_schema = CLEAN_READING_SCHEMA.replace("timestamp_ntz", "timestamp_ltz")
    document_schema = f"_id string, {key_schema.toDDL()}, pos int, {reading_schema}"
    documents = BatchPartitionedTable(file_sink.path, "json").read(
        spark, document_schema
    )
    return documents.withColumn("time", to_utc_ntz("time"))


def stream_feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean messages into a store, stream from that store, and return daily cohort metrics."""
    work_dir = new_folder(spark, "monitoring")
    for query in dashboard.start_dashboard_streams(
        stream_table(spark, data_dir, "topic_messages"), work_dir
    ):
        query.awaitTermination()
    return dashboard.read_dashboard(spark, work_dir)


def stream_append_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into a table of typed, valid but unrepaired readings, and return it."""
    work_dir = new_folder(spark, "conformed")
    messages = stream_table(spark, data_dir, "topic_messages")
    landing.append_conformed(
        messages, f"{work_dir}/table", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return read_or_empty(
        spark, f"{work_dir}/table", f"{_RECORD_KEY_SCHEMA}, {TYPED_READING_SCHEMA}"
    )


def stream_archive_topics(
    spark: SparkSession, data_dir: str, preview: bool = False
) -> DataFrame:
    """Archive raw messages from all topics and summarize payload volume by topic and day."""
    work_dir = new_folder(spark, "archive")
    messages = stream_table(spark, data_dir, "topic_messages")
    archive_path = f"{work_dir}/archive"
    for query in landing.archive_topics(
        messages, archive_path, f"{work_dir}/checkpoint", preview=preview
    ):
        query.awaitTermination()
    return summarize_payload_volumes(
        landing.read_archive(spark, archive_path), ["topic", "sent_date"]
    )


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages with no valid readings into a dead-letter table, and return its entries."""
    work_dir = new_folder(spark, "dead-letters")
    messages = stream_table(spark, data_dir, "topic_messages")
    landing.append_dead_letters(
        messages, f"{work_dir}/table", f"{work_dir}/checkpoint"
    ).awaitTermination()
    dead_letter_schema = (
        "message_id bigint, topic string, partition_no bigint, offset_no bigint, "
        "reason string, n_bytes bigint"
    )
    return read_or_empty(spark, f"{work_dir}/table", dead_letter_schema)
