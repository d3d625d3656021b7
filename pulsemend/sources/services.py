"""Sources and sinks for the Kafka, MongoDB and Cassandra Spark connectors, plus a console sink.

Endpoints and credentials always come from the caller. They are passed as reader or writer options
rather than session configuration, and the options are excluded from ``repr``. The connector
packages must be on the classpath.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import TimestampNTZType

from pulsemend.functions.clock import epoch_microseconds, to_utc_ntz
from pulsemend.schema import BROKER_KEY, MESSAGE_SCHEMA, TIMED_FIELDS
from pulsemend.sources.feeds import stream_files
from pulsemend.sources.sinks import BatchPartitionedTable, MicroBatch

# Data source format names that the connectors register with Spark.
KAFKA_FORMAT = "kafka"
MONGODB_FORMAT = "mongodb"
CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka subscription to ``topics``, or to all topics matching ``pattern``.

    ``options`` are passed through to the connector, e.g. ``startingOffsets``,
    ``maxOffsetsPerTrigger``, ``minPartitions`` and the ``kafka.*`` authentication settings.
    """

    servers: str
    topics: Sequence[str] = ()
    pattern: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if bool(self.topics) == bool(self.pattern):
            raise ValueError("subscribe either to a list of topics or to a pattern")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of messages."""
        if self.topics:
            subscription = {"subscribe": ",".join(self.topics)}
        else:
            subscription = {"subscribePattern": self.pattern}
        options = {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            **self.options,
        }
        return kafka_records_to_messages(
            spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )


# A streaming DataFrame with a binary ``value``, a Kafka source, or a path to Parquet messages.
Source = DataFrame | KafkaSource | str


def read_message_stream(
    spark: SparkSession,
    source: Source,
    limit_per_trigger: int | None = None,
    *,
    budgeted: bool = True,
) -> DataFrame:
    """Read a source as a stream. The limit counts messages for Kafka and files for a path.

    See ``stream_files`` for ``budgeted``.
    """
    if isinstance(source, str):
        return stream_files(
            spark, source, MESSAGE_SCHEMA, limit_per_trigger, budgeted=budgeted
        )
    if isinstance(source, KafkaSource):
        rate_limit = (
            {"maxOffsetsPerTrigger": str(limit_per_trigger)}
            if limit_per_trigger
            else {}
        )
        return replace(source, options={**source.options, **rate_limit}).read(spark)
    if limit_per_trigger:
        raise ValueError(
            "a stream that is already open brings its own limit per trigger"
        )
    return source


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message table's columns, with ``sent_at`` in UTC."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        to_utc_ntz("timestamp").alias("sent_at"),
        "value",
    )


@dataclass(frozen=True)
class ConnectorSink:
    """A sink that appends to any Spark data source after an optional ``prepare`` transform."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    prepare: Callable[[DataFrame], DataFrame] | None = field(default=None, repr=False)

    def write(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append a static DataFrame or one micro-batch."""
        self._prepared(rows).write.format(self.format).options(**self.options).mode(
            "append"
        ).save()

    def stream_writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream using the connector's native streaming support."""
        return (
            self._prepared(rows).writeStream.format(self.format).options(**self.options)
        )

    def _prepared(self, rows: DataFrame) -> DataFrame:
        return self.prepare(rows) if self.prepare else rows


def mongodb_sink(
    uri: str,
    database: str,
    collection: str,
    document_key: Sequence[str] = (*BROKER_KEY, "pos"),
) -> ConnectorSink:
    """Create a MongoDB sink that upserts by ``document_key``, making replays idempotent."""
    options = {
        "connection.uri": uri,
        "database": database,
        "collection": collection,
        "operationType": "replace",
        "upsertDocument": "true",
    }
    return ConnectorSink(
        MONGODB_FORMAT, options, partial(as_documents, key=document_key)
    )


@dataclass(frozen=True)
class JsonLinesSink:
    """A sink that writes ``mongodb_sink`` documents as JSON Lines, for dry runs or later import."""

    path: str
    document_key: Sequence[str]

    def write(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Write the micro-batch to its own partition, which a replay overwrites."""
        BatchPartitionedTable(self.path, "json").write(
            as_documents(rows, self.document_key), batch
        )


def cassandra_sink(
    keyspace: str,
    table: str,
    *,
    hosts: str | None = None,
    cloud_bundle: str | None = None,
    username: str | None = None,
    password: str | None = None,
    columns: Sequence[str] = TIMED_FIELDS,
) -> ConnectorSink:
    """Create a sink that upserts ``columns`` into an existing Cassandra table by primary key."""
    options = {
        "keyspace": keyspace,
        "table": table,
        "spark.cassandra.connection.host": hosts,
        "spark.cassandra.connection.config.cloud.path": cloud_bundle,
        "spark.cassandra.auth.username": username,
        "spark.cassandra.auth.password": password,
    }
    return ConnectorSink(
        CASSANDRA_FORMAT,
        {name: value for name, value in options.items() if value is not None},
        lambda rows: with_utc_timestamps(rows.select(*columns)),
    )


def kafka_sink(
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
    partitions: int | None = None,
) -> ConnectorSink:
    """Create a Kafka sink for packed messages. With ``partitions``, each is time-ordered."""
    writer_options = {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        **(options or {}),
    }
    return ConnectorSink(
        KAFKA_FORMAT, writer_options, partial(as_keyed_records, partitions=partitions)
    )


@dataclass(frozen=True)
class ConsoleSink:
    """A sink that prints the row count and the first rows of each write.

    Spark's built-in console sink collects the whole micro-batch to the driver to show a few rows.
    """

    max_rows: int = 20

    def write(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Print a static DataFrame or one micro-batch."""
        heading = f"Batch {batch.number}: " if batch else ""
        print(f"{heading}{rows.count()} rows")
        rows.show(self.max_rows)

    def stream_writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return a writer that prints each micro-batch of a stream."""
        return rows.writeStream.foreachBatch(
            lambda batch, batch_id: self.write(batch, MicroBatch("console", batch_id))
        )


def as_keyed_records(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Convert packed messages to Kafka ``key`` and ``value`` columns, keyed by slot.

    Tasks write concurrently, so ordering requires one task for each of the topic's ``partitions``.
    """
    records = messages.select(F.col("slot").cast("string").alias("key"), "value")
    if not partitions:
        return records
    partition = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    partitioned_df = records.withColumn("partition", partition).repartitionById(
        partitions, "partition"
    )
    return partitioned_df.sortWithinPartitions("key")


def as_documents(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Convert rows to database documents, adding an ``_id`` built from any ``key`` columns."""
    id_columns = [F.concat_ws(":", *key).alias("_id")] if key else []
    return with_utc_timestamps(rows).select(*id_columns, "*")


def with_utc_timestamps(rows: DataFrame) -> DataFrame:
    """Interpret ``timestamp_ntz`` columns as UTC, for databases that only store instants."""
    ntz_columns = [
        f.name for f in rows.schema if isinstance(f.dataType, TimestampNTZType)
    ]
    utc_columns = {
        name: F.timestamp_micros(epoch_microseconds(name)) for name in ntz_columns
    }
    return rows.withColumns(utc_columns)
