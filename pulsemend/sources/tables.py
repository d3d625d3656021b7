"""Read a data directory's input tables, each a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsemend.schema import (
    CLEAN_READING_SCHEMA,
    EXPORT_COLUMNS,
    EXPORT_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    TYPED_READING_SCHEMA,
    WIRE_RECORD_SCHEMA,
)
from pulsemend.sources.feeds import stream_files, stream_in_batches

TABLE_SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "consumed_ranges": (
        "range_id bigint, topic string, partition_no bigint, from_offset bigint, "
        "until_offset bigint, committed_at timestamp_ntz"
    ),
    "wire_readings": f"record_id bigint, received_at timestamp_ntz, {WIRE_RECORD_SCHEMA}",
    "batch_readings": (
        f"reading_id bigint, batch_id bigint, received_at timestamp_ntz, {TYPED_READING_SCHEMA}"
    ),
    "stored_readings": f"doc_id string, stored_at timestamp_ntz, {CLEAN_READING_SCHEMA}",
    "history_rows": ", ".join(
        f"{name} {dtype}" for name, dtype in EXPORT_COLUMNS.items()
    ),
    "export_lines": EXPORT_LINE_SCHEMA,
    "mixed_export_lines": EXPORT_LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    min_batches: int = 1,
    *,
    budgeted: bool = True,
) -> DataFrame:
    """Stream the table in at least ``min_batches`` micro-batches; see ``stream_files``."""
    path = table_path(data_dir, name)
    schema = TABLE_SCHEMAS[name]
    if min_batches > 1:
        return stream_in_batches(spark, path, schema, min_batches, budgeted=budgeted)
    return stream_files(spark, path, schema, budgeted=budgeted)


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive parsing, repartitioning if it would use under half the cores."""
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() < n_cores else df
