"""Idempotent micro-batch sinks: replaying a batch does not create duplicates."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pulsemend.operators.shaping import latest
from pulsemend.sources.feeds import get_max_bytes_per_trigger
from pulsemend.sources.files import get_directory_size, glob_paths, read_or_empty

_FIRST_GENERATION = "0" * 10


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch identifier that is stable across replays.

    Batch numbers restart from 0 with every new checkpoint, so the stream ID is included.
    """

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number}"


class Sink(Protocol):
    """Interface for sinks that write one micro-batch at a time."""

    def write(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Write all ``rows`` before returning. After a failure, the same ``batch`` is retried."""


class StreamSink(Protocol):
    """Interface for sinks that append a streaming DataFrame directly."""

    def stream_writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return a writer for ``rows``. The caller only needs to set the checkpoint and trigger."""


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A table partitioned by micro-batch, so that a replay overwrites only its own partition."""

    path: str
    format: str = "parquet"

    def write(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Write the micro-batch to its own partition."""
        partition_cols = {
            "stream": F.lit(batch.stream),
            "micro_batch": F.lit(batch.number),
        }
        writer = rows.withColumns(partition_cols).write.partitionBy(*partition_cols)
        writer.option("partitionOverwriteMode", "dynamic").save(
            self.path, self.format, "overwrite"
        )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all batches with the given schema, which may include ``micro_batch bigint``."""
        return read_or_empty(spark, self.path, schema, self.format)

    def follow(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream the table as batches are added. Rows of a replayed batch may be duplicated."""
        # Missing files are safe to ignore: they only occur when a replay has rewritten their rows.
        reader = spark.readStream.schema(schema).option("ignoreMissingFiles", True)
        reader = reader.option("maxBytesPerTrigger", get_max_bytes_per_trigger(spark))
        return reader.load(f"{self.path}/stream=*/micro_batch=*", self.format)


@dataclass(frozen=True)
class UpdateLog:
    """A table keyed by ``keys`` whose upsert cost scales with the changes, not the table size.

    It consists of a snapshot and a log of later micro-batches; reads return the latest row per key.
    Once the log reaches the snapshot's size, both are compacted into a new generation's snapshot.
    This keeps read amplification within about 2x and write amplification within about 3x. Only the
    latest complete generation is read, so a retention policy may delete the others. Concurrent
    writers are not supported.
    """

    path: str
    keys: Sequence[str]
    schema: str

    def write(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Upsert ``rows``, which must have unique keys."""
        spark = rows.sparkSession
        generation_path = self._newest(spark)
        stream_dirs = glob_paths(spark, f"{generation_path}/updates/stream=*")
        # Batch numbers are not comparable across streams, so compact when the stream changes.
        if not all(
            stream_dir.endswith(f"={batch.stream}") for stream_dir in stream_dirs
        ):
            generation_path, stream_dirs = self._fold(spark, generation_path), []
        BatchPartitionedTable(f"{generation_path}/updates").write(rows, batch)
        log_bytes = get_directory_size(spark, f"{generation_path}/updates")
        if stream_dirs and log_bytes >= get_directory_size(
            spark, f"{generation_path}/snapshot"
        ):
            self._fold(spark, generation_path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return self._read(spark, self._newest(spark))

    def _newest(self, spark: SparkSession) -> str:
        success_markers = glob_paths(spark, f"{self.path}/*/snapshot/_SUCCESS")
        return f"{self.path}/{success_markers[-1].split('/')[-3] if success_markers else _FIRST_GENERATION}"

    def _read(self, spark: SparkSession, generation_path: str) -> DataFrame:
        read_schema = f"{self.schema}, micro_batch bigint"
        updates = read_or_empty(spark, f"{generation_path}/updates", read_schema)
        snapshot = read_or_empty(spark, f"{generation_path}/snapshot", read_schema)
        # Snapshot rows have a null batch number, so any update takes precedence.
        return latest(updates.union(snapshot), self.keys, ["micro_batch"]).drop(
            "micro_batch"
        )

    def _fold(self, spark: SparkSession, generation_path: str) -> str:
        next_generation = int(generation_path.rpartition("/")[2].partition("-")[0]) + 1
        next_path = f"{self.path}/{next_generation:0{len(_FIRST_GENERATION)}d}-{uuid.uuid4().hex}"
        self._read(spark, generation_path).write.parquet(f"{next_path}/snapshot")
        return next_path


def as_sink(sink_or_path: Sink | str) -> Sink:
    """Wrap a path in a ``BatchPartitionedTable``, or return a sink unchanged."""
    return (
        BatchPartitionedTable(sink_or_path)
        if isinstance(sink_or_path, str)
        else sink_or_path
    )
