"""Helpers for starting streams. Every job uses a checkpoint and takes the same ``every`` argument.

``every=None`` processes all available data and stops. A trigger interval such as ``"30 seconds"``
keeps the job running.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulsemend.session import temporary_settings
from pulsemend.sources.sinks import MicroBatch

BatchHandler = Callable[[DataFrame, MicroBatch], None]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_QUERY_ID_KEY = "sql.streaming.queryId"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from ``checkpoint`` if it has run before."""
    if not checkpoint:
        raise ValueError(
            "a checkpoint location is required, or a restart would skip messages"
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    stream: DataFrame, handle: BatchHandler, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Call ``handle`` with the new rows of each micro-batch."""
    return start(_handled_by(stream, handle), checkpoint, every)


def for_each_update(
    aggregation: DataFrame,
    handle: BatchHandler,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``handle`` with the rows of a streaming aggregation updated by each micro-batch.

    There is no watermark, so late readings are never dropped and the state is unbounded. State is
    therefore stored in RocksDB rather than on the heap, unless the session config overrides it.
    """
    spark = aggregation.sparkSession

    def handle_with_aqe(batch_df: DataFrame, batch: MicroBatch) -> None:
        # Stateful streams disable AQE even for their sink's batch queries, so restore the setting.
        with temporary_settings(
            batch_df.sparkSession, {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}
        ):
            handle(batch_df, batch)

    writer = _handled_by(aggregation, handle_with_aqe).outputMode("update")
    state_conf = {
        key: spark.conf.get(key, None) or default
        for key, default in _ROCKSDB_STATE_CONF.items()
    }
    # A stream copies the session's settings when it starts.
    with temporary_settings(spark, state_conf):
        return start(writer, checkpoint, every)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache a micro-batch for reuse across actions, and unpersist it on exit."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def _handled_by(stream: DataFrame, handle: BatchHandler) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_KEY)
        handle(batch_df, MicroBatch(query_id, batch_id))

    return stream.writeStream.foreachBatch(process_batch)
