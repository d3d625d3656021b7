"""A recovery drill: proof, on real messages and a real store, that the cleaner survives a crash."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from pulsemend.sources.feeds import count_files, split_into_ranges, stream_files
from pulsemend.sources.sinks import MicroBatch, Sink
from pulsemend.streaming.cleaner import clean_per_message, log_row_count


class PlannedStop(Exception):
    """Ends a stream at the worst moment: a batch is stored but not yet recorded as done."""


def clean_with_restart(
    messages: DataFrame, inbox: str, store: Sink | str, checkpoint: str
) -> None:
    """Deliver ``messages`` to a new ``inbox`` in thirds, and clean them despite a stop midway.

    The first third is finished before the stop and is not read again. The second is stored but not
    recorded, so the restart replays it. The last arrives while the job is down.
    """
    spark = messages.sparkSession
    schema = messages.schema
    finished, interrupted, delayed = split_into_ranges(messages, "message_id", 3)
    finished.write.parquet(inbox)
    first_delivery = count_files(spark, inbox, schema)
    interrupted.write.mode("append").parquet(inbox)

    def stop_in_second_batch(batch: MicroBatch, n_rows: int) -> None:
        log_row_count(batch, n_rows)
        if batch.number == 1:
            raise PlannedStop

    paced = stream_files(spark, inbox, schema, files_per_trigger=first_delivery)
    doomed = clean_per_message(
        spark, paced, store, checkpoint, report=stop_in_second_batch
    )
    try:
        doomed.awaitTermination()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
    else:
        raise RuntimeError(
            "the drill ended before its planned stop; use a new checkpoint"
        )

    delayed.write.mode("append").parquet(inbox)
    clean_per_message(spark, inbox, store, checkpoint).awaitTermination()
