"""Audit the message log and the offset ranges consumed by previous runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemend.functions.clock import hours_interval, seconds_between, start_of_hour
from pulsemend.operators.groups import join_group_statistics
from pulsemend.operators.ordering import with_previous_values, with_running_totals
from pulsemend.operators.shaping import aggregate, stack
from pulsemend.session import stage_to_parquet

LOG_PARTITION_KEY = ("topic", "partition_no")

# The offset block size grows by a factor of 16 at each level.
_LEVEL_BITS = 4


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per missing offset range between consecutive messages in a topic partition."""
    log_df = messages.select(*LOG_PARTITION_KEY, "offset_no", "message_id", "sent_at")
    source_cols = {"offset_before": "offset_no", "sent_before": "sent_at"}
    lagged_df = with_previous_values(
        log_df, LOG_PARTITION_KEY, ["offset_no", "message_id"], source_cols
    )
    n_missing = F.col("offset_no") - F.col("offset_before") - 1
    return lagged_df.filter(n_missing > 0).select(
        *LOG_PARTITION_KEY,
        (F.col("offset_before") + 1).alias("first_missing"),
        (F.col("offset_no") - 1).alias("last_missing"),
        n_missing.alias("n_missing"),
        "sent_before",
        F.col("sent_at").alias("sent_after"),
    )


def find_consumption_anomalies(
    messages: DataFrame, consumed_ranges: DataFrame
) -> DataFrame:
    """Return messages that are not covered by exactly one committed range, with a ``status``.

    The status is ``repeated``, ``skipped`` (a committed range starts after the message) or
    ``pending``. A sweep line avoids a range join: each range contributes +1 at its start and -1 at
    its end, and the running total in offset order is ``n_reads``. The cost is therefore independent
    of range length and overlap.
    """
    ranges_df = _filter_committed_ranges(consumed_ranges)
    boundary_cols = ["from_offset", "until_offset"]
    boundaries_df = ranges_df.unpivot(
        list(LOG_PARTITION_KEY), boundary_cols, "edge", "offset_no"
    )
    delta = F.sum(F.when(F.col("edge") == "from_offset", 1).otherwise(-1))
    deltas_df = aggregate(boundaries_df, [*LOG_PARTITION_KEY, "offset_no"], step=delta)
    log_df = messages.select(
        *LOG_PARTITION_KEY, "offset_no", "message_id", F.lit(0).alias("step")
    )
    # Delta rows have a null message_id, so they sort before messages at the same offset.
    read_counts_df = with_running_totals(
        log_df.unionByName(deltas_df, allowMissingColumns=True),
        LOG_PARTITION_KEY,
        ["offset_no", "message_id"],
        {"n_reads": "step"},
    )
    anomalies_df = read_counts_df.filter(
        F.isnotnull("message_id") & (F.col("n_reads") != 1)
    )
    progress_df = aggregate(
        ranges_df, LOG_PARTITION_KEY, last_start=F.max("from_offset")
    )
    status = (
        F.when(F.col("n_reads") > 1, "repeated")
        .when(F.col("last_start") > F.col("offset_no"), "skipped")
        .otherwise("pending")
    )
    return join_group_statistics(anomalies_df, progress_df, LOG_PARTITION_KEY).select(
        "message_id", *LOG_PARTITION_KEY, "offset_no", "n_reads", status.alias("status")
    )


def compute_hourly_backlog(
    messages: DataFrame, consumed_ranges: DataFrame
) -> DataFrame:
    """Compute the consumer backlog for each topic and hour with a sent or committed message.

    ``n_waiting`` and ``oldest_waiting`` describe messages sent but not committed by the end of the
    hour, and ``max_delay`` is in seconds. The windows run over one row per calendar hour.
    """
    sent_at = F.col("sent_at")
    done_at = F.col("done_at")
    event_times = {"sent": {"at": sent_at}, "done": {"at": done_at}}
    events_df = with_done_at(messages, consumed_ranges).select(
        "topic", sent_at, done_at, stack("event", event_times)
    )
    is_done = F.col("event") == "done"
    hourly_df = aggregate(
        events_df,
        ["topic", start_of_hour("at").alias("hour_start")],
        n_sent=F.count_if(~is_done),
        n_done=F.count_if(is_done),
        first_sent=F.min(F.when(is_done, sent_at)),
        max_delay=F.max(F.when(is_done, seconds_between(sent_at, done_at))),
    )
    # The "done" event of an uncommitted message has a null hour, which is treated as the latest.
    topic_window = Window.partitionBy("topic")
    preceding_frame = (Window.unboundedPreceding, -1)
    running_window = topic_window.orderBy(F.asc_nulls_last("hour_start"))
    later_hours_window = topic_window.orderBy(
        F.desc_nulls_first("hour_start")
    ).rowsBetween(*preceding_frame)
    oldest_sent = F.min("first_sent").over(later_hours_window)
    return hourly_df.select(
        "topic",
        "hour_start",
        "n_sent",
        "n_done",
        F.sum(F.col("n_sent") - F.col("n_done"))
        .over(running_window)
        .alias("n_waiting"),
        F.when(
            oldest_sent < F.col("hour_start") + hours_interval(1), oldest_sent
        ).alias("oldest_waiting"),
        "max_delay",
    ).filter(F.isnotnull("hour_start"))


def with_done_at(messages: DataFrame, consumed_ranges: DataFrame) -> DataFrame:
    """Return each message's ``topic``, ``sent_at`` and ``done_at``.

    ``done_at`` is the later of the first commit time and ``sent_at``, or null if never committed.

    A range join would compare every range with every message in a topic partition. Instead, ranges
    are split into aligned blocks of 1, 16, 256, ... offsets, and each message is equi-joined to its
    containing block at each level.
    """
    join_keys = [*LOG_PARTITION_KEY, "shift", "block"]
    commits_df = stage_to_parquet(
        aggregate(
            _split_ranges_into_blocks(consumed_ranges),
            join_keys,
            commit=F.min("committed_at"),
        ),
        "commits",
    )
    shifts = list(
        range(0, (commits_df.agg(F.max("shift")).first()[0] or 0) + 1, _LEVEL_BITS)
    )
    log_df = messages.select("message_id", "sent_at", *LOG_PARTITION_KEY, "offset_no")
    exploded_df = log_df.withColumn("shift", F.explode(F.lit(shifts)))
    joined_df = join_group_statistics(
        exploded_df.withColumn("block", _offset_block_id(F.col("offset_no"))),
        commits_df,
        join_keys,
    )
    done_at = F.min(F.when(F.isnotnull("commit"), F.greatest("commit", "sent_at")))
    return aggregate(joined_df, ["message_id", "topic", "sent_at"], done_at=done_at)


def _split_ranges_into_blocks(consumed_ranges: DataFrame) -> DataFrame:
    """Split each committed range into blocks of ``2 ** shift`` offsets that cover it exactly.

    Each level emits the blocks at both ends of the range, up to the nearest parent block boundary.
    """
    start = F.col("from_offset")
    end = F.col("until_offset")
    mask = 2**_LEVEL_BITS - 1
    is_unaligned = (
        F.call_function("shiftleft", _offset_block_id(start), F.col("shift")) != start
    )
    first_block = _offset_block_id(start) + is_unaligned.cast("int")
    last_block = _offset_block_id(end) - 1
    leading_blocks = F.sequence(
        first_block, F.least(last_block, first_block.bitwiseOR(mask))
    )
    trailing_blocks = F.sequence(
        F.greatest(first_block, last_block.bitwiseAND(~mask)), last_block
    )
    return (
        _filter_committed_ranges(consumed_ranges)
        .withColumn("shift", F.explode(F.lit(list(range(0, 64, _LEVEL_BITS)))))
        .filter(first_block < _offset_block_id(end))
        .withColumn("block", F.explode(F.array_union(leading_blocks, trailing_blocks)))
    )


def _offset_block_id(offset: Column) -> Column:
    return F.call_function("shiftright", offset, F.col("shift"))


def _filter_committed_ranges(consumed_ranges: DataFrame) -> DataFrame:
    has_offsets = F.col("from_offset") < F.col("until_offset")
    return consumed_ranges.filter(F.isnotnull("committed_at") & has_offsets)
