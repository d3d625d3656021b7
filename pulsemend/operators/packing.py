"""Batch the readings in each hourly slot into size-limited JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemend.functions.payload import encode_array, encode_record
from pulsemend.operators.groups import join_group_statistics, apply_by_group_size
from pulsemend.operators.ordering import with_row_number, with_running_totals
from pulsemend.operators.shaping import aggregate
from pulsemend.session import stage_to_parquet

MAX_MESSAGE_BYTES = 1_000_000


def pack_by_count(
    df: DataFrame, max_records: int, order_by: str = "row_index"
) -> DataFrame:
    """Split each slot, sorted by ``order_by``, into JSON arrays of ``max_records`` records.

    The last array in a slot may contain fewer records.
    """
    if max_records < 1:
        raise ValueError("max_records must be at least 1")
    numbered_df = with_row_number(df, ["slot"], [order_by], "_place")
    chunk_no = F.expr(f"(_place - 1) div {max_records:d}").alias("chunk_no")
    sorted_records = F.sort_array(F.collect_list(F.struct("_place", "_record")))[
        "_record"
    ]
    return aggregate(
        _with_json_record(numbered_df),
        ["slot", chunk_no],
        n_records=F.count("*").cast("int"),
        first_row=F.min(order_by),
        last_row=F.max(order_by),
        payload=encode_array(sorted_records),
    )


def pack_by_size(df: DataFrame, max_bytes: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """Pack each slot into one message, or several if it would exceed ``max_bytes``.

    Returns ``slot``, ``n_records`` and the UTF-8 ``value``. A single record over the limit gets its
    own message rather than being dropped. Records are sorted by size and JSON text before
    splitting, so the output is deterministic.
    """
    # Reserve one byte for the opening bracket. Record sizes include a comma or closing bracket.
    capacity = max_bytes - 1
    size = F.col("_size")
    order_by = ["_size", "_record"]
    is_large_record = size > capacity // 4
    slot_agg_exprs = {
        "_total": F.sum(size),
        "_longest": F.max(F.when(~is_large_record, size)),
    }
    # Records are assigned by start offset, so each message needs headroom for the longest record.
    # Large records would waste too much headroom, so each gets its own message.
    message_key = (
        F.when(F.col("_total") <= capacity, 0)
        .when(is_large_record, -F.col("_end"))
        .otherwise(F.floor((F.col("_end") - size) / (capacity - F.col("_longest") + 1)))
    )

    def serialize_records(subset_df: DataFrame) -> DataFrame:
        records_df = _with_json_record(subset_df).select("slot", "_record")
        return records_df.withColumn("_size", F.octet_length("_record") + 1)

    def build_messages(offsets_df: DataFrame) -> DataFrame:
        return aggregate(
            offsets_df,
            ["slot", message_key.alias("_message")],
            n_records=F.count("*").cast("int"),
            value=encode_array(F.sort_array(F.collect_list("_record"))).cast("binary"),
        ).drop("_message")

    def pack_small_slots(subset_df: DataFrame) -> DataFrame:
        slot_window = Window.partitionBy("slot").orderBy(*order_by)
        running_window = slot_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = slot_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slot_stats = {
            name: expr.over(full_window) for name, expr in slot_agg_exprs.items()
        }
        # Shuffle before serializing, since JSON encoding triples the row size.
        records_df = serialize_records(subset_df.repartition("slot"))
        return build_messages(
            records_df.withColumns(
                {"_end": F.sum(size).over(running_window), **slot_stats}
            )
        )

    def pack_large_slots(subset_df: DataFrame) -> DataFrame:
        # The id is only a tiebreaker, so duplicate records can be spread across partitions.
        indexed_df = serialize_records(subset_df).withColumn(
            "_copy", F.monotonically_increasing_id()
        )
        records_df = stage_to_parquet(indexed_df, "records")
        offsets_df = with_running_totals(
            records_df, ["slot"], [*order_by, "_copy"], {"_end": "_size"}
        )
        return build_messages(
            join_group_statistics(
                offsets_df, aggregate(records_df, ["slot"], **slot_agg_exprs), ["slot"]
            )
        )

    return apply_by_group_size(df, ["slot"], pack_small_slots, pack_large_slots)


def _with_json_record(df: DataFrame) -> DataFrame:
    """Set ``hour`` to the slot's integer hour and add ``_record``, the row serialized as JSON."""
    return df.withColumn("hour", F.hour("slot")).withColumn("_record", encode_record())
