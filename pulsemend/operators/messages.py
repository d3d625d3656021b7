"""Parse JSON messages into records. All transforms are row-wise and support batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemend.functions.payload import parse_readings, decode_payload, extract_records
from pulsemend.functions.values import parse_number
from pulsemend.operators.shaping import with_columns_no_pushdown
from pulsemend.schema import BROKER_KEY, NUMBER_FIELDS


def get_message_key_columns(messages: DataFrame) -> Sequence[str]:
    """Return the columns identifying a message: ``message_id`` if present, else ``BROKER_KEY``."""
    return ("message_id",) if "message_id" in messages.columns else BROKER_KEY


def with_text(messages: DataFrame) -> DataFrame:
    """Add ``text``: the binary ``value`` decoded as UTF-8, or null if it is not valid UTF-8."""
    return messages.withColumn("text", decode_payload("value"))


def with_records(messages: DataFrame) -> DataFrame:
    """Add ``records``: an array of string-typed records, or null if the payload is undecodable."""
    return with_columns_no_pushdown(
        _parsed(messages), {"records": extract_records("_parsed")}
    ).drop("_parsed")


def explode_records(
    messages: DataFrame, keep_cols: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per record with ``keep_cols``, a 0-based ``pos`` and the eleven string fields.

    ``keep_cols`` defaults to ``get_message_key_columns``. A null element produces a row of nulls,
    and an empty or undecodable message produces no rows.
    """
    keep_cols = get_message_key_columns(messages) if keep_cols is None else keep_cols
    explode_expr = F.posexplode(extract_records("_parsed")).alias("pos", "record")
    return (
        _parsed(messages)
        .select(*keep_cols, explode_expr)
        .select(*keep_cols, "pos", "record.*")
    )


def decode(messages: DataFrame, keep_cols: Sequence[str] | None = None) -> DataFrame:
    """Apply ``explode_records`` and parse the hour and measures as numbers, without filtering."""
    return explode_records(messages, keep_cols).withColumns(
        {name: parse_number(name) for name in NUMBER_FIELDS}
    )


def _parsed(messages: DataFrame) -> DataFrame:
    return (
        with_text(messages).withColumn("_parsed", parse_readings("text")).drop("text")
    )
