"""Ingestion jobs that guard against silent data loss."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemend.operators.conform import conform, is_valid_record, with_validation_result
from pulsemend.operators.groups import broadcast_if_small
from pulsemend.operators.messages import get_message_key_columns
from pulsemend.operators.offsets import find_consumption_anomalies
from pulsemend.operators.salvage import salvage
from pulsemend.rules import STANDARD_RULES, CleaningRules
from pulsemend.session import reliable_checkpoint
from pulsemend.sources.files import append_missing, read_or_empty, write_table

log = logging.getLogger(__name__)


def split_records(
    records: DataFrame,
    accepted_path: str,
    quarantine: str,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Write valid records as typed rows, quarantine the rest as is, and return the rejected rows.

    Raises:
        RuntimeError: If the accepted and rejected row counts do not sum to the input count.
    """
    invalid_df = with_validation_result(
        records.filter(~is_valid_record(rules)), rules
    ).drop("typed")
    accepted_df = write_table(conform(records, rules), accepted_path)
    rejected_df = write_table(invalid_df, quarantine)
    n_input = records.count()
    n_accepted = accepted_df.count()
    n_rejected = rejected_df.count()
    if n_accepted + n_rejected != n_input:
        raise RuntimeError(
            f"{n_accepted} accepted and {n_rejected} rejected of {n_input} records"
        )
    log.info("accepted %d records and quarantined %d", n_accepted, n_rejected)
    return rejected_df


def enqueue_skipped_messages(
    messages: DataFrame, consumed: DataFrame, replay_path: str
) -> DataFrame:
    """Idempotently append the messages that earlier runs skipped to ``replay_path``.

    Returns every message that was not consumed exactly once. That check excludes payloads, which
    are fetched only for the skipped messages.
    """
    anomalies_df = reliable_checkpoint(find_consumption_anomalies(messages, consumed))
    skipped_ids = broadcast_if_small(
        anomalies_df.filter(F.col("status") == "skipped").select("message_id")
    )
    append_missing(
        messages.join(skipped_ids, "message_id", "left_semi"),
        replay_path,
        ["message_id"],
    )
    return anomalies_df


def enqueue_recovered_messages(messages: DataFrame, replay_path: str) -> DataFrame:
    """Idempotently append messages recovered by ``salvage`` to the replay queue, and return it."""
    append_missing(salvage(messages), replay_path, get_message_key_columns(messages))
    return read_or_empty(messages.sparkSession, replay_path, messages.schema)
