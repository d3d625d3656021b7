"""Ingestion reports covering message volume, data quality and dropped records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemend.functions.clock import (
    SECONDS_PER_HOUR,
    hour_of_day,
    hours_interval,
    seconds_between,
)
from pulsemend.functions.payload import (
    entry_key,
    entry_type,
    parse_entries,
    decode_payload,
    extract_records,
)
from pulsemend.operators.conform import (
    is_valid_record,
    cast_field,
    with_validation_result,
)
from pulsemend.operators.groups import null_safe_join
from pulsemend.operators.messages import with_records, with_text
from pulsemend.operators.quantiles import exact_quantiles
from pulsemend.operators.shaping import aggregate, with_columns_no_pushdown, stack
from pulsemend.rules import STANDARD_RULES, CleaningRules
from pulsemend.schema import FIELDS, MISSING_MARKERS

_MISSING_COUNT_COLUMNS = dict(
    zip(("n_empty", "n_nan", "n_quoted_nan"), MISSING_MARKERS)
)


def dead_letters(
    messages: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return the original messages that have no valid record, adding ``reason`` and ``n_bytes``.

    Records are validated without exploding the message, short-circuiting at the first valid one.
    """
    n_bytes = F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")
    reason = (
        F.when(n_bytes == 0, "no_value")
        .when(F.isnull("records") & decode_payload("value").isNull(), "not_utf8")
        .when(F.isnull("records"), "malformed")
        .when(F.size("records") == 0, "empty_array")
        .otherwise("no_usable_record")
    )
    has_valid_record = F.exists(
        "records", lambda record: is_valid_record(rules, record)
    )
    rejected_df = with_records(messages).filter(
        ~F.coalesce(has_valid_record, F.lit(False))
    )
    return rejected_df.withColumns({"reason": reason, "n_bytes": n_bytes}).drop(
        "records"
    )


def summarize_payload_volumes(messages: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count messages, distinct payloads (by SHA-256 digest) and bytes per group."""
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")
    digests_df = messages.select(
        *by, F.sha2("value", 256).alias("digest"), size.alias("size")
    )
    return aggregate(
        digests_df,
        by,
        n_messages=F.count("*"),
        n_null=F.count_if(F.isnull("digest")),
        n_payloads=F.count_distinct("digest"),
        n_bytes=F.sum("size"),
        max_bytes=F.max("size"),
    )


def compute_ingest_funnel(
    messages: DataFrame, by: Sequence[str], rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Count messages and records by decoding and validation outcome in a single pass."""
    records_df = (
        with_records(messages)
        .withColumn("undecodable", F.isnull("records"))
        .select(
            *by, "undecodable", F.posexplode_outer("records").alias("pos", "record")
        )
        .select(*by, "undecodable", "pos", "record.*")
    )
    is_record = F.isnotnull("pos")
    reason = F.col("reason")
    return aggregate(
        with_validation_result(records_df, rules),
        by,
        n_messages=F.count_if(~is_record | (F.col("pos") == 0)),
        n_undecodable=F.count_if("undecodable"),
        n_records=F.count("pos"),
        n_sparse=F.count_if(is_record & (reason == "sparse")),
        n_keyless=F.count_if(is_record & (reason != "sparse")),
        n_kept=F.count_if(reason.isNull()),
        n_no_time=F.count_if(reason.isNull() & hour_of_day("typed.hour").isNull()),
    )


def profile_json_fields(messages: DataFrame, by: Sequence[str]) -> DataFrame:
    """Profile top-level keys by JSON type: count, first and last seen, and schema membership."""
    parsed_df = with_text(messages).withColumn("parsed", parse_entries("text"))
    records_df = parsed_df.select(
        *by, "sent_at", F.explode(extract_records("parsed")).alias("record")
    )
    keys = F.map_keys("record")
    entries = F.map_entries("record")
    deduplicated_entries = F.filter(
        entries,
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )
    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    record = F.when(
        has_duplicate_keys, F.map_from_entries(deduplicated_entries)
    ).otherwise(F.col("record"))
    fields_df = with_columns_no_pushdown(records_df, {"record": record}).select(
        *by, "sent_at", F.explode("record")
    )
    profile_df = aggregate(
        fields_df,
        [*by, entry_key("key").alias("field"), entry_type("value").alias("json_type")],
        n_records=F.count("*"),
        first_sent=F.min("sent_at"),
        last_sent=F.max("sent_at"),
    )
    return profile_df.withColumn("known", F.col("field").isin(*FIELDS))


def profile_missing_values(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count missing (by marker), unparseable and valid values per group and string ``field``."""
    categories = ["n_null", *_MISSING_COUNT_COLUMNS, "n_unreadable", "n_valid"]
    category_exprs = {}
    for name in FIELDS:
        category = F.when(F.isnull(name), categories.index("n_null"))
        for count_col, marker in _MISSING_COUNT_COLUMNS.items():
            category = category.when(F.col(name) == marker, categories.index(count_col))
        category = category.when(
            cast_field(name).isNull(), categories.index("n_unreadable")
        )
        category_exprs[name] = category.otherwise(categories.index("n_valid"))
    # Category combinations have low cardinality, so pre-aggregate them before unpivoting.
    combinations_df = aggregate(
        records.withColumns(category_exprs), [*by, *FIELDS], n=F.count("*")
    )
    fields_df = combinations_df.select(
        *by, "n", stack("field", {name: {"kind": F.col(name)} for name in FIELDS})
    )
    count_exprs = {
        name: F.sum(F.when(F.col("kind") == code, F.col("n")).otherwise(0))
        for code, name in enumerate(categories)
    }
    return aggregate(fields_df, [*by, "field"], **count_exprs)


def compute_arrival_lateness(readings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize arrival lag per group, in seconds from the end of each reading's hour."""
    lag = F.col("lag")
    lag_df = readings.withColumn(
        "lag", seconds_between(F.col("time") + hours_interval(1), "received_at")
    )
    lag_stats_df = exact_quantiles(
        lag_df,
        by,
        ["lag"],
        {"median": 50, "p95": 95},
        n_early=F.count_if(lag < 0),
        n_late=F.count_if(lag > SECONDS_PER_HOUR),
        lag_max=F.max(lag),
    )
    counts_df = aggregate(
        readings, by, n_rows=F.count("*"), n_slots=F.count_distinct("time")
    )
    return null_safe_join(counts_df, lag_stats_df, by).select(
        *counts_df.columns, "n_early", "n_late", "lag_median", "lag_p95", "lag_max"
    )
