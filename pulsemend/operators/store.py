"""Validation and cleanup of the document store that the streaming jobs append to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemend.functions.clock import reading_time
from pulsemend.functions.values import all_not_null, any_of, finite, without_gaps
from pulsemend.operators.groups import join_group_statistics, null_safe_join
from pulsemend.operators.shaping import aggregate, latest, stack
from pulsemend.rules import BLANK_LABEL_RULES, STANDARD_RULES
from pulsemend.schema import KEY_FIELDS, LABELS, MEASURES

STORE_RULES = (
    "measure_missing",
    "label_missing",
    "time_missing",
    "time_mismatch",
    "repeated",
)


def normalized_label_exprs() -> dict[str, Column]:
    """Build expressions mapping missing labels to null and either default age to the standard one."""
    labels = {name: without_gaps(name) for name in LABELS}
    is_alternate_default = F.col("age") == BLANK_LABEL_RULES.default_age
    labels["age"] = F.when(is_alternate_default, STANDARD_RULES.default_age).otherwise(
        labels["age"]
    )
    return labels


def migrate_documents(documents: DataFrame) -> DataFrame:
    """Normalize the labels, recompute ``time`` and flag modified rows in ``changed``."""
    updates = {**normalized_label_exprs(), "time": reading_time("date", "hour")}
    is_changed = any_of(
        ~F.col(name).eqNullSafe(value) for name, value in updates.items()
    )
    return documents.withColumns({**updates, "changed": is_changed})


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return the latest stored document per reading, with ``first_stored_at`` and ``n_copies``."""
    return latest(
        documents,
        KEY_FIELDS,
        ["stored_at", "doc_id"],
        first_stored_at=F.min("stored_at"),
        n_copies=F.count("*"),
    )


def with_rule_failures(documents: DataFrame) -> DataFrame:
    """Add a boolean column per rule in ``STORE_RULES``, true where the document fails that rule."""
    duplicate_keys = aggregate(documents, KEY_FIELDS, _copies=F.count("*")).filter(
        F.col("_copies") > 1
    )
    time = F.col("time")
    failures = {
        "measure_missing": ~all_not_null(map(finite, MEASURES)),
        "label_missing": ~all_not_null(map(without_gaps, LABELS)),
        "time_missing": time.isNull(),
        "time_mismatch": time.isNotNull()
        & ~time.eqNullSafe(reading_time("date", "hour")),
        "repeated": F.isnotnull("_copies"),
    }
    return (
        join_group_statistics(documents, duplicate_keys, KEY_FIELDS)
        .withColumns(failures)
        .drop("_copies")
    )


def find_violations(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``date`` and ``rule`` for every rule that a document fails."""
    rule_results = stack(
        "rule", {rule: {"failed": F.col(rule)} for rule in STORE_RULES}
    )
    checked = with_rule_failures(documents).select("doc_id", "date", rule_results)
    return checked.filter("failed").drop("failed")


def summarize_violations(documents: DataFrame, violations: DataFrame) -> DataFrame:
    """Count ``find_violations`` output by date and rule, including rules with no failures."""
    rules = F.explode(F.lit(list(STORE_RULES)))
    doc_counts = aggregate(documents, ["date"], n_docs=F.count("*")).withColumn(
        "rule", rules
    )
    failure_counts = aggregate(
        violations,
        ["date", "rule"],
        n_failed=F.count("*"),
        first_doc_id=F.min("doc_id"),
    )
    summary = null_safe_join(doc_counts, failure_counts, ["date", "rule"]).fillna(
        {"n_failed": 0}
    )
    return summary.select("date", "rule", "n_docs", "n_failed", "first_doc_id")


def reconcile_keys(feed: DataFrame, documents: DataFrame) -> DataFrame:
    """Return every key in either table with its row counts, ``in_feed`` and ``in_store``.

    Aggregates a union instead of joining, so duplicate keys do not cause join fan-out.
    """
    feed_keys = feed.select(*KEY_FIELDS, F.lit(True).alias("received"))
    store_keys = documents.select(*KEY_FIELDS, F.lit(False).alias("received"))
    return aggregate(
        feed_keys.union(store_keys),
        KEY_FIELDS,
        in_feed=F.count_if("received"),
        in_store=F.count_if(~F.col("received")),
    )


def summarize_reconciliation(key_counts: DataFrame) -> DataFrame:
    """Summarize ``reconcile_keys`` output by date."""
    in_feed = F.col("in_feed")
    in_store = F.col("in_store")
    surplus = F.when(
        (in_feed > 0) & (in_store > in_feed), in_store - in_feed
    ).otherwise(0)
    return aggregate(
        key_counts,
        ["date"],
        n_feed_rows=F.sum(in_feed),
        n_store_rows=F.sum(in_store),
        n_both=F.count_if((in_feed > 0) & (in_store > 0)),
        n_feed_only=F.count_if(in_store == 0),
        n_store_only=F.count_if(in_feed == 0),
        n_surplus=F.sum(surplus),
    )
