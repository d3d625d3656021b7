"""Document store maintenance jobs. They never modify the store and write to separate paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemend.operators import sketches, store
from pulsemend.operators.groups import broadcast_if_small
from pulsemend.operators.shaping import single_row_df, stack
from pulsemend.schema import KEY_FIELDS, TIMED_FIELDS
from pulsemend.session import reliable_checkpoint
from pulsemend.sources.files import KeyedTable, day_partition, write_table

SAMPLE_SIZE = 5000


def compact(documents: DataFrame, path: str) -> DataFrame:
    """Write the latest document per reading, partitioned by date; return them with copy counts."""
    deduped = reliable_checkpoint(store.deduplicate_documents(documents))
    write_table(deduped.select(*documents.columns), path, ["date"])
    return deduped


def make_working_copy(documents: DataFrame, path: str) -> KeyedTable:
    """Copy the store into a table that supports upserts by ``doc_id``."""
    table = KeyedTable(path, ["doc_id"], day_partition("date"), documents.schema)
    table.create(documents)
    return table


def migrate(documents: DataFrame, working_copy: KeyedTable) -> DataFrame:
    """Migrate ``documents`` and upsert the changed rows into the working copy.

    Returns the working copy, with ``changed`` set on the updated documents.
    """
    updates = reliable_checkpoint(store.migrate_documents(documents).filter("changed"))
    working_copy.upsert(updates.drop("changed"))
    changed_ids = broadcast_if_small(updates.select("doc_id", "changed"))
    migrated = working_copy.read(documents.sparkSession)
    return migrated.join(changed_ids, "doc_id", "left").fillna({"changed": False})


def validate(documents: DataFrame, path: str) -> DataFrame:
    """Write every violation of the store's rules, and return their counts per date and rule."""
    return store.summarize_violations(
        documents, write_table(store.find_violations(documents), path)
    )


def reconcile(feed: DataFrame, documents: DataFrame, backlog_path: str) -> DataFrame:
    """Write the feed keys missing from the store, and return a reconciliation summary per date."""
    keys = reliable_checkpoint(store.reconcile_keys(feed, documents))
    write_table(keys.filter(F.col("in_store") == 0).select(*KEY_FIELDS), backlog_path)
    return store.summarize_reconciliation(keys)


def publish_sample(
    documents: DataFrame, path: str, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Write a deterministic sample to ``path/documents`` and its schema to ``path/fields``.

    Returns the fill rate of each reading field in the sample.
    """
    n_docs = documents.count()
    sample = sketches.sample_exactly(documents, "doc_id", size, n_docs, seed)
    sample = write_table(sample, f"{path}/documents")
    types = {f.name: {"type": F.lit(f.dataType.simpleString())} for f in sample.schema}
    fields = single_row_df(sample.sparkSession).select(stack("field", types))
    write_table(fields, f"{path}/fields")
    return sketches.filled_shares(sample, TIMED_FIELDS).select(
        "field",
        F.lit(n_docs).cast("bigint").alias("n_docs"),
        F.col("n_rows").alias("n_sampled"),
        "filled_share",
    )
