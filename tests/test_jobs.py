"""Tests for batch job outputs and idempotency."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pulsemend.jobs import incremental, ingest, repair, store
from pulsemend.plans import ingest_sql, repair_sql, store_sql
from pulsemend.schema import KEY_FIELDS, MEASURES
from pulsemend.sources.feeds import split_into_ranges
from pulsemend.sources.files import KeyedTable, day_partition, write_table
from pulsemend.sources.tables import read_table
from tests.support import DAY, RECORD, assert_same_table, at, make_df, run_sql, values


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def path(tmp_path):
    return lambda name="out": str(tmp_path / name)


def list_parquet_files(directory):
    return sorted(file.name for file in Path(directory).glob("*.parquet"))


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").exists()


def test_upsert_rewrites_only_affected_partitions(spark, path):
    schema = "time timestamp_ntz, x int"
    keyed_table = KeyedTable(path(), ["time"], day_partition("time"), schema)
    keyed_table.upsert(
        make_df(
            spark, schema, [{"time": t, "x": 1} for t in (at(0), at(24), at(25), None)]
        )
    )
    original_files = list_parquet_files(path("out/part=2024-02-12"))
    keyed_table.upsert(
        make_df(spark, schema, [{"time": t, "x": 2} for t in (at(24), at(48), None)])
    )

    assert dict(values(keyed_table.read(spark))) == {
        None: 2,
        at(0): 1,
        at(24): 2,
        at(25): 1,
        at(48): 2,
    }
    assert keyed_table.read(spark).count() == 5
    assert list_parquet_files(path("out/part=2024-02-12")) == original_files != []


def test_upsert_raises_after_interrupted_partition_overwrite(spark, path):
    schema = "time timestamp_ntz"
    keyed_table = KeyedTable(path(), ["time"], day_partition("time"), schema)
    df = make_df(spark, schema, [{"time": at(0)}])
    # Simulate the staging directory left by a crash after the old partition was deleted.
    df.write.parquet(path("out/.spark-staging-1/part=2024-02-12"))
    with pytest.raises(RuntimeError, match="part=2024-02-12 is missing"):
        keyed_table.upsert(df)


def test_every_record_is_either_accepted_or_quarantined(
    spark, table, path, awkward_dir
):
    records_df = table("wire_readings").drop("received_at")
    rejected_df = ingest.split_records(records_df, path("accepted"), path("rejected"))
    accepted_df = spark.read.parquet(path("accepted"))
    assert_same_table(accepted_df, run_sql(ingest_sql.CONFORM_READINGS, awkward_dir))
    output_ids = values(accepted_df, "record_id") + values(rejected_df, "record_id")
    assert sorted(output_ids) == values(records_df, "record_id")


def test_skipped_messages_are_queued_once_and_unchanged(spark, table, path):
    messages_df = table("topic_messages")
    for _ in range(2):
        audit_df = ingest.enqueue_skipped_messages(
            messages_df, table("consumed_ranges"), path()
        )
    skipped_df = messages_df.join(
        audit_df.filter("status = 'skipped'"), "message_id", "left_semi"
    )
    assert not skipped_df.isEmpty()
    assert_same_table(spark.read.parquet(path()), skipped_df)


def test_appending_repaired_batches_is_idempotent(table, path, awkward_dir):
    readings_df = table("batch_readings")
    for batches_df in (
        readings_df.filter("batch_id <= 0"),
        readings_df.limit(0),
        readings_df,
    ):
        stored_df = repair.append_repaired_batches(batches_df, path())
    assert_same_table(stored_df, run_sql(repair_sql.REPAIR_BATCHES, awkward_dir))


def test_backfill_overwrites_only_partitions_in_date_range(spark, path):
    def make_records(bpm):
        dates = ["2024-02-12", "2024-02-13T23:59", "2024-02-14"]
        return make_df(
            spark, "wire_readings", [RECORD | {"date": d, "bpm": bpm} for d in dates]
        )

    second_day = DAY + timedelta(days=1)
    repair.backfill_days(make_records("60"), path())
    clean_df = repair.backfill_days(
        make_records("90"), path(), first_day=second_day, last_day=second_day
    )
    assert values(clean_df, "bpm", order="date") == [60, 90, 60]


def test_compaction_keeps_whole_documents_and_is_idempotent(spark, table, path):
    documents_df = table("stored_readings")
    retained_df = store.compact(documents_df, path())
    compacted_df = spark.read.parquet(path()).select(*documents_df.columns)
    assert_same_table(
        compacted_df, documents_df.join(retained_df, "doc_id", "left_semi")
    )
    assert {
        len(list_parquet_files(partition_dir))
        for partition_dir in Path(path()).glob("date=*")
    } == {1}
    assert set(values(store.compact(compacted_df, path("again")), "n_copies")) == {1}


def test_migration_preserves_other_columns_and_is_idempotent(spark, table, path):
    documents_df = table("stored_readings")
    migrated_df = store.migrate(
        documents_df, store.make_working_copy(documents_df, path())
    ).drop("changed")
    unchanged_columns = ["doc_id", "stored_at", *KEY_FIELDS, *MEASURES]
    assert_same_table(
        migrated_df.select(unchanged_columns), documents_df.select(unchanged_columns)
    )
    rerun_df = store.migrate(
        migrated_df, store.make_working_copy(migrated_df, path("again"))
    )
    assert rerun_df.filter("changed").isEmpty()


def test_reconcile_writes_missing_keys_to_backlog(spark, table, path):
    feed_df = table("batch_readings")
    documents_df = table("stored_readings")
    store.reconcile(feed_df, documents_df, path())
    missing_df = feed_df.select(*KEY_FIELDS).subtract(documents_df.select(*KEY_FIELDS))
    assert_same_table(spark.read.parquet(path()), missing_df)


def test_upsert_handles_replayed_and_out_of_order_batches(
    spark, table, path, awkward_dir
):
    readings_df = table("batch_readings")
    early_df = readings_df.filter("batch_id <= 0")
    late_df = readings_df.filter("batch_id > 0")
    incremental.create_subject_hours(table("stored_readings"), path(), path("rejects"))
    for batches_df in (late_df, early_df, early_df):
        incremental.upsert_subject_hours(batches_df, path(), path("rejects"))

    expected = run_sql(store_sql.KEYED_TABLE_UPSERT, awkward_dir)
    assert_same_table(incremental.read_subject_hours(spark, path()), expected)
    quarantined_df = spark.read.parquet(path("rejects/readings"))
    assert_same_table(quarantined_df, readings_df.filter(F.isnull("time")))


def test_rollup_counts_replayed_and_out_of_order_batches_once(
    spark, table, path, awkward_dir
):
    readings_df = table("batch_readings")
    incremental.create_rollup(table("stored_readings"), path())
    for batch_filter in ("batch_id >= 0", "batch_id >= 0", "batch_id <= 1"):
        incremental.add_to_rollup(readings_df.filter(batch_filter), path())
    expected = run_sql(store_sql.DAILY_ROLLUP_MERGE, awkward_dir)
    assert_same_table(incremental.read_rollup(spark, path()), expected)


@pytest.mark.parametrize(
    "ids", [[5], [-(2**63)], [-(2**63), 0, 2**63 - 1], [1, 1, 2, 9]]
)
def test_range_splits_cover_every_row_once_and_in_order(spark, ids):
    splits = split_into_ranges(
        make_df(spark, "x bigint", [{"x": x} for x in ids]), "x", 3
    )
    assert len(splits) == 3
    assert [x for split_df in splits for x in values(split_df)] == ids


@pytest.mark.parametrize("bounded", [True, False])
def test_backfill_clears_partition_with_no_remaining_valid_rows(spark, path, bounded):
    next_day_record = RECORD | {"date": "2024-02-13"}
    repair.backfill_days(
        make_df(spark, "wire_readings", [RECORD, next_day_record]), path()
    )
    original_files = list_parquet_files(path("out/date=2024-02-12"))
    records_df = make_df(
        spark, "wire_readings", [] if bounded else [next_day_record | {"id": None}]
    )
    bounds = [DAY + timedelta(days=1)] * 2 if bounded else []
    assert values(repair.backfill_days(records_df, path(), *bounds), "date") == [DAY]
    assert list_parquet_files(path("out/date=2024-02-12")) == original_files
