"""Test physical plan properties that affect cluster performance but not query results."""

import re

import pytest
from pyspark.sql import functions as F

from pulsemend.operators import series
from pulsemend.operators.conform import conform, normalize_missing_values
from pulsemend.operators.labels import fill_labels_by_subject
from pulsemend.operators.messages import explode_records
from pulsemend.operators.repair import repair, repair_bounded_groups
from pulsemend.plans import cleaning, history, ingest, monitoring
from pulsemend.plans import repair as repair_plans
from pulsemend.session import LARGE_GROUP_ROWS_CONF, temporary_settings
from pulsemend.sources.files import hour_partition, write_table
from pulsemend.sources.tables import read_table
from pulsemend.streaming import cleaner
from tests.support import (
    assert_same_table,
    make_df,
    get_physical_plan,
    reading,
    write_tables,
)


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def rows_shuffled(spark):
    """Return a function that counts the rows shuffled since the test began."""
    sc = spark.sparkContext

    def get_shuffle_records_by_stage():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = sc._jsc.sc().statusStore()
        jvm = sc._jvm
        no_quantiles = sc._gateway.new_array(jvm.double, 0)
        stages = status_store.stageList(None, False, False, no_quantiles, None)
        stages = jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
        return {stage.stageId(): stage.shuffleWriteRecords() for stage in stages}

    prior_stages = get_shuffle_records_by_stage()
    return lambda: sum(
        n
        for stage_id, n in get_shuffle_records_by_stage().items()
        if stage_id not in prior_stages
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_conform_runs_in_one_pass_without_python_udfs(table):
    plan = get_physical_plan(conform(explode_records(table("topic_messages"))))
    assert count_shuffles(plan) == 0
    assert plan.count("from_json(") == 1
    assert len(re.findall(r"try_cast\([\w#.]*bpm", plan)) == 1
    assert "Python" not in plan


def test_message_repair_reuses_existing_partitioning(table):
    partitioned_df = table("topic_messages").repartition("message_id")
    plan = get_physical_plan(
        repair_bounded_groups(conform(explode_records(partitioned_df)), ["message_id"])
    )
    assert (count_shuffles(plan), plan.count("Sort "), plan.count("Window ")) == (
        1,
        1,
        2,
    )
    assert "Join" not in plan


@pytest.mark.parametrize(("n_more", "sorts"), [(0, 1), (9, 0)])
def test_partitioned_repair_shuffles_once_and_avoids_windowing_large_groups(
    spark, n_more, sorts
):
    missing = {"id": None, "bpm": None, "bmi": "", "reading_id": 7}
    base_rows = [*map(reading, range(5)), reading(time=None)]
    rows = [
        row | overrides
        for row in base_rows
        for overrides in ({}, {"bpm": 90.0, "bmi": "19.0"}, missing, missing)
    ]
    readings = make_df(spark, "batch_readings", rows + [reading(0)] * n_more)
    with temporary_settings(spark, {LARGE_GROUP_ROWS_CONF: 4}):
        repaired_df = repair(readings, ["time"], folder=hour_partition("time"))
    assert (
        count_shuffles(get_physical_plan(repaired_df)),
        get_physical_plan(repaired_df).count("Sort "),
    ) == (1, sorts)
    assert (
        get_physical_plan(repaired_df.sortWithinPartitions("folder")).count("Sort ")
        == 1
    )
    assert_same_table(repaired_df.drop("folder"), repair(readings, ["time"]))


@pytest.mark.parametrize("by", [[], ["batch_id"]])
def test_large_group_rows_are_not_shuffled(spark, table, by):
    with temporary_settings(spark, {LARGE_GROUP_ROWS_CONF: 100}):
        plan = get_physical_plan(repair(table("batch_readings"), by))
    assert count_shuffles(plan) == 0
    assert "Window" not in plan and "NestedLoop" not in plan


def test_hot_key_rows_are_distributed_across_tasks(spark, table):
    readings = normalize_missing_values(table("batch_readings"))
    overrides = {
        LARGE_GROUP_ROWS_CONF: 150,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with temporary_settings(spark, overrides):
        imputed = (
            fill_labels_by_subject(readings)
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert imputed[imputed.id == "loan"].task.value_counts(normalize=True).max() < 0.4


def test_trailing_baselines_shuffle_once_and_preaggregate_hot_keys_by_hour(
    spark, tmp_path, rows_shuffled
):
    regular_rows = [
        reading(hour, id=name) for name in ("ann", "bob") for hour in range(200)
    ]
    hot_key_rows = [reading(hour, id="loan") for hour in range(5)] * 100
    data_dir = write_tables(tmp_path, batch_readings=regular_rows + hot_key_rows)
    with temporary_settings(spark, {LARGE_GROUP_ROWS_CONF: 200}):
        repair_plans.trailing_bpm_outliers(spark, data_dir).collect()
    assert 0 < rows_shuffled() < 1.1 * len(regular_rows)


@pytest.mark.parametrize("devices", [1, 50])
def test_continuous_wear_session_shuffles_less_than_one_row_per_hour(
    spark, tmp_path, rows_shuffled, devices
):
    hourly_rows = [reading(hour) for hour in range(96)]
    data_dir = write_tables(tmp_path, batch_readings=hourly_rows * devices)
    (session,) = monitoring.stream_wear_sessions(spark, data_dir).collect()
    assert session.n_rows == len(hourly_rows) * devices
    assert 0 < rows_shuffled() < len(hourly_rows) / 2


@pytest.mark.parametrize(("n_ids", "is_reduced"), [(1, True), (1100, False)])
def test_hot_keys_are_aggregated_before_shuffle_unless_too_numerous(
    spark, tmp_path, monkeypatch, rows_shuffled, n_ids, is_reduced
):
    monkeypatch.setattr(series, "_HOURS_IN_A_YEAR", 30)
    hot_key_rows = [reading(id=f"loan{i}") for i in range(n_ids)] * 40
    data_dir = write_tables(tmp_path, batch_readings=[reading(), *hot_key_rows])
    repair_plans.trailing_bpm_outliers(spark, data_dir).collect()
    assert (rows_shuffled() < len(hot_key_rows)) == is_reduced


def test_offset_gaps_does_not_read_payloads(spark, awkward_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "value:binary" not in get_physical_plan(
            ingest.offset_gaps(spark, awkward_dir)
        )


def test_fill_mode_prunes_unused_columns(spark, awkward_dir):
    plan = get_physical_plan(repair_plans.fill_mode(spark, awkward_dir))
    assert "struct<reading_id:bigint,date:date,age:string,gender:string>" in plan
    assert count_shuffles(plan) == 0


def test_trim_lead_in_needs_no_shuffle_or_join(spark, awkward_dir):
    plan = get_physical_plan(history.trim_lead_in(spark, awkward_dir))
    assert count_shuffles(plan) == 0 and "Join" not in plan


@pytest.mark.parametrize(
    ("name", "passes"),
    [("repair_batches", 5), ("repair_per_subject", 5), ("quartile_fences", 3)],
)
def test_table_scan_count_is_bounded_for_large_groups(
    spark, data_root, monkeypatch, meter, name, passes
):
    n_read, track_reads = meter
    readings = read_table(spark, f"{data_root}/sf0.1", "batch_readings")
    monkeypatch.setattr(repair_plans, "read_table", lambda *_: track_reads(readings))
    with temporary_settings(spark, {LARGE_GROUP_ROWS_CONF: 2500}):
        getattr(repair_plans, name)(spark, "").write.format("noop").mode(
            "append"
        ).save()
    assert 0 < n_read.value <= passes * readings.count()


def test_hot_key_is_split_from_small_groups_once(spark, table, meter):
    (n_read, track_reads), readings = meter, table("batch_readings")
    with temporary_settings(spark, {LARGE_GROUP_ROWS_CONF: readings.count() // 4 + 1}):
        plan = get_physical_plan(repaired_df := repair(track_reads(readings), ["id"]))
        assert len(repaired_df.collect()) * 3 == n_read.value
    assert "Union" in plan and count_shuffles(plan) == 1


def test_micro_batch_is_aggregated_twice(spark, awkward_dir, monkeypatch, meter):
    (n_read, track_reads), original_fn = meter, cleaner.repair_statistics
    monkeypatch.setattr(
        cleaner,
        "repair_statistics",
        lambda df, *args: original_fn(track_reads(df), *args),
    )
    stored_df = cleaning.stream_clean_per_trigger(spark, awkward_dir)
    assert n_read.value == 2 * stored_df.count()


def test_whole_table_repair_plan_excludes_bmi_values_array(table):
    assert (
        "bmi_values"
        not in repair(table("batch_readings"))._jdf.queryExecution().toString()
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    day = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 100)
    df = spark.range(300_000, numPartitions=8).withColumn("day", day)
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"}
    ):
        write_table(df, str(tmp_path / "table"), ["day"])
    assert len(list(tmp_path.glob("table/day=0/*.parquet"))) >= 4
