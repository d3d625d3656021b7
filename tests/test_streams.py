"""Streams give their batch result however rows arrive, across restarts and replayed batches."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pulsemend.operators.conform import conform
from pulsemend.operators.messages import explode_records
from pulsemend.plans import cleaning, cleaning_sql, monitoring_sql
from pulsemend.rules import CleaningRules
from pulsemend.schema import (
    CLEAN_READING_SCHEMA,
    MESSAGE_SCHEMA,
    TYPED_READING_SCHEMA,
    WIRE_RECORD_SCHEMA,
)
from pulsemend.session import LARGE_GROUP_ROWS_CONF, temporary_settings
from pulsemend.sources import feeds
from pulsemend.sources.feeds import stream_files
from pulsemend.sources.sinks import BatchPartitionedTable, MicroBatch, UpdateLog
from pulsemend.sources.tables import TABLE_SCHEMAS, read_table, stream_table, table_path
from pulsemend.streaming import (
    cleaner,
    dashboard,
    landing,
    monitors,
    periods,
    repair,
    runner,
)
from tests.plain import assert_repaired_with_close_quartiles
from tests.support import (
    RECORD,
    make_arrow_table,
    assert_same_table,
    at,
    make_df,
    message,
    reading,
    run_sql,
    values,
    write_tables,
)

STORED_SCHEMA = f"message_id bigint, pos int, {CLEAN_READING_SCHEMA}"


class StreamHarness:
    """An inbox that files are delivered to, and the locations of one streaming job."""

    def __init__(self, spark, folder: Path, table: str):
        self.spark = spark
        self.table = table
        self.inbox = folder / "inbox"
        self.out = str(folder / "out")
        self.side = str(folder / "side")
        self.checkpoint = str(folder / "checkpoint")
        self.inbox.mkdir()

    def deliver(self, rows):
        number = len(list(self.inbox.iterdir()))
        rows = (
            make_arrow_table(self.table, rows, 1000 * number)
            if isinstance(rows, list)
            else rows
        )
        path = self.inbox / f"{number}.parquet"
        pq.write_table(rows, path)
        os.utime(path, (number, number))

    def stream(self):
        return stream_files(self.spark, str(self.inbox), TABLE_SCHEMAS[self.table], 1)


def shuffled_thirds(data_dir, table):
    rows = pq.read_table(table_path(data_dir, table))
    order = random.Random(0).sample(range(rows.num_rows), rows.num_rows)
    return [rows.take(order[i::3]) for i in range(3)]


@pytest.fixture
def crash_after_second_batch(monkeypatch):
    """Make a job fail once, when its second batch is fully written but not yet recorded."""
    handled_by, handled = runner._handled_by, []

    def crashing(stream, handle):
        def handle_then_crash(rows, batch):
            handle(rows, batch)
            handled.append(batch.number)
            if handled == [0, 1]:
                raise ConnectionError("made-up outage")

        return handled_by(stream, handle_then_crash)

    monkeypatch.setattr(runner, "_handled_by", crashing)
    return handled


# For each job: the table it streams, how to start it, how to read its result, and that result.
JOBS = {
    "cleaner": (
        "topic_messages",
        lambda s, _: cleaner.clean_per_message(
            s.spark, s.stream(), s.out, s.checkpoint
        ),
        lambda s: BatchPartitionedTable(s.out).read(s.spark, STORED_SCHEMA),
        cleaning_sql.STREAM_CLEAN_TO_STORE,
    ),
    "slots": (
        "batch_readings",
        lambda s, _: repair.keep_slots_repaired(
            s.stream(), s.side, s.out, s.checkpoint
        ),
        lambda s: repair.slot_table(s.out).read(s.spark),
        monitoring_sql.STREAM_SLOT_REREPAIR,
    ),
    "hourly": (
        "batch_readings",
        lambda s, _: monitors.track_hourly_vitals(s.stream(), s.out, s.checkpoint),
        lambda s: monitors.hourly_vitals_table(s.out).read(s.spark),
        monitoring_sql.STREAM_HOURLY_VITALS,
    ),
    "sliding": (
        "batch_readings",
        lambda s, _: monitors.track_sliding_activity(s.stream(), s.out, s.checkpoint),
        lambda s: monitors.sliding_activity_table(s.out).read(s.spark),
        monitoring_sql.STREAM_SLIDING_ACTIVITY,
    ),
    "resends": (
        "wire_readings",
        lambda s, _: landing.append_deduplicated(s.stream(), s.out, s.checkpoint),
        lambda s: BatchPartitionedTable(s.out).read(s.spark, WIRE_RECORD_SCHEMA),
        monitoring_sql.STREAM_DROP_RESENDS,
    ),
    "latest": (
        "batch_readings",
        lambda s, _: monitors.track_latest_vitals(s.stream(), s.out, s.checkpoint),
        lambda s: monitors.latest_vitals_table(s.out).read(s.spark),
        monitoring_sql.STREAM_LATEST_PER_SUBJECT,
    ),
    "sessions": (
        "batch_readings",
        lambda s, _: periods.track_wear_sessions(s.stream(), s.out, s.checkpoint),
        lambda s: periods.read_wear_sessions(s.spark, s.out),
        monitoring_sql.STREAM_WEAR_SESSIONS,
    ),
    "alerts": (
        "batch_readings",
        lambda s, documents: periods.track_bpm_alerts(
            s.stream(), documents, s.out, s.checkpoint
        ),
        lambda s: periods.read_bpm_alerts(s.spark, s.out),
        monitoring_sql.STREAM_BPM_ALERTS,
    ),
    "topics": (
        "topic_messages",
        lambda s, _: monitors.track_paired_topics(s.stream(), s.out, s.checkpoint),
        lambda s: monitors.paired_topics_table(s.out).read(s.spark),
        monitoring_sql.STREAM_JOIN_TOPICS,
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_any_order_a_crash_and_a_restart_change_nothing(
    spark, awkward_dir, tmp_path, crash_after_second_batch, job
):
    table, start, read, sql = JOBS[job]
    scene = StreamHarness(spark, tmp_path, table)
    documents = read_table(spark, awkward_dir, "stored_readings")
    first, second, third = shuffled_thirds(awkward_dir, table)
    scene.deliver(first)
    scene.deliver(second)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        start(scene, documents).awaitTermination()
    scene.deliver(third)
    scene.deliver([])
    start(scene, documents).awaitTermination()

    assert crash_after_second_batch == [0, 1, 1, 2, 3]
    assert_same_table(read(scene), run_sql(sql, awkward_dir))


def test_a_late_reading_joins_two_sessions_across_midnight(spark, tmp_path):
    scene = StreamHarness(spark, tmp_path, "batch_readings")

    def sessions_after(*hours):
        scene.deliver([reading(hour) for hour in hours])
        periods.track_wear_sessions(
            scene.stream(), scene.out, scene.checkpoint
        ).awaitTermination()
        sessions = periods.read_wear_sessions(spark, scene.out)
        return values(sessions, "first_time", "last_time", "n_rows")

    assert sessions_after(20, 21, 25) == [(at(20), at(21), 2), (at(25), at(25), 1)]
    assert sessions_after(23) == [(at(20), at(25), 4)]


def test_sessions_end_at_exact_times_and_keep_repeats_and_missing_values(
    spark, tmp_path
):
    scene = StreamHarness(spark, tmp_path, "batch_readings")
    without_steps = [reading(hour, id=None, steps=None) for hour in (0.5, 2.5)]
    with_steps = [
        reading(hour, id=None, steps=1) for hour in (4.501, 6.501, 7.999, 9.999, 9.999)
    ]
    scene.deliver(
        [*without_steps, *with_steps, reading(id=None, time=None), reading(3)]
    )
    periods.track_wear_sessions(
        scene.stream(), scene.out, scene.checkpoint
    ).awaitTermination()
    assert values(periods.read_wear_sessions(spark, scene.out)) == [
        (None, at(0.5), at(2.5), 2, None),
        (None, at(4.501), at(9.999), 5, 5),
        ("ann", at(3), at(3), 1, 134),
    ]


def test_a_late_reading_rewrites_only_its_own_hour(spark, tmp_path):
    scene = StreamHarness(spark, tmp_path, "batch_readings")

    def files_after(*rows):
        scene.deliver(list(rows))
        job = repair.keep_slots_repaired(
            scene.stream(), scene.side, scene.out, scene.checkpoint
        )
        job.awaitTermination()
        return set(Path(scene.out).glob("*/*.parquet"))

    before = files_after(reading(1, bpm=60.0), reading(1, bpm=None), reading(2))
    after = files_after(reading(1, bpm=90.0))
    assert [file.parent.name for file in after - before] == ["part=2024-02-12T1"]
    clean = repair.slot_table(scene.out).read(spark)
    assert values(clean, "bpm", order="reading_id") == [60, 75, 70, 90]


def test_repairing_slots_reads_each_delivery_once(spark, tmp_path):
    scene = StreamHarness(spark, tmp_path, "batch_readings")
    scene.deliver([])
    scene.deliver([reading(1, bpm=60.0), reading(time=None, bpm=None)])
    scene.deliver(
        [reading(1, id=None, bpm=None), *[reading(time=None, reading_id=9000)] * 2]
    )
    job = repair.keep_slots_repaired(
        scene.stream(), scene.side, scene.out, scene.checkpoint
    )
    job.awaitTermination()

    assert [progress.numInputRows for progress in job.recentProgress] == [0, 2, 3]
    clean = repair.slot_table(scene.out).read(spark)
    assert values(clean, "bpm", order="reading_id") == [60, 70, 60, 70, 70]


def test_a_big_batch_of_small_slots_is_counted_and_then_repaired_in_one_pass(
    spark, tmp_path, monkeypatch, meter
):
    (n_read, metered), plain = meter, repair.read_partitions
    monkeypatch.setattr(
        repair, "read_partitions", lambda *place: metered(plain(*place))
    )
    scene = StreamHarness(spark, tmp_path, "batch_readings")
    scene.deliver([reading(hour) for hour in range(6)] * 4)
    with temporary_settings(spark, {LARGE_GROUP_ROWS_CONF: 4}):
        job = repair.keep_slots_repaired(
            scene.stream(), scene.side, scene.out, scene.checkpoint
        )
        job.awaitTermination()

    assert n_read.value == 2 * 24
    files = Path(scene.out).glob("*/*.parquet")
    assert [pq.read_metadata(file).num_rows for file in files] == [4] * 6


def test_appending_again_adds_only_what_is_new(spark, awkward_dir, tmp_path):
    scene = StreamHarness(spark, tmp_path, "topic_messages")
    for part in [*shuffled_thirds(awkward_dir, "topic_messages"), None]:
        if part:
            scene.deliver(part)
        landing.append_conformed(
            scene.stream(), scene.out, scene.checkpoint
        ).awaitTermination()
    table = spark.read.schema(
        f"message_id bigint, pos int, {TYPED_READING_SCHEMA}"
    ).parquet(scene.out)
    assert_same_table(table, run_sql(cleaning_sql.STREAM_APPEND_CONFORMED, awkward_dir))


def test_the_archive_holds_every_message_once_and_unchanged(
    spark, awkward_dir, tmp_path
):
    scene = StreamHarness(spark, tmp_path, "topic_messages")
    scene.deliver(pq.read_table(table_path(awkward_dir, "topic_messages")))
    for preview in (True, False):
        jobs = landing.archive_topics(
            scene.stream(), scene.out, scene.checkpoint, preview=preview
        )
        assert len(jobs) == 1 + preview
        for job in jobs:
            job.awaitTermination()
    archived = landing.read_archive(spark, scene.out).drop("sent_date")
    assert_same_table(archived, read_table(spark, awkward_dir, "topic_messages"))
    assert (Path(scene.out) / "topic=heart" / "sent_date=2024-03-09").is_dir()


def test_batches_without_readings_are_reported_and_stop_nothing(spark, tmp_path):
    scene = StreamHarness(spark, tmp_path, "topic_messages")
    counts = []
    for payloads in [
        [],
        ["oops", None],
        [[RECORD, RECORD | {"bpm": None, "bmi": "19.0"}]],
    ]:
        scene.deliver([message(payload) for payload in payloads])
    cleaner.clean_per_trigger(
        spark,
        str(scene.inbox),
        scene.out,
        scene.checkpoint,
        profiles=scene.side,
        limit_per_trigger=1,
        report=lambda batch, n_rows: counts.append((batch.number, n_rows)),
    ).awaitTermination()

    assert counts == [(0, 0), (1, 0), (2, 2)]
    profiles = spark.read.parquet(scene.side)
    assert values(profiles, "batch_id", "n_rows", "bpm_mean", "bmi_values") == [
        (0, 0, 0.0, []),
        (1, 0, 0.0, []),
        (2, 2, 70.0, ["19.0", "21.0"]),
    ]


def test_each_trigger_is_repaired_with_its_own_statistics(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    conformed = sorted(
        conform(
            explode_records(read_table(spark, data_dir, "topic_messages"))
        ).collect()
    )
    stored = sorted(cleaning.stream_clean_per_trigger(spark, data_dir).collect())
    assert [row[:2] for row in stored] == [row[:2] for row in conformed]
    assert (
        max(
            Counter(m for m, _ in {(r.message_id, r.batch_id) for r in stored}).values()
        )
        == 1
    )

    batches = defaultdict(list)
    for before, after in zip(conformed, stored):
        batches[after.batch_id].append((before, after))
    assert len(batches) >= 3
    for pairs in batches.values():
        assert_repaired_with_close_quartiles(*zip(*pairs))


@pytest.mark.parametrize("n_messages", [0, 2, 3, 4, 7])
def test_a_small_backlog_still_makes_three_batches(spark, tmp_path, n_messages):
    data_dir = write_tables(
        tmp_path / "data", topic_messages=[message([RECORD])] * n_messages
    )
    backlog = stream_table(spark, data_dir, "topic_messages", min_batches=3)
    sizes = []
    job = runner.for_each_batch(
        backlog, lambda rows, _: sizes.append(rows.count()), str(tmp_path)
    )
    job.awaitTermination()
    assert sum(sizes) == n_messages
    assert sum(size > 0 for size in sizes) >= min(n_messages, 3)


@pytest.mark.parametrize("min_batches", [1, 3])
def test_a_table_of_many_files_is_streamed_where_it_lies(spark, tmp_path, min_batches):
    folder = table_path(tmp_path, "topic_messages")
    files = []
    messages = make_df(spark, MESSAGE_SCHEMA, [message([RECORD])] * 12)
    messages.repartitionByRange(6, "message_id").write.parquet(folder)
    pq.write_table(
        make_arrow_table("topic_messages", []), f"{folder}/without-rows.parquet"
    )
    stream = stream_table(spark, str(tmp_path), "topic_messages", min_batches)
    runner.for_each_batch(
        stream.select("_metadata.file_path"),
        lambda rows, _: files.append(values(rows)),
        str(tmp_path / "checkpoint"),
    ).awaitTermination()
    assert sum(map(bool, files)) == min_batches
    assert [folder in file for batch in files for file in batch] == [True] * 12


def test_a_partitioned_table_is_streamed_with_its_folder_columns(
    spark, awkward_dir, tmp_path
):
    messages = read_table(spark, awkward_dir, "topic_messages")
    messages.write.partitionBy("partition_no").parquet(
        table_path(tmp_path, "topic_messages")
    )
    expected = run_sql(cleaning_sql.DEAD_LETTER_MESSAGES, awkward_dir)
    assert_same_table(cleaning.dead_letter_messages(spark, str(tmp_path)), expected)


def test_a_new_checkpoint_does_not_overwrite_earlier_batches(spark, tmp_path):
    table = BatchPartitionedTable(str(tmp_path / "table"))
    for stream, value in [("old", 1), ("new", 2), ("new", 3)]:
        table.write(
            spark.range(1).select(F.lit(value).alias("x")), MicroBatch(stream, 0)
        )
    assert values(table.read(spark, "x int")) == [1, 3]


def test_a_running_job_picks_up_later_deliveries(spark, tmp_path):
    scene = StreamHarness(spark, tmp_path, "topic_messages")
    job = cleaner.clean_per_message(
        spark, str(scene.inbox), scene.out, scene.checkpoint, every="0 seconds"
    )
    try:
        make_df(spark, MESSAGE_SCHEMA, [message([RECORD])]).write.mode(
            "append"
        ).parquet(str(scene.inbox))
        job.processAllAvailable()
        assert job.isActive
    finally:
        job.stop()
    stored = BatchPartitionedTable(scene.out).read(spark, "id string, stream string")
    assert values(stored) == [("ann", job.id)]


def test_only_the_callers_limit_cuts_a_backlog_whose_batches_decide_values(
    spark, tmp_path, monkeypatch
):
    scene = StreamHarness(spark, tmp_path, "topic_messages")
    for bpm in (60, None, 80, None, 100, None):
        scene.deliver([message([RECORD | {"bpm": bpm}])])
    Path(table_path(tmp_path, "topic_messages")).symlink_to(scene.inbox)
    monkeypatch.setattr(feeds, "_TRIGGER_BYTES_PER_CORE", 1)

    def fills(stored):
        return values(stored, "bpm", order="message_id")[1::2]

    assert fills(cleaning.stream_clean_per_trigger(spark, str(tmp_path))) == [
        60,
        80,
        100,
    ]
    assert fills(cleaning.stream_clean_per_trigger(spark, str(tmp_path), 4)) == [
        70,
        70,
        100,
    ]
    cleaner.clean_per_trigger(
        spark, str(scene.inbox), scene.out, scene.side
    ).awaitTermination()
    assert fills(BatchPartitionedTable(scene.out).read(spark, STORED_SCHEMA)) == [
        80,
        80,
        80,
    ]


def test_each_trigger_draws_by_its_seed_and_its_number_apart(spark, tmp_path):
    scene = StreamHarness(spark, tmp_path, "topic_messages")
    bands = [f"{n}.0" for n in range(40)]
    for _ in range(2):
        scene.deliver([message([RECORD | {"bmi": band} for band in [None, *bands]])])
    places = (scene.stream(), scene.out, scene.checkpoint)
    cleaner.clean_per_trigger(
        spark, *places, rules=CleaningRules(seed=5)
    ).awaitTermination()
    filled = (
        BatchPartitionedTable(scene.out).read(spark, STORED_SCHEMA).filter("pos = 0")
    )
    assert values(filled, "bmi", order="message_id") == [
        min(bands, key=lambda band: hashlib.md5(f"5|{batch}|{band}".encode()).digest())
        for batch in range(2)
    ]


def test_an_update_log_costs_what_changes_to_write_and_the_table_to_read(
    spark, tmp_path
):
    log = UpdateLog(str(tmp_path), ["id"], "id bigint, x string")

    def upsert(start, stop, batch):
        x = F.concat(F.lit(f"{batch}:"), F.sha2(F.col("id").cast("string"), 256))
        log.write(spark.range(start, stop, numPartitions=1).withColumn("x", x), batch)
        return rows_in(tmp_path.rglob("*.parquet"))

    def rows_in(files):
        return sum(
            pq.read_metadata(str(file).removeprefix("file://")).num_rows
            for file in files
        )

    upsert(0, 1000, MicroBatch("s", 0))
    before = upsert(0, 30, MicroBatch("s", 1))
    assert upsert(0, 30, MicroBatch("s", 2)) - before == 30
    for number in range(3, 13):
        written = upsert(0, 400, MicroBatch("s", number))
        assert rows_in(log.read(spark).inputFiles()) <= 2000
    assert written <= 3 * (1060 + 4000)
    upsert(0, 1, MicroBatch("restarted", 0))
    origins = Counter(x.partition(":")[0] for x in values(log.read(spark), "x"))
    assert origins == {"restarted-0": 1, "s-12": 399, "s-0": 600}


def test_a_late_high_hour_rewrites_only_its_day_and_joins_runs_across_midnight(
    spark, tmp_path
):
    scene = StreamHarness(spark, tmp_path, "batch_readings")
    stored = make_df(spark, "stored_readings", [reading(), reading()])

    def files_after(*hours):
        scene.deliver([reading(hour, bpm=150.0) for hour in hours])
        periods.track_bpm_alerts(
            scene.stream(), stored, scene.out, scene.side
        ).awaitTermination()
        return set(Path(scene.out).glob("*/*.parquet"))

    before = files_after(22, 24, 100)
    assert [file.parent.name for file in files_after(23) - before] == [
        "part=2024-02-12"
    ]
    alerts = periods.read_bpm_alerts(spark, scene.out)
    assert values(alerts, "first_hour", "n_hours") == [(at(22), 3)]


@pytest.mark.parametrize("failing_stage", ["clean", "update"])
def test_a_revision_moves_a_record_between_cohorts_despite_a_crash(
    spark, tmp_path, monkeypatch, failing_stage
):
    scene = StreamHarness(spark, tmp_path, "topic_messages")
    handled_by = runner._handled_by
    outages = []

    def crashing(stream, handle):
        def handle_then_crash(rows, batch):
            handle(rows, batch)
            if outages and handle.__name__ == failing_stage:
                raise outages.pop()

        return handled_by(stream, handle_then_crash)

    def run():
        for job in dashboard.start_dashboard_streams(scene.stream(), scene.out):
            job.awaitTermination()
        return set(Path(scene.out).glob("dashboard/*/*.parquet"))

    monkeypatch.setattr(runner, "_handled_by", crashing)
    scene.deliver([message([RECORD, RECORD | {"date": "2024-02-13"}])])
    before = run()
    revised = RECORD | {"gender": "MALE", "bpm": 90}
    stale = RECORD | {"bpm": 1}
    scene.deliver([message([revised], sent_at=at(9)), message([stale], sent_at=at(1))])
    outages.append(ConnectionError("made-up outage"))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run()
    assert [file.parent.name for file in run() - before] == ["part=2024-02-12"]
    figures = values(
        dashboard.read_dashboard(spark, scene.out), "gender", "n_readings", "bpm_max"
    )
    assert figures == [("FEMALE", 1, 70), ("MALE", 1, 90)]


def test_a_running_dashboard_follows_a_store_that_starts_empty(spark, tmp_path):
    scene = StreamHarness(spark, tmp_path, "topic_messages")
    jobs = dashboard.start_dashboard_streams(
        scene.stream(), scene.out, every="0 seconds"
    )
    try:
        make_df(spark, MESSAGE_SCHEMA, [message([RECORD])]).write.mode(
            "append"
        ).parquet(str(scene.inbox))
        for job in jobs:
            job.processAllAvailable()
    finally:
        for job in jobs:
            job.stop()
    assert values(dashboard.read_dashboard(spark, scene.out), "steps_total") == [134]


def test_a_checkpoint_is_required(spark, tmp_path):
    with pytest.raises(ValueError, match="checkpoint"):
        cleaner.clean_per_message(spark, str(tmp_path), str(tmp_path / "store"), "")
