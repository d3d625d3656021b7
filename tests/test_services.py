"""Test the connectors and the CLI against fake external services.

The fakes record the options and rows they receive. All addresses and credentials are dummy values.
"""

import json
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from pulsemend import cli
from pulsemend.plans import cleaning, cleaning_sql
from pulsemend.schema import SLOT_MESSAGE_SCHEMA, TIMED_FIELDS
from pulsemend.session import temporary_settings
from pulsemend.sources import services
from pulsemend.sources.sinks import MicroBatch
from pulsemend.sources.tables import table_path
from pulsemend.streaming.dashboard import read_dashboard
from tests.support import (
    HEADER,
    LINE,
    RECORD,
    assert_same_table,
    at,
    make_df,
    reading,
    run_sql,
    values,
)


@pytest.fixture(autouse=True)
def free_kafka_format(monkeypatch):
    """Patch the format name, as Spark reserves "kafka" even when its connector is not installed."""
    assert services.KAFKA_FORMAT == "kafka"
    monkeypatch.setattr(services, "KAFKA_FORMAT", "kafka_stand_in")


def register_fake_data_source(spark, format_name: str, capture_dir: Path, payloads=()):
    """Register a fake source of ``payloads`` and a sink; both record calls in ``capture_dir``."""
    capture_dir.mkdir()

    def record_call(options, rows=()):
        call = {"options": dict(options), "rows": [row.asDict() for row in rows]}
        text = json.dumps(
            call, default=lambda x: x.decode() if hasattr(x, "decode") else str(x)
        )
        (capture_dir / uuid.uuid4().hex).write_text(text)

    class Reader(DataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def latestOffset(self):
            return {"next": len(payloads)}

        def partitions(self, start, end):
            return [InputPartition(range(start["next"], end["next"]))]

        def read(self, partition):
            timestamp = datetime(2024, 2, 12, 8, tzinfo=UTC)
            return iter(
                [
                    (payloads[i].encode(), "heart", 3, i, timestamp)
                    for i in partition.value
                ]
            )

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            record_call(self.options, rows)
            return WriterCommitMessage()

    class StreamWriter(DataSourceStreamWriter):
        __init__, write = Writer.__init__, Writer.write

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return "value binary, topic string, partition int, offset bigint, timestamp timestamp"

        def streamReader(self, schema):
            record_call(self.options)
            return Reader()

        def writer(self, schema, overwrite):
            return Writer(self.options)

        def streamWriter(self, schema, overwrite):
            return StreamWriter(self.options)

    def read_capture():
        calls = [json.loads(file.read_text()) for file in capture_dir.iterdir()]
        return calls[0]["options"], [row for call in calls for row in call["rows"]]

    spark.dataSource.register(FakeDataSource)
    return read_capture


def test_cli_cleans_from_kafka_into_mongodb(spark, tmp_path, monkeypatch):
    payloads = ["oops", json.dumps([RECORD, RECORD | {"bpm": "NaN"}])]
    read_kafka_capture = register_fake_data_source(
        spark, services.KAFKA_FORMAT, tmp_path / "kafka", payloads
    )
    read_mongodb_capture = register_fake_data_source(
        spark, "mongodb", tmp_path / "mongodb"
    )
    monkeypatch.setenv("MONGODB_URI", "mongodb://user:made-up@db.invalid")
    monkeypatch.setenv("KAFKA_OPTIONS", '{"kafka.security.protocol": "SSL"}')
    source = "kafka://a.invalid:9092,b.invalid:9092/heart,sleep"
    checkpoint = str(tmp_path / "progress")
    cli.main(["clean", source, "mongodb:health.readings", checkpoint, "--limit", "9"])

    assert read_kafka_capture()[0] == {
        "kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "heart,sleep",
        "startingoffsets": "earliest",
        "maxoffsetspertrigger": "9",
    }
    options, documents = read_mongodb_capture()
    assert options["connection.uri"] == "mongodb://user:made-up@db.invalid"
    assert (options["database"], options["collection"]) == ("health", "readings")
    assert sorted(document["_id"] for document in documents) == [
        "heart:3:1:0",
        "heart:3:1:1",
    ]
    assert {document["bpm"] for document in documents} == {70}


def test_named_query_accepts_source_sink_and_checkpoint(spark, tmp_path):
    register_fake_data_source(
        spark, services.KAFKA_FORMAT, tmp_path / "kafka", [json.dumps([RECORD] * 2)]
    )
    read_mongodb_capture = register_fake_data_source(
        spark, "mongodb", tmp_path / "mongodb"
    )
    source = services.KafkaSource("a.invalid:9092", ["heart"])
    sink = services.mongodb_sink(
        "mongodb://user:made-up@db.invalid", "health", "readings"
    )
    checkpoint = str(tmp_path / "progress")
    for expected in ([(0, 2)], []):
        batch_sizes = cleaning.stream_clean_live_services(
            spark, "", source, sink, checkpoint
        )
        assert values(batch_sizes) == expected
    assert sorted(document["_id"] for document in read_mongodb_capture()[1]) == [
        "heart:3:0:0",
        "heart:3:0:1",
    ]


def test_stream_is_appended_with_native_mongodb_stream_writer(
    spark, tmp_path, monkeypatch
):
    register_fake_data_source(
        spark, services.KAFKA_FORMAT, tmp_path / "kafka", [json.dumps([{}, RECORD])]
    )
    read_mongodb_capture = register_fake_data_source(
        spark, "mongodb", tmp_path / "mongodb"
    )
    monkeypatch.setenv("MONGODB_URI", "mongodb://user:made-up@db.invalid")
    cli.main(
        [
            "conform",
            "kafka://a.invalid:1/heart",
            "mongodb:health.raw",
            f"{tmp_path}/progress",
        ]
    )
    options, (document,) = read_mongodb_capture()
    assert (options["collection"], options["operationtype"]) == ("raw", "replace")
    assert (document["_id"], document["steps"]) == ("heart:3:0:1", 134)


def test_cli_populates_dashboard_from_kafka(spark, tmp_path):
    payloads = [json.dumps([RECORD | {"bpm": bpm}]) for bpm in (90, 60)]
    register_fake_data_source(
        spark, services.KAFKA_FORMAT, tmp_path / "kafka", payloads
    )
    cli.main(["monitor", "kafka://a.invalid:9092/heart", str(tmp_path / "out")])
    assert values(read_dashboard(spark, str(tmp_path / "out")), "bpm_max") == [60]


def test_json_lines_sink_is_idempotent_on_batch_replay(spark, tmp_path):
    sink = services.JsonLinesSink(str(tmp_path), ["id"])
    for batch_id in (0, 1, 1):
        sink.write(spark.range(batch_id, batch_id + 1), MicroBatch("stream", batch_id))
    assert values(spark.read.json(sink.path), "_id") == ["0", "1"]


def test_published_kafka_messages_are_keyed_by_slot(spark, tmp_path):
    read_kafka_capture = register_fake_data_source(
        spark, services.KAFKA_FORMAT, tmp_path / "kafka"
    )
    export_path = tmp_path / "export.csv"
    export_path.write_text(f"{HEADER}\n{LINE}\n{LINE}\n")
    cli.main(
        [
            "publish",
            str(export_path),
            "kafka://a.invalid:9092/vitals",
            str(tmp_path / "rejects"),
        ]
    )

    options, (record,) = read_kafka_capture()
    assert options == {"kafka.bootstrap.servers": "a.invalid:9092", "topic": "vitals"}
    assert record["key"] == "2024-02-12 07:00:00"
    assert [row["calories"] for row in json.loads(record["value"])] == [80.5, 80.5]


def test_each_topic_partition_can_be_written_in_time_order_by_one_task(spark):
    messages = make_df(
        spark,
        SLOT_MESSAGE_SCHEMA,
        [{"slot": at(h), "value": b"[]"} for h in range(40, 0, -1)],
    )
    records = services.as_keyed_records(messages, partitions=3)
    rows = records.withColumn("task", F.spark_partition_id()).collect()
    assert [(r.task, r.key) for r in rows] == sorted((r.partition, r.key) for r in rows)
    assert {record.partition for record in rows} == {0, 1, 2}


def test_cassandra_sink_writes_only_target_table_columns(spark, tmp_path):
    read_cassandra_capture = register_fake_data_source(
        spark, "org.apache.spark.sql.cassandra", tmp_path / "cassandra"
    )
    sink = services.cassandra_sink(
        "health", "readings", cloud_bundle="b.zip", password="made-up"
    )
    sink.write(make_df(spark, "batch_readings", [reading()]))

    options, (row,) = read_cassandra_capture()
    assert tuple(row) == TIMED_FIELDS
    assert options == {
        "keyspace": "health",
        "table": "readings",
        "spark.cassandra.connection.config.cloud.path": "b.zip",
        "spark.cassandra.auth.password": "made-up",
    }
    assert "made-up" not in repr(sink)


@pytest.mark.parametrize("command", ["clean", "conform"])
def test_console_sink_prints_first_rows_and_total_count(
    awkward_dir, tmp_path, capsys, caplog, command
):
    n_rows = run_sql(cleaning_sql.STREAM_CLEAN_TO_STORE, awkward_dir).num_rows
    cli.main(
        [command, table_path(awkward_dir, "topic_messages"), "console:", str(tmp_path)]
    )
    stdout = capsys.readouterr().out
    assert f"Batch 0: {n_rows} rows" in stdout and "only showing top 20 rows" in stdout
    assert command == "conform" or f"stored {n_rows} readings" in caplog.text


def test_kafka_source_requires_exactly_one_of_topics_or_pattern():
    for kwargs in ({}, {"topics": ["heart"], "pattern": ".*"}):
        with pytest.raises(ValueError, match="either"):
            services.KafkaSource("a.invalid:9092", **kwargs)


def test_dry_run_documents_match_cleaned_readings(spark, any_data_dir):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        documents = cleaning.stream_clean_live_services(spark, any_data_dir)
        expected = run_sql(cleaning_sql.STREAM_CLEAN_TO_STORE, any_data_dir)
        assert_same_table(documents.drop("_id"), expected)
    assert len(set(values(documents, "_id"))) == expected.num_rows


def test_cli_runs_named_query(spark, awkward_dir, tmp_path, capsys):
    cli.main(["query", "offset_gaps", awkward_dir, "--output", str(tmp_path / "gaps")])
    assert "n_missing" in spark.read.parquet(str(tmp_path / "gaps")).columns
    cli.main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.get_named_queries())


@pytest.mark.parametrize(
    "store", ["mongodb://db.invalid/x", "mongodb:health", "kafka://no-topic"]
)
def test_cli_reports_invalid_sink_address(awkward_dir, tmp_path, store):
    with pytest.raises(SystemExit, match="address"):
        cli.main(
            ["clean", table_path(awkward_dir, "topic_messages"), store, str(tmp_path)]
        )
