"""Tests for CSV export parsing, message packing and related jobs. Malformed lines are synthetic."""

import csv
import io
import json
import logging
import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pulsemend import cli
from pulsemend.jobs import history as jobs
from pulsemend.operators import history, packing
from pulsemend.plans import history_sql, steps
from pulsemend.plans import history as plans
from pulsemend.schema import CLEAN_READING_SCHEMA, EXPORT_COLUMNS, FIELDS, MEASURES
from pulsemend.session import LARGE_GROUP_ROWS_CONF, temporary_settings
from pulsemend.sources import csv_export
from pulsemend.sources.csv_export import Export, CsvLayout
from pulsemend.sources.sinks import BatchPartitionedTable
from pulsemend.sources.tables import read_table
from tests.support import (
    HEADER,
    LINE,
    RECORD,
    assert_same_table,
    at,
    make_df,
    run_sql,
    values,
)


def row(hour=7.0, **fields):
    return {"id": "ann", "date": "2024-02-12", "hour": hour, "calories": 80.5, **fields}


def parse_strict_json(payload):
    def reject_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    return json.loads(payload, parse_constant=reject_constant)


def as_sent(slotted_row):
    record = {name: slotted_row[name] for name in FIELDS} | {
        "hour": slotted_row.slot.hour
    }
    return record | {m: None for m in MEASURES if not math.isfinite(record[m] or 0)}


def test_cells_round_trip_through_csv_writer(spark):
    rng = random.Random(5)
    columns = ["index", "id", "note"]
    rows = [
        [
            "".join(rng.choices("a,\"'\\ #\t\r\0é🏃", k=rng.randrange(5)))
            for _ in columns
        ]
        for _ in range(800)
    ]

    def to_line_record(cells):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(cells)
        return {"line": buffer.getvalue()}

    layout = CsvLayout(",".join(columns), dict.fromkeys(columns, "string"))
    parsed_df = csv_export.parse_typed_cells(
        make_df(spark, "line string", map(to_line_record, rows)), layout
    )
    assert Counter(values(parsed_df)) == Counter(
        tuple(c or None for c in cells) for cells in rows
    )


def test_load_export_validates_each_line(spark, tmp_path, caplog):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    swapped_header = HEADER.replace("bpm,ecg", "ecg,bpm")
    (export_dir / "a.csv").write_bytes(
        f"{HEADER}\r\n{LINE}\r\n\r\n{LINE},surplus\r\n".encode()
    )
    (export_dir / "b.csv").write_text(
        f'{swapped_header}\n{LINE.replace("80.5", "lots")}\n"{LINE}'
    )

    df = jobs.load_export(spark, Export(str(export_dir)), str(tmp_path / "rejects"))
    assert values(df, "calories", "bmi") == [(None, "21.0"), (80.5, "21.0")]
    assert values(spark.read.parquet(str(tmp_path / "rejects")), "reason", "line") == [
        ("malformed", f'"{LINE}'),
        ("malformed", f"{LINE},surplus"),
        ("wrong_header", swapped_header),
    ]
    assert "b.csv" in caplog.text
    with pytest.raises(ValueError, match="b.csv"):
        jobs.load_export(
            spark, Export(str(export_dir)), str(tmp_path / "again"), strict_headers=True
        )


def test_load_export_infers_schema_for_unknown_layout(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    reading = ",".join(RECORD.values())
    header = f',{",".join(FIELDS)},"mood, am",v1.level,worn,unused'
    csv_path.write_text(
        f"{header}\n0,{reading},1,2,True,\n1,{reading},glum,2.5,False,NA\n"
    )

    export = Export(str(csv_path), layout=None)
    df = jobs.load_export(spark, export, str(tmp_path / "rejects"), strict_headers=True)
    assert df.dtypes == [
        ("Unnamed: 0", "bigint"),
        *[(name, EXPORT_COLUMNS[name]) for name in FIELDS],
        ("mood, am", "string"),
        ("v1.level", "double"),
        ("worn", "boolean"),
        ("unused", "string"),
    ]
    store = BatchPartitionedTable(str(tmp_path / "store"))
    assert jobs.replay_history(spark, export, store, str(tmp_path)).sparse_columns == (
        "unused",
    )
    assert (
        values(store.read(spark, CLEAN_READING_SCHEMA), "bmi", "time")
        == [("21.0", at(7))] * 2
    )


def test_pruning_keeps_column_exactly_thirty_percent_populated(spark, tmp_path, caplog):
    schema = "row_index bigint, `on.edge` double, bpm double, flag boolean, rare string"
    rows = [
        {
            "on.edge": 0.0 if i < 3 else None,
            "bpm": 1.0 if i < 2 else math.nan,
            "flag": False,
        }
        for i in range(10)
    ]
    with caplog.at_level(logging.WARNING):
        report_df = jobs.prune_columns(
            make_df(spark, schema, rows), str(tmp_path / "t"), keep=["rare"]
        )
    assert values(report_df.filter("kept"), "column_name") == ["flag", "on.edge"]
    pruned_df = spark.read.parquet(str(tmp_path / "t"))
    assert (pruned_df.columns, pruned_df.count()) == (["on.edge", "flag", "rare"], 10)
    assert "bpm" in caplog.text


def test_trim_keeps_all_rows_in_first_slot_with_calories(spark):
    rows = [
        row(1.0, calories=math.nan),
        row(2.0, calories=None),
        row(2.5),
        row(3.0, calories=None),
    ]
    slotted_df = history.with_slot(make_df(spark, "history_rows", [row(-1.0), *rows]))
    assert values(history.trim_lead_in(slotted_df), "slot") == [at(2), at(2), at(3)]
    assert history.trim_lead_in(slotted_df, "bpm").isEmpty()


def test_leading_rows_are_trimmed_per_subject(spark, tmp_path):
    rows = [
        row(1.0),
        row(1.0, id="bob", calories=None),
        row(2.0, id="bob", note="kept"),
    ]
    df = make_df(
        spark, "history_rows", [*rows, row(id="cy", calories=None), row(id=None)]
    )
    jobs.trim_subject_leading_rows(df, str(tmp_path / "t"))
    assert_same_table(
        spark.read.parquet(str(tmp_path / "t")), df.filter("row_index in (0, 2)")
    )


def test_file_path_order_matches_sequence_order(spark, awkward_dir, tmp_path):
    df = read_table(spark, awkward_dir, "history_rows")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        jobs.write_in_time_order(df, str(tmp_path / "t"))
    tables = [
        pq.read_table(path) for path in sorted((tmp_path / "t").rglob("*.parquet"))
    ]
    assert len(tables) > 1 and set(FIELDS) < set(tables[0].column_names)
    sequence_numbers = [n for table in tables for n in table["seq_no"].to_pylist()]
    assert sequence_numbers == list(range(1, df.count() + 1))


def test_paths_sort_correctly_for_task_ids_over_five_digits(spark):
    task_ids = [0, 10_001, 99_999, 100_000, 999_999, 1_000_000, 2**31 - 1]
    volumes = (
        spark.range(1)
        .select(*[jobs.task_directory(F.lit(task_id)) for task_id in task_ids])
        .first()
    )
    paths = [
        f"volume={volume}/part-{task_id:05d}-"
        for volume, task_id in zip(volumes, task_ids)
    ]
    assert paths == sorted(paths)


@pytest.mark.parametrize("swapped", [(9, 11), (0, 9)])
def test_reordered_columns_are_rejected_unless_schema_is_inferred(
    spark, tmp_path, swapped
):
    def swap_columns(line):
        cells, (i, j) = line.split(","), swapped
        cells[i], cells[j] = cells[j], cells[i]
        return ",".join(cells)

    export_dir, topic_dir, store_dir = (
        str(tmp_path / name) for name in ("export", "topic", "store")
    )
    Path(export_dir).mkdir()
    Path(export_dir, "a.csv").write_text(f"{HEADER}\n{LINE}\n")
    Path(export_dir, "b.csv").write_text(
        f"\n{swap_columns(HEADER)}\n{swap_columns(LINE)}\n"
    )
    for command, target_dir in [("publish", topic_dir), ("replay", store_dir)]:
        with pytest.raises(ValueError, match="b.csv"):
            cli.main([command, export_dir, target_dir, f"{tmp_path}/refused-{command}"])
        assert not Path(target_dir).exists()
    cli.main(["replay", export_dir, store_dir, f"{tmp_path}/work", "--infer"])
    assert values(spark.read.parquet(store_dir), "bpm", "steps") == [(70, 134)] * 2


def test_convert_merges_columns_by_name_and_quarantines_invalid_lines(spark, tmp_path):
    export_dir, table_dir, rejects_dir = (
        tmp_path / name for name in ("export", "table", "rejects")
    )
    export_dir.mkdir()
    for name, text in {
        "a": 'x,y,X\n1,2,a\n3\n"4',
        "b": "y,z\n2.5,\n",
        "c": '"x\n1',
    }.items():
        (export_dir / name).write_text(text)
    cli.main(["convert", str(export_dir), str(table_dir), str(rejects_dir)])
    df = spark.read.parquet(str(table_dir)).drop("file_name", "line_id")
    assert df.dtypes == [
        ("x", "bigint"),
        ("y", "double"),
        ("X.1", "string"),
        ("z", "string"),
    ]
    assert df.orderBy("y").collect() == [(1, 2, "a", None), (None, 2.5, None, None)]
    assert dict(values(spark.read.parquet(str(rejects_dir)), "line", "reason")) == {
        "3": "cell_count",
        '"4': "malformed",
        **dict.fromkeys(['"x', "1"], "malformed_header"),
    }


def test_count_bounded_messages_preserve_row_order_within_slot(
    spark, awkward_dir, either_path
):
    rows_by_slot = defaultdict(list)
    for slotted_row in sorted(
        history.filter_valid_slots(
            read_table(spark, awkward_dir, "history_rows")
        ).collect()
    ):
        rows_by_slot[slotted_row.slot].append(slotted_row)
    expected = [
        (
            slot,
            start // 16,
            len(chunk),
            chunk[0].row_index,
            chunk[-1].row_index,
            list(map(as_sent, chunk)),
        )
        for slot, rows in sorted(rows_by_slot.items())
        for start in range(0, len(rows), 16)
        for chunk in [rows[start : start + 16]]
    ]
    actual = values(plans.pack_bounded_messages(spark, awkward_dir))
    assert [
        (*metadata, parse_strict_json(payload)) for *metadata, payload in actual
    ] == expected


def test_encoded_messages_contain_every_slotted_row(spark, awkward_dir):
    rows = history.filter_valid_slots(
        read_table(spark, awkward_dir, "history_rows")
    ).collect()
    messages = values(steps.encode_messages(spark, awkward_dir))
    assert len(messages) == len({slotted_row.slot for slotted_row in rows})
    assert Counter(
        (key, *record.values())
        for key, payload in messages
        for record in parse_strict_json(payload)
    ) == Counter(
        (str(slotted_row.slot), *as_sent(slotted_row).values()) for slotted_row in rows
    )


def test_slot_is_split_only_when_it_exceeds_max_bytes(spark):
    df = history.filter_valid_slots(
        make_df(spark, "history_rows", [row(id="é" * n) for n in (1, 400, 7)])
    )
    (full_payload,) = values(packing.pack_by_size(df), "value")
    assert packing.pack_by_size(df, len(full_payload)).count() == 1
    split_payloads = values(packing.pack_by_size(df, len(full_payload) - 1), "value")
    assert len(split_payloads) > 1 and max(map(len, split_payloads)) < len(full_payload)


@pytest.mark.parametrize("task_rows", [400, 250_000])
def test_large_slot_is_packed_efficiently_without_data_loss(spark, task_rows):
    rng = random.Random(2)
    ids = (
        ["copy"] * 1500
        + ["é" * rng.randrange(60) for _ in range(500)]
        + ["x" * 900, "y" * 3000]
    )
    df = history.filter_valid_slots(
        make_df(spark, "history_rows", [row(id=name) for name in ids])
    )
    with temporary_settings(spark, {LARGE_GROUP_ROWS_CONF: task_rows}):
        payloads = values(packing.pack_by_size(df, max_bytes=2000), "value")
    assert sorted(
        record["id"] for p in payloads for record in parse_strict_json(p)
    ) == sorted(ids)
    assert [len(parse_strict_json(p)) for p in payloads if len(p) > 2000] == [1]
    assert sum(map(len, payloads)) / len(payloads) > 1500


def test_packing_is_deterministic_across_input_orders_and_code_paths(spark):
    input_rows = [row(id="é" * (n % 50), bpm=float(n % 7)) for n in range(600)]
    input_rows += [row(id="x" * 900)] * 2 + [row(8.0, id=name) for name in "abc"]

    def pack_rows(rows):
        slotted_df = history.filter_valid_slots(make_df(spark, "history_rows", rows))
        return values(packing.pack_by_size(slotted_df, 2000))

    expected = pack_rows(input_rows)
    assert pack_rows(input_rows[::-1]) == expected
    with temporary_settings(spark, {LARGE_GROUP_ROWS_CONF: 50}):
        assert pack_rows(input_rows[::-1]) == expected


def test_multi_message_slots_stay_intact_across_batches_and_restart(
    spark, awkward_dir, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "export_lines")
    export = csv_export.write_lines(lines_df, str(tmp_path / "export"))
    store = BatchPartitionedTable(str(tmp_path / "store"))
    written_batches = []

    class FailOnceSink:
        def write(self, df, batch):
            store.write(df, batch)
            written_batches.append(batch)
            if len(written_batches) == 2:
                raise ConnectionError("made-up outage")

    def replay():
        options = {"max_bytes": 900, "strict_headers": False}
        return jobs.replay_history(
            spark, export, FailOnceSink(), str(tmp_path), **options
        )

    with pytest.raises(StreamingQueryException, match="made-up outage"):
        replay()
    summary = replay()

    assert (
        len(written_batches) == 4
        and written_batches[1] == written_batches[2]
        and len(set(written_batches)) == 3
    )
    topic_df = spark.read.parquet(str(tmp_path / "topic"))
    assert (
        topic_df.count() > summary.n_slots == topic_df.select("slot").distinct().count()
    )
    assert {"ecg", "note"} < set(summary.sparse_columns)
    assert all(
        (tmp_path / "quarantine" / kind / "_SUCCESS").exists()
        for kind in ("lines", "rows")
    )
    expected = run_sql(history_sql.HISTORY_TO_STORE, awkward_dir)
    assert_same_table(store.read(spark, CLEAN_READING_SCHEMA), expected)
