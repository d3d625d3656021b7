"""Small edge-case tables for tests. All values, valid or malformed, are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

from pulsemend.schema import EXPORT_COLUMNS, FIELDS, LABELS, MEASURES
from tests.support import message

# Daylight saving time starts in New York on the following day, skipping 02:00 to 03:00.
START = datetime(2024, 3, 9)

SUBJECTS = ["loan"] * 6 + ["ann", "ann", "ANN", " ann", "bob", "bob", "é", "", "NaN"]
MISSING_VALUES = [None, "", "NaN", '"NaN"']
LABEL_VALUES = {
    "age": ["<30", "<30", ">=30", "≥30", "less30", "all"],
    "gender": ["MALE", "FEMALE", "male", "Féminin", "ﬁ", "🏃", "unknown"],
    "bmi": ["<19", "21.0", "21.0", "22.0", ">=25", " "],
}
EDGE_CASE_HOURS = [7.5, 23.99, 24.0, -1.0, -0.5, 123.0, 1e30]
EDGE_CASE_NUMBER_STRINGS = [
    " 71.5 ",
    "1.2e2",
    "12,5",
    "err",
    "Infinity",
    "1e999",
    "1d",
    "0x1p3",
    "+.5",
]
EDGE_CASE_NUMBER_STRINGS += [
    "5.",
    "-",
    "2147483647.9",
    "2147483648",
    "-2147483648.9",
    "1 2",
    "\t7",
]
EDGE_CASE_NOTES = ['say "hi", \\ twice', '"', "a\\", " #x ", "NA", "a\rb", "🏃"]
EDGE_CASE_DATES = [
    "2024-03-10T05:00",
    "2024-03-10 x",
    "2024-02-30",
    "2024-3-9",
    "9/3/2024",
    "2010-01-01",
]
EDGE_CASE_DATES += ["2024-03-091", " 2024-03-09"]

# Non-nullable columns of each table, excluding its leading sequential ID column.
NON_NULLABLE_COLUMNS = {
    "batch_readings": "batch_id received_at id date hour",
    "stored_readings": "stored_at id date hour",
    "wire_readings": "received_at",
    "topic_messages": "topic partition_no offset_no sent_at",
    "consumed_ranges": "topic partition_no from_offset until_offset",
    "history_rows": "",
    "export_lines": "file_name line",
    "mixed_export_lines": "file_name line",
}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic edge-case rows for each input table."""
    rng = random.Random(7)
    wire_rows = [
        {"record_id": i, "received_at": _random_timestamp(rng), **_record(rng)}
        for i in range(250)
    ]
    return {
        "batch_readings": [_random_typed_reading(rng) for _ in range(600)],
        "stored_readings": [
            _random_typed_reading(rng, spikes=0.01) for _ in range(300)
        ],
        "wire_readings": wire_rows
        + wire_rows[:20]
        + [{**row, "record_id": -1} for row in wire_rows[:1]],
        "topic_messages": _random_messages(rng),
        "consumed_ranges": [_random_offset_range(rng) for _ in range(40)],
        "history_rows": [_random_history_row(rng) for _ in range(250)],
        "export_lines": _random_export_lines(rng),
        "mixed_export_lines": _mixed_export_lines(),
    }


def make_null_tables() -> dict[str, list[dict]]:
    """Return ``make_edge_case_tables`` with every nullable column set to null."""
    return {
        table: [
            {name: row[name] for name in NON_NULLABLE_COLUMNS[table].split()}
            for row in rows
        ]
        for table, rows in make_edge_case_tables().items()
    }


def make_extreme_tables() -> dict[str, list[dict]]:
    """Return ``make_edge_case_tables`` with boundary values for IDs, dates, hours and strings."""
    rng = random.Random(1)
    tables = make_edge_case_tables()
    extreme_times = [
        datetime(2, 1, 1),
        datetime(1582, 10, 10, 3),
        datetime(9999, 12, 30, 23),
    ]
    for i, row in enumerate(tables["batch_readings"] + tables["stored_readings"]):
        extreme_time = rng.choice(extreme_times)
        overrides = [
            {"hour": rng.choice([math.nan, math.inf, -math.inf, -0.0, 0.0])},
            {"date": extreme_time.date(), "time": extreme_time},
            {rng.choice(["bpm", "calories"]): rng.choice([1e6, -1e6, 5e-324, -0.0])},
            {"batch_id": rng.choice([2**63 - 1, -(2**63)])},
            {"id": rng.choice(["a/b", "\0", "x" * 5000]), "bmi": "'\\"},
        ]
        row.update(
            _maybe_replace(rng, {}, overrides, 0.3), reading_id=(i - 300) * 2**53
        )
    for i, row in enumerate(tables["topic_messages"]):
        row.update(message_id=(i - 30) * 2**57, offset_no=row["offset_no"] // 5 * 5)
    for i, row in enumerate(tables["history_rows"]):
        extreme_dates = [time.date().isoformat() for time in extreme_times]
        row.update(
            row_index=(100 - i) * 2**55,
            date=_maybe_replace(rng, row["date"], extreme_dates, 0.1),
        )
    return tables


def _random_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(
        hours=rng.randrange(60), milliseconds=rng.choice([0, 0, 1500])
    )


def _maybe_replace(
    rng: random.Random, value: object, replacements: list, probability: float = 0.2
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _random_labels(rng: random.Random) -> dict:
    return {
        name: _maybe_replace(rng, rng.choice(LABEL_VALUES[name]), MISSING_VALUES, 0.4)
        for name in LABELS
    }


def _random_measures(rng: random.Random, spikes: float = 0.08) -> dict:
    samples = {
        name: _maybe_replace(rng, round(rng.gauss(70, 9), 1), [0.0], 0.02)
        for name in MEASURES
    }
    with_outliers = {
        name: _maybe_replace(rng, x, [900.0, 900.0, -400.0], spikes)
        for name, x in samples.items()
    }
    missing_values = [None, None, math.nan, math.inf, -math.inf]
    return {
        name: _maybe_replace(rng, value, missing_values)
        for name, value in with_outliers.items()
    }


def _random_typed_reading(rng: random.Random, spikes: float = 0.08) -> dict:
    base_time = START + timedelta(hours=rng.randrange(18, 52))
    slot = _maybe_replace(
        rng, base_time, [datetime(1969, 12, 31, 23), START + timedelta(days=8)], 0.04
    )
    return {
        "batch_id": _maybe_replace(
            rng, rng.choice([-1, 0, 0, 1]), list(range(2, 30)), 0.1
        ),
        "received_at": slot
        + timedelta(seconds=rng.choice([0, 3600, 7200, 7200.5, 25200, 25201])),
        "stored_at": START + timedelta(hours=rng.randrange(3)),
        "id": rng.choice(SUBJECTS),
        "date": slot.date(),
        "hour": _maybe_replace(rng, float(slot.hour), EDGE_CASE_HOURS, 0.1),
        "time": _maybe_replace(
            rng, slot, [None, slot + timedelta(minutes=30, microseconds=1)], 0.15
        ),
        **_random_measures(rng, spikes),
        "steps": rng.choice(
            [None, 0, 0, rng.randrange(900), rng.randrange(900), 2**31 - 1]
        ),
        **_random_labels(rng),
    }


def _record(rng: random.Random) -> dict:
    timestamp = _random_timestamp(rng)
    missing_rate = rng.choice([0.05, 0.05, 0.7])
    numbers = {name: round(rng.gauss(70, 9), 1) for name in MEASURES} | {
        "hour": timestamp.hour % 4
    }
    strings = {
        name: _maybe_replace(rng, str(x), EDGE_CASE_NUMBER_STRINGS, 0.15)
        for name, x in numbers.items()
    }
    strings["date"] = _maybe_replace(
        rng, timestamp.date().isoformat(), EDGE_CASE_DATES, 0.15
    )
    record = {"id": rng.choice(SUBJECTS), **strings, **_random_labels(rng)}
    return {
        name: _maybe_replace(rng, record[name], MISSING_VALUES, missing_rate)
        for name in FIELDS
    }


def _random_messages(rng: random.Random) -> list[dict]:
    def make_payload_record() -> dict | None:
        record = _record(rng) | (_random_measures(rng) if rng.random() < 0.5 else {})
        extras = [
            {"BPM": 1},
            {"tags": [1], "on": True},
            {"device": {"id": "w"}},
            {"bmi": math.nan},
        ]
        return _maybe_replace(
            rng, record | _maybe_replace(rng, {}, extras), [None, {}], 0.05
        )

    payloads = [
        [make_payload_record() for _ in range(rng.choice([1, 2, 3, 14]))]
        for _ in range(50)
    ]
    valid_json = json.dumps(payloads[0])
    invalid_payloads = [
        None,
        b"",
        b"\x8b\xff",
        "ping",
        "42",
        "null",
        "[]",
        "[null]",
        "[1]",
        " ",
        valid_json[:-9],
    ]
    return [
        message(
            payload,
            topic=rng.choice(
                ["heart", "heart", "sleep", "sleep", "Heart", "", "a/é=007"]
            ),
            partition_no=rng.randrange(2),
            offset_no=2 * i + rng.randrange(2),
            sent_at=_random_timestamp(rng),
        )
        for i, payload in enumerate(
            [
                *payloads,
                valid_json,
                valid_json,
                _record(rng),
                valid_json + " x",
                *invalid_payloads,
            ]
        )
    ]


def _random_offset_range(rng: random.Random) -> dict:
    start = rng.randrange(100)
    return {
        "topic": rng.choice(["heart", "sleep", "gone"]),
        "partition_no": rng.randrange(2),
        "from_offset": start,
        "until_offset": start + rng.choice([-3, 0, 1, 8, 25]),
        "committed_at": _maybe_replace(
            rng, START + timedelta(minutes=37 * start), [None]
        ),
    }


def _random_history_row(rng: random.Random) -> dict:
    timestamp = START + timedelta(hours=rng.choice([0, 1, 2, 3, 26, 26, 26, 27, 50]))
    return {
        "id": _maybe_replace(rng, rng.choice(SUBJECTS), [None], 0.05),
        "date": _maybe_replace(
            rng, timestamp.date().isoformat(), [None, *EDGE_CASE_DATES[:5]], 0.1
        ),
        "hour": _maybe_replace(
            rng, float(timestamp.hour), [None, math.nan, *EDGE_CASE_HOURS], 0.1
        ),
        **_random_measures(rng),
        **({"calories": math.nan} if timestamp.day == START.day else {}),
        **_random_labels(rng),
        "ecg": rng.choice([None, math.nan]),
        "floors": _maybe_replace(rng, None, [0.0], 0.3),
        "charging": rng.choice([True, False, None]),
        "note": _maybe_replace(rng, None, EDGE_CASE_NOTES),
    }


def _random_export_lines(rng: random.Random) -> list[dict]:
    def to_csv_line(row: dict) -> str:
        buffer = io.StringIO()
        quoting = _maybe_replace(rng, csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
        writer = csv.DictWriter(
            buffer, list(EXPORT_COLUMNS), lineterminator="", quoting=quoting
        )
        writer.writerow(row)
        return buffer.getvalue()

    overrides = [
        {"row_index": "7.0"},
        {"row_index": "#"},
        {"charging": "true"},
        {"spo2": "low"},
    ]
    rows = [{"row_index": i, **_random_history_row(rng)} for i in range(200)]
    lines = [to_csv_line(row | _maybe_replace(rng, {}, overrides, 0.1)) for row in rows]
    header = ",".join(["", *list(EXPORT_COLUMNS)[1:]])
    commas = "," * 19
    malformed = [
        "",
        " ",
        header[:20],
        lines[0] + ",x",
        lines[1][:30],
        '"' + commas,
        'a"b' + commas,
    ]
    all_lines = [header, *lines, header, lines[2], commas, '"a"b' + commas, *malformed]
    file_names = ["a.csv", "_b.csv", "in/c=1.csv"]
    return [
        {"file_name": file_names[i // 80], "line": line}
        for i, line in enumerate(all_lines)
    ]


def _mixed_export_lines() -> list[dict]:
    header = ',a,a,a.1,"b, c",A,line_id,é`'
    files = {
        "1.csv": [
            "",
            f"﻿{header}",
            "0,007,1,True,NA,x,5,",
            header,
            "1,2,3",
            '1,"2',
            "﻿",
        ],
        "2.csv": [
            '"a.1",Unnamed: 2,,a,A',
            '"7.0","",9223372036854775808,-9," ""q"" "',
            ",,,,",
        ],
        "3.csv": ['a,"b', "1,2"],
        "4.csv": ["only,header"],
    }
    return [
        {"file_name": name, "line": line}
        for name, lines in files.items()
        for line in lines
    ]
