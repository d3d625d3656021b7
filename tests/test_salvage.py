"""Test recovery of complete records from truncated messages. All test data is synthetic."""

import json

import pytest

from pulsemend import cli
from pulsemend.operators.salvage import complete_records
from pulsemend.plans.ingest import recover_cut_messages
from pulsemend.sources.tables import table_path
from tests.support import RECORD, message, values, write_tables

ELEMENTS = [
    "null",
    r'{"id":"a}]\"\\","x":{"y":[{}]}}',
    "null",
    r'{ "é€𠀀" : -1.5e+3, "u":"é\n", "t":[true,false,null,NaN,-Infinity,{"k":[]}] }',
    "{}",
]


def test_truncation_at_any_byte_recovers_exactly_the_complete_objects():
    payload, end_offsets = b" [", []
    for index, element in enumerate(ELEMENTS):
        payload += b" ,\n" * bool(index) + element.encode()
        end_offsets += [len(payload)] * (element != "null")
    payload += b" ]"
    for length in range(len(payload)):
        complete_ends = [end for end in end_offsets if end <= length]
        assert complete_records(payload[:length]) == (
            payload[: complete_ends[-1]] + b"]" if complete_ends else None
        )
    assert complete_records(payload) is None


@pytest.mark.parametrize(
    "value",
    [
        b'{"a":{},"b',
        b"[{}] x",
        b"[{},1",
        b'[{},"a',
        b"[{},[",
        b"[{},tr",
        b"[{} {",
        b"[{},,",
    ]
    + [b"[1,{}", b'[{},{"a":01', b'[{},{"a" 1', b'[{},{"a":"\\q', b'[{},{"a":"\xff']
    + [b'[{},{"a":\xc3', b'[{},{"a":"\xed\xa0', b'[{},{"a":"\t', b'[{},{"a":[}']
    + [b"x[{},", b'[{},{"a":+I'],
)
def test_corruption_other_than_truncation_is_not_recovered(value):
    assert complete_records(value) is None


def test_recovered_records_keep_their_position_and_are_queued_once(spark, tmp_path):
    full_payload = json.dumps(
        [None, RECORD, {"id": "sparse"}, RECORD | {"bpm": 99}, RECORD]
    )
    messages = [
        message(payload)
        for payload in (
            full_payload,
            full_payload[:-2],
            full_payload[:-1],
            full_payload[:20],
            None,
        )
    ]
    data_dir = write_tables(tmp_path, topic_messages=messages)
    actual = values(recover_cut_messages(spark, data_dir), "message_id", "pos", "bpm")
    assert actual == [(1, 1, 70), (1, 3, 99), (2, 1, 70), (2, 3, 99), (2, 4, 70)]
    for _ in range(2):
        cli.main(
            ["salvage", table_path(data_dir, "topic_messages"), str(tmp_path / "queue")]
        )
    assert values(spark.read.parquet(str(tmp_path / "queue")), "message_id") == [1, 2]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert recover_cut_messages(spark, empty_dir).isEmpty()
