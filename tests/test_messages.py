"""Tests for decoding, conforming and validating messages. All payloads are synthetic."""

import json
import math
import random

from pulsemend.functions.values import parse_number
from pulsemend.operators.conform import conform, is_valid_record, with_validation_result
from pulsemend.operators.ingest_reports import dead_letters, profile_json_fields
from pulsemend.operators.messages import decode, explode_records, with_records
from pulsemend.plans.ingest_sql import DECODE_MESSAGES
from pulsemend.plans.steps import unnest_readings
from pulsemend.rules import BLANK_LABEL_RULES
from pulsemend.schema import FIELDS, NUMBER_FIELDS
from tests.support import RECORD, assert_same_table, make_df, message, run_sql, values

KEYS = {name: RECORD[name] for name in ("id", "date", "hour")}


def messages(spark, payloads):
    return make_df(spark, "topic_messages", map(message, payloads))


def record_count(payload: str) -> int | None:
    """Count records using Python's strict JSON parser, or return None for an invalid payload."""
    try:
        parsed = json.loads(payload)
    except ValueError:
        return None
    records = [parsed] if isinstance(parsed, dict) else parsed
    if isinstance(records, list) and all(
        r is None or isinstance(r, dict) for r in records
    ):
        return len(records)
    return None


def assert_decodes_like_python(spark, payloads):
    parsed = values(
        with_records(messages(spark, payloads)), "records", order="message_id"
    )
    actual = {
        p: None if records is None else len(records)
        for p, records in zip(payloads, parsed)
    }
    assert actual == {payload: record_count(payload) for payload in payloads}


def test_decoding_requires_single_complete_array_or_object(spark):
    valid = [
        "[]",
        "{}",
        "[null]",
        ' \n{"id":1}\t',
        '[{"a":-Infinity},null]',
        '[{"id":"+INF"}]',
    ]
    trailing_data = [
        "[{}] x",
        "{}{}",
        "{},{}",
        "[{}]]",
        "[{}],[{}]",
        "[{}],",
        "{}]",
        "{},null",
    ]
    nonstandard = [
        "[{'id':1}]",
        '[{"a":+INF}]',
        '[{"a":-INF}]',
        '[{"a":+Infinity}]',
        '[{"a":nan}]',
    ]
    wrong_structure = [
        "",
        " ",
        "null",
        "42",
        '"x"',
        "[1]",
        '[{},""]',
        "[[{}]]",
        "[{},]",
        '[{"id":01}]',
    ]
    malformed = [
        '[{"id":"a"},{"id":',
        '[{"x":"\\q"}]',
        '[{"id":"a\tb"}]',
        "﻿[]",
        '[{"id":1.}]',
    ]
    assert_decodes_like_python(
        spark, valid + trailing_data + nonstandard + wrong_structure + malformed
    )


def test_fuzzed_payloads_decode_like_python(spark):
    rng = random.Random(1)
    seed_payloads = [
        '[{"id": 1.50, "bpm": NaN, "x": {"id": [2e1, "a\\"b"]}}, null]',
        '{"bmi":-7,"age":"3"}',
    ]
    fuzzed_payloads = set()
    while len(fuzzed_payloads) < 1500:
        text = rng.choice(seed_payloads)
        offset = rng.randrange(len(text) + 1)
        replacement = "".join(rng.choices('[]{}",:\\ .-+e01N', k=rng.randrange(3)))
        fuzzed_payloads.add(
            text[:offset] + replacement + text[offset + rng.randrange(3) :]
        )
    assert_decodes_like_python(spark, sorted(fuzzed_payloads))


def test_string_fields_preserve_original_text(spark):
    cases = {
        '" a "': " a ",
        "NaN": '"NaN"',
        '"NaN"': "NaN",
        "22.50": "22.50",
        "1e2": "1e2",
    }
    cases |= {
        "-Infinity": "-Infinity",
        "true": "true",
        "null": None,
        "[1]": "[1]",
        '"\\u2265"': "≥",
    }
    cases |= {'"say \\"bmi\\": 5"': 'say "bmi": 5'}
    decoded_df = decode(messages(spark, [f'{{"bmi" : {text}}}' for text in cases]))
    assert values(decoded_df, "bmi", order="message_id") == list(cases.values())


def test_nested_values_and_escaped_keys_preserve_raw_json(spark):
    nested = [
        '{"id":5,"x":1.50}',
        "[22.50, 1e2]",
        '[ {"a":"]\\"é"},\n[NaN] ]',
        "[" * 9 + "]" * 9,
    ]
    payloads = [f'[{{"x":{{"bmi":[1]}},"bmi":{value},"id":1.0}}]' for value in nested]
    payloads.append('[{"\\u0062\\u006Di":22.50,"id":"1.0"}]')
    actual = values(decode(messages(spark, payloads)), "bmi", "id", order="message_id")
    assert actual == [(value, "1.0") for value in [*nested, "22.50"]]
    assert_decodes_like_python(
        spark, ['{"id":[1,,]}', '{"id":[}}', '{"id":{"a"}}', '{"id":[1]']
    )


def test_payload_with_forged_end_sentinel_is_malformed(spark):
    forged_df = messages(
        spark, [json.dumps([RECORD]) + ',[{"id":"end of array"}]] junk']
    )
    assert decode(forged_df).isEmpty() and values(
        dead_letters(forged_df), "reason"
    ) == ["malformed"]


def test_keys_match_exactly_and_duplicate_keys_use_last_value(spark):
    payload = (
        '[{"bpm":1,"bpm":"2"},{"BPM":3,"device":{"bpm":4}},null,{"bpm":5,"bpm":null}]'
    )
    decoded_df = decode(messages(spark, [payload]))
    assert values(decoded_df, "pos", "bpm") == [
        (0, 2.0),
        (1, None),
        (2, None),
        (3, None),
    ]


def test_explode_records_preserves_string_values(spark):
    exploded_df = explode_records(messages(spark, [[RECORD, RECORD]]))
    assert values(exploded_df, *FIELDS) == [tuple(RECORD.values())] * 2


def test_unnested_strings_parse_to_decoded_values(spark, any_data_dir):
    unnested_df = unnest_readings(spark, any_data_dir)
    parsed_df = unnested_df.withColumns(
        {name: parse_number(name) for name in NUMBER_FIELDS}
    )
    assert_same_table(parsed_df, run_sql(DECODE_MESSAGES, any_data_dir))


def test_invalid_utf8_message_is_dead_lettered(spark):
    payload = json.dumps([RECORD]).encode().replace(b"ann", b"an\xff")
    dead_letter_df = dead_letters(messages(spark, [payload]))
    assert values(dead_letter_df, "reason", "value") == [("not_utf8", payload)]


def test_dead_letters_report_first_matching_reason(spark):
    payloads = [None, b"", "[{", [], [None], [KEYS], [KEYS, RECORD]]
    assert values(
        dead_letters(messages(spark, payloads)), "reason", order="message_id"
    ) == [
        "no_value",
        "no_value",
        "malformed",
        "empty_array",
        "no_usable_record",
        "no_usable_record",
    ]


def test_field_profile_distinguishes_json_types(spark):
    record = {
        "a": "7",
        "b": 7,
        "c": math.nan,
        "d": "true",
        "e": False,
        "f": None,
        "": "",
        '"': "{",
    }
    payloads = [
        [record, None],
        '{"g":1,"g":{"x":1,"x":2},"id":[]," h ":" 1"}',
        '[{"lost":1},2]',
    ]
    profile_df = profile_json_fields(messages(spark, payloads), ["topic"])
    assert dict(values(profile_df, "field", "json_type")) == {
        **dict.fromkeys(["a", "d", "", '"', " h "], "string"),
        **{
            "b": "number",
            "c": "number",
            "e": "boolean",
            "f": "null",
            "g": "object",
            "id": "array",
        },
    }
    assert values(profile_df, "n_records") == [1] * 11


def test_valid_reading_requires_keys_and_two_other_fields(spark):
    cases = [
        (KEYS | {"bpm": "70", "age": "<30"}, None),
        (KEYS | {"bpm": "70", "steps": "1"}, None),
        (RECORD | {"hour": "123"}, None),
        (KEYS | {"bpm": "70", "age": '"NaN"', "steps": "err"}, "sparse"),
        (RECORD | {"id": "NaN", "date": None}, "no_id"),
        (RECORD | {"date": "2024-02-30", "hour": ""}, "no_date"),
        (RECORD | {"hour": "noon"}, "no_hour"),
    ]
    records_df = make_df(spark, "wire_readings", [record for record, _ in cases])
    assert values(with_validation_result(records_df), "reason", order="record_id") == [
        reason for _, reason in cases
    ]
    assert values(conform(records_df), "record_id") == [0, 1, 2]
    assert values(records_df.filter(is_valid_record()), "record_id") == [0, 1, 2]


def test_blank_label_rules_treat_nan_as_literal_string(spark):
    record = KEYS | {"id": "", "age": "NaN", "bmi": '"NaN"', "gender": ""}
    records_df = make_df(spark, "wire_readings", [record])
    assert conform(records_df).isEmpty()
    valid_df = conform(records_df, BLANK_LABEL_RULES)
    assert values(valid_df, "id", "age", "gender", "bmi") == [
        ("", "NaN", None, '"NaN"')
    ]
