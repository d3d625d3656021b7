"""Tests for secret detection and masking. All credentials here are fake."""

import random
import re
from dataclasses import replace
from itertools import product

from pyspark.sql import functions as F

from pulsemend.llm.credentials import DEFAULT_PATTERNS, find_secrets, mask_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    collect_sorted,
    table,
    with_colliding_columns,
)

# Fake credentials for testing.
ACCESS = "AKIA" + "MADEUP0" * 2 + "XX"
KEY = "madeUP/0" * 5
HEX = "0123456789abcdef"

STRONG_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def make_random_texts():
    rng = random.Random(5)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "=",
        ": ",
        " ",
        '"',
        "AKIA",
        ACCESS,
        HEX,
        "abc12",
        "𠀀",
    ]
    fragments += ["é", "\n", "\n\n", "user=", "://", "@", KEY]
    return [
        "".join(rng.choices(fragments, k=length)) for length in [*range(150), 30_000]
    ]


def collect_detected_secrets(spark, texts, **options):
    rows = collect_sorted(find_secrets(documents(spark, texts), **options))
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]


def test_strong_secret_spans_match_reference_regexes(spark):
    texts = EDGE_CASE_TEXTS + make_random_texts() + ["token=token: ghijklmnopqrst"]
    for text, row in zip(
        texts, collect_sorted(find_secrets(documents(spark, texts))), strict=True
    ):
        expected = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, (pattern, is_valid)) in enumerate(
                STRONG_SECRET_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if is_valid(match)
        )
        actual = [
            (span.start, span.kind, span.end)
            for span in row.secrets
            if span.kind in STRONG_SECRET_RULES
        ]
        assert actual == [(start, kind, end) for start, _, kind, end in expected]


def test_prefilters_do_not_change_results(spark):
    names = ["myToken", "API_KEY", "apikey", "passwd", "pwd", "note"]
    separators = [":", "="]
    values = ["g" * 11, "g" * 12, "tiger1 user=scott", "tiger1 host=db"]
    assignments = product(
        names, ["", '"', "'" + " " * 40], separators, ["", " '", "\t"], values
    )
    texts = [
        *map("".join, assignments),
        ACCESS,
        HEX,
        "x://scott:tiger1@db",
        *make_random_texts()[:-1],
    ]
    without_prefilters = [
        replace(pattern, marks=(), probe="^") for pattern in DEFAULT_PATTERNS
    ]
    assert collect_detected_secrets(spark, texts) == collect_detected_secrets(
        spark, texts, parts=without_prefilters
    )


def test_detects_secret_in_invalid_utf8(spark):
    df = table(
        spark,
        [(0, b"\xff\xe2 " + ACCESS.encode() + b"\xc3")],
        "doc_id int, text binary",
    )
    [span] = (
        find_secrets(df.withColumn("text", F.col("text").cast("string")))
        .first()
        .secrets
    )
    assert (span.kind, span.start, span.end) == ("access", 3, 3 + len(ACCESS))


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        f"see {KEY} here": [],
        "password=tiger1": [],
        "user=scott at https://db.example.com/x": [],
        f"{ACCESS} {KEY}": [("access", ACCESS), ("key", KEY)],
        f"{ACCESS}\n\n{KEY}": [("access", ACCESS)],
        "[one]\nuser=scott\n[two]\npwd=tiger1\n": [],
        f"https://example.com/{KEY}": [],
        'db_user: "scott"\nPWD = tiger1': [
            ("account", "scott"),
            ("password", "tiger1"),
        ],
        "Server=db.example.com;Password=tiger1;": [
            ("host", "db.example.com"),
            ("password", "tiger1"),
        ],
        "postgres://scott:tiger@db.example.com:5432/app": [
            ("url_user", "scott"),
            ("url_password", "tiger"),
            ("url_host", "db.example.com:5432"),
        ],
        "login=sam token=ghijklmnopqr": [
            ("account", "sam"),
            ("assign", "token=ghijklmnopqr"),
        ],
    }
    assert collect_detected_secrets(spark, cases) == list(cases.values())


def test_max_distance_is_exact_across_bin_boundaries(spark):
    for gap, expected in [(20, 2), (21, 1)]:
        pairs = [(ACCESS, KEY), (KEY, ACCESS)]
        texts = [
            " " * offset + (" " * gap).join(pair)
            for offset in range(21)
            for pair in pairs
        ]
        assert {
            len(spans) for spans in collect_detected_secrets(spark, texts, reach=20)
        } == {expected}


def test_masks_only_secret_values(spark):
    df = documents(
        spark, EDGE_CASE_TEXTS + make_random_texts() + [f"\ufeffa {HEX}\ufeff b"]
    )
    for scanned, masked in zip(
        collect_sorted(find_secrets(df)), collect_sorted(mask_secrets(df, mask="█"))
    ):
        chars = list(scanned.text or "")
        for span in scanned.secrets:
            if span.role != "endpoint":
                chars[span.value_start : span.end] = "█" * (span.end - span.value_start)
        assert masked.text == (scanned.text and re.sub("█+", "█", "".join(chars)))


def test_masked_text_contains_no_secrets(spark):
    text = f'é token = "{HEX}" and {ACCESS}, ftp://scott:tiger@example.com'
    masked_df = mask_secrets(documents(spark, [text]))
    row = find_secrets(masked_df).first()
    assert (
        row.text.replace("[REDACTED]", "_")
        == 'é token = "_" and _, ftp://_:_@example.com'
    )
    assert row.secrets == []


def test_rows_with_null_or_duplicate_ids_are_scanned_independently(spark):
    rows = [(None, HEX), (None, "x " + HEX), (1, HEX), (1, HEX), (1, "clean")]
    actual = find_secrets(table(spark, rows, "doc_id bigint, text string")).collect()
    assert sorted([span.start for span in row.secrets] for row in actual) == [
        [],
        [0],
        [0],
        [0],
        [2],
    ]


def test_handles_colliding_columns_and_empty_input_without_python_udfs(spark):
    df = with_colliding_columns(documents(spark, [HEX]))
    assert_colliding_columns_preserved(result_df := find_secrets(df), "secrets")
    assert_colliding_columns_preserved(mask_secrets(df))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert find_secrets(documents(spark, [])).collect() == []
    assert mask_secrets(documents(spark, [])).collect() == []
