"""Tests for license notice detection, SPDX tags and license expressions."""

import random
import re

import pytest

from pulsemend.llm.license_expressions import (
    MalformedExpression,
    evaluate,
    label_of,
    to_postfix,
)
from pulsemend.llm.licenses import NOTICES, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    collect_sorted,
    with_colliding_columns,
)


@pytest.mark.parametrize(
    ("expression", "terms"),
    [
        ("mit OR gpl-3", "permissive"),
        ("mit AND gpl-3", "copyleft"),
        ("mit OR gpl-3 AND cc-by-nc", "permissive"),
        ("( mit OR gpl-3 ) AND cc-by-nc", "restricted"),
        ("gpl-2 WITH classpath-exception-2 AND mit", "weak-copyleft"),
        ("gpl-2 WITH something-else", "copyleft"),
        ("licenseref-mine OR ( ( cc0 ) )", "public-domain"),
        ("mitten", "unknown"),
    ],
)
def test_expressions_follow_operator_precedence(expression, terms):
    assert evaluate(to_postfix(expression.split())) == terms


@pytest.mark.parametrize(
    "expression", ["", "mit AND", "OR mit", "( mit", "mit )", "a b", "( )"]
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(MalformedExpression):
        to_postfix(expression.split())


def test_normalizes_spdx_identifiers():
    spdx_ids = [
        "Apache-2.0",
        "GPL-3.0-or-later",
        "LGPL-2.1+",
        "CC-BY-NC-4.0",
        "CC0-1.0",
    ]
    assert list(map(label_of, spdx_ids)) == [
        "apache-2",
        "gpl-3",
        "lgpl-2.1",
        "cc-by-nc",
        "cc0",
    ]


def test_findings_match_reference_phrase_search(spark):
    rng = random.Random(3)
    fragments = [*NOTICES, "CC", "By", "nc", "é", "mité", "THE", "20", "under"]
    separators = [" ", "-", "\n", ", ", "", "_"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(length))
        for length in [*range(60), 5000]
    ]
    for text, row in zip(
        texts, collect_sorted(scan_licenses(documents(spark, texts))), strict=True
    ):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        expected = [
            (start, phrase)
            for phrase, phrase_words in ((phrase, phrase.split()) for phrase in NOTICES)
            for start in range(len(words))
            if words[start : start + len(phrase_words)] == phrase_words
        ]
        assert row.n_words == len(words)
        assert sorted(
            (finding.word, finding.phrase) for finding in row.findings
        ) == sorted(expected)
        assert (0 < row.score <= 1) if expected else (row.score, row.terms) == (0, None)


def test_combines_license_statements_per_document(spark):
    tag = "SPDX-License-Identifier:"
    cases = {
        f"é /* {tag} (MIT or GPL-2.0+) */ and more": ("(mit OR gpl-2)", "permissive"),
        f"{tag} GPL-2.0-only WITH Linux-syscall-note\nor not": (
            "gpl-2 WITH linux-syscall-note",
            "weak-copyleft",
        ),
        f"{tag} (MIT OR ISC) {tag} AGPL-3.0 is it.": (
            "((mit OR isc)) AND agpl-3",
            "copyleft",
        ),
        f"{tag} (MIT OR GPL-3.0": ("mit AND gpl-3", "copyleft"),
        f"{tag}\nMIT": (None, None),
        "The MIT License or, at your option, GPLv3.": ("mit OR gpl-3", "permissive"),
        "Licensed CC BY-NC-SA 4.0": ("cc-by-nc-sa", "restricted"),
        "All rights reserved. Under the MIT license.": ("mit", "permissive"),
        "All rights reserved.": ("all-rights-reserved", "proprietary"),
    }
    actual = collect_sorted(scan_licenses(documents(spark, cases)))
    assert [(row.expression, row.terms) for row in actual] == list(cases.values())
    assert [row.score for row in actual[2:5]] == [1, 0.5, 0]


def test_handles_colliding_columns_and_empty_input(spark):
    assert_colliding_columns_preserved(
        scan_licenses(with_colliding_columns(documents(spark, ["a"]))), "score"
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_detects_license_in_invalid_utf8(spark):
    invalid_utf8_df = spark.sql(
        "SELECT concat(CAST(X'FF' AS STRING), ' mit license') AS text"
    )
    assert scan_licenses(invalid_utf8_df).select("n_words", "licenses").first() == (
        3,
        ["mit"],
    )
