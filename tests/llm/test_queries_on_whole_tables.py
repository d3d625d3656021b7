"""Full-table tests for the named corpus queries against SQL or Python reference implementations."""

import hashlib
import os
import re

import duckdb
import pyarrow.parquet as pq
import pytest
import sentencepiece

from pulsemend.llm import queries, queries_sql
from pulsemend.sources.tables import table_path
from tests.support import assert_same_table

LICENSE_NOTICES = {
    b"under the mit license": "mit",
    b"apache license version 2": "apache-2",
    b"cc by nc": "cc-by-nc",
}
# Maps each strong secret kind to a regex capturing the value and the value's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(data_dir):
    rows = pq.read_table(table_path(data_dir, "documents")).to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assert_leading_columns(result_df, expected):
    """Assert one row per document, with the expected values in the first columns after ``doc_id``."""
    actual = sorted(
        (row[0], row[1 : 1 + len(expected[row[0]])]) for row in result_df.collect()
    )
    assert actual == sorted(expected.items())


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        (queries.document_groups, queries_sql.DOCUMENT_GROUPS, "documents"),
        (queries.embedding_groups, queries_sql.EMBEDDING_GROUPS, "embeddings"),
    ],
    ids=["documents", "embeddings"],
)
def test_duplicate_groups_match_brute_force_sql(spark, data_dir, query, sql, table):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(query(spark, data_dir), expected)


def test_base_notices_match_reference_phrase_search(spark, data_dir, texts):
    def build_expected_row(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        matches = [
            (start, label)
            for phrase, label in zip(
                map(bytes.split, LICENSE_NOTICES), LICENSE_NOTICES.values()
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        first = min(starts, default=None)
        last = max(starts, default=None)
        return len(words), len(matches), first, last, ",".join(labels)

    expected = {doc_id: build_expected_row(text) for doc_id, text in texts.items()}
    assert any(n_base for _, n_base, *_ in expected.values())
    assert_leading_columns(queries.license_report(spark, data_dir), expected)


def test_strong_secrets_match_reference_regexes(spark, data_dir, texts):
    def build_expected_row(text):
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        spans.sort(key=lambda span: span[1])
        kinds = [kind for kind, _, _ in spans]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        return *map(kinds.count, SECRET_PATTERNS), sha256(serialized_spans)

    expected = {doc_id: build_expected_row(text) for doc_id, text in texts.items()}
    assert any(sum(counts) for *counts, _ in expected.values())
    assert_leading_columns(queries.secret_report(spark, data_dir), expected)


def test_token_digests_match_sentencepiece(spark, data_dir, texts):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.STANDARD_MODEL)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)

    def build_expected_row(text):
        ids = tokenizer.encode(text)
        return len(ids), sha256(",".join(map(str, ids))), sha256(tokenizer.decode(ids))

    expected = {doc_id: build_expected_row(text) for doc_id, text in texts.items()}
    assert_leading_columns(queries.token_digests(spark, data_dir), expected)
