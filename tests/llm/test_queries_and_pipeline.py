"""Tests for the named corpus queries against hand-computed results, and end-to-end pipeline tests."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from pulsemend.llm import queries
from pulsemend.session import stage_to_parquet
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EMBEDDINGS_SCHEMA,
    PAGES_SCHEMA,
    collect_sorted,
    table,
)

# The token is a fake credential for testing.
NOTICE = "É: CC-BY-NC-SA, under the MIT license"
LEAK = "é token=0123456789abcdef"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            [(0, NOTICE, "en", "a", 1), (1, LEAK, "fr", "b", 1), (2,)],
            DOCUMENTS_SCHEMA,
        ),
        "embeddings": (
            [(0, [1, 0], 1), (1, [2, 0.125], 1), (2, [3, 0], 2), (3,)],
            EMBEDDINGS_SCHEMA,
        ),
        "pages": ([(0, "u", "<nav>x</nav><p>𠀀 a<p>b"), (1,)], PAGES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_license_report(spark, folder):
    first, _, last = collect_sorted(queries.license_report(spark, folder))
    assert first[1:7] == (9, 2, 1, 5, "cc-by-nc,mit", "cc-by-nc,cc-by-nc-sa,mit")
    assert last[1:8] == (0, 0, None, None, "", "", 0)


def test_shard_manifest(spark, folder):
    _, second, last = rows = collect_sorted(queries.shard_manifest(spark, folder))
    assert second[1:4] == (26, zlib.crc32(LEAK.encode()), "rows") and last[1:3] == (
        1,
        0,
    )
    assert sorted(row[4:] for row in rows) == [(0, 0, None), (1, 0, None), (2, 0, None)]


def test_secret_report(spark, folder):
    _, second, last = collect_sorted(queries.secret_report(spark, folder))
    assert second[1:] == (
        1,
        0,
        1,
        sha256("assign:2:24,hex:8:24"),
        "assign:2:24,hex:8:24",
    )
    assert last[1:] == (0, 0, 0, sha256(""), "")


def test_token_digests(spark, folder):
    assert collect_sorted(queries.token_digests(spark, folder))[2][1:] == (
        0,
        sha256(""),
        sha256(""),
    )
    row = queries.with_token_digests(table(spark, [("a a",)], "text string")).first()
    assert row[-3:] == (2, sha256("264,264"), sha256("a a"))


def test_queries_on_embeddings_and_pages(spark, folder):
    assert collect_sorted(queries.neighbour_lists(spark, folder), "rank") == [
        (0, 1, 2, 3),
        (0, 2, 1, 2),
    ]
    expected_groups = [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
        (3, 0, 3, True),
    ]
    assert (
        collect_sorted(queries.embedding_groups(spark, folder), "vec_id")
        == expected_groups
    )
    expected_articles = [(0, "u", "𠀀 a\n\nb", 6), (1, None, "", 0)]
    assert (
        collect_sorted(queries.page_articles(spark, folder), "page_id")
        == expected_articles
    )


def test_each_stage_processes_injected_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    corpus_df = queries.read_corpus_table(spark, data_dir, "documents")
    text = max(corpus_df.collect(), key=lambda row: len(set(row.text.split()))).text
    injected_rows = [(1001, "1234 5678 !!!"), (1002, text), (1003, text + " End.")]
    injected_rows.append((1004, text[:300] + LEAK))
    docs_df = corpus_df.unionByName(table(spark, injected_rows, DOCUMENTS_SCHEMA))
    results = []
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == corpus_df.dtypes
        docs_df = stage_to_parquet(run_stage(spark, docs_df, data_dir), name)
        results.append(collect_sorted(docs_df))
    filtered_ids, deduped_ids, masked_ids, mixed_ids, tokenized_ids = (
        [row.doc_id for row in rows] for rows in results
    )

    assert filtered_ids == [*range(200), 1002, 1003, 1004]
    assert (
        deduped_ids[-2] < 1000
        and deduped_ids[-1] == 1004
        and 150 < len(deduped_ids) < 195
    )
    assert masked_ids == deduped_ids and results[2][-1].text.endswith(
        "é token=[REDACTED]"
    )
    assert all(row.n_chars == len(row.text) for row in results[2])
    assert set(results[3]) < set(results[2]) and len(set(mixed_ids)) < len(mixed_ids)
    assert tokenized_ids == mixed_ids
    assert [row.decoded_sha256 for row in results[4]] == [
        sha256(row.text) for row in results[3]
    ]


def test_pipeline_returns_no_rows_when_all_documents_are_filtered_out(spark, tmp_path):
    table(spark, [(1,), (None,)], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
