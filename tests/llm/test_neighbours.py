"""Tests for LSH forest nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from pulsemend.llm.neighbours import LSHForest, find_nearest_neighbours
from tests.llm.corpus import table, with_colliding_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def collect_neighbour_lists(result_df):
    neighbours_by_query = {}
    for row in sorted(result_df.collect()):
        neighbours_by_query.setdefault(row.query_id, []).append(
            (row.neighbour_id, row.score)
        )
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


@pytest.mark.parametrize(
    ("spread", "segment_rows"), [(0, 32_768), (1, 32_768), (0.3, 400)]
)
def test_meets_recall_target_across_vector_norms_and_segment_sizes(
    spark, spread, segment_rows
):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 24)) * rng.lognormal(0, spread, (3000, 1))
    df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 20, segment_rows=segment_rows
    )
    neighbours_by_query = collect_neighbour_lists(result_df)
    hits = 0
    assert list(neighbours_by_query) == list(range(0, 3000, 20))
    for query_id, neighbours in neighbours_by_query.items():
        ids, scores = map(list, zip(*neighbours))
        exact_scores = vectors @ vectors[query_id]
        exact_scores[query_id] = -np.inf
        assert len(set(ids)) == 20 and scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(exact_scores[ids], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:20]))
    assert hits / (20 * len(neighbours_by_query)) >= 0.95


def test_finds_clustered_neighbours_without_full_scan(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.standard_normal((200, 32)), 25, axis=0)
    vectors += 0.2 * rng.standard_normal(vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    scored_counts, einsum = [], np.einsum
    monkeypatch.setattr(
        np, "einsum", lambda *args: scored_counts.append(len(args[1])) or einsum(*args)
    )
    ids = np.arange(5000)
    neighbours = LSHForest(ids, vectors, 64, 0).search(
        ids[::100], vectors[::100], 10, 0.95
    )
    same_cluster = (
        neighbours["query_id"].to_numpy() // 25
        == neighbours["neighbour_id"].to_numpy() // 25
    )
    assert same_cluster.all() and sum(scored_counts) < 0.02 * 50 * 5000


def test_handles_invalid_vectors_ties_and_duplicate_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [1.0, -inf]]
    rows = [(20 + i, vector) for i, vector in enumerate(invalid_vectors)] + [
        (None, [9.0, 0.0])
    ]
    rows += [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [7.0, 0.0]),
    ]
    rows += [(4, [-1.0, 0.0]), (6, [1.0, 1.0, 1.0])]
    rows = with_colliding_columns(table(spark, rows, VECTORS_SCHEMA))
    neighbours_by_query = collect_neighbour_lists(
        find_nearest_neighbours(rows, rows, 20)
    )
    assert set(neighbours_by_query) == {0, 3, 4, 5}
    assert neighbours_by_query[0] == [(3, 2.0), (5, 2.0), (4, -1.0)]


def test_identical_vectors_break_ties_by_smallest_id(spark):
    df = table(spark, [(i, [0.3, 0.7, -0.1]) for i in range(600)], VECTORS_SCHEMA)
    neighbours_by_query = collect_neighbour_lists(
        find_nearest_neighbours(df, df.filter("vec_id = 1"), 3, segment_rows=100)
    )
    assert [neighbour_id for neighbour_id, _ in neighbours_by_query[1]] == [0, 2, 3]


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    for vectors_df, queries_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert find_nearest_neighbours(vectors_df, queries_df, 2).collect() == []
