"""Tests for near-duplicate embedding detection against a brute-force reference."""

from dataclasses import replace

import numpy as np
import pytest

from pulsemend.llm.crowds import NO_CLUSTER, find_dense_clusters
from pulsemend.llm.embedding_duplicates import find_embedding_duplicates
from pulsemend.llm.multi_index import fit_multi_index
from pulsemend.llm.vectors import normalize_rows
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    assert_colliding_columns_preserved,
    reference_connected_components,
    collect_sorted,
    table,
    with_colliding_columns,
)


def rotate_vectors(unit_vectors, cosine, rng):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_cells_are_probed_nearest_first():
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((300, 9)))
    index = fit_multi_index(unit_vectors, 6, 0.98, 0.9, seed=0)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    for slack in (0.0, 0.5, 99.0):
        for vector, cells in zip(
            unit_vectors, replace(index, slack=slack).visits(unit_vectors).to_pylist()
        ):
            distances = np.square(centroids - vector).sum(axis=1)
            expected = np.argsort(distances)[
                : (distances <= distances.min() + slack).sum()
            ]
            assert cells == expected.tolist()


def test_dense_cluster_is_detected_and_probed_only_by_nearby_non_members():
    rng = np.random.default_rng(3)
    background = normalize_rows(rng.standard_normal((2000, 32)))
    duplicates, boundary = (
        rotate_vectors(np.repeat(background[:1], 1000, axis=0), c, rng)
        for c in (0.998, 0.97)
    )
    clusters = find_dense_clusters(
        rng.permutation(np.vstack([background, duplicates])), 0.98
    )
    cases = [
        (duplicates, 0, []),
        (boundary, NO_CLUSTER, [0]),
        (background[1:], NO_CLUSTER, []),
    ]
    for unit_vectors, expected_cluster, expected_nearby in cases:
        assigned, nearby = clusters.place(unit_vectors)
        assert set(assigned) == {expected_cluster} and nearby.to_pylist() == [
            expected_nearby
        ] * len(unit_vectors)


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(rng.standard_normal((4000, 64)))
    rotated = [
        rotate_vectors(unit_vectors[:3000], 0.9801, rng),
        rotate_vectors(unit_vectors[3000:], 0.9799, rng),
    ]
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(np.vstack([unit_vectors, *rotated]).tolist())
    ]
    actual = collect_sorted(
        find_embedding_duplicates(table(spark, rows, EMBEDDINGS_SCHEMA)), "vec_id"
    )
    assert np.mean([row.n_links for row in actual[:3000]]) >= 0.995
    assert not any(row.n_links for row in actual[3000:4000])


@pytest.mark.parametrize("tile_rows", [64, 1024])
def test_clusters_chains_and_exact_duplicates_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(2)
    background = normalize_rows(rng.standard_normal((300, 32)))
    cluster = rotate_vectors(
        np.repeat(background[:1], 700, axis=0), rng.uniform(0.985, 1, (700, 1)), rng
    )
    dense_cluster = rotate_vectors(np.repeat(background[2:3], 600, axis=0), 0.999, rng)
    chain = [background[1:2]]
    for _ in range(30):
        chain.append(rotate_vectors(chain[-1], 0.988, rng))
    vectors = np.vstack(
        [
            background,
            cluster,
            dense_cluster,
            *chain,
            3 * background[:20],
            cluster[:50],
            dense_cluster[:9],
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    df = table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )
    actual = collect_sorted(
        find_embedding_duplicates(df, label="label", tile_rows=tile_rows), "vec_id"
    )

    unit_vectors = normalize_rows(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    expected = reference_connected_components(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency))
    )
    assert [row.n_links for row in actual] == (adjacency.sum(axis=1) - 1).tolist()
    assert {row.vec_id: row.component_id for row in actual} == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_edge_case_rows_stay_unlinked_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (None, [1.0, 0.0], 0)]
    rows += [(22, [1.0, 0.0, 0.0], 0), (23, [1.0], 0), (24, [1.0, 0.0], 1)]
    rows += [(31, [1.0, 0.0], 0), (31, [1.0, 0.0], 0), (30, [2.0, 0.0], 0)]
    result_df = find_embedding_duplicates(
        with_colliding_columns(table(spark, rows, EMBEDDINGS_SCHEMA)), label="label"
    )
    actual = [
        tuple(row)
        for row in result_df["vec_id", "n_links", "component_id", "kept"].collect()
    ]
    expected = [(i, 0, i, True) for i, _, _ in rows[:-3]]
    expected += [(31, 2, 30, False), (31, 2, 30, False), (30, 2, 30, True)]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert_colliding_columns_preserved(result_df, "kept")


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(
            table(spark, [], EMBEDDINGS_SCHEMA), label="label"
        ).collect()
        == []
    )
