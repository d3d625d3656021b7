"""Compare text duplicate clusters with a brute-force reference, using synthetic near-duplicates."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pulsemend.llm.minhash import Sketcher, to_bitmaps, estimate_jaccard
from pulsemend.llm.text_duplicates import drop_text_duplicates, find_text_duplicates
from pulsemend.session import BROADCAST_BYTES_CONF, temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    reference_connected_components,
    documents,
    collect_sorted,
    table,
    with_colliding_columns,
    words,
)


def brute_force(texts, width):
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
        shingle_sets.append({tuple(tokens[start : start + width]) for start in starts})
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), component_ids[i], i == component_ids[i])
        for i in range(len(texts))
    ]


def apply_random_edits(tokens, num_edits, rng):
    edited = list(tokens)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


@pytest.mark.parametrize(
    ("width", "tile_rows", "broadcast"), [(2, 16, 0), (5, 1024, 2**25)]
)
def test_dense_clusters_chains_and_templates_match_brute_force(
    spark, width, tile_rows, broadcast
):
    rng = random.Random(7)
    dense_cluster = [
        apply_random_edits(words(150, 1), rng.randrange(14), rng) for _ in range(200)
    ]
    templated = [
        words(120, 2) + words(rng.randrange(14, 25), 100 + i) for i in range(80)
    ]
    chain = [words(200, 3)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 20 // width, rng))
    borderline = [
        words(n + width - 1, seed) for n, seed in [(80, 4), (100, 4), (79, 5), (99, 5)]
    ]
    long_docs = [
        words(20_000, 6) + words(n, seed) for seed, n in [(7, 100), (8, 100), (9, 9000)]
    ]
    texts = [
        " ".join(tokens)
        for tokens in dense_cluster + templated + chain + borderline + long_docs
    ]
    texts += [*EDGE_CASE_TEXTS, None, "", "SAME", "a b", "A\tb\n", "É é", "é é"]
    rng.shuffle(texts)
    with temporary_settings(spark, {BROADCAST_BYTES_CONF: broadcast}):
        actual = collect_sorted(
            find_text_duplicates(documents(spark, texts), width, tile_rows=tile_rows)
        )
    assert list(map(tuple, actual)) == brute_force(texts, width)


@pytest.mark.parametrize("similarity", [0.8, 0.95])
def test_odd_sketches_are_unbiased_with_no_false_negatives(similarity):
    sketcher, estimates = Sketcher(1, 0.8, seed=0), []
    for seed in range(300):
        tokens = words(200, seed)
        pair = sketcher.sketch(
            pa.array([" ".join(tokens), " ".join(tokens[: round(200 * similarity)])])
        )
        bitmaps, (left, right) = (
            to_bitmaps(pair.field("parity")),
            pair.field("bands").to_pylist(),
        )
        estimates.append(estimate_jaccard(bitmaps[0], bitmaps[1:])[0])
        assert set(left) & set(right)
    assert abs(np.mean(estimates) - similarity) < 0.005 and np.std(estimates) < 0.025
    assert min(estimates) > sketcher.least_estimate > 0.65


def test_deduplication_handles_duplicate_and_null_ids(spark):
    text_a = " ".join(words(50, 1))
    text_b = " ".join(words(50, 2))
    rows = [
        (3, text_a),
        (3, text_a),
        (4, text_a + " more"),
        (5, text_b),
        (6, None),
        (7, None),
    ]
    rows += [(None, text_b), (None, text_b), (8, None), (8, None)]
    deduped_df = drop_text_duplicates(
        with_colliding_columns(table(spark, rows, "doc_id bigint, text string"))
    )
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        3,
        5,
        6,
        7,
        8,
        None,
        None,
    ]
    assert_colliding_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_text_duplicates(documents(spark, [])).collect() == []
