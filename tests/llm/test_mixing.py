"""Tests for data mixing: per-source targets, balanced sampling and inclusion probabilities."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pulsemend.llm.mixing import run_flight_phase, mix, plan_mix
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    collect_sorted,
    table,
    with_colliding_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    balancing_vars = np.column_stack([rng.integers(0, 500, 30), np.ones(30)])
    probabilities = rng.random(30)
    samples = np.array(
        [run_flight_phase(probabilities, balancing_vars, rng) for _ in range(1500)]
    )
    assert np.allclose(samples @ balancing_vars, probabilities @ balancing_vars)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    assert np.abs(samples.mean(axis=0) - probabilities).max() < 0.05


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"B": 10, "a": 90, "b": 200, "é": 200, None: 500}
    rows = [(i, "w " * size, source) for i, (source, size) in enumerate(sizes.items())]
    plan_df = plan_mix(table(spark, rows, SCHEMA), [5, 2, 1], scale=1.5)
    targets = {row.source: row.target for row in plan_df.collect()}
    assert targets == {"B": 20, "a": 180, "b": 300, "é": 400, None: 600}


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_balances_word_and_document_counts_regardless_of_partitioning(
    spark, block_rows
):
    rng = random.Random(0)
    rows = [
        (i, "w\n" * int(rng.lognormvariate(3, 1)), rng.choice("aaabcd"))
        for i in range(2000)
    ]
    weights = {"a": 1, "b": 1, "c": 0.2}
    plan = collect_sorted(
        plan_mix(table(spark, rows, SCHEMA), weights, 0.5, block_rows=block_rows)
    )
    repartitioned_df = table(spark, rows[::-1], SCHEMA).repartition(3)
    assert (
        collect_sorted(plan_mix(repartitioned_df, weights, 0.5, block_rows=block_rows))
        == plan
    )

    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        target = source_rows[0].target
        size = source_rows[0].source_size
        assert target == pytest.approx(
            sum(r.size for r in plan) / 2 * weights.get(source, 0) / 2.2
        )
        assert (
            abs(sum(r.size * r.copies for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2
        )
        assert (
            abs(sum(r.copies for r in source_rows) - len(source_rows) * target / size)
            <= 2
        )
        assert {r.copies for r in source_rows} <= {
            int(target / size),
            int(target / size) + 1,
        }


def test_plans_and_samples_edge_case_and_duplicate_rows(spark):
    rows = [
        (None, None, None),
        (1, "", "empty"),
        (2, " \t", "a"),
        (3, "w " * 300_000, "a"),
    ]
    rows += [(4, "x\u00a0y z", "a")] * 3
    df = with_colliding_columns(table(spark, rows, SCHEMA))
    plan_df = plan_mix(df, [1], scale=5)
    mixed_df = mix(df, [1], scale=5)
    actual = Counter((row.doc_id, row.size, row.copies) for row in plan_df.collect())
    assert actual == {
        (None, 0, 0): 1,
        (1, 0, 0): 1,
        (2, 0, 2): 1,
        (3, 300_000, 2): 1,
        (4, 2, 2): 3,
    }
    assert Counter(row.doc_id for row in mixed_df.collect()) == {2: 2, 3: 2, 4: 6}
    assert_colliding_columns_preserved(plan_df, "size", "copies")
    assert_colliding_columns_preserved(mixed_df)


def test_empty_input_returns_no_rows(spark):
    assert mix(table(spark, [], SCHEMA), [1, 2]).collect() == []
