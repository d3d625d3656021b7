"""Tests for exact shard sizes and uniform, deterministic shuffling."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulsemend.llm.sharding import (
    sample_communication_matrix,
    multivariate_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from pulsemend.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    table,
    with_colliding_columns,
)


def expected_shard_positions(n_rows, n_shards):
    return sorted((i % n_shards, i // n_shards) for i in range(n_rows))


@pytest.mark.parametrize(("total", "shards"), [(0, 8), (3, 8), (1003, 8), (50, 1)])
def test_shard_sizes_are_exact_and_slots_are_contiguous(spark, total, shards):
    actual = shuffle_into_shards(spark.range(total), shards, "id").collect()
    assert sorted(row.id for row in actual) == list(range(total))
    assert [(row.shard, row.slot) for row in actual] == expected_shard_positions(
        total, shards
    )


def test_shuffle_is_uniform_and_depends_only_on_keys_and_seed(spark):
    def collect_shuffled_ids(df, seed):
        return [row.id for row in shuffle_into_shards(df, 7, "id", seed).collect()]

    baseline = collect_shuffled_ids(spark.range(7000), 0)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 23}):
        assert collect_shuffled_ids(spark.range(6999, -1, -1, 3), 0) == baseline
    assert collect_shuffled_ids(spark.range(7000), 1) != baseline
    bin_counts = np.histogram2d(baseline, range(7000), bins=14)[0]
    assert 110 < ((bin_counts - bin_counts.mean()) ** 2 / bin_counts.mean()).sum() < 240


def test_samples_follow_hypergeometric_distribution(spark):
    group_sizes = F.lit([6, 3, 11]).cast("array<bigint>")
    sample_col = multivariate_hypergeometric(
        group_sizes, F.lit(8).cast("bigint"), F.col("id")
    )
    counts = Counter(
        tuple(row[0]) for row in spark.range(20_000).select(sample_col).collect()
    )
    for outcome, count in counts.items():
        expected = (
            20_000 * math.prod(map(math.comb, [6, 3, 11], outcome)) / math.comb(20, 8)
        )
        assert sum(outcome) == 8 and abs(count - expected) < 5 * math.sqrt(expected) + 2


def test_communication_matrix_has_exact_marginals_for_billions_of_rows(spark):
    sizes = {0: 3_000_000_000, 2: 1, 3: 2_000_000_004, 7: 50}
    sizes_df = table(spark, sizes.items(), "partition bigint, n_rows bigint")
    partition_totals = Counter()
    shard_totals = Counter()
    for entry in sample_communication_matrix(sizes_df, 3, 3, seed=0).collect():
        partition_totals[entry.partition] += entry.n_rows
        shard_totals[entry.shard] += entry.n_rows
    assert partition_totals == sizes and shard_totals == dict.fromkeys(
        range(3), 1_666_666_685
    )


def test_null_and_duplicate_keys_get_distinct_slots(spark):
    rows = (
        [(None, text) for text in EDGE_CASE_TEXTS]
        + [(1, "same")] * 30
        + [(2, "long " * 200_000)]
    )
    actual = shuffle_into_shards(
        table(spark, rows, "doc_id bigint, text string"), 4
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert [(row.shard, row.slot) for row in actual] == expected_shard_positions(
        len(rows), 4
    )


def test_preserves_colliding_columns_and_uses_no_python_udfs(spark):
    result_df = shuffle_into_shards(
        with_colliding_columns(documents(spark, ["a", "b"])), 2
    )
    assert_colliding_columns_preserved(result_df, "shard")
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(spark.range(100), str(tmp_path / "out"), 2, "id")
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(50))
