"""Compare the skew-aware group operators with pure Python reference implementations."""

import math
import random
from itertools import accumulate, groupby, repeat

import pytest
from pyspark.sql import functions as F

from pulsemend.operators import ordering, quantiles
from pulsemend.operators.groups import join_group_statistics, apply_by_group_size
from pulsemend.operators.shaping import latest
from pulsemend.session import (
    BROADCAST_BYTES_CONF,
    LARGE_GROUP_ROWS_CONF,
    temporary_settings,
)
from tests.support import make_df, get_physical_plan, values

SCHEMA = "row_index bigint, key string, x double, weight bigint"
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="module")
def table():
    """Build skewed data with a hot key (half the rows), a null key and a key with all-null ``x``."""
    rng = random.Random(3)
    keys = (
        ["hot"] * 200 + [None] * 120 + ["warm"] * 60 + ["blank"] * 9 + list("aabcccd")
    )
    rng.shuffle(keys)

    def generate_value(i, key):
        if key == "blank" or i < 90 or 200 < i < 330:
            return None
        clustered_value = 70 + rng.random() / 100
        return rng.choice(
            [0.0, -0.0, rng.gauss(0, 1e-6), clustered_value, rng.gauss(0, 1e9)]
        )

    return [
        {
            "row_index": i,
            "key": key,
            "x": generate_value(i, key),
            "weight": rng.randrange(-2, 5),
        }
        for i, key in enumerate(keys)
    ]


@pytest.fixture
def rows(spark, table):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield make_df(spark, SCHEMA, table)


def group_by_key(table):
    sorted_rows = sorted(table, key=lambda row: repr(row["key"]))
    return [list(group) for _, group in groupby(sorted_rows, lambda row: row["key"])]


def scan_groups(table, scan_fn):
    return {
        r["row_index"]: y
        for group in group_by_key(table)
        for r, y in zip(group, scan_fn(group))
    }


def test_only_oversized_groups_use_large_group_path(spark, rows):
    def make_tagger(path):
        return lambda df: df.withColumn("path", F.lit(path))

    with temporary_settings(spark, {LARGE_GROUP_ROWS_CONF: 60}):
        routed_df = apply_by_group_size(
            rows, ["key"], make_tagger("small"), make_tagger("large")
        )
    assert routed_df.count() == rows.count()
    assert set(values(routed_df.filter("path = 'large'"), "key")) == {"hot", None}
    assert not {"hot", None} & set(values(routed_df.filter("path = 'small'"), "key"))


def test_hot_key_is_split_across_blocks(rows):
    blocks_df = ordering.with_ordered_blocks(rows, ["key", "row_index"])
    assert max(values(blocks_df.groupBy(ordering.BLOCK_COLUMN).count(), "count")) < 100


@pytest.mark.parametrize(("allowed", "broadcast"), [(10_000, True), (100, False)])
def test_statistics_are_broadcast_only_below_size_threshold(
    spark, rows, allowed, broadcast
):
    with temporary_settings(
        spark, {BROADCAST_BYTES_CONF: allowed, **NO_AUTO_BROADCAST_CONF}
    ):
        joined_df = join_group_statistics(rows, rows.groupBy("key").count(), ["key"])
        assert set(values(joined_df.filter("key is null"), "count")) == {120}
        assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast


def test_hot_keys_use_broadcast_join_when_full_statistics_exceed_threshold(
    spark, rows, table
):
    with temporary_settings(
        spark,
        {BROADCAST_BYTES_CONF: 50, LARGE_GROUP_ROWS_CONF: 60, **NO_AUTO_BROADCAST_CONF},
    ):
        joined_df = join_group_statistics(rows, rows.groupBy("key").count(), ["key"])
        group_sizes = scan_groups(table, lambda group: repeat(len(group)))
        assert dict(values(joined_df, "row_index", "count")) == group_sizes
        assert "SortMergeJoin" in get_physical_plan(
            joined_df
        ) and "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_latest_returns_entire_row_including_nulls(rows, table):
    actual = values(latest(rows, ["key"], ["row_index"]))
    assert actual == sorted(tuple(group[-1].values()) for group in group_by_key(table))


def test_row_number_within_groups(rows, table, either_path):
    numbered_df = ordering.with_row_number(rows, ["key"], ["row_index"], "n")
    expected = scan_groups(table, lambda group: range(1, len(group) + 1))
    assert dict(values(numbered_df, "row_index", "n")) == expected


def test_global_row_number_returns_sorted_rows(rows, table):
    numbered_rows = ordering.with_row_number(
        rows, [], ["weight", "row_index"], "n"
    ).collect()
    assert [row.n for row in numbered_rows] == list(range(1, len(table) + 1))
    assert [(row.weight, row.row_index) for row in numbered_rows] == sorted(
        (row["weight"], row["row_index"]) for row in table
    )


def test_ties_share_a_rank(rows, table, either_path):
    def compute_ranks(group):
        return [
            1 + sum(other["weight"] < row["weight"] for other in group) for row in group
        ]

    ranked_df = ordering.with_rank(rows, ["key"], ["weight"], "rank")
    assert dict(values(ranked_df, "row_index", "rank")) == scan_groups(
        table, compute_ranks
    )


def test_running_totals(rows, table, either_path):
    totals_df = ordering.with_running_totals(
        rows, ["key"], ["row_index"], {"total": "weight"}
    )
    expected = scan_groups(
        table, lambda group: accumulate(row["weight"] for row in group)
    )
    assert dict(values(totals_df, "row_index", "total")) == expected


@pytest.mark.parametrize("or_first", [False, True])
def test_previous_values_forward_fill_across_all_null_blocks(
    rows, table, either_path, or_first
):
    def iter_previous_values(group):
        non_null_values = [row["x"] for row in group if row["x"] is not None]
        last_value = non_null_values[0] if non_null_values and or_first else None
        for row in group:
            yield last_value
            last_value = last_value if row["x"] is None else row["x"]

    actual_df = ordering.with_previous_values(
        rows, ["key"], ["row_index"], {"before": "x"}, or_first
    )
    assert dict(values(actual_df, "row_index", "before")) == scan_groups(
        table, iter_previous_values
    )


def exact_percentile(group, percent):
    sorted_values = sorted(row["x"] for row in group if row["x"] is not None)
    return (
        sorted_values[math.ceil(len(sorted_values) * percent / 100) - 1]
        if sorted_values
        else None
    )


def test_exact_quantiles_match_nearest_rank_reference(rows, table, either_path):
    percentiles = {f"p{percent}": percent for percent in (1, 7, 25, 50, 75, 95, 100)}
    actual_df = quantiles.exact_quantiles(
        rows, ["key"], ["x"], percentiles, n=F.count("*")
    )
    assert {key: stats for key, *stats in values(actual_df)} == {
        group[0]["key"]: [
            len(group),
            *[exact_percentile(group, p) for p in percentiles.values()],
        ]
        for group in group_by_key(table)
    }


def test_exact_quantiles_without_grouping_keys(rows, table, either_path):
    actual_df = quantiles.exact_quantiles(rows, [], ["x"])
    assert values(actual_df) == [
        (exact_percentile(table, 25), exact_percentile(table, 75))
    ]


def test_histogram_quantiles_are_accurate_to_one_bucket(rows, table):
    null_column_df = rows.withColumn("none", F.lit(None))
    actual = quantiles.compute_histogram_quantiles(
        null_column_df, ["x", "none"], {"p": 80}
    )
    assert actual == {"x": {"p": pytest.approx(exact_percentile(table, 80), rel=0.01)}}
