"""Tests for LSH band bucketing against a pure-Python grouping."""

from collections import defaultdict

import pytest

from pulsemend.llm.buckets import get_bucket_members, crowded_bands
from tests.llm.corpus import table

BANDS_SCHEMA = "id bigint, bands array<bigint>"
# Two hot band keys cover the same third of the rows. Each row also has a key that pairs
# consecutive IDs and a key unique to that row.
ROWS = [(i, [-1, -2] * (i % 3 == 0) + [i // 2, 10_000 + i]) for i in range(901)] + [
    (901, None)
]


def group_pairs(pairs):
    groups = defaultdict(set)
    for key, member in pairs:
        groups[key].add(member)
    return groups


@pytest.mark.parametrize("crowd", [1, 64, 10**6])
def test_buckets_are_independent_of_hot_key_threshold(spark, crowd):
    members = get_bucket_members(table(spark, ROWS, BANDS_SCHEMA), crowd).collect()
    buckets = group_pairs((row.bucket, row.id) for row in members)
    ids_by_band = group_pairs((band, i) for i, bands in ROWS for band in bands or [])
    expected = {tuple(sorted(ids)) for ids in ids_by_band.values() if len(ids) > 1}
    assert sorted(tuple(sorted(ids)) for ids in buckets.values()) == sorted(expected)
    assert len(members) == sum(map(len, expected))
    assert all(row.leader == min(buckets[row.bucket]) for row in members)


@pytest.mark.parametrize(("crowd", "most"), [(64, 1000), (1, 10)])
def test_detects_hottest_band_keys_within_limit(spark, crowd, most):
    hot_bands = crowded_bands(table(spark, ROWS, BANDS_SCHEMA), crowd, most).collect()
    assert sorted(row.band for row in hot_bands) == [-2, -1]
