"""Tests for tiling and connected components, which distribute skewed groups and large components."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from pulsemend.llm.components import EDGE_SCHEMA, connected_components
from pulsemend.llm.frames import iter_slices
from pulsemend.llm.tiles import assign_tiles
from pulsemend.session import LARGE_GROUP_ROWS_CONF, temporary_settings
from tests.llm.corpus import reference_connected_components, table


def test_tiles_are_bounded_and_cover_each_pair_exactly_once(spark):
    rows = [("hot", i, i < 200) for i in range(500)] + [
        (None, 1, True),
        (None, 2, False),
    ]
    tiled_df = assign_tiles(
        table(spark, rows, "group string, id bigint, host boolean"), ["group"], 50
    )
    tiles = {}
    for row in tiled_df.collect():
        tiles.setdefault((row.group, row.tile), ([], []))[row.host].append(row.id)
    pair_counts = Counter(
        (key[0], i, j)
        for key, (left, right) in tiles.items()
        for i in left
        for j in right
    )
    assert set(pair_counts.values()) == {1} and len(pair_counts) == 200 * 300 + 1
    assert max(len(side) for sides in tiles.values() for side in sides) < 80


@pytest.mark.parametrize("links_per_task", [60, 250_000])
def test_components_of_path_star_and_random_graphs_match_reference(
    spark, links_per_task
):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, i) for i in range(200, 300)),
        (7, 7),
        (-5, 998),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    with temporary_settings(spark, {LARGE_GROUP_ROWS_CONF: links_per_task}):
        actual = connected_components(table(spark, edges * 2, EDGE_SCHEMA)).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, actual)) == sorted(
        (i, c) for i, c in expected.items() if i != c
    )


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(table(spark, [], EDGE_SCHEMA)).collect() == []


def test_slices_cover_all_rows_and_isolate_oversized_value():
    values = pa.array(["a", None, "b" * 3_000_000, "c", "d"])
    assert [(part.start, part.stop) for part in iter_slices(values)] == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]
