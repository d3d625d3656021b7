"""Distributed connected components, without collecting edges to the driver."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemend.operators.groups import join_group_statistics
from pulsemend.operators.shaping import aggregate
from pulsemend.session import LARGE_GROUP_ROWS_CONF, limit, stage_to_parquet

EDGE_SCHEMA = "id bigint, component bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to the minimum id in its component, as ``component``. Roots are omitted.

    ``edges`` has the same two columns, with the endpoints in either order. In each iteration, a
    task contracts about ``spark.pulsemend.largeGroupRows`` edges into stars. Pointer jumping then
    redirects every edge to its root's parent, so paths shrink quickly. Edges are partitioned by
    their leaf node, so even a giant component does not cause skew.
    """
    edges_per_task = limit(edges.sparkSession, LARGE_GROUP_ROWS_CONF)
    while True:
        edges = stage_to_parquet(edges.select("id", "component"), "links")
        if (n_partitions := math.ceil(edges.count() / edges_per_task)) <= 1:
            # The edges fit in one partition, so no shuffle or convergence check is needed.
            return stage_to_parquet(
                edges.coalesce(1).mapInArrow(_contract_partition, EDGE_SCHEMA), "stars"
            )
        partitioned = edges.mapInArrow(_contract_batches, EDGE_SCHEMA).repartition(
            n_partitions, "id"
        )
        stars = stage_to_parquet(
            partitioned.mapInArrow(_contract_partition, EDGE_SCHEMA), "stars"
        )
        # Converged once no id points to two roots and no root points to another node.
        with_self_loops = stars.unionByName(
            stars.select(F.col("component").alias("id"), "component")
        )
        root_bounds = aggregate(
            with_self_loops, ["id"], least=F.min("component"), most=F.max("component")
        )
        unconverged = stage_to_parquet(
            root_bounds.filter(F.col("least") < F.col("most")), "unsettled"
        )
        if unconverged.isEmpty():
            return stage_to_parquet(stars.distinct(), "stars")
        root_updates = unconverged.select(F.col("id").alias("component"), "least")
        joined = join_group_statistics(stars, root_updates, ["component"])
        edges = joined.select("id", F.coalesce("least", "component").alias("component"))


def build_star_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Return edges that connect each non-root id directly to the minimum id in its component."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = ids[
        label_components(len(ids), endpoints[: len(left)], endpoints[len(left) :])
    ]
    return {"id": ids[ids != roots], "component": roots[ids != roots]}


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``0 .. n_nodes - 1`` with the smallest node in its component."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    return parent


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield pa.record_batch(
            build_star_edges(edges["id"].to_numpy(), edges["component"].to_numpy())
        )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract_partition(iter([batch]))
