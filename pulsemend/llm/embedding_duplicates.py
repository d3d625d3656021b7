"""Near-duplicate detection for embeddings by cosine similarity, using an inverted multi-index."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemend.functions.values import column_named
from pulsemend.llm.arrays import make_struct_array
from pulsemend.llm.components import connected_components, label_components
from pulsemend.llm.crowds import NO_CLUSTER, DenseClusters, find_dense_clusters
from pulsemend.llm.frames import (
    add_computed_columns,
    id_column,
    pack_columns,
    unpack_columns,
)
from pulsemend.llm.multi_index import InvertedMultiIndex, fit_multi_index
from pulsemend.llm.tiles import compare_tiles, assign_tiles
from pulsemend.llm.vectors import (
    is_valid_vector,
    to_matrix,
    normalize_and_resize,
    normalize_rows,
)
from pulsemend.operators.groups import join_group_statistics
from pulsemend.operators.shaping import aggregate
from pulsemend.session import stage_to_parquet

_BLOCKING_KEYS = ["label", "width", "cell", "crowd"]
_ASSIGNMENT_SCHEMA = "cells array<bigint>, crowd int, nearby array<int>"
_LINK_SCHEMA = "fingerprint string, n_links bigint, id bigint, component bigint"
# Target number of vectors per grid cell for the most frequent label.
_ROWS_PER_CELL = 64
_SAMPLES_PER_CODEWORD = 16


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.98,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = None,
    recall: float = 0.999,
    sample_rows: int = 32_768,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same ``label`` and a cosine similarity of at least ``threshold``.

    Adds three columns: ``n_links`` counts the other directly linked rows, ``component_id`` is the
    minimum id in the connected component, and ``kept`` is true if that is the row's own id.

    Identical vectors are first deduplicated into one weighted vector. The index is fitted on at
    most ``sample_rows`` vectors and applied to all of them. Each vector probes enough nearby cells
    to find a pair exactly at the threshold with probability ``recall``; closer pairs have higher
    recall. Every link is either verified in double precision or implied by both vectors being in
    the same dense cluster. Large cells are split into tiles of about ``tile_rows`` rows per side,
    which emit counts rather than pairs.

    A row is kept and never linked if its id or label is null, or its vector is null, empty, zero or
    contains a null or non-finite value. Vectors of different dimensions are never linked.
    Duplicate rows link to each other, and rows with the same id share a component. Empty input
    yields empty output. ``df`` is scanned three times, so it should be materialised.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must be above 0 and at most 1")
    id_col = id_column(key)
    vector_col = column_named(vector)
    label_col = F.lit(0) if label is None else column_named(label)
    hashes = [F.hex(F.xxhash64(F.lit(salt), label_col, vector_col)) for salt in (1, 2)]
    is_valid = id_col.isNotNull() & label_col.isNotNull() & is_valid_vector(vector_col)
    fingerprint = F.when(is_valid, F.concat_ws("-", *hashes))
    columns = {
        "id": id_col,
        "label": label_col,
        "vector": vector_col,
        "fingerprint": fingerprint,
    }
    valid_rows = df.filter(is_valid).select(
        *[expr.alias(name) for name, expr in columns.items()]
    )

    first_values = {name: F.first(name) for name in ("label", "vector")}
    weighted = aggregate(
        valid_rows, ["fingerprint"], id=F.min("id"), weight=F.count("*"), **first_values
    )
    deduped = stage_to_parquet(
        weighted.withColumn("width", F.size("vector")), "distinct-vectors"
    )
    index = _fit_index(deduped, threshold, recall, sample_rows, seed)
    indexed = stage_to_parquet(
        add_computed_columns(
            deduped,
            F.col("vector"),
            partial(_assign_vectors, *index),
            _ASSIGNMENT_SCHEMA,
        ),
        "cells",
    )
    tiled = assign_tiles(_build_candidate_blocks(indexed), _BLOCKING_KEYS, tile_rows)
    verified = compare_tiles(
        tiled, _BLOCKING_KEYS, partial(_verify_candidates, threshold), _LINK_SCHEMA
    )
    links = verified.unionByName(_link_within_clusters(indexed))
    links = stage_to_parquet(
        links.unionByName(_link_exact_duplicates(valid_rows, deduped)), "linked"
    )
    link_counts = aggregate(links, ["fingerprint"], n_links=F.sum("n_links"))

    with_counts = join_group_statistics(
        pack_columns(df, id=id_col, fingerprint=fingerprint),
        link_counts,
        ["fingerprint"],
    )
    component = F.coalesce("component", "id")
    outputs = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": component,
        "kept": component.eqNullSafe(F.col("id")),
    }
    return unpack_columns(
        with_counts.join(connected_components(links), "id", "left"), outputs
    )


def _fit_index(
    deduped: DataFrame, threshold: float, recall: float, sample_rows: int, seed: int
) -> tuple[InvertedMultiIndex, DenseClusters]:
    label_counts = aggregate(deduped, ["label"], n_rows=F.count("*"))
    total_rows, max_label_rows = label_counts.agg(
        F.sum("n_rows"), F.max("n_rows")
    ).first()
    sample, codebook_size = np.eye(2), 4
    if total_rows:
        sample_key = F.pmod(F.xxhash64(F.lit(seed), "fingerprint"), F.lit(total_rows))
        sampled = deduped.filter(sample_key < 2 * sample_rows + 64).orderBy(
            sample_key, "fingerprint"
        )
        sample = normalize_and_resize(
            sampled.limit(sample_rows).toArrow()["vector"].combine_chunks()
        )
        target_size = math.ceil(math.sqrt(max_label_rows / _ROWS_PER_CELL))
        codebook_size = max(
            codebook_size, min(target_size, len(sample) // _SAMPLES_PER_CODEWORD)
        )
    return fit_multi_index(
        sample, codebook_size, threshold, recall, seed
    ), find_dense_clusters(sample, threshold)


def _assign_vectors(
    grid: InvertedMultiIndex, crowds: DenseClusters, vectors: pa.Array
) -> pa.Array:
    unit_vectors = normalize_and_resize(vectors, grid.width)
    cluster_ids, nearby = crowds.place(unit_vectors)
    return make_struct_array(
        cells=grid.visits(unit_vectors), crowd=cluster_ids, nearby=nearby
    )


def _build_candidate_blocks(indexed: DataFrame) -> DataFrame:
    """Index each vector in its own cell and cluster; query other clusters in the cells it probes."""
    exploded_cells = F.posexplode(F.concat(F.slice("cells", 1, 1), "cells")).alias(
        "turn", "cell"
    )
    is_index_row = F.col("turn") == 0
    clusters = F.when(is_index_row, F.array("crowd")).otherwise(
        F.array_append("nearby", NO_CLUSTER)
    )
    return (
        indexed.select("*", exploded_cells)
        .withColumn("crowd", F.explode(clusters))
        .withColumn("host", is_index_row)
        .drop("turn", "nearby")
    )


def _link_within_clusters(indexed: DataFrame) -> DataFrame:
    """Link each member of a dense cluster to all the other members."""
    members = indexed.filter(F.col("crowd") != NO_CLUSTER)
    cluster_keys = ["label", "width", "crowd"]
    totals = aggregate(
        members, cluster_keys, total=F.sum("weight"), component=F.min("id")
    )
    n_links = (F.col("total") - F.col("weight")).alias("n_links")
    return join_group_statistics(members, totals, cluster_keys).select(
        "fingerprint", n_links, "id", "component"
    )


def _link_exact_duplicates(valid_rows: DataFrame, deduped: DataFrame) -> DataFrame:
    """Link identical vectors, emitting one count per fingerprint and one link per row."""
    duplicate_groups = deduped.filter(F.col("weight") > 1).withColumn(
        "component", F.col("id")
    )
    counts = duplicate_groups.select(
        "fingerprint", (F.col("weight") - 1).alias("n_links"), "id", "component"
    )
    row_ids = valid_rows.select("fingerprint", "id")
    canonical_ids = duplicate_groups.select("fingerprint", "component")
    links = join_group_statistics(row_ids, canonical_ids, ["fingerprint"], "inner")
    return counts.unionByName(links, allowMissingColumns=True)


def _verify_candidates(threshold: float, hosts: pa.Table, guests: pa.Table) -> pa.Table:
    """Return the partial ``n_links`` and minimum reachable id for each linked vector in a tile.

    ``hosts`` are the indexed vectors and ``guests`` the queries. A query counts every indexed
    vector it matches. An indexed vector counts a query only if it does not probe that query's
    primary cell, where it would count the link as a query itself. Each side thus counts it once.
    """
    cosines = (
        normalize_rows(to_matrix(hosts["vector"]))
        @ normalize_rows(to_matrix(guests["vector"])).T
    )
    self_match_idx = (
        pc.index_in(guests["fingerprint"], hosts["fingerprint"])
        .fill_null(-1)
        .to_numpy()
    )
    is_link = (cosines >= threshold) & (
        np.arange(hosts.num_rows)[:, None] != self_match_idx
    )

    query_cells, query_cell_idx = np.unique(
        pc.list_element(guests["cells"], 0), return_inverse=True
    )
    probes = hosts["cells"].combine_chunks()
    probe_rows = pc.list_parent_indices(probes).to_numpy()
    probe_cells = probes.flatten().to_numpy()
    is_query_cell = np.isin(probe_cells, query_cells)
    is_probed = np.zeros((hosts.num_rows, len(query_cells)), bool)
    is_probed[
        probe_rows[is_query_cell], query_cells.searchsorted(probe_cells[is_query_cell])
    ] = True
    index_counts = (is_link & ~is_probed[:, query_cell_idx]) @ guests[
        "weight"
    ].to_numpy()
    query_counts = hosts["weight"].to_numpy() @ is_link

    combined = pa.concat_tables([hosts, guests])
    ids, nodes = np.unique(combined["id"], return_inverse=True)
    index_rows, query_rows = np.nonzero(is_link)
    roots = label_components(
        len(ids), nodes[index_rows], nodes[hosts.num_rows + query_rows]
    )
    columns = {
        "fingerprint": combined["fingerprint"],
        "n_links": np.concatenate([index_counts, query_counts]),
        "id": combined["id"],
        "component": ids[roots[nodes]],
    }
    return pa.table(columns).filter(
        np.concatenate([is_link.any(axis=1), is_link.any(axis=0)])
    )
