"""Near-duplicate text detection using MinHash LSH, odd sketches and exact Jaccard verification.

Texts with identical shingle sets are collapsed first. The rest are candidates if they share an LSH
bucket, that is, all the MinHash values of one band. Candidates are screened by their odd sketches,
and only those that pass are joined to their texts and verified on their full shingle sets.

A bucket may hold a large share of the corpus, so its pairs are never materialized. The first pass
compares each member only with the bucket's leader (its smallest id), which links most duplicates.
The second compares every member outside the bucket's largest component with all members, in tiles.
The skipped pairs are already connected, so the components are the same as if all candidate pairs
had been compared.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemend.llm.arrays import offsets
from pulsemend.llm.buckets import get_bucket_members
from pulsemend.llm.components import EDGE_SCHEMA, connected_components
from pulsemend.llm.frames import (
    ROW_COLUMN,
    add_computed_columns,
    id_column,
    pack_and_join,
    text_column,
)
from pulsemend.llm.minhash import SKETCH_SCHEMA, Sketcher, to_bitmaps, estimate_jaccard
from pulsemend.llm.tiles import compare_tiles, assign_tiles
from pulsemend.operators.groups import join_group_statistics, broadcast_if_small
from pulsemend.operators.shaping import aggregate
from pulsemend.session import stage_to_parquet

_CANDIDATE_SCHEMA = (
    "home bigint, id bigint, component bigint, host boolean, n_shingles bigint"
)
# When sizing tiles, a text counts as one row per this many shingles.
_SHINGLES_PER_ROW = 1024


def find_text_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link documents whose word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``key``; ``n_shingles``, the size of its shingle set;
    ``component_id``, the smallest id in its connected component; and ``kept``, whether that is the
    row's own id. No pair below the threshold is linked, and the false negative rate at the
    threshold is 1 in 100,000. ``tile_rows`` bounds the number of texts on each side of a tile.

    Full texts are compared, and other columns are ignored. Rows with a null id, a null text or no
    words are never linked and are kept. Rows with the same id share a component. Empty input gives
    empty output. ``documents`` is scanned twice, so it should be materialized.
    """
    sketcher = Sketcher(shingle_words, threshold, seed)
    texts_df = documents.select(
        id_column(key).alias("id"), text_column(text).alias("text")
    )
    sketches_df = add_computed_columns(
        texts_df, F.col("text"), sketcher.sketch, SKETCH_SCHEMA
    ).drop("text")
    sketches_df = stage_to_parquet(sketches_df, "sketches")
    valid_df = sketches_df.filter(F.isnotnull("id") & (F.col("n_shingles") > 0))
    collapsed_df = stage_to_parquet(_collapse_exact_duplicates(valid_df), "classes")
    exact_edges_df = collapsed_df.filter(F.isnotnull("component")).select(
        "id", "component"
    )

    members_df = stage_to_parquet(
        get_bucket_members(collapsed_df, tile_rows), "buckets"
    )
    exact_threshold = Fraction(threshold).limit_denominator()
    verifier = _CandidateVerifier(
        members_df, valid_df, texts_df, sketcher, exact_threshold, tile_rows
    )
    initial_components_df = connected_components(
        verifier.links(_build_leader_blocks(members_df))
    )
    extra_edges_df = verifier.links(
        _build_unmatched_blocks(members_df, initial_components_df)
    )
    components_df = connected_components(
        initial_components_df.unionByName(extra_edges_df).unionByName(exact_edges_df)
    )

    component = F.coalesce("component", "id")
    return sketches_df.join(components_df, "id", "left").select(
        F.col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_text_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping one full row per group found by ``find_text_duplicates``.

    The row with the smallest id is kept, with ties broken by the text that sorts first.
    """
    groups_df = find_text_duplicates(documents, shingle_words, threshold, key, text)
    groups_df = groups_df.toDF("id", "n_shingles", "component", "kept").filter(
        F.isnotnull("id")
    )
    id_stats_df = aggregate(
        groups_df, ["id"], kept=F.every("kept"), n_rows=F.count("*")
    )
    duplicates_df = stage_to_parquet(
        id_stats_df.filter(~F.col("kept") | (F.col("n_rows") > 1)), "duplicates"
    )
    flagged_df = pack_and_join(documents, duplicates_df, id=id_column(key))
    deduplicated_df = flagged_df.filter(F.isnull("kept")).select(ROW_COLUMN)
    if not duplicates_df.filter("kept").isEmpty():
        canonical_row = F.min_by(ROW_COLUMN, F.struct(F.col(ROW_COLUMN)[text]))
        deduplicated_df = deduplicated_df.unionByName(
            aggregate(
                flagged_df.filter("kept"), ["id"], **{ROW_COLUMN: canonical_row}
            ).select(ROW_COLUMN)
        )
    return deduplicated_df.select(f"{ROW_COLUMN}.*")


def _collapse_exact_duplicates(sketches_df: DataFrame) -> DataFrame:
    """Keep ``bands`` for the smallest id per fingerprint; set the others' ``component`` to it."""
    id_ranges_df = aggregate(
        sketches_df, ["fingerprint"], first=F.min("id"), last=F.max("id")
    )
    canonical_ids_df = id_ranges_df.filter(F.col("first") < F.col("last")).drop("last")
    is_duplicate = F.coalesce(F.col("first") < F.col("id"), F.lit(False))
    return join_group_statistics(sketches_df, canonical_ids_df, ["fingerprint"]).select(
        "id",
        F.when(is_duplicate, F.col("first")).alias("component"),
        F.when(~is_duplicate, F.col("bands")).alias("bands"),
    )


def _build_leader_blocks(members_df: DataFrame) -> DataFrame:
    """Build blocks that compare each leader with the other members of all the buckets it leads."""
    leader_id = F.col("leader")
    member_id = F.col("id")
    block_columns = {
        "bucket": leader_id,
        "home": leader_id,
        "component": member_id,
        "host": member_id == leader_id,
    }
    return (
        members_df.select(leader_id, member_id)
        .distinct()
        .withColumns(block_columns)
        .drop("leader")
    )


def _build_unmatched_blocks(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Build blocks that compare a bucket's members with those outside its largest component."""
    labeled_df = members_df.join(components_df, "id", "left")
    labeled_df = labeled_df.select(
        "bucket", "id", F.coalesce("component", "id").alias("component")
    )
    component_sizes_df = aggregate(
        labeled_df, ["bucket", "component"], n_members=F.count("*")
    )
    largest_component = F.max_by(
        "component", F.struct("n_members", -F.col("component"))
    )
    min_component_id = F.min("component")
    buckets_df = aggregate(
        component_sizes_df,
        ["bucket"],
        largest=largest_component,
        home=min_component_id,
        n=F.count("*"),
    )
    unresolved_df = join_group_statistics(
        labeled_df, buckets_df.filter(F.col("n") > 1).drop("n"), ["bucket"], "inner"
    )
    sides = F.array_distinct(
        F.array(F.lit(False), F.col("component") != F.col("largest"))
    )
    return unresolved_df.withColumn("host", F.explode(sides)).drop("largest")


class _CandidateVerifier:
    """Screens and verifies candidates using the staged sketches and texts of bucket members."""

    def __init__(
        self,
        members_df: DataFrame,
        sketches_df: DataFrame,
        texts_df: DataFrame,
        sketcher: Sketcher,
        threshold: Fraction,
        tile_rows: int,
    ) -> None:
        member_ids_df = broadcast_if_small(
            stage_to_parquet(members_df.select("id").distinct(), "members")
        )

        def stage_member_rows(df: DataFrame, stage_name: str) -> DataFrame:
            # If this join shuffles, deduplication reuses its partitioning without a second shuffle.
            return stage_to_parquet(
                df.join(member_ids_df, "id", "left_semi").distinct(), stage_name
            )

        self._sketches = stage_member_rows(
            sketches_df.select("id", "n_shingles", "parity"), "odd-sketches"
        )
        self._texts = stage_member_rows(texts_df, "texts")
        self._screen = partial(_screen, sketcher)
        self._confirm = partial(_confirm, sketcher, threshold)
        self._tile_rows = tile_rows

    def links(self, candidates_df: DataFrame) -> DataFrame:
        """Return edges between the components of similar host and guest rows in each ``bucket``.

        Candidates that pass screening are regrouped by ``home``, a key that overlapping buckets
        share, so each text is shuffled about once rather than once per band.
        """
        tiled_df = assign_tiles(
            stage_to_parquet(candidates_df, "seats"), ["bucket"], self._tile_rows
        )
        with_sketches_df = tiled_df.join(self._sketches, "id")
        screened_df = compare_tiles(
            with_sketches_df, ["bucket"], self._screen, _CANDIDATE_SCHEMA
        ).distinct()
        tiled_df = assign_tiles(
            stage_to_parquet(screened_df, "screened"),
            ["home"],
            self._tile_rows,
            _text_row_weight(),
        )
        with_texts_df = tiled_df.join(self._sketches.drop("n_shingles"), "id").join(
            self._texts, "id"
        )
        return compare_tiles(with_texts_df, ["home"], self._confirm, EDGE_SCHEMA)


def _text_row_weight() -> Column:
    return F.ceil(F.col("n_shingles") / _SHINGLES_PER_ROW)


def _screen(sketcher: Sketcher, hosts: pa.Table, guests: pa.Table) -> pa.Table:
    """Return rows that have a similar odd sketch on the other side, in a different component."""
    host_bitmaps = to_bitmaps(hosts["parity"])
    guest_bitmaps = to_bitmaps(guests["parity"])
    is_candidate = np.stack(
        [
            estimate_jaccard(bitmap, guest_bitmaps) >= sketcher.least_estimate
            for bitmap in host_bitmaps
        ]
    )
    is_candidate &= (
        hosts["component"].to_numpy()[:, None] != guests["component"].to_numpy()
    )
    has_candidate = np.concatenate([is_candidate.any(axis=1), is_candidate.any(axis=0)])
    screened = pa.concat_tables([hosts, guests]).filter(has_candidate)
    return screened.select(["home", "id", "component", "host", "n_shingles"])


def _confirm(
    sketcher: Sketcher, threshold: Fraction, hosts: pa.Table, guests: pa.Table
) -> pa.Table:
    """Merge the components of host-guest pairs whose exact Jaccard similarity meets the threshold."""
    tile = pa.concat_tables([hosts, guests])
    bitmaps = to_bitmaps(tile["parity"])
    initial_components = tile["component"].to_numpy()
    shingle_sets = [
        sketcher.shingles(text)
        for text in tile["text"].cast(pa.large_binary()).to_pylist()
    ]
    sizes = np.array(list(map(len, shingle_sets)))
    components = initial_components.copy()
    n_hosts = hosts.num_rows

    for host in np.flatnonzero(sizes[:n_hosts]):
        unconnected = np.flatnonzero((components != components[host]) & (sizes > 0))
        unconnected = unconnected[unconnected >= n_hosts]
        candidates = unconnected[
            estimate_jaccard(bitmaps[host], bitmaps[unconnected])
            >= sketcher.least_estimate
        ]
        if not len(candidates):
            continue
        guest_shingles = np.concatenate([shingle_sets[guest] for guest in candidates])
        is_shared = (
            shingle_sets[host].take(
                shingle_sets[host].searchsorted(guest_shingles), mode="clip"
            )
            == guest_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union_sizes = sizes[host] + sizes[candidates] - intersection_sizes
        matches = candidates[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]
        matched_components = np.append(components[matches], components[host])
        components[np.isin(components, matched_components)] = matched_components.min()
    return pa.table({"id": initial_components, "component": components}).filter(
        initial_components != components
    )
