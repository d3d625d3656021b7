"""Approximate nearest neighbour search by inner product, using an LSH forest.

Each tree hashes every vector to 64 random-hyperplane bits and keeps the hashes sorted, so vectors
that share a prefix form a contiguous range. A query starts at its longest matching prefix, then
shortens the prefix one bit at a time across all trees, scoring the new candidates. It stops once
a vector as good as its k-th best would have been found with the target recall probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemend.functions.values import column_named
from pulsemend.llm.arrays import offsets, ranges, run_starts, sorted_distinct
from pulsemend.llm.frames import id_column
from pulsemend.llm.tiles import compare_tiles, assign_tiles
from pulsemend.llm.vectors import is_valid_vector, to_matrix, row_norms, normalize_rows

_HASH_BITS = 64
# For each depth, a mask of the hash bits that follow a prefix of that length.
_SUFFIX_MASKS = np.array(
    [2 ** (_HASH_BITS - depth) - 1 for depth in range(_HASH_BITS + 1)], np.uint64
)
_HASH_BATCH_SIZE = 512
_SEARCH_BATCH_SIZE = 64


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.95,
    num_trees: int = 64,
    segment_rows: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` corpus rows by inner product for each query.

    Both inputs need the columns ``key`` and ``vector``; others are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``neighbour_id`` and ``score``, the inner product in double
    precision. Ties go to the smaller id, and a row with the query's own id is never returned.
    Each true neighbour is found with probability at least ``recall``, regardless of the data
    distribution; the closer its score is to those of other rows, the more candidates are scored.

    The corpus is indexed in segments of about ``segment_rows`` rows, with one forest per segment.
    Queries run against every segment in blocks of the same size. Only vectors of equal dimension
    are compared. Rows are skipped if the id is null, or if the vector is null, empty, zero or has
    a null or non-finite component. Rows with the same id and dimension are deduplicated, keeping
    the lexicographically smallest vector. Empty inputs give no rows. The inputs are read twice.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")

    def prepare_vectors(df: DataFrame, is_corpus: bool) -> DataFrame:
        selected_df = df.select(
            id_column(key).alias("id"), column_named(vector).alias("vector")
        )
        valid_df = selected_df.filter(
            F.isnotnull("id") & is_valid_vector(F.col("vector"))
        )
        return valid_df.withColumns(
            {"width": F.size("vector"), "host": F.lit(is_corpus)}
        )

    def search_segment(segment: pa.Table, query_block: pa.Table) -> pa.Table:
        forest = LSHForest(*_deduplicate_by_id(segment), num_trees, seed)
        ids, matrix = _deduplicate_by_id(query_block)
        batches = (
            slice(i, i + _SEARCH_BATCH_SIZE)
            for i in range(0, len(ids), _SEARCH_BATCH_SIZE)
        )
        return pa.concat_tables(
            forest.search(ids[batch], matrix[batch], k, recall) for batch in batches
        )

    vectors_df = prepare_vectors(corpus, True).unionByName(
        prepare_vectors(queries, False)
    )
    tiled_df = assign_tiles(vectors_df, ["width"], segment_rows)
    schema = "query_id bigint, neighbour_id bigint, score double"
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), "neighbour_id"
    )
    return (
        compare_tiles(tiled_df, ["width"], search_segment, schema)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "neighbour_id", "score")
    )


class LSHForest:
    """An LSH forest index over one segment, whose rows must be sorted by id.

    Vectors are scaled into the unit ball and augmented with one extra component to give them unit
    norm. That component is 0 for a query, so a larger inner product always means a smaller angle.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, num_trees: int, seed: int
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._radius = row_norms(vectors).max()
        shape = (vectors.shape[1] + 1, num_trees * _HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        self._rough = (vectors / self._radius).astype(np.float32)
        hashes = self._hash(vectors / self._radius)
        self._rows = np.argsort(hashes, axis=1).astype(np.int32)
        self._strings = np.sort(hashes, axis=1)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> pa.Table:
        """Return up to ``k`` rows of ``query_id``, ``neighbour_id`` and ``score`` per query."""
        unit_queries = normalize_rows(queries)
        hashes = self._hash(unit_queries)
        low = self._places(hashes, "left")
        high = low.copy()
        depth = self._longest_prefix(hashes, low, low)
        max_score = row_norms(queries) * self._radius
        seen = ids[:, None] == self._ids
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(ids)
        kth_cosine = np.full(len(ids), -1.0)

        active = np.arange(len(ids))
        while len(active):
            active_hashes = hashes[:, active]
            mask = _SUFFIX_MASKS[depth[active]]
            new_low = self._places(active_hashes & ~mask, "left")
            new_high = self._places(active_hashes | mask, "right")
            candidates = self._rows_in(
                [new_low, high[:, active]], [low[:, active], new_high]
            )
            low[:, active], high[:, active] = new_low, new_high
            for query, rows in zip(active, candidates):
                rows = sorted_distinct(rows.compress(~seen[query].take(rows)))
                seen[query].put(rows, True)
                if len(
                    rows := self._contenders(
                        rows, unit_queries[query], kth_cosine[query]
                    )
                ):
                    scores = np.einsum("ij,j->i", self._vectors[rows], queries[query])
                    _, scores = top_k[query] = _top_k(k, top_k[query], (rows, scores))
                    kth_cosine[query] = (
                        scores[-1] / max_score[query] if len(scores) == k else -1
                    )

            # Levels that add no candidates in any tree count as searched.
            depth[active] = self._longest_prefix(active_hashes, new_low, new_high)
            cosine = np.clip(kth_cosine[active], -1, 1)
            collision_prob = (1 - np.arccos(cosine) / np.pi) ** (depth[active] + 1)
            meets_recall = (1 - collision_prob) ** len(self._strings) < 1 - recall
            active = active[~meets_recall & (depth[active] >= 0)]

        rows, scores = zip(*top_k)
        return pa.table(
            {
                "query_id": np.repeat(ids, list(map(len, rows))),
                "neighbour_id": self._ids[np.concatenate(rows)],
                "score": np.concatenate(scores),
            }
        )

    def _contenders(
        self, rows: np.ndarray, unit_query: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Prune rows whose float32 score is below ``min_cosine`` by more than rounding error."""
        approx_scores = np.einsum(
            "ij,j->i", self._rough.take(rows, axis=0), unit_query.astype(np.float32)
        )
        return rows.compress(
            ~(approx_scores < min_cosine - (len(unit_query) + 2) * 2.0**-22)
        )

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Hash vectors that lie in the unit ball, returning a matrix with one row per tree."""
        extra_component = np.sqrt(np.maximum(1 - np.square(vectors).sum(axis=1), 0))
        augmented = np.column_stack([vectors, extra_component]).astype(np.float32)
        batches = np.split(
            augmented, range(_HASH_BATCH_SIZE, len(augmented), _HASH_BATCH_SIZE)
        )
        packed = np.concatenate(
            [np.packbits(batch @ self._planes > 0, axis=1) for batch in batches]
        )
        return np.ascontiguousarray(packed.view(np.uint64).T)

    def _places(self, hashes: np.ndarray, side: str) -> np.ndarray:
        return np.stack(
            [tree.searchsorted(keys, side) for tree, keys in zip(self._strings, hashes)]
        )

    def _longest_prefix(
        self, hashes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each query's longest prefix match length outside its ranges, or -1 if none.

        The longest match is always adjacent to a range, so only those entries are checked.
        """
        longest = np.full(hashes.shape[1], -1)
        for adjacent in (low - 1, high):
            clipped = np.clip(adjacent, 0, len(self._ids) - 1)
            diff_bits = np.take_along_axis(self._strings, clipped, axis=1) ^ hashes
            prefix_len = _HASH_BITS - _SUFFIX_MASKS[::-1].searchsorted(diff_bits)
            longest = np.maximum(
                longest, np.where(clipped == adjacent, prefix_len, -1).max(axis=0)
            )
        return longest

    def _rows_in(
        self, starts: list[np.ndarray], stops: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Return the row indices in each query's ranges across all trees."""
        tree_offsets = np.arange(len(self._rows))[:, None] * len(self._ids)
        flat_starts = np.concatenate([start + tree_offsets for start in starts]).T
        lengths = (np.concatenate(stops) - np.concatenate(starts)).T
        rows = self._rows.take(ranges(flat_starts.ravel(), lengths.ravel()))
        return np.split(rows, offsets(lengths.sum(axis=1))[1:-1])


def _top_k(
    k: int, *candidates: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` rows and scores by descending score; ties go to the lower row index."""
    rows, scores = map(np.concatenate, zip(*candidates))
    if len(rows) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        rows = rows[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort([rows, -scores])[:k]
    return rows[order], scores[order]


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each."""
    ids = table["id"].to_numpy()
    matrix = to_matrix(table["vector"])
    order = np.argsort(ids)
    if len(group_starts := run_starts(ids[order])) < len(ids):
        order = np.lexsort([*matrix.T[::-1], ids])[group_starts]
    return ids[order], matrix[order]
