"""Inverted multi-index: a grid of cells defined by two codebooks, one per half of a vector."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from pulsemend.llm.arrays import offsets
from pulsemend.llm.vectors import normalize_rows

_KMEANS_ITERATIONS = 10
_CALIBRATION_PAIRS = 32_768
_BATCH_SIZE = 2048


@dataclass(frozen=True)
class InvertedMultiIndex:
    """Index whose cell ``i * size + j`` pairs codewords ``first[i]`` and ``second[j]``.

    Each vector is assigned to its nearest cell and probes every cell whose squared distance is
    within ``slack`` of the minimum.
    """

    first: np.ndarray
    second: np.ndarray
    slack: float = 0.0

    @property
    def size(self) -> int:
        """The number of codewords in each codebook."""
        return len(self.first)

    @property
    def width(self) -> int:
        """The dimension of the indexed vectors."""
        return self.first.shape[1] + self.second.shape[1]

    def visits(self, unit_vectors: np.ndarray) -> pa.Array:
        """Return the cells each vector probes, sorted by distance with its assigned cell first.

        This is the multi-sequence algorithm, vectorized over the input. With both codebooks sorted
        by distance, ``queue`` holds the next cell of each grid row. A cell is enqueued once the
        cells above it and to its left have been probed.
        """
        distances = self._distances(unit_vectors)
        row_codes, col_codes = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        sentinel = np.full((len(unit_vectors), 1), np.inf)
        row_distances, col_distances = (
            np.hstack([np.sort(half, axis=1), sentinel]) for half in distances
        )
        probe_counts = np.zeros(row_distances.shape, np.int32)
        queue = np.full(row_distances.shape, np.inf)
        queue[:, 0] = row_distances[:, 0] + col_distances[:, 0]
        max_distances = queue[:, 0] + self.slack

        active = np.arange(len(unit_vectors))
        vector_indices = []
        cells = []
        while len(active):
            row = queue[active, : len(cells) + 1].argmin(axis=1)
            in_range = queue[active, row] <= max_distances[active]
            active, row = active[in_range], row[in_range]
            col = probe_counts[active, row]
            vector_indices.append(active)
            cells.append(row_codes[active, row] * self.size + col_codes[active, col])

            probe_counts[active, row] += 1
            can_enqueue_right = (row == 0) | (probe_counts[active, row - 1] > col + 1)
            distance_right = row_distances[active, row] + col_distances[active, col + 1]
            queue[active, row] = np.where(can_enqueue_right, distance_right, np.inf)
            can_enqueue_below = probe_counts[active, row + 1] == col
            distance_below = row_distances[active, row + 1] + col_distances[active, col]
            queue[active, row + 1] = np.where(
                can_enqueue_below, distance_below, queue[active, row + 1]
            )

        vector_indices = np.concatenate(vector_indices)
        sorted_cells = np.concatenate(cells)[np.argsort(vector_indices, kind="stable")]
        return pa.ListArray.from_arrays(
            offsets(np.bincount(vector_indices)), sorted_cells
        )

    def slack_needed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum slack per pair for either unit vector to probe the other's cell."""
        pair_indices = np.arange(len(left))
        left_slack, right_slack = 0, 0
        for left_distances, right_distances in zip(
            self._distances(left), self._distances(right)
        ):
            left_slack += left_distances[
                pair_indices, right_distances.argmin(axis=1)
            ] - left_distances.min(axis=1)
            right_slack += right_distances[
                pair_indices, left_distances.argmin(axis=1)
            ] - right_distances.min(axis=1)
        return np.minimum(left_slack, right_slack)

    def _distances(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        split = self.first.shape[1]
        return _codeword_distances(
            unit_vectors[:, :split], self.first
        ), _codeword_distances(unit_vectors[:, split:], self.second)


def fit_multi_index(
    unit_vectors: np.ndarray, size: int, cosine: float, recall: float, seed: int
) -> InvertedMultiIndex:
    """Fit both codebooks with k-means and calibrate the slack to the target ``recall``.

    Calibration uses worst-case pairs, whose similarity is exactly ``cosine``. They are generated
    by rotating sampled vectors by that angle along directions in which the sample varies.
    """
    rng = np.random.default_rng(seed)
    index = InvertedMultiIndex(
        *(
            _fit_kmeans(half, size, rng)
            for half in np.array_split(unit_vectors, 2, axis=1)
        )
    )

    required_slacks = []
    for _ in range(_CALIBRATION_PAIRS // _BATCH_SIZE):
        anchors, sample_a, sample_b = unit_vectors[
            rng.integers(len(unit_vectors), size=(3, _BATCH_SIZE))
        ]
        tangents = sample_a - sample_b + 1e-6 * rng.standard_normal(anchors.shape)
        tangents = normalize_rows(
            tangents - anchors * (tangents * anchors).sum(axis=1, keepdims=True)
        )
        required_slacks.append(
            index.slack_needed(
                anchors, cosine * anchors + np.sqrt(1 - cosine**2) * tangents
            )
        )
    return replace(
        index, slack=float(np.quantile(required_slacks, recall, method="higher")) + 1e-9
    )


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[
        rng.choice(len(points), min(num_clusters, len(points)), replace=False)
    ]
    batches = np.split(points, range(_BATCH_SIZE, len(points), _BATCH_SIZE))
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [_codeword_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _codeword_distances(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return np.square(codewords).sum(axis=1) - 2 * points @ codewords.T
