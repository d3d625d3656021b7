"""Dense clusters: groups of vectors so close that every pair matches without being compared."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pulsemend.llm.arrays import offsets
from pulsemend.llm.vectors import normalize_rows

NO_CLUSTER = -1

_MAX_CANDIDATE_CENTRES = 1024
_MAX_SAMPLE_SIZE = 8192
_MIN_CLUSTER_SAMPLES = 16
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class DenseClusters:
    """Clusters around ``centres`` with diameter ``angle``, the maximum angle of a matching pair."""

    centres: np.ndarray
    angle: float

    def place(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return each vector's cluster (or ``NO_CLUSTER``) and other clusters it may match in."""
        cosines = unit_vectors @ self.centres.T
        assignments = np.full(len(unit_vectors), NO_CLUSTER)
        for cluster_id, similarity in enumerate(cosines.T):
            assignments[similarity >= np.cos(self.angle / 2) + _ROUNDING_TOLERANCE] = (
                cluster_id
            )
        is_near = cosines >= np.cos(1.5 * self.angle) - _ROUNDING_TOLERANCE
        is_near &= np.arange(len(self.centres)) != assignments[:, None]
        return assignments, pa.ListArray.from_arrays(
            offsets(is_near.sum(axis=1)), np.nonzero(is_near)[1]
        )


def find_dense_clusters(sample: np.ndarray, threshold: float) -> DenseClusters:
    """Find dense clusters in a random sample of unit vectors. Missing one only affects speed."""
    sample, centres = sample[:_MAX_SAMPLE_SIZE], []
    is_unassigned = np.ones(len(sample), bool)
    for candidate in range(min(_MAX_CANDIDATE_CENTRES, len(sample))):
        if is_unassigned[candidate]:
            is_neighbour = is_unassigned & (sample @ sample[candidate] >= threshold)
            if is_neighbour.sum() >= _MIN_CLUSTER_SAMPLES:
                centres.append(sample[is_neighbour].mean(axis=0))
                is_unassigned &= ~is_neighbour
    return DenseClusters(
        normalize_rows(np.reshape(centres, (-1, sample.shape[1]))), np.arccos(threshold)
    )
