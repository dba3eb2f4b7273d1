"""Per-cluster heaps that track which vectors in a block may have a new nearest centroid.

A vector's *gap* is the distance to its second-nearest centroid minus the distance to its nearest.
One iteration can shrink the gap by at most the shift of the assigned centroid plus the largest
shift of any other. Each cluster accumulates these bounds as its *drift*, and stores its vectors in
a min-heap keyed by gap plus the drift at their last scan. Keys therefore need no update when
centroids move, and a vector is rescanned only once the drift reaches its key (Hamerly and Drake,
"Accelerating Lloyd's Algorithm for k-Means Clustering", 2015).
"""

from __future__ import annotations

import math
from collections import defaultdict
from heapq import heappop, heappush

import numpy as np

# Relative safety margin that keeps gaps and drifts conservative, well above float64 rounding error.
_MARGIN = 1e-9


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute exact pairwise squared distances between integer vectors.

    Uses float64 if it can represent every sum exactly, and Python integers otherwise.
    """
    max_abs = max(
        int(np.abs(matrix, dtype=np.int64).max(initial=0))
        for matrix in (points, centroids)
    )
    exact_dtype = np.float64 if points.shape[1] * (2 * max_abs) ** 2 < 2**53 else object
    points, centroids = points.astype(exact_dtype), centroids.astype(exact_dtype)
    squared_norms = (points * points).sum(axis=1, keepdims=True) + (
        centroids * centroids
    ).sum(axis=1)
    return squared_norms - 2 * np.dot(points, centroids.T)


def compute_drift_bounds(
    old_centroids: np.ndarray, new_centroids: np.ndarray
) -> np.ndarray:
    """Return a per-cluster upper bound on how much a centroid update can shrink a member's gap."""
    deltas = new_centroids.astype(object) - old_centroids.astype(object)
    shifts = np.array([math.sqrt(squared) for squared in (deltas * deltas).sum(axis=1)])
    second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
    return (shifts + np.where(shifts == largest, second_largest, largest)) * (
        1 + _MARGIN
    )


class GapHeaps:
    """One min-heap of (key, row) per cluster. Each row is in the heap of its nearest centroid."""

    def __init__(self) -> None:
        self._heaps: defaultdict[int, list[tuple[float, int]]] = defaultdict(list)

    def pop_expired(self, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pop the rows whose gap may now be zero or less, and return them with their clusters."""
        rows, clusters = [], []
        for cluster, heap in self._heaps.items():
            threshold = float(drift[cluster]) * (1 + _MARGIN)
            while heap and heap[0][0] <= threshold:
                rows.append(heappop(heap)[1])
            clusters += [cluster] * (len(rows) - len(clusters))
        return np.array(rows, np.int64), np.array(clusters, np.int64)

    def scan(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        centroids: np.ndarray,
        drift: np.ndarray,
    ) -> np.ndarray:
        """Push each row onto its nearest centroid's heap and return the cluster assignments."""
        squared = squared_distances(points[rows], centroids)
        nearest = squared.argmin(axis=1)
        row_idx = np.arange(len(rows))
        distances = np.sqrt(squared.astype(np.float64))
        upper_bounds = distances[row_idx, nearest] * (1 + _MARGIN)
        distances[row_idx, nearest] = np.inf
        keys = distances.min(axis=1) * (1 - _MARGIN) - upper_bounds + drift[nearest]
        for cluster, key, row in zip(
            nearest.tolist(), keys.tolist(), rows.tolist(), strict=True
        ):
            heappush(self._heaps[cluster], (key, row))
        return nearest

    def members(self) -> dict[int, list[int]]:
        """Return the row indices of each non-empty cluster."""
        heaps = self._heaps.items()
        return {cluster: [row for _, row in heap] for cluster, heap in heaps if heap}
