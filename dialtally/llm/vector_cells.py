"""Overlapping clusters of unit vectors, fitted on a bounded sample.

Cells use residual quantization: a cell's centre is the sum of one centroid per codebook, and each
codebook clusters the residuals of the previous ones. A few small codebooks can therefore index any
number of cells.

A *hub* is the centre of a dense cluster of near-duplicates. Its members lie within half the
threshold angle of it, so every pair of them matches and can be counted without being enumerated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

NO_HUB = -1

_CODEBOOK_SIZE = 256
_KMEANS_ITERATIONS = 8
# Number of sampled vectors to evaluate as hub candidates.
_HUB_CANDIDATES = 512


@dataclass(frozen=True)
class CellPartitioner:
    """Fitted model that tasks use to assign vectors to cells and hubs."""

    books: list[np.ndarray]
    hubs: np.ndarray
    hub_cosine: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_cells: int, min_cosine: float, hub_share: float
    ) -> CellPartitioner:
        """Fit about ``n_cells`` cells, and a hub per cluster above ``hub_share`` of the sample."""
        # Use slightly less than half the angle, so rounding cannot put a pair below the threshold.
        hub_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-12
        hubs = [np.empty((0, sample.shape[1]))]
        for candidate in sample[:_HUB_CANDIDATES]:
            is_similar = sample @ candidate >= min_cosine
            if is_similar.sum() > max(hub_share * len(sample), 2):
                centre = sample[is_similar].sum(axis=0)
                hubs.append(centre / np.linalg.norm(centre))
                sample = sample[~is_similar]

        n_levels = math.ceil(math.log(n_cells, _CODEBOOK_SIZE)) if len(sample) else 0
        codebooks = []
        residuals = sample.astype(np.float32)
        for _ in range(n_levels):
            codebooks.append(_fit_kmeans(residuals, round(n_cells ** (1 / n_levels))))
            residuals = (
                residuals
                - codebooks[-1][
                    _partial_squared_distances(residuals, codebooks[-1]).argmin(axis=1)
                ]
            )
        return cls(codebooks, np.vstack(hubs), hub_cosine)

    def nearest(self, points: np.ndarray, overlap: int) -> np.ndarray:
        """Return each vector's nearest cells. Each mismatched dimension maps to a single cell."""
        if points.shape[1] != self.hubs.shape[1]:
            return np.full((len(points), 1), -points.shape[1])
        row_idx = np.arange(len(points))[:, None]
        cells = np.zeros_like(row_idx)
        residuals = points[:, None, :]
        for codebook in self.books:
            errors = _partial_squared_distances(residuals, codebook) + (
                residuals**2
            ).sum(axis=2, keepdims=True)
            errors = errors.reshape(len(points), -1)
            best = errors.argpartition(min(overlap, errors.shape[1]) - 1, axis=1)[
                :, :overlap
            ]
            parents, codes = np.divmod(best, len(codebook))
            cells = cells[row_idx, parents] * len(codebook) + codes
            residuals = residuals[row_idx, parents] - codebook[codes]
        return cells

    def hub_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the first hub that each vector belongs to, or ``NO_HUB``."""
        if points.shape[1] != self.hubs.shape[1] or not len(self.hubs):
            return np.full(len(points), NO_HUB)
        is_member = points @ self.hubs.T >= self.hub_cosine
        return np.where(is_member.any(axis=1), is_member.argmax(axis=1), NO_HUB)


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * np.tensordot(points, centroids.T, axes=1)


def _fit_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        members = (
            _partial_squared_distances(points, centroids).argmin(axis=1)
            == np.arange(len(centroids))[:, None]
        )
        sizes = members.sum(axis=1, keepdims=True)
        np.divide(
            members.astype(points.dtype) @ points, sizes, out=centroids, where=sizes > 0
        )
    return centroids
