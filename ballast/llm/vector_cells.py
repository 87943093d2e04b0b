"""Clustering of vectors into cells by norm and direction, and ranking of the cells to probe for a query."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# A norm band holds at least one cell's worth of vectors and extends to norms up to 20% below its largest.
_BAND_WIDTH = math.log(1.25)
_MIN_SAMPLE_PER_CELL = 16
_K_MEANS_ITERATIONS = 12
_ROWS_PER_CHUNK = 2048
# The top score among a cell's thousands of vectors is about this many standard deviations above the mean.
_UPPER_BOUND_FACTOR = 3.5
# Norm ratios are clipped to stay within float32 range.
_MAX_LOG_RATIO = 40.0


def to_polar(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit directions and log norms of non-zero vectors. Using logs avoids overflow."""
    scale = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors / scale, axis=1, keepdims=True)
    return (vectors / scale / norms).astype(np.float32), (
        np.log(scale) + np.log(norms)
    )[:, 0]


def relative_norms(log_norms: np.ndarray) -> np.ndarray:
    """Convert log norms to norms relative to their median."""
    return np.exp(
        np.clip(log_norms - np.median(log_norms), -_MAX_LOG_RATIO, _MAX_LOG_RATIO)
    ).astype(np.float32)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of the rows of two matrices, treating the narrower as zero-padded."""
    width = min(left.shape[1], right.shape[1])
    return left[:, :width] @ right[:, :width].T


@dataclass(frozen=True)
class Cells:
    """Each cell's centroid (mean direction) and the lower log-norm bound of its band."""

    centres: np.ndarray
    floors: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int) -> Cells:
        """Split a sample into norm bands, then cluster each with spherical k-means, with k proportional to its size."""
        directions, log_norms = to_polar(sample)
        samples_per_cell = max(_MIN_SAMPLE_PER_CELL, math.ceil(len(sample) / n_cells))
        sorted_log_norms = np.sort(log_norms)[::-1]
        upper_bound = math.inf
        centroids = []
        lower_bounds = []
        while len(sorted_log_norms):
            lower_bound = min(
                sorted_log_norms[:samples_per_cell][-1],
                sorted_log_norms[: samples_per_cell // 2][-1] - _BAND_WIDTH,
            )
            lower_bound = (
                lower_bound
                if 2 * (sorted_log_norms < lower_bound).sum() >= samples_per_cell
                else -math.inf
            )
            band = directions[(log_norms >= lower_bound) & (log_norms < upper_bound)]
            centroids.extend(
                _fit_k_means(band, max(1, round(len(band) / samples_per_cell)))
            )
            lower_bounds += [lower_bound] * (len(centroids) - len(lower_bounds))
            sorted_log_norms = sorted_log_norms[sorted_log_norms < lower_bound]
            upper_bound = lower_bound
        return cls(np.array(centroids), np.array(lower_bounds))

    def assign(self, directions: np.ndarray, log_norms: np.ndarray) -> np.ndarray:
        """Assign each vector to the cell in its norm band whose centroid has the highest cosine similarity."""
        cell_ids = np.zeros(len(directions), np.int32)
        for lower_bound in np.unique(self.floors):
            band_cells = np.flatnonzero(self.floors == lower_bound)
            upper_bound = self.floors[self.floors > lower_bound].min(initial=math.inf)
            in_band = (log_norms >= lower_bound) & (log_norms < upper_bound)
            cell_ids[in_band] = band_cells[
                _assign_nearest_centres(directions[in_band], self.centres[band_cells])
            ]
        return cell_ids


def rank_cells(
    directions: np.ndarray,
    centroids: np.ndarray,
    min_log_norms: np.ndarray,
    max_log_norms: np.ndarray,
) -> np.ndarray:
    """Rank the cells for each query by estimated maximum inner product, in descending order."""
    std = np.sqrt(
        np.maximum(0, 1 - np.square(centroids).sum(axis=1)) / centroids.shape[1]
    )
    cosine_bound = inner_products(directions, centroids) + _UPPER_BOUND_FACTOR * std
    min_norms, max_norms = relative_norms(np.array([min_log_norms, max_log_norms]))
    return np.argsort(
        -cosine_bound * np.where(cosine_bound > 0, max_norms, min_norms),
        axis=1,
        kind="stable",
    )


def _fit_k_means(directions: np.ndarray, k: int) -> np.ndarray:
    """Fit spherical k-means. The input is in random order, so the first ``k`` rows serve as initial centroids."""
    centroids = directions[:k].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        cell_ids = _assign_nearest_centres(directions, centroids)
        sizes = np.bincount(cell_ids, minlength=k)
        sums = np.column_stack(
            [np.bincount(cell_ids, column, k) for column in directions.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _assign_nearest_centres(
    directions: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    unit_centroids = centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9
    )
    chunks = np.array_split(directions, len(directions) // _ROWS_PER_CHUNK + 1)
    return np.concatenate(
        [inner_products(chunk, unit_centroids).argmax(axis=1) for chunk in chunks]
    )
