"""Inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Vectors are split into two halves, each with its own codebook. A grid cell is a pair of centroids, one per codebook.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# An undertrained codebook needs more probes but loses no recall, because the probe count is calibrated afterwards.
_TRAINING_PASSES = 12
_CALIBRATION_PAIRS = 4096


class MultiIndex(NamedTuple):
    """Two codebooks and the number of cells to probe per query."""

    first: np.ndarray
    second: np.ndarray
    probes: int = 1

    @classmethod
    def single_cell(cls, dimensions: int) -> "MultiIndex":
        """Return a trivial index that assigns all vectors of the given ``dimensions`` to the same cell."""
        return cls(np.zeros((1, 0)), np.zeros((1, dimensions)))

    def traverse(self, vectors: np.ndarray, max_probes: int) -> Iterator[np.ndarray]:
        """Yield one cell id per vector at each step, nearest cells first, using the multi-sequence algorithm.

        With each half's centroids sorted by distance, the next cell is always the first unvisited cell of some grid
        row. Only that frontier is tracked, so the full grid is never materialized.
        """
        rankings = []
        for subvectors, codebook in zip(
            np.hsplit(vectors, [self.first.shape[1]]), (self.first, self.second)
        ):
            distances = _compute_relative_distances(subvectors, codebook)
            order = np.argsort(distances, kind="stable")[:, :max_probes]
            rankings += [order, np.take_along_axis(distances, order, 1)]
        rows, row_distances, columns, column_distances = rankings
        column_distances = np.pad(
            column_distances, [(0, 0), (0, 1)], constant_values=np.inf
        )
        vector_idx = np.arange(len(vectors))
        next_column = np.zeros_like(rows)
        frontier = row_distances + column_distances[:, :1]
        for _ in range(min(max_probes, len(self.first) * len(self.second))):
            row = frontier.argmin(1)
            yield rows[vector_idx, row] * len(self.second) + columns[
                vector_idx, next_column[vector_idx, row]
            ]
            next_column[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_distances[vector_idx, row]
                + column_distances[vector_idx, next_column[vector_idx, row]]
            )

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each vector, starting with its assigned cell."""
        return np.column_stack(list(self.traverse(vectors, self.probes)))


def normalise(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, nonzero rows in float64, rescaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _compute_relative_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm as it does not affect ranking."""
    return (centroids**2).sum(1) - 2 * points @ centroids.T


def _train_codebook(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.permutation(points)[:num_centroids]
    for _ in range(_TRAINING_PASSES):
        blocks = np.array_split(points, len(points) // 4096 + 1)
        assignments = np.concatenate(
            [
                _compute_relative_distances(block, centroids).argmin(1)
                for block in blocks
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _drop_near_duplicates(sample: np.ndarray, cosine: float) -> np.ndarray:
    """Drop vectors whose similarity to any earlier vector is at least ``cosine``.

    Training on a large cluster of near duplicates would spread it over many cells, all of which would need probing.
    """
    sample_f32 = sample.astype(np.float32)
    keep_masks = []
    for start in range(0, len(sample), 256):
        is_similar = (
            sample_f32[start : start + 256] @ sample_f32[: start + 256].T >= cosine
        )
        keep_masks.append(~np.tril(is_similar, start - 1).any(1))
    return sample[np.concatenate(keep_masks)]


def _generate_threshold_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with synthetic neighbors at exactly ``cosine``, rotated toward other sampled vectors."""
    vectors, directions = (
        sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)] for _ in range(2)
    )
    directions = directions + rng.normal(0, 1e-6, directions.shape)
    orthogonal = normalise(
        directions - vectors * (directions * vectors).sum(1, keepdims=True)
    )
    return vectors, cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def fit_multi_index(
    sample: np.ndarray, centroids: int, cosine: float, target_recall: float
) -> MultiIndex:
    """Train both codebooks and calibrate the probe count to ``target_recall`` on pairs at the ``cosine`` threshold."""
    if sample.shape[1] < 2 or not len(sample):
        return MultiIndex.single_cell(sample.shape[1])
    rng, sample = np.random.default_rng(0), _drop_near_duplicates(sample, cosine)
    index = MultiIndex(
        *(
            _train_codebook(subvectors, centroids, rng)
            for subvectors in np.hsplit(sample, [sample.shape[1] // 2])
        )
    )
    queries, neighbors = _generate_threshold_pairs(sample, cosine, rng)
    target_cells = index.nearest_cells(neighbors)[:, 0]
    num_hits = 0
    probes = 0
    for probed_cells in index.traverse(queries, len(index.first) * len(index.second)):
        num_hits = num_hits + np.count_nonzero(probed_cells == target_cells)
        probes = probes + 1
        if num_hits > target_recall * len(queries):
            break
    return index._replace(probes=probes)
