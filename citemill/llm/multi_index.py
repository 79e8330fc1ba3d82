"""Inverted multi-index (Babenko and Lempitsky, 2012) with codebooks trained on a sample.

Each half of a unit vector is quantized with its own codebook, and a cell is a pair of codewords.
Two codebooks of size k give k^2 cells, so cells can stay small as the number of vectors grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_LLOYD_STEPS = 30
_CALIBRATION_VECTORS = 2000

# Distance matrices are computed for this many vectors at a time.
ROWS_PER_BLOCK = 512


def normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert non-zero ``vectors`` to L2-normalized float64 rows, zero-padded to ``dim``."""
    matrix = np.zeros((len(vectors), dim))
    value_mask = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def split_row_blocks(matrix: np.ndarray) -> list[np.ndarray]:
    """Split ``matrix`` into blocks of at most ``ROWS_PER_BLOCK`` rows."""
    return np.split(matrix, range(ROWS_PER_BLOCK, len(matrix), ROWS_PER_BLOCK))


def _relative_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    codebook = points[rng.choice(len(points), k, replace=False)]
    labels = np.full(len(points), -1)
    for _ in range(_MAX_LLOYD_STEPS):
        prev_labels = labels
        labels = np.concatenate(
            [
                _relative_squared_distances(block, codebook).argmin(1)
                for block in split_row_blocks(points)
            ]
        )
        if (labels != prev_labels).mean() < 0.01:
            break
        sums = np.zeros_like(codebook)
        counts = np.bincount(labels, minlength=k)[:, None]
        np.add.at(sums, labels, points)
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the first and second half of each vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int) -> MultiIndex:
        """Train both codebooks on a ``sample`` of unit vectors, for about ``n_cells`` cells."""
        k = min(math.ceil(math.sqrt(n_cells)), len(sample))
        rng = np.random.default_rng(0)
        halves = np.array_split(sample[: 256 * k], 2, axis=1)
        return cls(*[_k_means(half, k, rng) for half in halves])

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one cell id per vector at each step, in order of increasing distance.

        This is the multi-sequence algorithm. With both codebooks sorted by distance, the next cell
        is always the first unvisited cell of some row. ``frontier`` tracks that column per row.
        """
        k = len(self.first)
        vector_idx = np.arange(len(vectors))
        halves = np.array_split(vectors, 2, axis=1)
        distances = [
            _relative_squared_distances(*pair)
            for pair in zip(halves, (self.first, self.second))
        ]
        row_codes, column_codes = (
            np.argsort(half_dists, kind="stable") for half_dists in distances
        )
        row_dists, column_dists = map(np.sort, distances)
        column_dists = np.pad(column_dists, [(0, 0), (0, 1)], constant_values=np.inf)

        frontier = np.zeros((len(vectors), k), np.int64)
        for n_rows in range(1, k * k + 1):
            frontier_dists = row_dists[:, :n_rows] + np.take_along_axis(
                column_dists, frontier[:, :n_rows], 1
            )
            row = frontier_dists.argmin(axis=1)
            yield row_codes[vector_idx, row] * k + column_codes[
                vector_idx, frontier[vector_idx, row]
            ]
            frontier[vector_idx, row] += 1

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` nearest cells per vector, starting with its assigned cell."""
        cell_blocks = [
            np.column_stack([*islice(self.traverse(block), n_probes)])
            for block in split_row_blocks(vectors)
        ]
        return np.concatenate(cell_blocks)

    def cells_to_meet(
        self, left_vectors: np.ndarray, right_vectors: np.ndarray, adjacency: np.ndarray
    ) -> np.ndarray:
        """Return the number of cells to probe to find each pair in ``np.nonzero(adjacency)``."""
        row_mask = adjacency.any(axis=1)
        column_mask = adjacency.any(axis=0)
        left, right = np.nonzero(adjacency[row_mask][:, column_mask])
        probe_counts = np.zeros(len(left), np.int64)
        pending = np.arange(len(left))
        traversals = zip(
            self.traverse(left_vectors[row_mask]),
            self.traverse(right_vectors[column_mask]),
        )
        assigned_cells = next(traversals)
        for n_probes, cells in enumerate(chain([assigned_cells], traversals), start=1):
            is_found = (cells[0][left] == assigned_cells[1][right]) | (
                cells[1][right] == assigned_cells[0][left]
            )
            probe_counts[pending[is_found]] = n_probes
            pending = pending[~is_found]
            left = left[~is_found]
            right = right[~is_found]
            if not len(pending):
                break
        return probe_counts

    def cells_for_recall(
        self, sample: np.ndarray, min_cosine: float, recall: float
    ) -> int:
        """Estimate the probes per vector needed to reach ``recall`` at the similarity threshold.

        Sampled vectors get a synthetic neighbour at exactly ``min_cosine`` (the hardest case), in
        the direction of another sampled vector plus noise. A pair is found when either vector
        probes the other's cell.
        """
        rng = np.random.default_rng(0)
        queries, directions = sample[
            rng.integers(len(sample), size=(2, _CALIBRATION_VECTORS))
        ]
        orthogonal = directions + rng.normal(
            0, 0.1 / math.sqrt(sample.shape[1]), directions.shape
        )
        orthogonal -= queries * (orthogonal * queries).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        neighbours = min_cosine * queries + math.sqrt(1 - min_cosine**2) * orthogonal

        assigned_cells = [
            self.nearest_cells(side, 1)[:, 0] for side in (queries, neighbours)
        ]
        is_found = np.zeros(len(queries), bool)
        for n_probes, cells in enumerate(
            zip(self.traverse(neighbours), self.traverse(queries)), start=1
        ):
            is_found |= (cells[0] == assigned_cells[0]) | (
                cells[1] == assigned_cells[1]
            )
            if is_found.mean() >= recall:
                break
        return n_probes
