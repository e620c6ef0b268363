"""Multiprobe cross-polytope LSH for unit vectors (Andoni et al., 2015)."""

from __future__ import annotations

import numpy as np

# Lower-dimensional vectors are padded, as they would have too few distinct pseudo-rotations.
_MIN_WIDTH = 16
_SIGN_FLIPS = 3
_MAX_COSTS_PER_BATCH = 1 << 21


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column."""
    width, n_columns = matrix.shape
    stride = 1
    while stride < width:
        pairs = matrix.reshape(width // (2 * stride), 2, stride * n_columns)
        matrix = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride *= 2
    return matrix.reshape(width, n_columns) * width**-0.5


class CrossPolytopeHash:
    """Locality-sensitive hash with ``tables`` independent tables of ``2 ** bits`` buckets each.

    Each hash rotates the vector with three rounds of random sign flips and Hadamard transforms,
    then picks the nearest signed axis. Polytope hashes are concatenated to fill ``bits``; the last
    may use only some of its axes. Bucket ids are unique across tables.
    """

    def __init__(self, dimension: int, bits: int, tables: int, seed: int) -> None:
        self.n_buckets = 1 << bits
        self._width = max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())
        n_full, extra_bits = divmod(bits, self._width.bit_length())
        self._axes = [self._width] * n_full + (
            [1 << extra_bits - 1] if extra_bits else []
        )
        shape = (tables, len(self._axes), _SIGN_FLIPS, self._width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the top ``probes`` buckets to search per unit vector and table, its own first."""
        batch_size = max(1, _MAX_COSTS_PER_BATCH // (2 * self._width * probes))
        batches = np.split(vectors, range(batch_size, len(vectors), batch_size))
        tables = range(len(self._signs))
        return np.concatenate(
            [
                np.stack([self._probe(batch, table, probes) for table in tables], 1)
                for batch in batches
            ]
        )

    def _probe(self, vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Return the ``probes`` lowest-cost buckets in one table for each unit vector.

        The cost is the squared gap between a vertex's projection and the largest projection,
        summed over polytopes.
        """
        padded = np.zeros((self._width, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        codes = np.full((len(vectors), 1), table)
        costs = np.zeros((len(vectors), 1), np.float32)
        for n_axes, sign_flips in zip(self._axes, self._signs[table], strict=True):
            rotated = padded
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            projections = np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T
            vertices, vertex_costs = _select_lowest_costs(
                np.square(projections.max(1, keepdims=True) - projections), probes
            )
            total_costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(
                len(vectors), -1
            )
            best_indices, costs = _select_lowest_costs(total_costs, probes)
            prefix_indices, vertex_indices = np.divmod(best_indices, vertices.shape[1])
            codes = np.take_along_axis(codes, prefix_indices, 1) * 2 * n_axes
            codes += np.take_along_axis(vertices, vertex_indices, 1)
        return codes


def _select_lowest_costs(
    costs: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    if count == 1:
        indices = costs.argmin(1)[:, None]
    else:
        indices = np.argsort(costs, axis=1, kind="stable")[:, :count]
    return indices, np.take_along_axis(costs, indices, 1)
