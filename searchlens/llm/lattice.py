"""E8 lattice LSH, based on Jégou et al., "Query-Adaptive Locality Sensitive Hashing" (2008).

E8 consists of the 8-dimensional points whose coordinates are all integers or all half-integers and have an even sum.
Its Voronoi cells are more spherical than hypercubes, so nearby vectors collide more often. Each cell has 240
neighbors, in the directions of the lattice's shortest vectors (its roots).
"""

import itertools
from dataclasses import dataclass

import numpy as np

from searchlens.llm.hashing import mix64, seeded_hash


def _shortest_vectors() -> np.ndarray:
    points = np.array(
        [
            *itertools.product((-1, 0, 1), repeat=8),
            *itertools.product((-0.5, 0.5), repeat=8),
        ]
    )
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


ROOTS = _shortest_vectors()


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round every coordinate. If the sum is odd, round the one with the largest rounding error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst_dims = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, worst_dims] += np.where(
        points[odd_rows, worst_dims] >= rounded[odd_rows, worst_dims], 1, -1
    )
    return rounded


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row."""
    integers = _nearest_with_even_sum(points)
    half_integers = _nearest_with_even_sum(points - 0.5) + 0.5
    use_integers = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(use_integers[:, None], integers, half_integers)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH over the E8 lattice.

    In each of ``tables`` hash tables, a vector maps to a home cell defined by ``blocks`` lattice points and also probes
    ``probes`` neighboring cells.

    ``stretch`` is the standard deviation, per projected coordinate, of the difference between two vectors at the
    threshold. Increasing ``blocks`` or ``stretch`` puts fewer vectors in each cell, which a larger corpus needs.
    Increasing ``tables`` or ``probes`` restores recall.
    """

    tables: int = 8
    blocks: int = 3
    probes: int = 4
    stretch: float = 0.085
    seed: int = 0

    def cells(
        self, unit_vectors: np.ndarray, groups: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return cell keys indexed by vector, table and probe, home cell first. Different ``groups`` share no key."""
        num_vectors, dimensions = unit_vectors.shape
        rng = np.random.default_rng([self.seed, dimensions])
        keys = np.empty((num_vectors, self.tables, 1 + self.probes), np.uint64)
        for table in range(self.tables):
            projection = rng.normal(
                0, self.stretch / radius, (dimensions, 8 * self.blocks)
            )
            points = (
                unit_vectors @ projection + rng.uniform(0, 2, 8 * self.blocks)
            ).reshape(-1, 8)
            nearest = nearest_e8(points)
            # Keys are linear in the doubled coordinates, so a neighbor's key is the home key plus a root's key.
            coefficients = rng.integers(-(1 << 63), 1 << 63, (self.blocks, 8))
            home_keys = (2 * nearest).astype(np.int64).reshape(
                num_vectors, -1
            ) @ coefficients.ravel()
            root_keys = (coefficients @ (2 * ROOTS).astype(np.int64).T).ravel()
            scores = (
                (points - nearest).astype(np.float32) @ ROOTS.T.astype(np.float32)
            ).reshape(num_vectors, -1)
            keys[:, table, 0] = home_keys
            for probe in range(1, 1 + self.probes):
                facet = scores.argmax(axis=1)
                keys[:, table, probe], scores[np.arange(num_vectors), facet] = (
                    home_keys + root_keys[facet],
                    -np.inf,
                )
            keys[:, table] += seeded_hash(groups, dimensions * self.tables + table)[
                :, None
            ]
        return mix64(keys).view(np.int64)
