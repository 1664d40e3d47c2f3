"""Locality-sensitive hashing (LSH) with the E8 lattice.

Jegou, Amsaleg, Schmid and Gros (2008), "Query adaptative locality sensitive hashing". Each hash
table randomly projects a unit vector onto one or more blocks of eight dimensions and quantizes each
block to its nearest lattice point. E8's Voronoi cells are much closer to spherical than cubes, so
they split fewer close pairs. Multi-probing also assigns a point to its nearest neighbouring cells.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

from panelcast.llm.vectors import normalize_rows

# The 240 shortest vectors of E8. Each is normal to one facet of a Voronoi cell.
ROOTS = np.array(
    [
        point
        for coordinate_values in ((-1, 0, 1), (-0.5, 0.5))
        for point in product(coordinate_values, repeat=8)
        if sum(x * x for x in point) == 2 and sum(point) % 2 == 0
    ]
)

_MAX_CELL_WIDTH = 2.0
_MIN_BLOCK_COLLISION_PROBABILITY = 0.004
_TRIAL_PAIRS = 4_000


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each row (Conway and Sloane, 1982)."""
    integer = _nearest_d8_points(points)
    half_integer = _nearest_d8_points(points - 0.5) + 0.5
    is_integer_closer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(is_integer_closer[:, None], integer, half_integer)


@dataclass(frozen=True)
class LatticeTables:
    """Random LSH tables, each regenerated from the seed on demand.

    Attributes:
        width: Divisor applied to projections. Larger values put more vectors in the same cell.
        n_probes: Number of neighbouring cells a vector is assigned to, in addition to its own.
    """

    n_dimensions: int
    n_blocks: int
    width: float
    n_probes: int
    n_tables: int
    seed: int

    @classmethod
    def planned(
        cls,
        n_dimensions: int,
        min_cosine: float,
        collision_probability: float,
        miss_rate: float,
        n_probes: int,
        seed: int,
    ) -> "LatticeTables":
        """Build tables where unrelated vectors collide with at most about ``collision_probability``.

        Tables are added until they miss at most ``miss_rate`` of simulated pairs with a cosine
        similarity of exactly ``min_cosine``. More similar pairs are missed far less often.
        """
        n_blocks = max(
            1,
            math.ceil(
                math.log(collision_probability, _MIN_BLOCK_COLLISION_PROBABILITY)
            ),
        )
        width = min(
            math.sqrt(4 * math.pi * collision_probability ** (1 / (4 * n_blocks))),
            _MAX_CELL_WIDTH,
        )
        params = (max(n_dimensions, 2), n_blocks, width, n_probes)
        anchors, orthogonal = np.random.default_rng(seed).normal(
            size=(2, _TRIAL_PAIRS, params[0])
        )
        anchors = normalize_rows(anchors)
        orthogonal = normalize_rows(
            orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        )
        missed_pairs = np.array(
            [anchors, min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal]
        )
        tables = cls(*params, 0, seed)
        while missed_pairs.shape[1] > miss_rate * _TRIAL_PAIRS:
            left_cells, right_cells = (
                tables.cells_in(tables.n_tables, side) for side in missed_pairs
            )
            missed_pairs = missed_pairs[
                :, (left_cells[:, None] != right_cells[:, :, None]).all(axis=(1, 2))
            ]
            tables = cls(*params, tables.n_tables + 1, seed)
        return tables

    @property
    def n_cells(self) -> int:
        """Number of cells each vector is assigned to."""
        return self.n_tables * (1 + self.n_probes)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each row's 64-bit cell ids across all tables. Rows must have unit norm."""
        return np.hstack(
            [
                self.cells_in(table_index, unit_vectors)
                for table_index in range(self.n_tables)
            ]
        )

    def cells_in(self, table_index: int, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each row's cell id in one table, followed by those of its nearest neighbour cells.

        The hash is linear in the lattice point, so a neighbour's id differs by the hash of a root.
        """
        rng = np.random.default_rng([self.seed, 1 + table_index])
        projection = (
            rng.normal(size=(self.n_dimensions, 8 * self.n_blocks)) / self.width
        )
        points = (
            unit_vectors @ projection + rng.uniform(0, 2, 8 * self.n_blocks)
        ).reshape(-1, 8)
        multipliers = rng.integers(1 << 63, size=(self.n_blocks, 8))
        nearest = nearest_points(points)
        n_facets = self.n_blocks * len(ROOTS)
        cell_ids = (
            _to_doubled_coordinates(nearest).reshape(-1, multipliers.size)
            @ multipliers.ravel()
        )
        facet_proximity = ((points - nearest) @ ROOTS.T).reshape(-1, n_facets)
        nearest_facets = np.argpartition(-facet_proximity, self.n_probes - 1, axis=1)[
            :, : self.n_probes
        ]
        probe_offsets = (multipliers @ _to_doubled_coordinates(ROOTS).T).ravel()[
            nearest_facets
        ]
        return np.column_stack(
            [cell_ids, cell_ids[:, None] + probe_offsets]
        ) + rng.integers(1 << 63)


def _nearest_d8_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest integer point with an even coordinate sum for each row.

    If the rounded sum is odd, the coordinate with the largest error is rounded the other way.
    """
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst_dims = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, worst_dims] += np.where(
        points[odd_rows, worst_dims] > rounded[odd_rows, worst_dims], 1, -1
    )
    return rounded


def _to_doubled_coordinates(points: np.ndarray) -> np.ndarray:
    return (2 * points).astype(np.int64)
