"""Exact cosine verification of candidate pairs in one cell, or in two blocks of an oversized cell.

Pairs are never shuffled. Each task emits only a link count and a single edge per vector and tile,
which is enough to preserve the connected components.
"""

import numpy as np
import pyarrow as pa

from panelcast.llm.vectors import as_matrix, normalize_rows

MATCHES_SCHEMA = "node bigint, id bigint, n_links bigint, least bigint"
"""``least`` is the minimum id in the vector's connected component within one tile."""

_CELLS_PER_CHUNK = 2_048


def verify_tiles(rows: pa.Table, n_dimensions: int, min_cosine: float) -> pa.Table:
    """Return the matches for every tile in ``rows``. A tile is a ``cell`` and two of its blocks."""
    keys = np.array(
        [rows[name].to_numpy() for name in ("block", "high", "low", "cell")]
    )
    order = np.lexsort(keys)
    unit_vectors = normalize_rows(as_matrix(rows["vector"], n_dimensions))
    earlier_cells = rows["earlier"].combine_chunks()
    nodes, ids, n_copies = (
        rows[name].to_numpy() for name in ("node", "id", "n_copies")
    )
    matches = [np.empty((4, 0), np.int64)]
    for tile in np.split(
        order, 1 + np.flatnonzero(np.diff(keys[1:, order]).any(axis=0))
    ):
        if len(tile) < 2:
            continue
        left, right = (tile[keys[0, tile] == keys[side, tile[0]]] for side in (1, 2))
        adjacency = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        if len(left) == len(right) == len(tile):
            adjacency &= tile[:, None] < tile
        if not adjacency.any():
            continue
        left, right, adjacency = _drop_unlinked(left, right, adjacency)
        adjacency &= ~_have_common_cell(
            earlier_cells.take(left), earlier_cells.take(right)
        )
        if adjacency.any():
            left, right, adjacency = _drop_unlinked(left, right, adjacency)
            members, member_indices = np.unique(
                np.concatenate([left, right]), return_inverse=True
            )
            n_links = np.zeros(len(members), np.int64)
            np.add.at(
                n_links,
                member_indices,
                np.append(adjacency @ n_copies[right], n_copies[left] @ adjacency),
            )
            src, dst = np.nonzero(adjacency)
            min_ids = _min_component_ids(
                ids[members], member_indices[src], member_indices[len(left) + dst]
            )
            matches.append([nodes[members], ids[members], n_links, min_ids])
    return pa.table(list(np.hstack(matches)), ["node", "id", "n_links", "least"])


def _drop_unlinked(left: np.ndarray, right: np.ndarray, adjacency: np.ndarray):
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    return left[row_mask], right[column_mask], adjacency[row_mask][:, column_mask]


def _have_common_cell(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix indicating which pairs of left and right cell lists overlap."""
    sides = [
        (side.value_parent_indices().to_numpy(), side.flatten())
        for side in (left, right)
    ]
    common_cells = np.intersect1d(sides[0][1], sides[1][1])
    overlaps = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(common_cells), _CELLS_PER_CHUNK):
        chunk = common_cells[start : start + _CELLS_PER_CHUNK]
        indicators = []
        for (row_indices, cells), n_rows in zip(sides, overlaps.shape):
            positions = np.searchsorted(chunk, cells).clip(max=len(chunk) - 1)
            in_chunk = chunk[positions] == cells
            indicators.append(np.zeros((n_rows, len(chunk)), np.float32))
            indicators[-1][row_indices[in_chunk], positions[in_chunk]] = 1
        overlaps |= indicators[0] @ indicators[1].T > 0
    return overlaps


def _min_component_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id in each member's component, using union-find with pointer jumping."""
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    roots = np.arange(len(sorted_ids))
    edges = ranks[np.array([src, dst])]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return sorted_ids[roots[ranks]]
