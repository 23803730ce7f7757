"""Spatial partitioning with a k-d tree, used to prune nearest-neighbour searches."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np

from wardlight.session import register_pickle_by_value

register_pickle_by_value(__name__)

BOX_POINTS = 192
BLOCK_POINTS = 512

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CellTree:
    """A k-d tree. Node i either has children ``left[i]`` and ``left[i] + 1`` or is a leaf cell."""

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int) -> Self:
        """Build a tree by repeatedly splitting near the median of the axis with the most spread.

        A node becomes a leaf when it has at most ``leaf_size`` points or they are all identical.
        """
        subsets, nodes = [points], []
        while len(nodes) < len(subsets):
            subset, subsets[len(nodes)] = subsets[len(nodes)], None
            if len(subset) <= leaf_size or (subset == subset[0]).all():
                nodes.append((0, 0.0, -1))
                continue
            axis = np.abs(subset - np.median(subset, axis=0)).mean(axis=0).argmax()
            values, counts = np.unique(subset[:, axis], return_counts=True)
            split_index = np.abs(counts.cumsum()[:-1] - len(subset) / 2).argmin()
            lower, upper = values[split_index : split_index + 2]
            threshold = min((lower + upper) / 2, np.nextafter(upper, lower))
            nodes.append((axis, threshold, len(subsets)))
            subsets += [
                subset[subset[:, axis] <= threshold],
                subset[subset[:, axis] > threshold],
            ]
        return cls(*map(np.array, zip(*nodes)))

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf cell that contains each point."""
        node = np.zeros(len(points), np.int64)
        while len(row := np.flatnonzero(self.left[node] >= 0)):
            parent = node[row]
            node[row] = self.left[parent] + (
                points[row, self.axis[parent]] > self.cut[parent]
            )
        return node

    def other_cells_within(self, points: np.ndarray, sq_radii: np.ndarray) -> Pairs:
        """Return (point index, cell) pairs for the cells within each point's squared search radius.

        The cell that contains the point is excluded.
        """
        row = np.arange(len(points))
        node = np.zeros_like(row)
        sq_offsets = np.zeros_like(points)
        rows, cells = [row[:0]], [node[:0]]
        while len(row):
            is_internal = self.left[node] >= 0
            rows.append(row[~is_internal])
            cells.append(node[~is_internal])
            row = row[is_internal]
            node = node[is_internal]
            sq_offsets = sq_offsets[is_internal]
            offset = points[row, self.axis[node]] - self.cut[node]
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(row)), self.axis[node]] = offset**2
            crosses_split = far_sq_offsets.sum(axis=1) < sq_radii[row]
            near_child = self.left[node] + (offset > 0)
            far_child = self.left[node] + (offset <= 0)
            row = np.concatenate([row, row[crosses_split]])
            node = np.concatenate([near_child, far_child[crosses_split]])
            sq_offsets = np.concatenate([sq_offsets, far_sq_offsets[crosses_split]])
        row = np.concatenate(rows)
        cell = np.concatenate(cells)
        is_other_cell = cell != self.cell_of(points)[row]
        return row[is_other_cell], cell[is_other_cell]


def find_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int, sq_radii: np.ndarray
) -> Pairs:
    """Return the squared distances and indices of the ``k`` nearest candidates to each query.

    Only candidates within the query's squared search radius qualify. The farthest comes last, and
    unfilled slots have index -1. The candidates are indexed in a k-d tree, so each query is
    compared only with the leaves within its radius.
    """
    tree = CellTree.grow(candidates, BOX_POINTS)
    # An oversized leaf contains only duplicates of one point, so any k of them are enough.
    leaves = {
        leaf: rows[: max(BOX_POINTS, k)]
        for leaf, rows in _group_indices_by_key(tree.cell_of(candidates))
    }
    sq_distances = np.repeat(sq_radii[:, None], k, axis=1)
    indices = np.full((len(queries), k), -1)

    def search_leaves(query_rows: np.ndarray, leaf_ids: np.ndarray) -> None:
        for leaf, positions in _group_indices_by_key(leaf_ids):
            for block in np.array_split(
                query_rows[positions], ceil(len(positions) / BLOCK_POINTS)
            ):
                leaf_sq_distances = _squared_distances(
                    candidates[leaves[leaf]], queries[block]
                ).T
                has_closer = leaf_sq_distances.min(axis=1) < sq_distances[block, -1]
                block = block[has_closer]
                merged_sq_distances = np.hstack(
                    [sq_distances[block], leaf_sq_distances[has_closer]]
                )
                merged_indices = np.hstack(
                    [indices[block], np.tile(leaves[leaf], (len(block), 1))]
                )
                top_k = np.argpartition(merged_sq_distances, k - 1, axis=1)[:, :k]
                sq_distances[block] = np.take_along_axis(
                    merged_sq_distances, top_k, axis=1
                )
                indices[block] = np.take_along_axis(merged_indices, top_k, axis=1)

    search_leaves(np.arange(len(queries)), tree.cell_of(queries))
    search_leaves(*tree.other_cells_within(queries, sq_distances[:, -1]))
    return sq_distances, indices


def _squared_distances(candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances.

    Summing one axis at a time keeps the arrays small and preserves precision for large coordinates.
    """
    sq_distances, diffs = np.zeros((2, len(candidates), len(queries)))
    for candidate_coords, query_coords in zip(candidates.T, queries.T.copy()):
        np.subtract(candidate_coords[:, None], query_coords, out=diffs)
        sq_distances += np.square(diffs, out=diffs)
    return sq_distances


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys, np.split(order, starts[1:]))
