"""Build and search a vantage-point tree (Yianilos 1993), and fit the top-level tree that partitions space into regions."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LEAF_ROWS = 32

# Relative tolerance that widens the bounds, so that rounding error never prunes a neighbour or a tie.
_DISTANCE_TOLERANCE = 1e-9

_NO_NEIGHBOUR_ID = np.iinfo(np.int64).max


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=1))


def _select_vantage_point(vectors: np.ndarray) -> int:
    """Return the index of the point farthest from the centroid, which gives a wide spread of distances."""
    return int(np.argmax(_distances(vectors, vectors.mean(axis=0))))


def _select_split_radius(distances: np.ndarray) -> float:
    """Split at the widest gap in the middle third of the distances; unlike the median, this tends to separate clusters."""
    middle_third = np.sort(distances)[
        len(distances) // 3 : len(distances) - len(distances) // 3
    ]
    gap_index = np.argmax(np.diff(middle_third, append=middle_third[-1]))
    return middle_third[gap_index : gap_index + 2].mean()


def _branches(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
    """Return the row ranges of a node's inner and outer subtrees, which follow its vantage point at ``start``."""
    middle = (start + 1 + end) // 2
    return (start + 1, middle), (middle, end)


@dataclass(frozen=True)
class Regions:
    """A partition of the vector space into the leaves of a perfect binary tree, stored in heap order.

    Node ``n`` routes a vector to ``2n + 1`` if it lies outside the node's split radius, and to ``2n`` otherwise.
    """

    vantages: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> Regions:
        """Recursively split the sample in two, down to the given ``depth``."""
        vantage_points = np.zeros((1 << depth, sample.shape[1]))
        split_radii = np.zeros(1 << depth)
        points_by_node = {1: sample}
        for node in range(1, 1 << depth):
            if len(points := points_by_node.pop(node, ())):
                vantage_points[node] = points[_select_vantage_point(points)]
                distances = _distances(points, vantage_points[node])
                split_radii[node] = _select_split_radius(distances)
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    points[distances <= split_radii[node]],
                    points[distances > split_radii[node]],
                )
        return cls(vantage_points, split_radii)

    def __len__(self) -> int:
        return len(self.cuts)

    def within(
        self, vectors: np.ndarray, radii: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and the regions that may lie within each row's search radius.

        Without ``radii``, return only the region containing each row. Vectors whose dimension differs from the sample's
        are all assigned to region 0.
        """
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), np.int64)
        if vectors.shape[1] != self.vantages.shape[1]:
            return rows, np.zeros_like(nodes)
        for _ in range(len(self).bit_length() - 1):
            distances = _distances(vectors[rows], self.vantages[nodes])
            split_radii = self.cuts[nodes]
            nodes = 2 * nodes + (distances > split_radii)
            if radii is not None:
                crosses_split = ~(
                    np.abs(distances - split_radii)
                    - _DISTANCE_TOLERANCE * (distances + split_radii)
                    > radii[rows]
                )
                rows = np.append(rows, rows[crosses_split])
                nodes = np.append(nodes, nodes[crosses_split] ^ 1)
        return rows, nodes - len(self)


class VantagePointTree(NamedTuple):
    """A tree stored as rows in preorder. ``shells`` holds the min and max distance from a vantage point to each subtree."""

    ids: np.ndarray
    vectors: np.ndarray
    shells: np.ndarray

    @classmethod
    def grow(cls, ids: np.ndarray, vectors: np.ndarray) -> VantagePointTree:
        """Build a tree by reordering ``ids`` and ``vectors`` in place."""
        shells = np.zeros((len(ids), 2, 2))
        stack = [(0, len(ids))]
        while stack:
            start, end = stack.pop()
            if end - start <= _LEAF_ROWS:
                continue
            vantage_index = _select_vantage_point(vectors[start:end])
            distances = _distances(vectors[start:end], vectors[start + vantage_index])
            distances[vantage_index] = -1
            order = np.argsort(distances, kind="stable")
            ids[start:end], vectors[start:end] = (
                ids[start:end][order],
                vectors[start:end][order],
            )
            shells[start] = [
                distances[order[[low - start, high - 1 - start]]]
                for low, high in _branches(start, end)
            ]
            stack += _branches(start, end)
        return cls(ids, vectors, shells)

    @classmethod
    def from_bytes(cls, ids: bytes, vectors: bytes, shells: bytes) -> VantagePointTree:
        """Deserialise a tree from the raw bytes of its arrays."""
        id_array = np.frombuffer(ids, np.int64)
        return cls(
            id_array,
            np.frombuffer(vectors).reshape(len(id_array), -1),
            np.frombuffer(shells).reshape(-1, 2, 2),
        )


class NeighbourSearch:
    """A vectorised k-nearest-neighbour search of one tree for a block of queries.

    Each query first searches its own leaf, then every subtree that cannot be pruned. ``radii`` holds, for each query,
    a distance within which ``k`` neighbours have already been found elsewhere.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        ids: np.ndarray,
        queries: np.ndarray,
        radii: np.ndarray,
        k: int,
        relaxation: float,
    ) -> None:
        self.tree = tree
        self.ids = ids
        self.queries = queries
        self.radii = radii.copy()
        self.relaxation = relaxation
        self.best = np.full((len(queries), k), np.inf)
        self.best_ids = np.full(self.best.shape, _NO_NEIGHBOUR_ID)
        self.home = np.zeros(len(queries), np.int64)

    def run(self) -> list[np.ndarray]:
        """Return arrays of query ids, neighbour ids and distances, with up to ``k`` neighbours per query."""
        all_indices = np.arange(len(self.queries))
        self._descend(0, len(self.tree.ids), all_indices)
        self._explore(0, len(self.tree.ids), all_indices, np.zeros(len(all_indices)))
        query_indices, ranks = np.nonzero(
            (self.best_ids != _NO_NEIGHBOUR_ID) | np.isfinite(self.best)
        )
        return [
            self.ids[query_indices],
            self.best_ids[query_indices, ranks],
            self.best[query_indices, ranks],
        ]

    def _descend(self, start: int, end: int, query_indices: np.ndarray) -> None:
        if end - start <= _LEAF_ROWS:
            self.home[query_indices] = start
            self._offer(start, end, query_indices)
        elif len(query_indices):
            is_inside = (
                _distances(self.queries[query_indices], self.tree.vectors[start])
                <= self.tree.shells[start, 0, 1]
            )
            for branch, mask in zip(_branches(start, end), (is_inside, ~is_inside)):
                self._descend(*branch, query_indices[mask])

    def _explore(
        self, start: int, end: int, query_indices: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        in_range = ~(self.relaxation * lower_bounds > self.radii[query_indices])
        query_indices = query_indices[in_range]
        lower_bounds = lower_bounds[in_range]
        if end - start <= _LEAF_ROWS:
            self._offer(start, end, query_indices[self.home[query_indices] != start])
        elif len(query_indices):
            self._offer(start, start + 1, query_indices)
            distances = _distances(
                self.queries[query_indices], self.tree.vectors[start]
            )
            for branch, (min_distance, max_distance) in zip(
                _branches(start, end), self.tree.shells[start]
            ):
                branch_bounds = np.maximum(
                    min_distance - distances, distances - max_distance
                ) - _DISTANCE_TOLERANCE * (distances + max_distance)
                self._explore(
                    *branch, query_indices, np.maximum(lower_bounds, branch_bounds)
                )

    def _offer(self, start: int, end: int, query_indices: np.ndarray) -> None:
        """Merge rows ``start:end`` into each query's top k. A matrix product prefilters the pairs to measure exactly."""
        queries = self.queries[query_indices]
        vectors = self.tree.vectors[start:end]
        ids = self.tree.ids[start:end]
        squared_norm_sums = np.square(queries).sum(axis=1)[:, None] + np.square(
            vectors
        ).sum(axis=1)
        out_of_range = squared_norm_sums * (
            1 - _DISTANCE_TOLERANCE
        ) - 2 * queries @ vectors.T > np.square(self.radii[query_indices, None])
        is_candidate = ~out_of_range & (self.ids[query_indices, None] != ids)
        has_candidates = is_candidate.any(axis=1)
        query_indices = query_indices[has_candidates]
        is_candidate = is_candidate[has_candidates]
        rows, columns = np.nonzero(is_candidate)
        distances = np.full(is_candidate.shape, np.inf)
        distances[rows, columns] = _distances(
            self.queries[query_indices[rows]], vectors[columns]
        )
        merged_distances = np.hstack([self.best[query_indices], distances])
        merged_ids = np.hstack(
            [
                self.best_ids[query_indices],
                np.where(is_candidate, ids, _NO_NEIGHBOUR_ID),
            ]
        )
        order = np.lexsort((merged_ids, merged_distances))[:, : self.best.shape[1]]
        self.best[query_indices] = np.take_along_axis(merged_distances, order, axis=1)
        self.best_ids[query_indices] = np.take_along_axis(merged_ids, order, axis=1)
        self.radii[query_indices] = np.minimum(
            self.radii[query_indices], self.best[query_indices, -1]
        )
