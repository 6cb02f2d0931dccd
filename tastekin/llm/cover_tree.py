"""Cover trees over one block of vectors, and their dual-tree traversal (Curtin and Ram, 2014)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from itertools import count

import numpy as np

# Cap the fan-out: in high dimensions, halving the radius could create one child per point.
_MAX_CHILDREN = 16
_ROUNDING_MARGIN = 1e-9
_LONG_MAX = np.iinfo(np.int64).max


@dataclass
class Node:
    """A bounding ball, centred on one of the points, that covers the tree's ``rows``."""

    rows: slice
    centre: np.ndarray
    norm: float
    radius: float
    #: The maximum squared norm among the covered points.
    longest: float
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """A cover tree that reorders ``points`` and their ``ids`` so each node is a contiguous slice.

    A node shares its centre with its first child. Further centres are chosen by farthest-first
    traversal until they cover the node at half its radius, or ``_MAX_CHILDREN`` is reached. The
    children's centres are therefore farther apart than any child's radius.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> None:
        id_order = np.argsort(ids)
        self.ids = ids[id_order]
        self.points = points[id_order]
        self.root = self._node(slice(0, len(ids)), self.points[0].astype(float))
        stack = [self.root]
        while stack:
            node = stack.pop()
            if (
                node.rows.stop - node.rows.start > leaf_size
                and 0 < node.radius < np.inf
            ):
                self._split(node)
                stack += node.children

    def _distances(self, rows: slice, centre: np.ndarray) -> np.ndarray:
        differences = self.points[rows] - centre
        return np.sqrt(np.einsum("ij,ij->i", differences, differences))

    def _node(self, rows: slice, centre: np.ndarray) -> Node:
        radius, max_norm = (
            self._distances(rows, point).max() for point in (centre, 0 * centre)
        )
        return Node(rows, centre, np.linalg.norm(centre), radius, max_norm**2)

    def _split(self, node: Node) -> None:
        rows, centres = node.rows, [node.centre]
        min_distances = self._distances(rows, node.centre)
        assignments = np.zeros(len(min_distances), int)
        while len(centres) < _MAX_CHILDREN and min_distances.max() > node.radius / 2:
            centres.append(self.points[rows][min_distances.argmax()].astype(float))
            distances = self._distances(rows, centres[-1])
            assignments[distances < min_distances] = len(centres) - 1
            min_distances = np.minimum(min_distances, distances)
        order = np.argsort(assignments, kind="stable")
        self.ids[rows], self.points[rows] = (
            self.ids[rows][order],
            self.points[rows][order],
        )
        ends = rows.start + np.cumsum(np.bincount(assignments))
        for centre, start, end in zip(centres, [rows.start, *ends], ends):
            node.children.append(self._node(slice(start, end), centre))


class DualTreeSearch:
    """Top-``k`` maximum inner product search for each query; ties go to the smaller id."""

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, skip_own_id: bool
    ) -> None:
        self._queries = queries
        self._data = data
        self._k = k
        self._skip_own_id = skip_own_id
        self._integers = data.points.dtype.kind == "i"
        self._nothing = -_LONG_MAX if self._integers else -np.inf
        self._scores = np.full((len(queries.ids), k), self._nothing)
        self._ids = np.zeros(self._scores.shape, np.int64)
        #: The number of inner products computed after pruning.
        self.products = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, data ids and scores of all results.

        Node pairs are visited best-first by upper bound, so the k-th scores are as high as
        possible before a borderline pair is tested for pruning.
        """
        tiebreaker = count()
        heap = [(-np.inf, next(tiebreaker), self._queries.root, self._data.root)]
        while heap:
            negated_bound, _, query_node, data_node = heapq.heappop(heap)
            if -negated_bound < self._scores[query_node.rows, -1].min():
                continue
            if data_node.children and (
                data_node.radius >= query_node.radius or not query_node.children
            ):
                pairs = [(query_node, child) for child in data_node.children]
            else:
                pairs = [(child, data_node) for child in query_node.children]
            if not pairs:
                self._compare(query_node, data_node)
            for pair in pairs:
                heapq.heappush(
                    heap, (-_score_upper_bound(*pair), next(tiebreaker), *pair)
                )
        query, rank = np.nonzero(self._scores > self._nothing)
        return (
            self._queries.ids[query],
            self._ids[query, rank],
            self._scores[query, rank],
        )

    def _compare(self, query_node: Node, data_node: Node) -> None:
        ids = self._data.ids[data_node.rows]
        points = self._data.points[data_node.rows]
        if data_node.radius == 0 and (points == points[0]).all():
            # Duplicate vectors tie, so keep the k smallest ids, plus one in case of a self-match.
            ids = ids[: self._k + 1]
            points = points[: self._k + 1]
        scores = self._inner_products(
            self._queries.points[query_node.rows],
            points,
            _magnitude_bound(query_node, data_node),
        )
        self.products += scores.size
        if self._skip_own_id:
            scores[self._queries.ids[query_node.rows, None] == ids] = self._nothing
        to_update = np.flatnonzero(
            scores.max(axis=1) >= self._scores[query_node.rows, -1]
        )
        rows = to_update + query_node.rows.start
        scores = np.hstack([self._scores[rows], scores[to_update]])
        ids = np.hstack([self._ids[rows], np.tile(ids, (len(rows), 1))])
        top_k = np.arange(len(rows))[:, None], np.lexsort((ids, -scores))[:, : self._k]
        self._scores[rows], self._ids[rows] = scores[top_k], ids[top_k]

    def _inner_products(
        self, left: np.ndarray, right: np.ndarray, max_magnitude: float
    ) -> np.ndarray:
        if not self._integers:
            return left @ right.T
        if max_magnitude < 2.0**52:
            return (left.astype(float) @ right.astype(float).T).astype(np.int64)
        exact = left.astype(object) @ right.astype(object).T
        return exact.clip(1 - _LONG_MAX, _LONG_MAX).astype(np.int64)


def _magnitude_bound(query_node: Node, data_node: Node) -> float:
    """Bound the magnitude of any inner product between the nodes, and of its partial sums."""
    return (query_node.norm + query_node.radius) * (data_node.norm + data_node.radius)


def _score_upper_bound(query_node: Node, data_node: Node) -> float:
    """Return an upper bound on the score of any query and data vector from the two nodes.

    The radii bound how far a score can exceed that of the centres. They also bound the distance
    between two vectors from below, which gives a second bound: 2 q.x = |q|^2 + |x|^2 - |q - x|^2.
    """
    centre_bound = (
        query_node.centre @ data_node.centre
        + _magnitude_bound(query_node, data_node)
        - query_node.norm * data_node.norm
    )
    centre_diff = query_node.centre - data_node.centre
    min_distance = max(
        np.sqrt(centre_diff @ centre_diff) - query_node.radius - data_node.radius, 0
    )
    margin = _ROUNDING_MARGIN * (query_node.longest + data_node.longest)
    return (
        min(
            centre_bound, (query_node.longest + data_node.longest - min_distance**2) / 2
        )
        + margin
    )
