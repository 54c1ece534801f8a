"""Cover trees over a block of vectors, and dual-tree maximum inner product search (MIPS) between two trees.

Each node is a ball centred on one of its points. Its child centres form an epsilon-net: the first is the node's own
centre (nesting), every point is assigned to the nearest one (covering), and they are at least as far apart as any
point is from its centre (separation). See Beygelzimer, Kakade and Langford (2006), and Curtin and Ram (2014).
"""

import io
from typing import NamedTuple

import numpy as np

from macrotide.llm.batches import concat_ranges

# Children cover their parent with radius ``parent_radius / _BASE``, unless that needs more than ``_MAX_CHILDREN``.
_BASE = 2.0
_MAX_CHILDREN = 32
# Pruning bounds are widened by this fraction of the vector norms, which far exceeds any rounding error.
_PRUNING_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)


class CoverTree(NamedTuple):
    """An array-backed cover tree. Each node is a contiguous slice of points, and nodes are numbered breadth-first from 0."""

    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    child_counts: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "CoverTree":
        """Build a tree over one or more points. Each node's centre is the first point in its slice."""
        order = np.arange(len(ids))
        node_ranges = [(0, len(ids))]
        nodes = []
        for start, size in node_ranges:
            members = order[start : start + size]
            offsets = points[members].astype(float) - points[members[0]]
            sq_norms = np.einsum("ij,ij->i", offsets, offsets)
            first_child = len(node_ranges)
            if size > leaf_size:
                children = _build_epsilon_net(
                    offsets, sq_norms, min(_MAX_CHILDREN, 2 * size // leaf_size)
                )
                members[:] = members[
                    np.lexsort((~children.is_centre, children.nearest))
                ]
                sizes = np.bincount(children.nearest)
                node_ranges.extend(
                    zip(start + np.cumsum(sizes) - sizes, sizes, strict=True)
                )
            nodes.append(
                (
                    start,
                    size,
                    np.sqrt(sq_norms.max()),
                    first_child,
                    len(node_ranges) - first_child,
                )
            )
        return cls(ids[order], points[order], *map(np.array, zip(*nodes, strict=True)))

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree, downcasting integer points to the smallest dtype that fits them."""
        points, buffer = self.points, io.BytesIO()
        if points.dtype.kind == "i":
            points = points.astype(
                np.min_scalar_type(min(points.min(initial=0), ~points.max(initial=0)))
            )
        np.savez(buffer, **self._replace(points=points)._asdict())
        return buffer.getvalue()

    def centres(self, nodes: np.ndarray | int) -> np.ndarray:
        """Return the centres of the given nodes as float64."""
        return self.points[self.starts[nodes]].astype(float)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of all the given nodes."""
        return concat_ranges(self.first_children[nodes], self.child_counts[nodes])

    def run(self, node: int) -> slice:
        """Return the slice of points that belong to a node."""
        return slice(self.starts[node], self.starts[node] + self.sizes[node])


class _EpsilonNet(NamedTuple):
    nearest: np.ndarray
    is_centre: np.ndarray


def _build_epsilon_net(
    offsets: np.ndarray, sq_norms: np.ndarray, max_centres: int
) -> _EpsilonNet:
    """Pick centres by farthest-first traversal until all points are covered. If all are identical, split them evenly."""
    size = len(sq_norms)
    sq_cover_radius = sq_norms.max() / _BASE**2
    net = _EpsilonNet(np.zeros(size, int), np.arange(size) == 0)
    if not sq_cover_radius:
        return net._replace(nearest=np.arange(size) * min(max_centres, size) // size)
    min_sq_dists = sq_norms.copy()
    for child in range(1, max_centres):
        centre = min_sq_dists.argmax()
        if min_sq_dists[centre] <= sq_cover_radius:
            break
        sq_dists = sq_norms - 2 * (offsets @ offsets[centre]) + sq_norms[centre]
        net.nearest[sq_dists < min_sq_dists], net.is_centre[centre] = child, True
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
    return net


class DualTreeSearch:
    """Track the top ``k`` matches for each point of a query tree. Results from one data tree help prune the next.

    Attributes:
        scores, ids: One row per query in tree order, sorted by descending score with ties broken by id.
        counts: The number of filled entries in each row.
        n_scored: The number of point-to-point inner products computed.
    """

    def __init__(self, queries: CoverTree, k: int, skip_own_id: bool):
        self._queries = queries
        self._k = k
        self._skip_own_id = skip_own_id
        self._nothing = _INT64_INFO.min if queries.points.dtype.kind == "i" else -np.inf
        self.scores = np.full((len(queries.ids), k), self._nothing)
        self.ids = np.full(self.scores.shape, _INT64_INFO.max)
        self.counts = np.zeros(len(queries.ids), int)
        self.n_scored = 0
        # Lower bound on each query's kth best score.
        self._floors = self.scores[:, -1].copy()

    def visit(self, data_tree: CoverTree) -> None:
        """Traverse both trees together. Each query node passes only the unpruned data nodes to its children."""
        self._seed(data_tree)
        queries = self._queries
        stack = [(0, np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            is_leaf = not queries.child_counts[query_node]
            nodes = self._descend(
                query_node,
                data_tree,
                nodes,
                -1 if is_leaf else queries.radii[query_node],
            )
            if is_leaf:
                self._score_leaves(query_node, data_tree, nodes)
            elif len(nodes):
                stack.extend(
                    (child, nodes) for child in queries.children(np.array([query_node]))
                )

    def _seed(self, data_tree: CoverTree) -> None:
        """Initialize missing lower bounds by scoring each query leaf against its most promising data leaves."""
        leaves = np.flatnonzero(data_tree.child_counts == 0)
        for query_node in np.flatnonzero(self._queries.child_counts == 0):
            query_slice = self._queries.run(query_node)
            if self._floors[query_slice].min() == self._nothing:
                ranked_leaves = self._best_first(query_node, data_tree, leaves)
                n_leaves = (
                    np.searchsorted(
                        np.cumsum(data_tree.sizes[ranked_leaves]), self._k, "right"
                    )
                    + 1
                )
                scores, _, is_eligible = self._score(
                    query_slice, data_tree, ranked_leaves[:n_leaves]
                )
                if scores.shape[1] >= self._k:
                    kth_scores = np.partition(
                        np.where(is_eligible, scores, self._nothing), -self._k
                    )[:, -self._k]
                    self._floors[query_slice] = np.maximum(
                        self._floors[query_slice], kth_scores
                    )

    def _descend(
        self,
        query_node: int,
        data_tree: CoverTree,
        nodes: np.ndarray,
        max_radius: float,
    ) -> np.ndarray:
        """Repeatedly prune the data nodes and expand internal nodes larger than ``max_radius`` into their children."""
        frontier = [nodes[:0]]
        while len(nodes := self._unpruned(query_node, data_tree, nodes)):
            should_expand = (data_tree.radii[nodes] > max_radius) & (
                data_tree.child_counts[nodes] > 0
            )
            frontier.append(nodes[~should_expand])
            nodes = data_tree.children(nodes[should_expand])
        return np.concatenate(frontier)

    def _unpruned(
        self, query_node: int, data_tree: CoverTree, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the data nodes whose inner product upper bound is at least the query node's worst kth score."""
        query_centre = self._queries.centres(query_node)
        query_radius = self._queries.radii[query_node]
        centres = data_tree.centres(nodes)
        radii = data_tree.radii[nodes]
        query_norm = np.linalg.norm(query_centre)
        norms = np.linalg.norm(centres, axis=1)
        upper_bounds = (
            centres @ query_centre
            - query_norm * norms
            + (query_norm + query_radius) * (norms + radii) * (1 + _PRUNING_TOLERANCE)
        )
        return nodes[
            np.maximum(upper_bounds, self._nothing)
            >= self._floors[self._queries.run(query_node)].min()
        ]

    def _best_first(
        self, query_node: int, data_tree: CoverTree, nodes: np.ndarray
    ) -> np.ndarray:
        return nodes[
            np.argsort(-(data_tree.centres(nodes) @ self._queries.centres(query_node)))
        ]

    def _score_leaves(
        self, query_node: int, data_tree: CoverTree, leaves: np.ndarray
    ) -> None:
        """Score leaves best-first in batches of increasing size, pruning the remaining leaves after each batch."""
        query_slice = self._queries.run(query_node)
        leaves = self._best_first(query_node, data_tree, leaves)
        batch_size = 4
        while len(leaves):
            self._admit(
                query_slice, *self._score(query_slice, data_tree, leaves[:batch_size])
            )
            leaves = self._unpruned(query_node, data_tree, leaves[batch_size:])
            batch_size = min(8 * batch_size, 256)

    def _score(
        self, query_slice: slice, data_tree: CoverTree, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score a slice of queries against the leaves' points. Return the scores, point ids and a mask of eligible pairs."""
        members = concat_ranges(data_tree.starts[leaves], data_tree.sizes[leaves])
        scores = inner_products(
            self._queries.points[query_slice], data_tree.points[members]
        )
        ids = data_tree.ids[members]
        self.n_scored += scores.size
        return (
            scores,
            ids,
            (self._queries.ids[query_slice, None] != ids) | (not self._skip_own_id),
        )

    def _admit(
        self,
        query_slice: slice,
        scores: np.ndarray,
        ids: np.ndarray,
        is_eligible: np.ndarray,
    ) -> None:
        may_beat_kth = (scores > self.scores[query_slice, -1:]) | (
            ids <= self.ids[query_slice, -1:]
        )
        rows, columns = np.nonzero(
            is_eligible & may_beat_kth & (scores >= self._floors[query_slice, None])
        )
        if not len(rows):
            return
        query_indices = np.arange(len(scores))
        self.counts[query_slice] = np.minimum(
            self.counts[query_slice] + np.bincount(rows, minlength=len(query_indices)),
            self._k,
        )
        scores = np.append(scores[rows, columns], self.scores[query_slice])
        ids = np.append(ids[columns], self.ids[query_slice])
        rows = np.append(rows, np.repeat(query_indices, self._k))
        ascending_order = np.lexsort((~ids, scores, rows))
        top_k = ascending_order[
            np.searchsorted(rows[ascending_order], query_indices, "right")[:, None]
            - 1
            - np.arange(self._k)
        ]
        self.scores[query_slice], self.ids[query_slice] = scores[top_k], ids[top_k]
        self._floors[query_slice] = np.maximum(
            self._floors[query_slice], self.scores[query_slice, -1]
        )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of left and right rows. Integer results are exact and saturate at the int64 limits."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if left.dtype.kind != "i":
        return left_float @ right_float.T
    max_abs_right = max(-float(right.min(initial=0)), float(right.max(initial=0)))
    if np.abs(left_float).sum(axis=1).max() * max_abs_right < 2**53:
        return (left_float @ right_float.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, _INT64_INFO.min, _INT64_INFO.max
    ).astype(np.int64)
