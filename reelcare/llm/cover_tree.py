"""Cover trees over a block of integer vectors, with dual-tree maximum inner product search.

The tree follows Beygelzimer, Kakade and Langford (2006), with multiple points per leaf. The
traversal and its pruning bound follow Curtin and Ram's dual-tree max-kernel search (2014).
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from reelcare.llm.batches import concat_ranges

NO_LOWER_BOUND = np.iinfo(np.int64).min

# The covering radius shrinks by this factor at each level. In high dimensions that can make
# nearly every point a centre, so the number of children per node is also capped.
_EXPANSION = 2
_MAX_CHILDREN = 8
_LEAF_SIZE = 128
_POINTS_PER_PRODUCT = 2048


class CoverTree(NamedTuple):
    """Points ordered so that each node is a contiguous range, plus per-node arrays, root first."""

    ids: np.ndarray
    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    size: np.ndarray
    first_child: np.ndarray
    children: np.ndarray


class Matches(NamedTuple):
    """The current top matches for each query. ``query`` indexes the query tree's points."""

    query: np.ndarray
    id: np.ndarray
    score: np.ndarray


def serialise(tree: CoverTree) -> bytes:
    """Serialise a tree to bytes, downcasting its points to the smallest dtype that fits."""
    min_dtype = np.min_scalar_type(-np.abs(tree.points).max(initial=0) - 1)
    buffer = io.BytesIO()
    np.savez(buffer, **tree._replace(points=tree.points.astype(min_dtype))._asdict())
    return buffer.getvalue()


def deserialise(data: bytes) -> CoverTree:
    """Load a tree from bytes. Inverse of ``serialise``."""
    tree = CoverTree(**np.load(io.BytesIO(data)))
    return tree._replace(points=tree.points.astype(np.int64))


def select_farthest_centres(
    points: np.ndarray, first_centre: int, max_centres: int, cover_radius: float = 0
) -> tuple:
    """Select up to ``max_centres`` centres and assign each point to its nearest one.

    Uses farthest-first traversal until every point is within ``cover_radius`` of a centre, so
    centres are at least as far from each other as any point is from its assigned centre.
    """
    centres = [first_centre]
    assignments = np.zeros(len(points), int)
    min_distances = _distances(points, points[first_centre])
    while len(centres) < max_centres and min_distances.max() > cover_radius:
        centres.append(int(min_distances.argmax()))
        new_distances = _distances(points, points[centres[-1]])
        assignments[new_distances < min_distances] = len(centres) - 1
        min_distances = np.minimum(min_distances, new_distances)
    return centres, assignments


def build(ids: np.ndarray, points: np.ndarray) -> CoverTree:
    """Build a cover tree from at least one point.

    A node's first child shares its centre, and the points in each leaf are sorted by id.
    """
    order = np.argsort(ids, kind="stable")
    nodes = [(order[0], 0, len(order))]
    node_metadata = []
    for centre, start, size in nodes:
        members = order[start : start + size].copy()
        node_points = points[members].astype(float)
        radius = _distances(node_points, points[centre]).max()
        first_child = len(nodes)
        if size > _LEAF_SIZE and radius > 0:
            first_centre = np.flatnonzero(members == centre)[0]
            centres, assignments = select_farthest_centres(
                node_points, first_centre, _MAX_CHILDREN, radius / _EXPANSION
            )
            order[start : start + size] = members[
                np.argsort(assignments, kind="stable")
            ]
            sizes = np.bincount(assignments)
            nodes += zip(members[centres], start + np.cumsum(sizes) - sizes, sizes)
        node_metadata.append((radius, first_child, len(nodes) - first_child))
    centre, start, size = np.array(nodes).T
    radius, first_child, children = map(np.array, zip(*node_metadata))
    centre = np.argsort(order)[centre]
    return CoverTree(
        ids[order], points[order], centre, radius, start, size, first_child, children
    )


def score_upper_bounds(
    query_centre: np.ndarray,
    query_radius: float,
    centres: np.ndarray,
    radii: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the inner products between the query ball and each data ball."""
    query_centre = query_centre.astype(float)
    centres = centres.astype(float)
    query_norm = np.linalg.norm(query_centre)
    norms = np.linalg.norm(centres, axis=1)
    slack = query_radius * norms + radii * query_norm + query_radius * radii
    rounding_margin = 1e-9 * (query_norm * norms + slack)
    return centres @ query_centre + slack + rounding_margin


class DualTreeSearch:
    """Finds each query's top ``k`` data points by inner product, breaking ties by smallest id.

    ``floors`` holds a lower bound on each query's k-th best score and is tightened during the
    search. Self-matches (same id) are excluded. ``scored`` counts the pairs evaluated.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, floors: np.ndarray
    ) -> None:
        self.queries = queries
        self.data = data
        self.k = k
        self.floors = floors.copy()
        self.scored = 0
        max_norms = [
            np.linalg.norm(tree.points, axis=1).max() for tree in (queries, data)
        ]
        # Floating-point products are much faster, and exact for integers of this size.
        self._number = np.float64 if max_norms[0] * max_norms[1] < 2**52 else np.int64
        self._found = [empty_matches()]

    def run(self) -> Matches:
        """Traverse both trees from their roots and return the matches."""
        self._descend(0, np.zeros(1, int))
        return Matches(*map(np.concatenate, zip(*self._found)))

    def _descend(self, node: int, candidates: np.ndarray) -> None:
        """Prune a query node's candidate data nodes, then expand the side with the larger radius."""
        queries, data = self.queries, self.data
        query_indices = np.arange(
            queries.start[node], queries.start[node] + queries.size[node]
        )
        centre = queries.points[queries.centre[node]]
        radius = queries.radius[node]
        is_leaf = not queries.children[node]
        while True:
            centres = data.points[data.centre[candidates]]
            bounds = score_upper_bounds(
                centre, radius, centres, data.radius[candidates]
            )
            keep_mask = bounds >= self.floors[query_indices].min()
            candidates = candidates[keep_mask]
            bounds = bounds[keep_mask]
            expand_mask = (data.children[candidates] > 0) & (
                is_leaf | (data.radius[candidates] > radius)
            )
            if not expand_mask.any():
                break
            child_nodes = concat_ranges(
                data.first_child[candidates[expand_mask]],
                data.children[candidates[expand_mask]],
            )
            candidates = np.concatenate([candidates[~expand_mask], child_nodes])
        if is_leaf:
            self._score_leaves(
                query_indices, candidates[np.argsort(-bounds)], -np.sort(-bounds)
            )
        elif len(candidates):
            for child in range(queries.children[node]):
                self._descend(queries.first_child[node] + child, candidates)

    def _score_leaves(
        self, query_indices: np.ndarray, leaves: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Score leaves by descending upper bound, since each batch may prune the rest."""
        data, top_matches = self.data, empty_matches()
        # Among identical points, only the k smallest ids can match. Allow one more for a self-match.
        sizes = np.where(data.radius > 0, data.size, np.minimum(data.size, self.k + 1))
        while len(leaves):
            n_leaves = 1 + np.searchsorted(
                np.cumsum(sizes[leaves]), _POINTS_PER_PRODUCT
            )
            point_indices = concat_ranges(
                data.start[leaves[:n_leaves]], sizes[leaves[:n_leaves]]
            )
            top_matches = self.keep_best(
                top_matches, self._score(query_indices, point_indices)
            )
            keep_mask = bounds[n_leaves:] >= self.floors[query_indices].min()
            leaves = leaves[n_leaves:][keep_mask]
            bounds = bounds[n_leaves:][keep_mask]
        self._found.append(top_matches)

    def _score(self, query_indices: np.ndarray, point_indices: np.ndarray) -> Matches:
        left = self.queries.points[query_indices]
        right = self.data.points[point_indices]
        scores = (left.astype(self._number) @ right.astype(self._number).T).astype(
            np.int64
        )
        self.scored += scores.size
        ids = self.data.ids[point_indices]
        floors = self.floors[query_indices]
        if len(point_indices) > self.k:
            floors = np.maximum(
                floors, np.partition(scores, -self.k - 1)[:, -self.k - 1]
            )
        is_not_self = self.queries.ids[query_indices, None] != ids
        row, column = np.nonzero((scores >= floors[:, None]) & is_not_self)
        return Matches(query_indices[row], ids[column], scores[row, column])

    def keep_best(self, existing: Matches, new: Matches) -> Matches:
        """Merge matches, keep each query's top ``k`` and raise its floor to the k-th score."""
        merged = Matches(*map(np.concatenate, zip(existing, new)))
        order = np.lexsort((merged.id, -merged.score, merged.query))
        rank = (
            1
            + np.arange(len(order))
            - np.searchsorted(merged.query[order], merged.query[order])
        )
        kth_indices = order[rank == self.k]
        self.floors[merged.query[kth_indices]] = merged.score[kth_indices]
        return Matches(*(column[order[rank <= self.k]] for column in merged))


def empty_matches() -> Matches:
    """Return an empty set of matches."""
    return Matches(*np.zeros((3, 0), np.int64))


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    offsets = points - centre
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
