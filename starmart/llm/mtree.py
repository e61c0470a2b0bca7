"""An M-tree with best-first search over one shard of vectors (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric. Adding a coordinate that gives all vectors the same norm reduces
maximum inner product search to exact nearest-neighbour search (Bachrach et al., 2014).
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 256
FANOUT = 16

NO_SCORE = -np.iinfo(np.int64).max

# Bounds are floats and scores are integers. This fraction of the maximum possible distance far
# exceeds the rounding error, so pruning never discards a tie.
_PRUNING_TOLERANCE = 1e-6
_LARGEST_EXACT_FLOAT = 2**52


@dataclass(frozen=True)
class Page:
    """A tree node. Each entry holds a vector and its distance to the parent routing object.

    In a leaf, ``targets`` are vector ids. In an internal node they are child page numbers, and
    ``radii`` are the covering radii of the subtrees.
    """

    is_leaf: bool
    vectors: np.ndarray
    targets: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


@dataclass(frozen=True)
class MTree:
    """A tree of ``pages``, root first. ``scale`` is the squared norm of every augmented vector."""

    pages: list[Page]
    scale: float

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        leaf_size: int = LEAF_SIZE,
        fanout: int = FANOUT,
    ) -> MTree:
        """Bulk-load integer ``vectors``, splitting pages around well-separated routing objects."""
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        pages, queue = [], [(np.arange(len(ids)), 0)]
        for members, parent in queue:
            is_leaf = len(members) <= leaf_size
            entries = members
            targets = ids[members]
            radii = np.zeros(len(members))
            if not is_leaf:
                clusters = _split(
                    points, members, min(fanout, math.ceil(len(members) / leaf_size))
                )
                entries = np.array([pivot for _, pivot in clusters])
                targets = len(queue) + np.arange(len(clusters))
                radii = np.array(
                    [_distances(points[c], points[p]).max() for c, p in clusters]
                )
                queue.extend(clusters)
            parent_distances = _distances(points[entries], points[parent])
            pages.append(
                Page(is_leaf, vectors[entries], targets, radii, parent_distances)
            )
        return cls(pages, float(squared_norms.max()))


class TopKSearch:
    """Finds the top ``k`` ``scores`` and their ``ids`` for each query, excluding its own id.

    Empty slots hold ``NO_SCORE``. ``products`` counts the inner products that were computed.
    """

    def __init__(
        self, tree: MTree, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> None:
        self._tree, self._query_ids = tree, query_ids
        squared_norms = np.square(queries, dtype=np.float64).sum(axis=1)
        fits_float64 = (
            math.sqrt(squared_norms.max() * tree.scale) < _LARGEST_EXACT_FLOAT
        )
        self._queries = queries.astype(np.float64 if fits_float64 else np.int64)
        self._both_squares = squared_norms + tree.scale
        self._slack = _PRUNING_TOLERANCE * np.sqrt(self._both_squares)
        self._reach = np.full(len(queries), np.inf)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.products = 0
        # Queries with the same first branch share a queue, so each page scores them as a batch.
        query_indices = np.arange(len(queries))
        first_branch = self._score(
            query_indices, tree.pages[0].vectors[:FANOUT]
        ).argmax(axis=1)
        for branch in np.unique(first_branch):
            self._walk(query_indices[first_branch == branch])

    def _walk(self, queries: np.ndarray) -> None:
        """Traverse pages best-first, ordered by the lower bound on distance to their vectors."""
        queue = [(0.0, 0.0, 0, queries, None, 0.0)]
        while queue:
            _, _, page_no, queries, dist_to_parent, radius = heapq.heappop(queue)
            page = self._tree.pages[page_no]
            entries = np.arange(len(page.targets))
            if dist_to_parent is not None:
                in_range = dist_to_parent - radius <= self._reach[queries]
                queries = queries[in_range]
                dist_to_parent = dist_to_parent[in_range]
                # Prune entries with the triangle inequality before computing any inner products.
                lower_bounds = (
                    np.abs(dist_to_parent[:, None] - page.parent_distances) - page.radii
                )
                is_candidate = lower_bounds <= self._reach[queries, None]
                queries = queries[is_candidate.any(axis=1)]
                entries = entries[is_candidate.any(axis=0)]
            if not len(queries):
                continue
            scores = self._score(queries, page.vectors[entries])
            if page.is_leaf:
                self._offer(queries, scores, page.targets[entries])
                continue
            for entry, distances in zip(
                entries, self._distance(queries, scores).T, strict=True
            ):
                radius = page.radii[entry]
                min_distance = distances.min()
                branch = (page.targets[entry], queries, distances, radius)
                heapq.heappush(
                    queue, (max(min_distance - radius, 0.0), min_distance, *branch)
                )

    def _offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores[self._query_ids[queries, None] == ids] = NO_SCORE
        kth_score = self.scores[queries, -1:]
        kth_id = self.ids[queries, -1:]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        row_mask = is_better.any(axis=1)
        col_mask = is_better.any(axis=0)
        queries = queries[row_mask]
        scores = scores[row_mask][:, col_mask]
        all_scores = np.hstack([self.scores[queries], scores])
        all_ids = np.hstack(
            [self.ids[queries], np.broadcast_to(ids[col_mask], scores.shape)]
        )
        top_indices = np.lexsort((all_ids, -all_scores))[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(all_scores, top_indices, axis=1)
        self.ids[queries] = np.take_along_axis(all_ids, top_indices, axis=1)
        kth_distance = self._distance(queries, self.scores[queries, -1:])[:, 0]
        self._reach[queries] = kth_distance + self._slack[queries]

    def _score(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        self.products += len(queries) * len(vectors)
        return (self._queries[queries] @ vectors.astype(self._queries.dtype).T).astype(
            np.int64
        )

    def _distance(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._both_squares[queries, None] - 2.0 * scores, 0))


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = points - point
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _split(
    points: np.ndarray, members: np.ndarray, num_seeds: int
) -> list[tuple[np.ndarray, int]]:
    """Cluster ``members`` farthest-first, using each cluster's most central member as its pivot."""
    member_points = points[members]
    min_distances = _distances(member_points, member_points[0])
    labels = np.zeros(len(member_points), np.int64)
    for cluster in range(1, num_seeds):
        distances = _distances(member_points, member_points[min_distances.argmax()])
        labels[distances < min_distances] = cluster
        min_distances = np.minimum(min_distances, distances)
    clusters = []
    for label in np.unique(labels):
        # Duplicate vectors cannot be separated by distance, so split an oversized cluster in half.
        cluster = members[labels == label][
            np.argsort(min_distances[labels == label], kind="stable")
        ]
        clusters += (
            np.array_split(cluster, 2)
            if 4 * len(cluster) > 3 * len(members)
            else [cluster]
        )
    return [
        (c, c[_distances(points[c], points[c].mean(axis=0)).argmin()]) for c in clusters
    ]
