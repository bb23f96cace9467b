"""Per-shard maximum inner product search by ball-tree branch and bound (Ram and Gray, KDD 2012).

For a query q, dot(q, c) + |q| * r is an upper bound on the score of any point in a ball with centre
c and radius r. Nodes are visited in descending order of that bound, and only for queries whose
current k-th score they can still beat. Scores are exact integers; bounds are doubles, rounded up.
A node that can at best tie must also contain a smaller id, which prunes heavily duplicated points.
"""

import heapq
from itertools import count

import numpy as np

LEAF_SIZE = 256
NO_SCORE = np.iinfo(np.int64).min
MAX_ID = np.iinfo(np.int64).max

_ROUNDING_TOLERANCE = 1e-9


class Ball:
    """A ball-tree node over a subset of the point matrix's rows, split lazily when visited."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows = rows
        self.centre = points[rows].mean(axis=0)
        distances = np.linalg.norm(points[rows] - self.centre, axis=1)
        self._farthest = rows[distances.argmax()]
        radius = distances.max()
        self.radius = radius + _ROUNDING_TOLERANCE * (
            radius + np.linalg.norm(self.centre)
        )

    def halves(self, points: np.ndarray) -> list["Ball"]:
        """Split into two child nodes at the median along the axis between two distant points."""
        offsets = points[self.rows] - points[self._farthest]
        axis = offsets[np.linalg.norm(offsets, axis=1).argmax()]
        sorted_rows = self.rows[(offsets @ axis).argsort()]
        return [Ball(points, rows) for rows in np.array_split(sorted_rows, 2)]


class TopKMatches:
    """The running top-k ids and scores for each query; empty slots hold `NO_SCORE`.

    `floors` and `floor_ids` are each query's threshold: the score and id of its k-th best known
    match, which may come from another shard. Only matches that outrank it are accepted.
    """

    def __init__(
        self, floors: np.ndarray, k: int, floor_ids: np.ndarray | int = MAX_ID
    ):
        self.floors = floors.copy()
        self.floor_ids = np.full(len(floors), floor_ids)
        self.scores = np.full((len(floors), k), NO_SCORE)
        self.ids = np.zeros((len(floors), k), np.int64)

    def beaten_by(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that outrank each query's current k-th match."""
        thresholds = self.floors[query_indices]
        return (scores > thresholds) | (scores == thresholds) & (
            ids < self.floor_ids[query_indices]
        )

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a query-by-candidate score matrix into the top k, breaking ties by smaller id."""
        k = self.ids.shape[1]
        can_improve = scores.max(axis=1) >= self.floors[query_indices]
        query_indices = query_indices[can_improve]
        scores = scores[can_improve]
        scores = np.where(
            self.beaten_by(query_indices[:, None], ids, scores), scores, NO_SCORE
        )
        id_order = ids.argsort()
        top_indices = id_order[
            np.argsort(~scores[:, id_order], axis=1, kind="stable")[:, :k]
        ]
        scores = np.hstack(
            [
                self.scores[query_indices],
                np.take_along_axis(scores, top_indices, axis=1),
            ]
        )
        ids = np.hstack([self.ids[query_indices], ids[top_indices]])
        order = np.lexsort((ids, ~scores))[:, :k]
        self.scores[query_indices] = np.take_along_axis(scores, order, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, order, axis=1)
        improved = query_indices[
            self.beaten_by(
                query_indices,
                self.ids[query_indices, -1],
                self.scores[query_indices, -1],
            )
        ]
        self.floors[improved], self.floor_ids[improved] = (
            self.scores[improved, -1],
            self.ids[improved, -1],
        )


def search(
    point_ids: np.ndarray,
    points: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    top_k: TopKMatches,
    leaf_size: int = LEAF_SIZE,
) -> int:
    """Update `top_k` with each query's best matches, excluding points with the query's own id.

    Returns the number of inner products computed after pruning.
    """
    float_points = points.astype(float)
    float_queries = queries.astype(float)
    query_norms = np.linalg.norm(float_queries, axis=1)
    if query_norms.max() * np.linalg.norm(float_points, axis=1).max() < 2**52:
        # Matrix multiplication is much faster on doubles, and exact for integers of this size.
        points, queries = float_points, float_queries
    heap, tie_breaker, product_count = [], count(), 0

    def enqueue(node: Ball, query_indices: np.ndarray) -> None:
        bounds = (
            float_queries[query_indices] @ node.centre
            + query_norms[query_indices] * node.radius
        )
        heapq.heappush(
            heap, (-bounds.max(), next(tie_breaker), node, query_indices, bounds)
        )

    enqueue(Ball(float_points, np.arange(len(points))), np.arange(len(queries)))
    while heap:
        *_, node, query_indices, bounds = heapq.heappop(heap)
        query_indices = query_indices[
            top_k.beaten_by(query_indices, point_ids[node.rows].min(), np.floor(bounds))
        ]
        if len(query_indices) and len(node.rows) > leaf_size:
            for child in node.halves(float_points):
                enqueue(child, query_indices)
        elif len(query_indices):
            scores = (queries[query_indices] @ points[node.rows].T).astype(np.int64)
            scores[query_ids[query_indices, None] == point_ids[node.rows]] = NO_SCORE
            top_k.offer(query_indices, point_ids[node.rows], scores)
            product_count += scores.size
    return product_count
