"""A ball tree for branch-and-bound maximum inner product search over integer vectors.

The inner product of a query with any point in a ball is at most its inner product with the centre, plus the radius
times the query's norm (Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", 2012).
"""

import heapq
from dataclasses import dataclass

import numpy as np

NO_SCORE = np.iinfo(np.int64).min + 1
NO_ID = np.iinfo(np.int64).max

# Integer sums below this limit are exact in floating point, where matrix multiplication is much faster.
_FLOAT_EXACT_LIMIT = 2.0**52

# Widen bounds by this relative tolerance so rounding error never prunes a valid candidate.
_BOUND_TOLERANCE = 1e-9


class TopKCandidates:
    """The running top ``k`` points for each query, ordered by score descending, then id ascending.

    Every slot is initialized to the query's threshold: the score and id that a candidate must beat.
    """

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self.scores, self.ids = (
            np.repeat(values[:, None], k, axis=1)
            for values in (threshold_scores, threshold_ids)
        )

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a ``scores`` matrix into the top k. Rows correspond to ``query_indices`` and columns to ``ids``."""
        k = self.scores.shape[1]
        kth_scores = self.scores[query_indices, -1:]
        kth_ids = self.ids[query_indices, -1:]
        rows, columns = np.nonzero(
            (scores > kth_scores) | (scores == kth_scores) & (ids < kth_ids)
        )
        updated_queries = query_indices[np.unique(rows)]
        all_queries = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[rows]]
        )
        all_scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[updated_queries].ravel(), ids[columns]])
        order = np.lexsort((all_ids, -all_scores, all_queries))
        top_indices = order[
            np.searchsorted(all_queries[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )


@dataclass(frozen=True)
class BallTree:
    """An array-backed ball tree. Node ``i`` covers point range ``spans[i]``, with children ``2i + 1``, ``2i + 2``."""

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "BallTree":
        """Build by median splits along the axis between two distant points, never splitting below ``leaf_size``."""
        num_leaves = 1 << max(len(points) // leaf_size, 1).bit_length() - 1
        order = np.arange(len(points))
        float_points = points.astype(np.float64)
        spans, centres, radii = [(0, len(points))], [], []
        for node in range(2 * num_leaves - 1):
            start, end = spans[node]
            node_points = float_points[order[start:end]]
            centres.append(node_points.mean(axis=0))
            distances = np.linalg.norm(node_points - centres[node], axis=1)
            radii.append(
                distances.max()
                + _BOUND_TOLERANCE * (distances.max() + np.linalg.norm(centres[node]))
            )
            if node < num_leaves - 1:
                pivot = node_points[distances.argmax()]
                split_axis = (
                    node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()]
                    - pivot
                )
                order[start:end] = order[start:end][
                    np.argsort(node_points @ split_axis)
                ]
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(
            ids[order],
            points[order],
            np.array(spans),
            np.array(centres),
            np.array(radii),
        )

    def search(
        self,
        queries: np.ndarray,
        top_k: TopKCandidates,
        query_ids: np.ndarray | None = None,
    ) -> int:
        """Update ``top_k`` with the best points for each query, excluding self-matches if ``query_ids`` is given.

        Runs a batched best-first traversal, visiting the node with the highest upper bound next. A node is pruned
        for any query whose k-th best score exceeds its bound. Returns the number of inner products computed.
        """
        float_queries = queries.astype(np.float64)
        query_norms = np.linalg.norm(float_queries, axis=1)
        max_abs_score = query_norms.max() * (
            np.linalg.norm(self.centres[0]) + self.radii[0]
        )
        query_matrix = float_queries if max_abs_score < _FLOAT_EXACT_LIMIT else queries
        frontier, num_products = [], 0

        def push_node(node: int, active: np.ndarray) -> None:
            bounds = (
                float_queries[active] @ self.centres[node]
                + query_norms[active] * self.radii[node]
            )
            heapq.heappush(frontier, (-bounds.max(), node, active, bounds))

        push_node(0, np.arange(len(queries)))
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            active = active[bounds >= top_k.scores[active, -1]]
            if len(active) and 2 * node + 1 < len(self.spans):
                push_node(2 * node + 1, active)
                push_node(2 * node + 2, active)
            elif len(active):
                leaf = slice(*self.spans[node])
                scores = (
                    query_matrix[active]
                    @ self.points[leaf].T.astype(query_matrix.dtype)
                ).astype(np.int64)
                if query_ids is not None:
                    scores[query_ids[active, None] == self.ids[leaf]] = NO_SCORE - 1
                top_k.offer(active, self.ids[leaf], scores)
                num_products += scores.size
        return num_products
