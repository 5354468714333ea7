"""A per-shard KD-tree with best-first search over blocks of queries."""

import heapq
import io
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Bounds and scores are summed in different orders, so bounds are padded to cover rounding error.
_BOUND_TOLERANCE = 1e-10


class Metric(NamedTuple):
    """A similarity metric and the upper bounds used for pruning.

    ``score`` computes pairwise scores between queries and points; higher is closer.
    ``bound`` returns each query's maximum possible score in the bounding box from low to high.
    ``peak`` returns each query's maximum score over a leaf's points, up to rounding error, using
    a matrix product. It is much faster than ``score``, which must round identical points
    identically to keep ties exact.
    """

    score: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bound: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    peak: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.einsum("qd,pd->qp", queries, points)


def _inner_product_upper_bounds(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    half_widths = (high - low) / 2 + _BOUND_TOLERANCE * (np.abs(low) + np.abs(high))
    return queries @ ((low + high) / 2) + np.abs(queries) @ half_widths


def _max_inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    margins = _BOUND_TOLERANCE * (
        _squared_norms(queries) + _squared_norms(points).max()
    )
    return (points @ queries.T).max(axis=0) + margins


def _neg_squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [-np.square(queries - point).sum(axis=1) for point in points]
    )


def _neg_squared_distance_upper_bounds(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return -np.square(queries - queries.clip(low, high)).sum(axis=1) * (
        1 - _BOUND_TOLERANCE
    )


def _max_neg_squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    partial_scores = (
        2 * points @ queries.T
        - (1 - _BOUND_TOLERANCE) * _squared_norms(points)[:, None]
    )
    return partial_scores.max(axis=0) - (1 - _BOUND_TOLERANCE) * _squared_norms(queries)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("vd,vd->v", vectors, vectors)


INNER_PRODUCT = Metric(
    _inner_products, _inner_product_upper_bounds, _max_inner_products
)

# Scores are negative squared Euclidean distances.
EUCLIDEAN = Metric(
    _neg_squared_distances,
    _neg_squared_distance_upper_bounds,
    _max_neg_squared_distances,
)


class TopKAccumulator:
    """Tracks each query's top ``k`` points and the score threshold a new candidate must reach."""

    def __init__(self, thresholds: np.ndarray, k: int):
        self.floors = thresholds.copy()
        self.scores = np.full((len(thresholds), k), -np.inf)
        self.ids = np.zeros((len(thresholds), k), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored (query, point) pairs into the top k, breaking ties by smaller id."""
        updated_queries = np.unique(query_indices)
        k = self.ids.shape[1]
        query_indices = np.concatenate([query_indices, np.repeat(updated_queries, k)])
        ids = np.concatenate([ids, self.ids[updated_queries].ravel()])
        scores = np.concatenate([scores, self.scores[updated_queries].ravel()])
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_indices],
            scores[top_indices],
        )
        self.floors[updated_queries] = np.maximum(
            self.floors[updated_queries], self.scores[updated_queries, -1]
        )


class KdTree(NamedTuple):
    """An array-backed KD-tree holding points in leaf order and a tight bounding box per node.

    The root is node 1. The children of node n are 2n and 2n + 1, each with half of its points.
    """

    ids: np.ndarray
    points: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> "KdTree":
        """Split at the median of the widest dimension until leaves hold 1-2x ``leaf_rows`` points."""
        num_nodes = 1 << max(len(ids) // leaf_rows, 1).bit_length()
        lows, highs = np.zeros((2, num_nodes, points.shape[1]))
        order, stack = np.argsort(ids), [(1, 0, len(ids))]
        while stack:
            node, start, end = stack.pop()
            node_points = points[order[start:end]]
            lows[node], highs[node] = node_points.min(axis=0), node_points.max(axis=0)
            if 2 * node < num_nodes:
                split_values = node_points[:, np.argmax(highs[node] - lows[node])]
                order[start:end] = order[start:end][
                    np.argpartition(split_values, len(split_values) // 2)
                ]
                stack.extend(_split_node(node, start, end))
        return cls(ids[order], points[order], lows, highs)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "KdTree":
        return cls(**np.load(io.BytesIO(data)))

    def search(
        self,
        queries: np.ndarray,
        top_k: TopKAccumulator,
        metric: Metric,
        exclude_ids: np.ndarray | None,
    ) -> None:
        """Update ``top_k`` in place, visiting the node with the highest upper bound first.

        A node is pruned for a query when its upper bound is below that query's score threshold.
        """
        frontier = [(0.0, 1, 0, len(self.ids), np.arange(len(queries)), np.inf)]
        while frontier:
            _, node, start, end, active, bounds = heapq.heappop(frontier)
            active = active[bounds >= top_k.floors[active]]
            if not len(active):
                continue
            active_queries = queries[active] if len(active) < len(queries) else queries
            if 2 * node < len(self.lows):
                for child, child_start, child_end in _split_node(node, start, end):
                    bounds = metric.bound(
                        active_queries, self.lows[child], self.highs[child]
                    )
                    heapq.heappush(
                        frontier,
                        (-bounds.max(), child, child_start, child_end, active, bounds),
                    )
                continue
            ids = self.ids[start:end]
            points = self.points[start:end]
            active = active[metric.peak(active_queries, points) >= top_k.floors[active]]
            scores = metric.score(queries[active], points)
            is_candidate = scores >= top_k.floors[active, None]
            if exclude_ids is not None:
                is_candidate &= exclude_ids[active, None] != ids
            rows, columns = np.nonzero(is_candidate)
            top_k.offer(active[rows], ids[columns], scores[rows, columns])


def _split_node(node: int, start: int, end: int) -> list[tuple[int, int, int]]:
    middle = (start + end) // 2
    return [(2 * node, start, middle), (2 * node + 1, middle, end)]
