"""A KD-tree over one shard of integer vectors, with batched top-k search."""

from __future__ import annotations

import heapq
import io
from dataclasses import dataclass

import numpy as np

MAX_ID = np.iinfo(np.int64).max


class InnerProduct:
    """Inner product score. Its upper bound over a bounding box is reached at a corner."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return queries @ points.T

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low


class Euclidean:
    """Negative squared distance. Its upper bound comes from clipping the query to the box."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return (
            2 * queries @ points.T
            - (queries**2).sum(axis=1)[:, None]
            - (points**2).sum(axis=1)
        )

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return -((queries - np.clip(queries, low, high)) ** 2).sum(axis=1)


Metric = type[InnerProduct] | type[Euclidean]


class TopKResults:
    """The running top-k (score, id) pairs per query. Unfilled slots hold the query's threshold."""

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self.n_won = np.zeros(len(threshold_ids), np.int64)

    def widen(self, dtype: type) -> None:
        """Permanently promote the scores to Python integers if `dtype` is `object`."""
        if dtype is object and self.scores.dtype != object:
            self.scores = np.frompyfunc(lambda s: s if s == -np.inf else int(s), 1, 1)(
                self.scores
            )

    def outdone(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the `scores` (one row per query) that outrank the query's kth result."""
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge (query index, score, id) entries into the top-k results."""
        k = self.scores.shape[1]
        updated, n_new = np.unique(query_indices, return_counts=True)
        query_indices = np.concatenate([np.repeat(updated, k), query_indices])
        scores = np.concatenate([self.scores[updated].ravel(), scores])
        ids = np.concatenate([self.ids[updated].ravel(), ids])
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_indices], ids[top_indices]
        self.n_won[updated] += n_new

    def won(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each result that outranks its threshold."""
        is_filled = np.arange(self.scores.shape[1]) < self.n_won[:, None]
        scores = np.clip(self.scores[is_filled], -MAX_ID, MAX_ID).astype(np.int64)
        return np.nonzero(is_filled)[0], self.ids[is_filled], scores


@dataclass(frozen=True)
class KdTree:
    """Node n has children 2n + 1 and 2n + 2, the point range `rows[n]` and a tight bounding box."""

    ids: np.ndarray
    points: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    least_id: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> KdTree:
        """Build a tree by splitting each node at the median of its widest dimension."""
        n_leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        order = np.argsort(ids)
        row_ranges = [(0, len(ids))]
        boxes = []
        for node in range(2 * n_leaves - 1):
            start, stop = row_ranges[node]
            indices = order[start:stop]
            node_points = points[indices]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            boxes.append((low, high, ids[indices].min()))
            if node < n_leaves - 1:
                split_dim = np.argmax(high.astype(float) - low)
                middle = (start + stop) // 2
                order[start:stop] = indices[
                    np.argsort(node_points[:, split_dim], kind="stable")
                ]
                row_ranges += [(start, middle), (middle, stop)]
        return cls(
            ids[order], points[order], np.array(row_ranges), *map(np.array, zip(*boxes))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> KdTree:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def exact_type(self, queries: np.ndarray) -> type:
        """Return float64 (fastest to multiply) if all partial sums stay exact, else `object`."""
        max_abs = max(
            np.abs(values.astype(float)).max() for values in (queries, self.points)
        )
        return np.float64 if 4 * max_abs**2 * queries.shape[1] < 2**53 else object

    def search(
        self,
        queries: np.ndarray,
        exclude_ids: np.ndarray | None,
        top_k: TopKResults,
        metric: Metric,
    ) -> None:
        """Update `top_k` with this tree's best points, skipping each query's id in `exclude_ids`.

        Uses best-first search: the node with the highest upper bound for any query is expanded
        next, and only for the queries whose kth result it could still improve.
        """
        dtype = top_k.scores.dtype
        queries, low, high = (
            values.astype(dtype) for values in (queries, self.low, self.high)
        )
        frontier = [
            (0, 0, np.arange(len(queries)), metric.bounds(queries, low[0], high[0]))
        ]
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            active = active[
                top_k.outdone(active, bounds[:, None], self.least_id[node])[:, 0]
            ]
            if not len(active):
                continue
            active_queries = queries[active]
            if 2 * node + 1 < len(self.rows):
                for child in (2 * node + 1, 2 * node + 2):
                    bounds = metric.bounds(active_queries, low[child], high[child])
                    heapq.heappush(frontier, (-bounds.max(), child, active, bounds))
                continue
            leaf = slice(*self.rows[node])
            ids = self.ids[leaf]
            scores = metric.scores(active_queries, self.points[leaf].astype(dtype))
            is_candidate = top_k.outdone(active, scores, ids)
            if exclude_ids is not None:
                is_candidate &= exclude_ids[active, None] != ids
            query_indices, point_indices = np.nonzero(is_candidate)
            top_k.admit(
                active[query_indices],
                scores[query_indices, point_indices],
                ids[point_indices],
            )
