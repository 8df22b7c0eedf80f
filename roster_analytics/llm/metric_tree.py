"""An M-tree (Ciaccia, Patella and Zezula, 1997) over one shard of integer vectors.

The inner product is not a metric, so vectors are augmented with an extra component that gives them
all the same norm M. The squared distance from a zero-padded query q to a vector x is then
|q|^2 + M^2 - 2 * dot(q, x), so the nearest neighbours have the highest inner products.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

_NO_SCORE = np.iinfo(np.int64).min
# Scores are exact but distances are not, so bounds are relaxed well beyond any rounding error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A tree node. Each entry is a row; in internal nodes it also routes to one of `children`."""

    rows: np.ndarray
    parent_distances: np.ndarray
    covering_radii: np.ndarray
    children: tuple


class MetricTree:
    """A bulk-loaded M-tree with at most `page_size` entries per page.

    `products` counts the inner products computed across all searches.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_size: int):
        self._ids = ids
        self._vectors = vectors
        self._page_size = page_size
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._square_norm = squared_norms.max()
        self._points = np.column_stack(
            [vectors, np.sqrt(self._square_norm - squared_norms)]
        )
        self.root = self._page([np.arange(len(ids))], parent=None)
        self.products = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> np.ndarray:
        """Return the top `k` (query ID, vector ID, score) rows per query; ties go to the lower ID.

        Queries traverse the tree as a batch, so each page is scored with one matrix multiplication.
        A priority queue orders pages by their distance lower bound, except that each query first
        descends greedily through its nearest entries to a leaf to get a tight initial bound.
        """
        squared_norms = np.square(queries, dtype=np.float64).sum(axis=1)
        exact_dtype = _select_exact_dtype(
            np.sqrt(squared_norms.max() * self._square_norm)
        )
        queries = queries.astype(exact_dtype)
        vectors = self._vectors.astype(exact_dtype)
        top_k = _TopKResults(squared_norms + self._square_norm, k)
        tiebreaker, zeros = count(), np.zeros(len(ids))
        queue = [
            (False, 0.0, next(tiebreaker), self.root, np.arange(len(ids)), zeros, zeros)
        ]
        while queue:
            is_backtrack, _, _, page, active, dist_to_parent, lower_bounds = (
                heapq.heappop(queue)
            )
            # Prune entries before scoring, using stored distances and the triangle inequality.
            entry_bounds = (
                np.abs(dist_to_parent[:, None] - page.parent_distances)
                - page.covering_radii
            )
            is_candidate = (
                np.maximum(entry_bounds, lower_bounds[:, None])
                <= top_k.limits[active, None]
            )
            active = active[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            if not len(active):
                continue
            rows = page.rows[entries]
            scores = (queries[active] @ vectors[rows].T).astype(np.int64)
            self.products += scores.size
            if not page.children:
                if skip_own:
                    scores[ids[active, None] == self._ids[rows]] = _NO_SCORE
                top_k.offer(active, self._ids[rows], scores)
                continue

            distances = top_k.distances(active, scores)
            child_bounds = distances - page.covering_radii[entries]
            should_visit = child_bounds <= top_k.limits[active, None]
            nearest = distances.argmin(axis=1)
            for column, entry in enumerate(entries):
                backtrack_mask = is_backtrack | (nearest != column)
                for child_is_backtrack in (False, True):
                    if (
                        query_mask := should_visit[:, column]
                        & (backtrack_mask == child_is_backtrack)
                    ).any():
                        query_state = (
                            active[query_mask],
                            distances[query_mask, column],
                            child_bounds[query_mask, column],
                        )
                        priority = (
                            child_is_backtrack,
                            query_state[-1].min(),
                            next(tiebreaker),
                        )
                        heapq.heappush(
                            queue, (*priority, page.children[entry], *query_state)
                        )

        has_score = top_k.scores != _NO_SCORE
        return np.column_stack(
            [ids[has_score.nonzero()[0]], top_k.ids[has_score], top_k.scores[has_score]]
        )

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self._points[rows] - point, axis=1)

    def _page(self, groups: list[np.ndarray], parent: int | None) -> Page:
        """Build a routing page with one entry per group of rows. Only the root has no `parent`."""
        centres, radii, children = [], [], []
        for rows in groups:
            centre = rows[
                self._distances(rows, self._points[rows].mean(axis=0)).argmin()
            ]
            distances = self._distances(rows, self._points[centre])
            centres.append(centre)
            radii.append(distances.max())
            if len(rows) <= self._page_size:
                children.append(Page(rows, distances, np.zeros(len(rows)), ()))
            else:
                children.append(self._page(self._split(rows), centre))
        centres = np.array(centres)
        parent_point = self._points[centres[0] if parent is None else parent]
        return Page(
            centres,
            self._distances(centres, parent_point),
            np.array(radii),
            tuple(children),
        )

    def _split(self, rows: np.ndarray) -> list[np.ndarray]:
        """Partition rows by repeatedly splitting the largest group between two distant pivots.

        Stops once there are `page_size` groups or every group fits in a page.
        """
        groups = [rows]
        while len(groups) < self._page_size and len(groups[-1]) > self._page_size:
            rows = groups.pop()
            pivot_a = self._points[
                rows[self._distances(rows, self._points[rows[0]]).argmax()]
            ]
            pivot_b = self._points[rows[self._distances(rows, pivot_a).argmax()]]
            projections = self._points[rows] @ (pivot_b - pivot_a)
            order = np.argsort(projections)
            quarter = len(rows) // 4
            # Split at the widest gap in the middle half to preserve clusters while bounding depth.
            split_idx = (
                quarter
                + 1
                + np.diff(projections[order[quarter : len(rows) - quarter]]).argmax()
            )
            groups = sorted(
                [*groups, rows[order[:split_idx]], rows[order[split_idx:]]], key=len
            )
        return groups


class _TopKResults:
    """Running top-k results and pruning radius for each query."""

    def __init__(self, squared_norm_sums: np.ndarray, k: int):
        self._square_sums = squared_norm_sums
        self.scores = np.full((len(squared_norm_sums), k), _NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.limits = np.full(len(squared_norm_sums), np.inf)

    def distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._square_sums[query_idx, None] - 2.0 * scores, 0))

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        can_improve = scores.max(axis=1) >= self.scores[query_idx, -1]
        query_idx = query_idx[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        order = np.lexsort([ids, ~scores])[:, : self.scores.shape[1]]
        self.ids[query_idx] = np.take_along_axis(ids, order, axis=1)
        self.scores[query_idx] = np.take_along_axis(scores, order, axis=1)
        kth_scores = self.scores[query_idx, -1:]
        radii = self.distances(query_idx, kth_scores) + _TOLERANCE * np.sqrt(
            self._square_sums[query_idx, None]
        )
        self.limits[query_idx] = np.where(kth_scores == _NO_SCORE, np.inf, radii)[:, 0]


def _select_exact_dtype(max_score: float) -> type:
    """Return the fastest dtype that represents sums up to `max_score` exactly."""
    if max_score >= 2**63 * (1 - _TOLERANCE):
        raise OverflowError(
            "the inner products may not fit 64 bits; use a smaller scale"
        )
    return np.float64 if max_score < 2**52 else np.int64
