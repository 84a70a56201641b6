"""Exact inner-product search over the rings around a pivot (iDistance; Jagadish et al. 2005).

By the triangle inequality, a query q is at least |d(q, p) - d(x, p)| from a vector x, for any
pivot p. Since 2 q.x = |q|^2 + |x|^2 - d(q, x)^2, this gives an upper bound on all scores in a ring.
"""

import numpy as np
import pyarrow as pa

RING_ROWS = 256
NO_SCORE = np.iinfo(np.int64).min
# Bounds are padded by this fraction of the squared norms involved, well above any rounding error.
_BOUND_TOLERANCE = 1e-6


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padded or truncated to ``width``."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    mask = np.arange(max(width, lengths.max(initial=0))) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = lists.flatten().to_numpy()
    return matrix[:, :width]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(vectors, dtype=float).sum(axis=-1)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between vectors (rows) and pivots (columns)."""
    squared = (
        squared_norms(vectors)[:, None]
        + squared_norms(pivots)
        - 2 * vectors.astype(float) @ pivots.T
    )
    return np.sqrt(np.maximum(squared, 0))


def choose_pivots(
    sample: np.ndarray, n_pivots: int, n_iterations: int = 5
) -> np.ndarray:
    """Choose pivots by k-means on a shuffled sample. The choice does not affect search results."""
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    pivots = sample[:n_pivots].astype(float)
    for _ in range(n_iterations):
        nearest = pivot_distances(sample, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots


def score_upper_bound(
    query_sq_norm: np.ndarray,
    query_radius: np.ndarray,
    inner_radius: np.ndarray,
    outer_radius: np.ndarray,
    max_sq_norm: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on a ring's scores for a query at ``query_radius`` from the pivot."""
    min_distance = np.maximum(
        0, np.maximum(query_radius - outer_radius, inner_radius - query_radius)
    )
    sq_norm_sum = query_sq_norm + max_sq_norm
    return (sq_norm_sum - min_distance**2) / 2 + _BOUND_TOLERANCE * (
        sq_norm_sum + query_radius**2 + outer_radius**2
    )


class Rings:
    """An index of one pivot's vectors, sorted by distance to the pivot and split into rings."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, radii: np.ndarray):
        by_radius = np.argsort(radii, kind="stable")
        rings = np.split(by_radius, range(RING_ROWS, len(ids), RING_ROWS))
        self._members = [ring[np.argsort(ids[ring])] for ring in rings]
        self._ids, self._vectors = ids, vectors
        self._inner = np.array([radii[ring[0]] for ring in rings])
        self._outer = np.array([radii[ring[-1]] for ring in rings])
        self._longest = np.array([squared_norms(vectors[ring]).max() for ring in rings])
        self.n_scored = 0

    def search(
        self,
        queries: np.ndarray,
        query_radii: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` scores and their ids.

        Unfilled slots and scores below ``min_scores`` are set to ``NO_SCORE``. Each query starts at
        the ring matching its distance from the pivot and expands in both directions. Rings whose
        upper bound is below its k-th best score are pruned, and the search stops when none remain.
        """
        scores = np.full((len(queries), k), NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        bounds = score_upper_bound(
            squared_norms(queries)[:, None],
            query_radii[:, None],
            self._inner,
            self._outer,
            self._longest,
        )
        rings = np.arange(len(self._members))
        start_rings = np.minimum(np.searchsorted(self._outer, query_radii), rings[-1])
        for start_ring in np.unique(start_rings):
            active = np.flatnonzero(start_rings == start_ring)
            search_order = rings[np.argsort(abs(rings - start_ring), kind="stable")]
            for step, ring in enumerate(search_order):
                thresholds = np.maximum(min_scores[active], scores[active, -1])
                is_candidate = (
                    bounds[np.ix_(active, search_order[step:])] >= thresholds[:, None]
                )
                query_indices = active[is_candidate[:, 0]]
                thresholds = thresholds[is_candidate[:, 0]]
                if len(query_indices):
                    self._visit(ring, queries, query_indices, thresholds, scores, ids)
                active = active[is_candidate[:, 1:].any(axis=1)]
                if not len(active):
                    break
        return np.where(scores >= min_scores[:, None], scores, NO_SCORE), ids

    def _visit(
        self,
        ring: int,
        queries: np.ndarray,
        query_indices: np.ndarray,
        thresholds: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        members, k = self._members[ring], scores.shape[1]
        ring_scores = _inner_products(queries[query_indices], self._vectors[members])
        self.n_scored += ring_scores.size
        meets_threshold = ring_scores.max(axis=1) >= thresholds
        query_indices = query_indices[meets_threshold]
        ring_scores = ring_scores[meets_threshold]
        top_k = np.argsort(~ring_scores, axis=1, kind="stable")[:, :k]
        all_scores = np.hstack(
            [scores[query_indices], np.take_along_axis(ring_scores, top_k, axis=1)]
        )
        all_ids = np.hstack([ids[query_indices], self._ids[members][top_k]])
        order = np.lexsort((all_ids, ~all_scores))[:, :k]
        scores[query_indices] = np.take_along_axis(all_scores, order, axis=1)
        ids[query_indices] = np.take_along_axis(all_ids, order, axis=1)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products using the fastest dtype that avoids rounding and overflow."""
    max_product = np.sqrt(squared_norms(queries).max() * squared_norms(vectors).max())
    if max_product < 2.0**52:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    if max_product < 2.0**62:
        return queries @ vectors.T
    products = queries.astype(object) @ vectors.astype(object).T
    return np.clip(products, NO_SCORE + 1, ~NO_SCORE).astype(np.int64)
