"""Top-k inner product search within one shard, pruned with bounds derived from distances to a pivot."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hazecast.llm.arrays import flatten_list_array

NO_SCORE = np.iinfo(np.int64).min + 1
# Widen the bounds by this relative tolerance so that floating-point rounding never prunes a valid result.
_BOUND_TOLERANCE = 1e-6


class Annuli(NamedTuple):
    """Per-annulus vector statistics: minimum and maximum distance to the pivot, and maximum squared norm."""

    inner: np.ndarray
    outer: np.ndarray
    energy: np.ndarray

    def score_bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return a score upper bound per query and annulus. `pivots` has one row per annulus, or one shared row.

        By the triangle inequality, a member is no closer to the query than its annulus is, which bounds the
        inner product q . x = (|q|^2 + |x|^2 - |q - x|^2) / 2. The inner product is also at most the pivot's
        score plus the query's norm times the outer radius.
        """
        query_sq_norms = squared_norms(queries)[:, None]
        pivot_distances = pairwise_distances(queries, pivots)
        min_distances = np.maximum(
            np.maximum(self.inner - pivot_distances, pivot_distances - self.outer), 0
        )
        bounds = np.minimum(
            (query_sq_norms + self.energy - min_distances**2) / 2,
            queries @ pivots.T + np.sqrt(query_sq_norms) * self.outer,
        )
        return bounds + _BOUND_TOLERANCE * (
            query_sq_norms + self.energy + squared_norms(pivots)
        )


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert integer vectors to matrix rows, zero-padded to `width`."""
    values, offsets = flatten_list_array(vectors)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values.to_numpy()
    return matrix


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    sq_distances = (
        squared_norms(vectors)[:, None]
        + squared_norms(pivots)
        - 2 * (vectors @ pivots.T)
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def search_annuli(
    pivot: np.ndarray, members: pa.Table, queries: pa.Table, k: int, annulus_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and scores of each query's top `k` members scoring at least its `floor`, padded with `NO_SCORE`.

    Members are sorted by distance to the pivot and split into annuli. Each query scans the annuli in descending
    order of upper bound, and stops once the bound falls below its `floor` or its current k-th best score.
    """
    members = members.sort_by("distance")
    ids = members["id"].to_numpy()
    radii = members["distance"].to_numpy()
    vectors, query_vectors = (
        as_matrix(table["vector"].combine_chunks(), len(pivot))
        for table in (members, queries)
    )
    query_ids = queries["id"].to_numpy()
    thresholds = queries["floor"].to_numpy().copy()
    starts = np.arange(0, len(ids), annulus_rows)
    sq_norms = squared_norms(vectors)
    annuli = Annuli(
        radii[starts],
        np.maximum.reduceat(radii, starts),
        np.maximum.reduceat(sq_norms, starts),
    )
    bounds = annuli.score_bounds(query_vectors, pivot[None])
    if sq_norms.max() * squared_norms(query_vectors).max() < 2.0**104:
        # Matrix multiplication is much faster in float64 than in int64, and is exact for sums this small.
        vectors = vectors.astype(np.float64)
        query_vectors = query_vectors.astype(np.float64)

    top_ids = np.zeros((len(query_vectors), k), np.int64)
    top_scores = np.full((len(query_vectors), k), NO_SCORE)
    active = np.arange(len(query_vectors))
    for next_annulus in np.argsort(-bounds, axis=1).T:
        active = active[bounds[active, next_annulus[active]] >= thresholds[active]]
        for annulus in np.unique(next_annulus[active]):
            query_idx = active[next_annulus[active] == annulus]
            member_slice = slice(starts[annulus], starts[annulus] + annulus_rows)
            scores = (query_vectors[query_idx] @ vectors[member_slice].T).astype(
                np.int64
            )
            rows, cols = np.nonzero(
                (scores >= thresholds[query_idx, None])
                & (query_ids[query_idx, None] != ids[member_slice])
            )
            _merge_top_k(
                top_ids,
                top_scores,
                query_idx[rows],
                ids[member_slice][cols],
                scores[rows, cols],
            )
            thresholds[query_idx] = np.maximum(
                thresholds[query_idx], top_scores[query_idx, -1]
            )
    return top_ids, top_scores


def _merge_top_k(
    top_ids: np.ndarray,
    top_scores: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge new candidates into each query's top-k results in place, breaking ties by the smaller id."""
    updated_queries = np.unique(query_idx)
    k = top_scores.shape[1]
    query_idx = np.append(np.repeat(updated_queries, k), query_idx)
    ids = np.append(top_ids[updated_queries], ids)
    scores = np.append(top_scores[updated_queries], scores)
    order = np.lexsort((ids, -scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
    ]
    top_ids[updated_queries], top_scores[updated_queries] = (
        ids[top_idx],
        scores[top_idx],
    )
