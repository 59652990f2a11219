"""Search one segment of vectors, bucket by bucket in descending order of norm.

``bars`` holds each query's score threshold. A query ``q`` that already has ``k`` scores of at
least ``t`` needs a cosine of at least ``t / (|q| * longest)`` with a candidate ``p``, where
``longest`` is the bucket's maximum norm. If that local threshold exceeds 1, the bucket is skipped.
Otherwise each query uses the cheaper of two pruning strategies:

- by norm: only the leading vectors with ``|q| * |p| >= t`` can qualify;
- by coordinate: the angle between ``p`` and an axis can differ from that of ``q`` by no more
  than the local threshold's angle, which selects a range in a list sorted by angle to that axis.

Pruning allows for rounding errors and ties, and the inner products are verified exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from leadrank.llm.arrays import expand_ranges

INT64_INFO = np.iinfo(np.int64)
EXACT_DOUBLE_LIMIT = 2.0**52
FLOAT_TOLERANCE = 1e-9

FOCUS_COORDINATES = 4
# Approximate cost of scoring a candidate by random access, relative to a dense matrix product.
RANDOM_ACCESS_COST = 8


@dataclass(frozen=True)
class Vectors:
    """Integer vectors, one per row of ``values``."""

    ids: np.ndarray
    norms: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.norms[rows], self.values[rows])

    def angles(self) -> np.ndarray:
        """Return the angle between each vector and each axis."""
        return np.arccos((self.values / np.maximum(self.norms, 1)[:, None]).clip(-1, 1))


def search_segment(
    queries: Vectors,
    bars: np.ndarray,
    segment: Vectors,
    k: int,
    bucket_size: int,
    exclude_self: bool,
) -> np.ndarray:
    """Return each query's top ``k`` scores that meet its threshold in ``bars``.

    The result has three rows: query index, vector id and score. ``segment`` must be sorted by
    descending norm. Ties go to the smaller id.
    """
    top_k = np.empty((3, 0), np.int64)
    bars = bars.copy()
    for start in range(0, len(segment), bucket_size):
        bucket = segment[start : start + bucket_size]
        min_cosines = compute_cosine_thresholds(bars, queries.norms, bucket.norms[0])
        active = np.flatnonzero(min_cosines <= 1)
        if not len(active):
            break
        query_args = queries[active], bars[active], min_cosines[active]
        query_idx, vector_idx, scores = _search_bucket(*query_args, bucket, k)
        hits = np.array([active[query_idx], bucket.ids[vector_idx], scores])
        if exclude_self:
            hits = hits[:, queries.ids[hits[0]] != hits[1]]
        top_k = np.concatenate([top_k, hits], axis=1)
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        bars[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k = top_k[:, rank < k]
    return top_k


def compute_cosine_thresholds(
    bars: np.ndarray, query_norms: np.ndarray, longest: float
) -> np.ndarray:
    """Return the minimum cosine each query needs within a bucket to meet its score threshold."""
    return np.where(
        bars > 0,
        bars / np.maximum(query_norms * longest, 0.5) * (1 - FLOAT_TOLERANCE),
        -1.0,
    )


class CoordinateRanges:
    """Each query's feasible range in a bucket's sorted list, based on its largest coordinate."""

    def __init__(
        self, queries: Vectors, min_cosines: np.ndarray, bucket: Vectors
    ) -> None:
        self._angles = bucket.angles()
        query_angles = queries.angles()
        self._focus = np.argsort(-np.abs(query_angles - np.pi / 2), axis=1)[
            :, :FOCUS_COORDINATES
        ]
        self._centre = np.take_along_axis(query_angles, self._focus, axis=1)
        self._spread = np.arccos(min_cosines) + np.sqrt(FLOAT_TOLERANCE)
        # Concatenate the per-axis lists, offset so that no range overlaps the next list.
        axes, axis_idx = np.unique_inverse(self._focus[:, 0])
        offsets = np.arange(len(axes)) * 4 * np.pi
        keys = (self._angles[:, axes] + offsets).ravel()
        order = np.argsort(keys)
        self._vectors = order // len(axes)
        midpoints = offsets[axis_idx] + self._centre[:, 0]
        self._starts = np.searchsorted(keys[order], midpoints - self._spread)
        self._stops = np.searchsorted(keys[order], midpoints + self._spread, "right")

    @property
    def widths(self) -> np.ndarray:
        return self._stops - self._starts

    def candidates(self, query_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected queries' (query, vector) pairs feasible on all focus coordinates."""
        query_idx, positions = expand_ranges(
            self._starts, np.where(query_mask, self._stops, 0)
        )
        vector_idx = self._vectors[positions]
        angle_diffs = np.abs(
            self._angles[vector_idx[:, None], self._focus[query_idx]]
            - self._centre[query_idx]
        )
        feasible = (angle_diffs <= self._spread[query_idx, None]).all(axis=1)
        return query_idx[feasible], vector_idx[feasible]


def _search_bucket(
    queries: Vectors, bars: np.ndarray, min_cosines: np.ndarray, bucket: Vectors, k: int
) -> np.ndarray:
    """Return rows of query index, vector index and score for hits that meet their threshold."""
    prefix_sizes = np.searchsorted(
        -bucket.norms, -min_cosines * bucket.norms[0], "right"
    )
    ranges = CoordinateRanges(queries, min_cosines, bucket)
    by_coordinate = ranges.widths * RANDOM_ACCESS_COST < prefix_sizes
    fits_double = queries.norms.max() * bucket.norms[0] < EXACT_DOUBLE_LIMIT
    exact_dtype = float if fits_double else object
    left = queries.values.astype(exact_dtype)
    right = bucket.values.astype(exact_dtype)

    query_idx, vector_idx = ranges.candidates(by_coordinate)
    coord_hits = np.array(
        [
            query_idx,
            vector_idx,
            _as_longs((left[query_idx] * right[vector_idx]).sum(axis=1)),
        ]
    )

    by_norm = np.flatnonzero(~by_coordinate)
    scores = _as_longs(left[by_norm] @ right[: prefix_sizes[by_norm].max(initial=0)].T)
    min_scores = bars[by_norm]
    if scores.shape[1] > k:
        # Keep k + 1 scores, since one of them may be the query matching itself.
        min_scores = np.maximum(
            min_scores, np.partition(scores, -k - 1, axis=1)[:, -k - 1]
        )
    row_idx, vector_idx = np.nonzero(scores >= min_scores[:, None])
    norm_hits = np.array([by_norm[row_idx], vector_idx, scores[row_idx, vector_idx]])
    return np.concatenate(
        [coord_hits[:, coord_hits[2] >= bars[query_idx]], norm_hits], axis=1
    )


def _as_longs(products: np.ndarray) -> np.ndarray:
    if products.dtype == object:
        products = products.clip(INT64_INFO.min, INT64_INFO.max)
    return products.astype(np.int64)
