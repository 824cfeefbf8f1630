"""Top-k inner product search between two blocks of integer vectors, implemented in NumPy.

This follows LEMP (Teflioudi, Gemulla and Mykytiuk, 2015). Candidates are bucketed by norm and
searched in descending norm order. A query's current k-th best score, divided by the product of the
two norms, is the cosine threshold that a candidate in the next bucket must reach:

- Above 1, the bucket and all later ones are skipped.
- Near 1, candidates are pruned unless they are close to the query in its largest coordinates.
- Otherwise coordinate pruning is ineffective, so candidates are pruned by norm only.

Exact inner products are computed for the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BUCKET_LENGTH_RATIO = 0.9
MIN_BUCKET, MAX_BUCKET = 32, 1024
COORDINATE_COSINE = 0.9
FOCUS_COORDINATES = 4

# Tolerance on the bounds, so that rounding errors never prune a tied candidate.
SLACK = 1e-6
NO_SCORE = np.iinfo(np.int64).min

_MAX_SCORE = 2**63 - 1
_QUERY_BATCH_SIZE = 256

# Query indices, candidate indices and their scores.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VectorBlock:
    """Vectors stored as the rows of an integer matrix, with their ids and norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice | np.ndarray) -> VectorBlock:
        return VectorBlock(self.ids[rows], self.values[rows], self.norms[rows])


def search(
    queries: VectorBlock, thresholds: np.ndarray, candidates: VectorBlock, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return score and id matrices of each query's top k candidates at or above its threshold.

    Ties are broken by the smaller id, and self-matches are excluded. Unfilled score slots are
    padded with `NO_SCORE`.
    """
    buckets = list(_bucket_by_norm(candidates))
    batches = (
        slice(i, i + _QUERY_BATCH_SIZE)
        for i in range(0, len(queries), _QUERY_BATCH_SIZE)
    )
    results = [
        _TopKSearch(queries[batch], thresholds[batch], k).run(buckets)
        for batch in batches
    ]
    scores, ids = map(np.vstack, zip(*results, strict=True))
    return scores, ids


def products(queries: VectorBlock, candidates: VectorBlock) -> np.ndarray:
    """Compute exact inner products for all query-candidate pairs, clipped to fit in int64."""
    # float64 multiplication is much faster, and is exact as long as no sum can exceed 2^53.
    bound = queries.norms.max() * candidates.norms.max(initial=0)
    dtype = np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object
    scores = queries.values.astype(dtype) @ candidates.values.astype(dtype).T
    return (scores.clip(-_MAX_SCORE, _MAX_SCORE) if dtype is object else scores).astype(
        np.int64
    )


def _bucket_by_norm(candidates: VectorBlock) -> Iterator[VectorBlock]:
    rest = candidates[np.lexsort((candidates.ids, -candidates.norms))]
    while len(rest):
        num_similar = np.count_nonzero(
            rest.norms[:MAX_BUCKET] >= BUCKET_LENGTH_RATIO * rest.norms[0]
        )
        bucket_size = max(num_similar, MIN_BUCKET)
        yield rest[:bucket_size]
        rest = rest[bucket_size:]


class _TopKSearch:
    """The running top-k scores and ids for a batch of queries."""

    def __init__(self, queries: VectorBlock, thresholds: np.ndarray, k: int) -> None:
        self.queries = queries
        self.floors = thresholds
        self.k = k
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)

    def run(self, buckets: list[VectorBlock]) -> tuple[np.ndarray, np.ndarray]:
        for bucket in buckets:
            upper_bounds = self.queries.norms * bucket.norms[0] * (1 + SLACK)
            is_active = self.floors <= upper_bounds
            if not is_active.any():
                break
            use_coordinate_pruning = is_active & (
                self.floors > COORDINATE_COSINE * upper_bounds
            )
            if len(rows := np.flatnonzero(use_coordinate_pruning)):
                cosines = self.floors[rows] / upper_bounds[rows]
                self._admit(bucket, self._by_coordinates(rows, cosines, bucket))
            if len(rows := np.flatnonzero(is_active & ~use_coordinate_pruning)):
                self._admit(bucket, self._by_length(rows, bucket))
        return self.scores, self.ids

    def _by_coordinates(
        self, rows: np.ndarray, cosines: np.ndarray, bucket: VectorBlock
    ) -> _Pairs:
        """Prune candidates by coordinate and score the rest.

        Two vectors' angles to any axis differ by at most the angle between the vectors.
        """
        queries = self.queries[rows]
        query_angles = _angles_to_axes(queries)
        candidate_angles = _angles_to_axes(bucket).T
        max_angles = np.arccos(np.minimum(cosines, 1))[:, None] + SLACK
        is_feasible = queries.ids[:, None] != bucket.ids
        for axes in np.argsort(-np.abs(queries.values), axis=1)[
            :, :FOCUS_COORDINATES
        ].T:
            query_axis_angles = np.take_along_axis(query_angles, axes[:, None], axis=1)
            is_feasible &= (
                np.abs(candidate_angles[axes] - query_axis_angles) <= max_angles
            )
        scores = [
            products(queries[[i]], bucket[mask]) for i, mask in enumerate(is_feasible)
        ]
        query_idx, cand_idx = np.nonzero(is_feasible)
        return rows[query_idx], cand_idx, np.hstack(scores)[0]

    def _by_length(self, rows: np.ndarray, bucket: VectorBlock) -> _Pairs:
        """Prune candidates by norm using the Cauchy-Schwarz bound and score the rest."""
        queries = self.queries[rows]
        thresholds = self.floors[rows]
        min_norm = (thresholds / np.maximum(queries.norms, 1)).min()
        candidates = bucket[: np.count_nonzero(bucket.norms * (1 + SLACK) >= min_norm)]
        scores = products(queries, candidates)
        scores[queries.ids[:, None] == candidates.ids] = NO_SCORE
        if len(candidates) > self.k and (thresholds == NO_SCORE).any():
            thresholds = np.maximum(
                thresholds, np.partition(scores, -self.k, axis=1)[:, -self.k]
            )
        query_idx, cand_idx = np.nonzero(
            scores >= np.maximum(thresholds, NO_SCORE + 1)[:, None]
        )
        return rows[query_idx], cand_idx, scores[query_idx, cand_idx]

    def _admit(self, bucket: VectorBlock, pairs: _Pairs) -> None:
        rows, cand_idx, scores = pairs
        ids = bucket.ids[cand_idx]
        kth_scores = self.scores[rows, -1]
        is_better = (scores > kth_scores) | (scores == kth_scores) & (
            ids < self.ids[rows, -1]
        )
        is_better &= scores >= self.floors[rows]
        query_idx = np.arange(len(self.queries))
        rows = np.append(query_idx.repeat(self.k), rows[is_better])
        scores = np.append(self.scores, scores[is_better])
        ids = np.append(self.ids, ids[is_better])
        order = np.lexsort((ids, ~scores, rows))
        top_k_idx = order[
            np.searchsorted(rows[order], query_idx)[:, None] + np.arange(self.k)
        ]
        self.scores, self.ids = scores[top_k_idx], ids[top_k_idx]
        self.floors = np.maximum(self.floors, self.scores[:, -1])


def _angles_to_axes(block: VectorBlock) -> np.ndarray:
    return np.arccos(np.clip(block.values / np.maximum(block.norms, 1)[:, None], -1, 1))
