"""Vectorized suffix sampling and matching for `suffix_dedup`.

An *n-gram* is `min_words` consecutive words. Its *minimiser* is the position whose next few words,
the *seed*, have the smallest hash. This depends only on the n-gram's content, so identical n-grams
select the same position, and only suffixes that start at minimisers need to be sorted.
"""

from __future__ import annotations

from collections.abc import Container, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh32_intdigest, xxh64_intdigest

from wardbook.llm.segments import PACKED_DTYPE, unpack
from wardbook.llm.steps import require_at_least

_NGRAM_BATCH_SIZE = 1 << 15


def hash_words(text: bytes) -> np.ndarray:
    """Return a 32-bit hash of each word, used to sort and compare suffixes."""
    return np.fromiter(map(xxh32_intdigest, text.split()), PACKED_DTYPE)


class MinimiserSampler:
    """Samples about one in `min_words * 3 / 8` suffixes, with at least one per n-gram."""

    def __init__(self, min_words: int) -> None:
        require_at_least(1, min_words=min_words)
        self.min_words = min_words
        self.seed_words = max(1, min_words // 4)
        # A seed's hash is the dot product of its word hashes and these odd multipliers, mod 2**64.
        multipliers = [
            xxh64_intdigest(b"", index) | 1 for index in range(self.seed_words)
        ]
        self._multipliers = np.array(multipliers, np.uint64).view(np.int64)

    def choose(
        self, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each minimiser's seed hash and position, and the bounds of the n-grams sharing it."""
        if len(word_hashes) < self.min_words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)
        seeds = np.correlate(word_hashes.astype(np.int64), self._multipliers)
        windows = sliding_window_view(seeds, self.min_words - self.seed_words + 1)
        minimisers = np.arange(len(windows))
        for start in range(0, len(windows), _NGRAM_BATCH_SIZE):
            batch_slice = slice(start, start + _NGRAM_BATCH_SIZE)
            minimisers[batch_slice] += windows[batch_slice].argmin(axis=1)
        is_boundary = np.ones(len(minimisers) + 1, bool)
        is_boundary[1:-1] = minimisers[1:] != minimisers[:-1]
        bounds = is_boundary.nonzero()[0]
        positions = minimisers[bounds[:-1]]
        return seeds[positions], positions, bounds

    def suffixes(
        self, word_hashes: np.ndarray, target_seeds: Container[int]
    ) -> Iterator[tuple]:
        """Yield (seed, position, left, right) for each minimiser whose seed is in `target_seeds`.

        `right` holds the suffix's word hashes and `left` the preceding ones in reverse order. Both
        extend only as far as the n-grams that share the minimiser.
        """
        seeds, positions, bounds = (
            values.tolist() for values in self.choose(word_hashes)
        )
        for seed, pos, start, stop in zip(
            seeds, positions, bounds, bounds[1:], strict=False
        ):
            if seed in target_seeds:
                left = word_hashes[start:pos][::-1]
                right = word_hashes[pos : stop - 1 + self.min_words]
                yield seed, pos, left.tobytes(), right.tobytes()


def extend_matches(suffixes: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Find the first document containing each n-gram that spans the start of a suffix.

    `suffixes` must contain complete buckets sorted by `seed` and `right`, with each row's `suffix`
    id and the `first_doc` it occurs in. Suffixes with a common `right` prefix are contiguous in
    that order, as are those with a common `left` prefix when sorted by `left`. Two suffixes share
    the n-gram starting `lookback` words before them if they fall in the same run in both orders.

    Returns `matches` for each `seed` and `suffix`: runs of n-grams with the same `first_doc`,
    covering the words from `start` to `stop`, relative to the start of the suffix.
    """
    seeds = suffixes["seed"].to_numpy()
    doc_ids = suffixes["first_doc"].to_numpy()
    right, right_lengths = _to_padded_matrix(suffixes["right"], min_words)
    left, left_lengths = _to_padded_matrix(suffixes["left"], min_words)
    left_order = pc.sort_indices(
        suffixes, [("seed", "ascending"), ("left", "ascending")]
    ).to_numpy()
    right_lcp = _common_prefix_lengths(seeds, right)
    left_lcp = _common_prefix_lengths(seeds[left_order], left[left_order])

    lookbacks = np.arange(left_lengths.max() + 1)
    in_bounds = (lookbacks <= left_lengths[:, None]) & (
        min_words - lookbacks <= right_lengths[:, None]
    )
    first_docs = np.zeros(in_bounds.shape, np.int64)
    left_run_ids = np.zeros(len(seeds), np.int64)
    for lookback in lookbacks:
        right_run_ids = np.cumsum(right_lcp < min_words - lookback)
        left_run_ids[left_order] = np.cumsum(left_lcp < lookback)
        rows = np.flatnonzero(in_bounds[:, lookback])
        ngram_ids = right_run_ids[rows] * (len(seeds) + 1) + left_run_ids[rows]
        first_docs[rows, lookback] = _group_minimum(ngram_ids, doc_ids[rows])

    continues_run = np.zeros((len(seeds), len(lookbacks) + 1), bool)
    continues_run[:, 1:-1] = (
        in_bounds[:, 1:] & in_bounds[:, :-1] & (first_docs[:, 1:] == first_docs[:, :-1])
    )
    rows, min_lookback = np.nonzero(in_bounds & ~continues_run[:, :-1])
    _, max_lookback = np.nonzero(in_bounds & ~continues_run[:, 1:])
    columns = [-max_lookback, min_words - min_lookback, first_docs[rows, min_lookback]]
    runs = pa.StructArray.from_arrays(columns, ["start", "stop", "first_doc"])
    matches = pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(seeds) + 1)), runs
    )
    return suffixes.select(["seed", "suffix"]).append_column("matches", matches)


def _to_padded_matrix(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack word hashes into a zero-padded matrix and return it with the unpadded row lengths."""
    data, offsets = unpack(values)
    lengths = np.diff(offsets) // PACKED_DTYPE.itemsize
    matrix = np.zeros((len(values), width), PACKED_DTYPE)
    matrix[np.arange(width) < lengths[:, None]] = np.frombuffer(data, PACKED_DTYPE)
    return matrix, lengths


def _common_prefix_lengths(seeds: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length with the previous row, or -1 at bucket starts."""
    lcp = np.logical_and.accumulate(word_hashes[1:] == word_hashes[:-1], axis=1).sum(
        axis=1
    )
    return np.append(-1, np.where(seeds[1:] == seeds[:-1], lcp, -1))


def _group_minimum(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    unique_ids, inverse = np.unique(group_ids, return_inverse=True)
    minimums = np.full(len(unique_ids), np.iinfo(np.int64).max)
    np.minimum.at(minimums, inverse, values)
    return minimums[inverse]
