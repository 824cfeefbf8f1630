"""Pack tokenized documents into as few fixed-length training sequences as possible.

Uses the best-two-fit heuristic (Friesen and Langston, "Analysis of a Compound Bin Packing
Algorithm", 1991). The three steps are `cut_pieces`, `place_pieces` and `assemble_sequences`.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.segments import PACKED_DTYPE, repack, unpack
from wardbook.llm.shipping import ship_library
from wardbook.llm.steps import (
    require_at_least,
    store,
    to_utf8_bytes,
    wrap_rows_in_struct,
)
from wardbook.llm.tokenizing import Encoder

# Pieces are packed in random pools of roughly this size. Each pool wastes about one sequence.
PIECES_PER_POOL = 50_000


def cut_pieces(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and split rows into pieces: `doc_id`, `piece`, `start`, `length` and binary `ids`.

    Only documents longer than `capacity` are split, and only the first piece can be shorter than
    `capacity`. A null or empty text produces one piece containing the end token id. Rows with null
    ids and duplicate rows each produce their own pieces, and other columns are ignored.
    """
    require_at_least(1, capacity=capacity)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in encoder.encode(batches):
            data, offsets = unpack(batch["ids"])
            token_counts = np.diff(offsets) // PACKED_DTYPE.itemsize
            piece_counts = -(-token_counts // capacity)
            row = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = (
                np.arange(len(row)) - (np.cumsum(piece_counts) - piece_counts)[row]
            )
            stop = token_counts[row] - (piece_counts[row] - 1 - piece_idx) * capacity
            start = np.maximum(stop - capacity, 0)
            ids = repack(
                data,
                np.append(offsets[row] + start * PACKED_DTYPE.itemsize, offsets[-1]),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": stop - start,
                    "ids": ids.cast(pa.binary()),
                }
            )

    texts = docs.select(
        docs[id_col].cast("long").alias("doc_id"), to_utf8_bytes(text_col).alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def place_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous `offset` within that sequence.

    Each `length` must be between 1 and `capacity`. Rows are hash-partitioned into pools by a
    generated row id, so duplicates do not cause skew, and packing tasks receive only row ids and
    lengths. Other columns are preserved; existing `sequence_id` and `offset` columns are replaced.
    """
    require_at_least(1, capacity=capacity, pool_pieces=pool_pieces)
    ship_library(pieces.sparkSession)
    numbered = store(
        wrap_rows_in_struct(pieces, number=F.monotonically_increasing_id())
    )
    num_pools = max(1, math.ceil(numbered.count() / pool_pieces))

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "ascending"), ("number", "ascending")])
        slots = [
            (length, bin_idx * num_pools + key[0].as_py(), end - length)
            for bin_idx, lengths in enumerate(
                best_two_fit(pool["length"].to_pylist(), capacity)
            )
            for length, end in zip(lengths, accumulate(lengths), strict=True)
        ]
        _, sequence_ids, offsets = zip(*sorted(slots), strict=True)
        return pa.table(
            {"number": pool["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pool_id = F.pmod(F.hash("number"), F.lit(num_pools)).alias("pool")
    assignments = (
        numbered.select(pool_id, "number", "row.length")
        .repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, "number long, sequence_id long, offset long")
    )
    updated_row = F.col("row")
    for name in ("sequence_id", "offset"):
        updated_row = updated_row.withField(name, F.col(name))
    return (
        numbered.join(assignments, "number")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Combine pieces into one row per `sequence_id`, with binary `ids`, `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def best_two_fit(lengths: Iterable[int], capacity: int) -> Iterator[list[int]]:
    """Pack pieces into bins and yield the piece lengths in each bin.

    Each bin is filled greedily with the longest piece that fits. Its shortest piece is then
    swapped for the best-fitting pair of unpacked pieces, if that leaves less free space.
    """
    unpacked = _UnpackedLengthCounts(lengths)
    while unpacked:
        packed, gap = [], capacity
        while length := unpacked.longest_up_to(gap):
            unpacked.take(length)
            packed.append(length)
            gap -= length
        if not packed:
            raise ValueError(f"lengths must be from 1 to {capacity}")
        # Skip the swap for single-piece bins: that piece would still need its own bin later.
        if (
            gap
            and len(packed) > 1
            and (pair := unpacked.tightest_pair(packed[-1], packed[-1] + gap))
        ):
            for length in pair:
                unpacked.take(length)
            unpacked.put_back(packed.pop())
            packed += pair
        yield packed


class _UnpackedLengthCounts:
    """A sorted multiset of the piece lengths that remain to be packed."""

    def __init__(self, lengths: Iterable[int]) -> None:
        self._counts = Counter(lengths)
        self._lengths = sorted(self._counts)

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def longest_up_to(self, max_length: int) -> int:
        """Return the largest remaining length up to `max_length`, or 0 if there is none."""
        index = bisect_right(self._lengths, max_length)
        return self._lengths[index - 1] if index else 0

    def take(self, length: int) -> None:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self._lengths[bisect_left(self._lengths, length)]

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self._lengths, length)
        self._counts[length] += 1

    def tightest_pair(
        self, lower_bound: int, upper_bound: int
    ) -> tuple[int, int] | None:
        """Return the two lengths with the largest sum in `(lower_bound, upper_bound]`, or None.

        Balanced pairs are tried first, which saves short pieces for smaller gaps.
        """
        best_pair = None
        for index in reversed(range(bisect_right(self._lengths, upper_bound // 2))):
            shorter = self._lengths[index]
            longer = self.longest_up_to(upper_bound - shorter)
            if shorter + longer > lower_bound and (
                longer > shorter or self._counts[shorter] > 1
            ):
                best_pair = (longer, shorter)
                lower_bound = shorter + longer
                if lower_bound == upper_bound:
                    break
        return best_pair
