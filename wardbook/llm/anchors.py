"""Hamming distance self-join of 64-bit fingerprints, using covering code anchors as join keys.

The anchors are the codewords of the length-63 Hamming code, applied to bits 1 to 63; bit 0 is only
checked in the final comparison. The code is perfect with covering radius 1, so every fingerprint
has exactly one nearest anchor. Any match within `d` bits is then within `1 + d` of that anchor.

There are 2^57 anchors, each the nearest anchor of at most 128 fingerprints, so no anchor becomes a
hot key in any corpus. See Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances
Using MapReduce", 2014.
"""

from __future__ import annotations

import json
import math
from functools import reduce
from itertools import combinations
from operator import xor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COVERING_RADIUS = 1

_CODE_BITS = range(1, 64)
_PARITY_BITS = 6
_ROWS_PER_TASK = 10_000_000


def _syndrome(fingerprint: Column) -> Column:
    """Compute the syndrome, the XOR of the positions of all set bits. Anchors have syndrome 0."""

    def compute_parity(check_bit: int) -> Column:
        mask = _to_signed_int64(
            sum(1 << bit for bit in _CODE_BITS if bit >> check_bit & 1)
        )
        return F.shiftleft(F.bit_count(fingerprint.bitwiseAND(mask)) % 2, check_bit)

    return sum(map(compute_parity, range(_PARITY_BITS)))


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def build_flip_masks_by_syndrome(radius: int) -> list[list[int]]:
    """Return, per syndrome, all XOR masks of up to `radius` bits that map its words to an anchor."""
    masks: list[list[int]] = [[] for _ in range(1 << _PARITY_BITS)]
    for num_bits in range(radius + 1):
        for bits in combinations(_CODE_BITS, num_bits):
            masks[reduce(xor, bits, 0)].append(
                _to_signed_int64(sum(1 << bit for bit in bits))
            )
    return masks


def _expand_to_anchors(
    fingerprints_df: DataFrame, row_count: int, radius: int, output_column: str
) -> DataFrame:
    """Emit each of `row_count` fingerprints as `output_column`, once per `anchor` within `radius` bits."""
    masks_by_syndrome = build_flip_masks_by_syndrome(radius)
    if (fan_out := len(masks_by_syndrome[1])) > 1:
        # Spark would size these tasks by their input, which is tiny relative to the exploded output.
        parallelism = fingerprints_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(row_count * fan_out / _ROWS_PER_TASK), parallelism
        )
        fingerprints_df = fingerprints_df.repartition(num_partitions)
    fingerprint = F.col("fingerprint")
    masks = F.from_json(F.lit(json.dumps(masks_by_syndrome)), "array<array<long>>")[
        _syndrome(fingerprint)
    ]
    exploded_df = fingerprints_df.select(fingerprint, F.explode(masks).alias("flip"))
    anchor = fingerprint.bitwiseXOR(F.col("flip")).bitwiseAND(-2)
    return exploded_df.select(anchor.alias("anchor"), fingerprint.alias(output_column))


def find_pairs_within_distance(
    fingerprints_df: DataFrame, max_distance: int, meet_in_middle: bool = False
) -> DataFrame:
    """Return all fingerprint pairs `low` < `high` within Hamming distance `max_distance`.

    The input must be materialized and have distinct `fingerprint` values. Each fingerprint is
    replicated to all anchors within the covering radius plus `max_distance`, and compared with the
    fingerprints nearest to each anchor. The fan-out is 652 at distance 2, and 9,958 at distance 3.

    With `meet_in_middle`, the build side is expanded by half of the distance instead, since a
    midpoint between two matches also has an anchor. This finds the same pairs, some duplicated,
    with 63 rows per fingerprint at distance 2 and 684 at distance 3, but makes more comparisons at
    dense anchors.
    """
    row_count = fingerprints_df.count()
    build_distance = max_distance // 2 if meet_in_middle else 0
    build_df = _expand_to_anchors(
        fingerprints_df, row_count, COVERING_RADIUS + build_distance, "low"
    )
    probe_df = _expand_to_anchors(
        fingerprints_df,
        row_count,
        COVERING_RADIUS + max_distance - build_distance,
        "high",
    )
    # Use a shuffle hash join to avoid sorting the much larger probe side.
    return (
        probe_df.join(build_df.hint("shuffle_hash"), "anchor")
        .filter(f"low < high AND bit_count(low ^ high) <= {max_distance}")
        .select("low", "high")
    )
