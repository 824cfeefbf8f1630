"""Fuzzy matching of strings at edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_single_edit_pairs(df: DataFrame, blocking_cols: Sequence[str]) -> DataFrame:
    """Find the pairs `text_a` < `text_b` with an edit distance of exactly 1 within each block.

    `df` holds distinct rows of `blocking_cols` and a `text` column. An edit inserts, deletes or
    replaces one code point.

    Each string is indexed by itself and all of its single-character deletions. Strings one edit
    apart always share a variant, and strings that share one are at most two edits apart. The number
    of strings per variant is bounded by their length and the alphabet, regardless of block size.
    """
    # Deleting at the position past the end yields the original string.
    positions_df = df.withColumn("cut", F.expr("explode(sequence(0, length(text)))"))
    variant_hash = F.xxhash64(
        F.expr("left(text, cut) || substr(text, cut + 2)"), *blocking_cols
    )
    variants_df = positions_df.withColumn("stub", variant_hash).drop("cut")
    # Spark's size estimate ignores the explode, so force a sort-merge join to prevent a broadcast.
    left_df = variants_df.withColumnRenamed("text", "text_a").hint("merge")
    right_df = variants_df.withColumnRenamed("text", "text_b")
    return (
        left_df.join(right_df, ["stub", *blocking_cols])
        .filter("text_a < text_b AND levenshtein(text_a, text_b, 1) = 1")
        .drop("stub")
        .distinct()
    )
