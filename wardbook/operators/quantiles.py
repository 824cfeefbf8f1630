"""Exact percentiles and modes, computed without collecting a whole column or group in one task.

Spark's built-in exact percentile keeps every distinct value in one buffer. This module counts the
values first, then narrows the search for the target rank: build a coarse histogram, keep the bucket
containing the rank, and repeat within it using finer buckets and finally the values themselves.
The input is scanned once, since all steps reuse the same shuffle of counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.frames import estimated_bytes

# Presets for `search`: the resolution of each refinement step, in buckets per factor of e.
# All give exact results; more steps bound the work per task for a wider range of distributions.
# For arbitrary doubles: no step sorts more than about eight million rows per percentile.
GENERAL_RESOLUTIONS = (2**10, 2**31)
# For amounts in cents: a bucket is 0.1% wide, so the one around 10,000.00 holds a thousand values.
MONEY_RESOLUTIONS = (2**10,)
# For low-cardinality columns, such as ages.
LOW_CARDINALITY_RESOLUTIONS = ()

# Counts up to this estimated size are sorted directly, since refinement would cost more.
SMALL_INPUT_BYTES = 128 * 1024

# `medians_and_modes` bins all doubles into under 50,000 buckets, then splits a bucket _PARTS ways.
_COARSE_RESOLUTION = 16
_PARTS = 4096

# Slightly above -ln(smallest positive double), so that the shifted logarithm is always positive.
_LOG_SHIFT = 746


def value_counts(rows: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's distinct non-null values as `value`, with their row count `n`."""
    grouped = rows.selectExpr(*by, f"`{column}` AS value").groupBy(*by, "value")
    return grouped.agg(F.expr("count(value) AS n")).filter("n > 0")


def percentiles_of_counts(
    counts: DataFrame,
    percents: Sequence[int],
    by: Sequence[str] = (),
    search: Sequence[int] = GENERAL_RESOLUTIONS,
) -> DataFrame:
    """Compute the exact `percentile` for each group and `percent` from `value_counts` output.

    Uses linear interpolation at position percent / 100 * (rows - 1) of the sorted values.
    """
    if estimated_bytes(counts) <= SMALL_INPUT_BYTES:
        search = LOW_CARDINALITY_RESOLUTIONS
    # Build one SQL statement so that Spark analyses the plan once rather than per transformation.
    group_cols_sql = "".join(f"`{name}`, " for name in by)
    bucket_exprs = [*map(_bucket_sql, search), "value"]
    selected_sql = _buckets_at_position_sql(
        _initial_buckets_sql(bucket_exprs[0], percents, group_cols_sql), group_cols_sql
    )
    for coarse_expr, fine_expr in pairwise(bucket_exprs):
        selected_sql = _buckets_at_position_sql(
            _refine_buckets_sql(selected_sql, coarse_expr, fine_expr, by),
            group_cols_sql,
        )
    percentile_sql = f"""
        SELECT {group_cols_sql} percent, if(low = high, low, low * (1 - part) + high * part) AS percentile
        FROM (SELECT {group_cols_sql} percent, min(band) AS low, max(band) AS high, max(pos) % 1 AS part
              FROM ({selected_sql}) GROUP BY ALL)"""
    return counts.sparkSession.sql(percentile_sql, counts=counts)


def _bucket_sql(resolution: int) -> str:
    """Build SQL for a log-scale bucket index that is non-decreasing in `value`."""
    return f"coalesce(sign(value) * floor((ln(abs(value)) + {_LOG_SHIFT}) * {resolution}), 0)"


def _count_and_grouping_sql(bucket_expr: str) -> tuple[str, str]:
    """Return a bucket's count expression and GROUP BY clause. Single values are already counted."""
    return ("n", "") if bucket_expr == "value" else ("sum(n) AS n", "GROUP BY ALL")


def _initial_buckets_sql(
    bucket_expr: str, percents: Sequence[int], group_cols_sql: str
) -> str:
    """Build SQL listing every bucket once per requested percentile, with its target position `pos`."""
    count_expr, group_by_clause = _count_and_grouping_sql(bucket_expr)
    return f"""
        SELECT *, 0L AS below,
               percent / 100 * (sum(n) OVER (PARTITION BY {group_cols_sql} percent) - 1) AS pos
        FROM (SELECT {group_cols_sql} {bucket_expr} AS band, {count_expr} FROM {{counts}} {group_by_clause})
        LATERAL VIEW explode(array({", ".join(map(str, percents))})) AS percent"""


def _refine_buckets_sql(
    selected_sql: str, coarse_expr: str, fine_expr: str, by: Sequence[str]
) -> str:
    """Build SQL that splits the selected coarse buckets into finer ones."""
    group_cols_sql = "".join(f"found.`{name}`, " for name in by)
    group_condition = "".join(f" AND found.`{name}` <=> counts.`{name}`" for name in by)
    # Without groups, `found` has at most two rows per percentile, so it is safe to broadcast.
    hint = "" if by else "/*+ BROADCAST(found) */"
    count_expr, group_by_clause = _count_and_grouping_sql(fine_expr)
    return f"""
        SELECT {hint} {group_cols_sql} percent, pos, below, {fine_expr} AS band, {count_expr}
        FROM {{counts}} AS counts JOIN ({selected_sql}) AS found ON found.band <=> {coarse_expr} {group_condition}
        {group_by_clause}"""


def _buckets_at_position_sql(candidates_sql: str, group_cols_sql: str) -> str:
    """Build SQL selecting the one or two buckets around `pos`, each with the row count `below` it."""
    return f"""
        SELECT {group_cols_sql} percent, pos, band, below
        FROM (SELECT {group_cols_sql} percent, pos, band, n,
                     (min(below) OVER so_far) + (sum(n) OVER so_far) - n AS below
              FROM ({candidates_sql})
              WINDOW so_far AS (PARTITION BY {group_cols_sql} percent ORDER BY band
                                ROWS UNBOUNDED PRECEDING))
        WHERE below <= ceil(pos) AND floor(pos) < below + n"""


def median_of_counts(
    counts: DataFrame, search: Sequence[int] = GENERAL_RESOLUTIONS
) -> DataFrame:
    """Return the exact median as one row, averaging the middle two values; empty if no values."""
    return percentiles_of_counts(counts, [50], search=search).select("percentile")


def mode_of_counts(counts: DataFrame) -> DataFrame:
    """Return the mode as one row, choosing the smallest value on ties; empty if no values."""
    return counts.orderBy(F.desc("n"), "value").limit(1).select("value")


class _Bucket(NamedTuple):
    """Distinct count, row count and mode, as (-count, value), of the values from `low` to `high`."""

    low: float
    high: float
    distinct: int
    rows: int
    commonest: tuple[int, float]


def medians_and_modes(
    counts: DataFrame, median_series: Collection[int]
) -> tuple[dict[int, float], dict[int, float]]:
    """Eagerly compute exact medians for `median_series` and modes for all series.

    `counts` holds cached `value_counts` of doubles for a few `series` IDs. Each step covers all
    series and collects a bounded number of buckets. Empty series are omitted from both results.
    """
    coarse_buckets = _collect_buckets(
        counts, F.col("series"), F.expr(_bucket_sql(_COARSE_RESOLUTION))
    )
    modes = {
        series: min(bucket.commonest for bucket in buckets)[1]
        for series, buckets in coarse_buckets.items()
    }
    searches = []
    for series in coarse_buckets.keys() & median_series:
        num_rows = sum(bucket.rows for bucket in coarse_buckets[series])
        for rank in {(num_rows - 1) // 2, num_rows // 2}:
            searches.append(
                (series, *_find_bucket_for_rank(coarse_buckets[series], rank))
            )
    while any(bucket.distinct > 1 for _, bucket, _ in searches):
        sub_bucket_exprs = [
            f"if(series = {series} AND value BETWEEN {bucket.low!r}D AND {bucket.high!r}D, "
            f"({search_id} AS search, {_sub_bucket_sql(bucket)} AS part), NULL)"
            for search_id, (series, bucket, _) in enumerate(searches)
        ]
        bucketed_df = counts.selectExpr(
            "*", f"inline(array({', '.join(sub_bucket_exprs)}))"
        )
        sub_buckets = _collect_buckets(
            bucketed_df.filter("search IS NOT NULL"), F.col("search"), F.col("part")
        )
        searches = [
            (s, *_find_bucket_for_rank(sub_buckets[i], rank))
            for i, (s, _, rank) in enumerate(searches)
        ]
    middle_values = defaultdict(set)
    for series, bucket, _ in searches:
        middle_values[series].add(bucket.low)
    return {
        s: sum(value / len(values) for value in values)
        for s, values in middle_values.items()
    }, modes


def _collect_buckets(
    counts: DataFrame, group: Column, bucket_expr: Column
) -> dict[int, list[_Bucket]]:
    agg_exprs = (
        "min(value)",
        "max(value)",
        "count(*)",
        "sum(n)",
        "min((-n AS rarity, value))",
    )
    buckets = defaultdict(list)
    for key, _, *stats in (
        counts.groupBy(group, bucket_expr).agg(*map(F.expr, agg_exprs)).collect()
    ):
        buckets[key].append(_Bucket(*stats))
    return buckets


def _sub_bucket_sql(bucket: _Bucket) -> str:
    """Build SQL that splits a bucket into equal-width sub-buckets, or single values if few remain."""
    if bucket.distinct <= _PARTS:
        return "value"
    return f"double(floor((value - {bucket.low!r}D) / {bucket.high - bucket.low!r}D * {_PARTS}))"


def _find_bucket_for_rank(buckets: list[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket containing the zero-based `rank`, and the relative rank within it."""
    for bucket in sorted(buckets):
        if rank < bucket.rows:
            return bucket, rank
        rank -= bucket.rows
    raise IndexError(rank)
