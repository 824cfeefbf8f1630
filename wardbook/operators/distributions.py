"""Aggregations for cross-tabulations, histograms and box plots.

Histograms and box plots read the output of `value_counts` several times, so materialize the counts
first if they are expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.frames import filter_not_null
from wardbook.operators.joins import lookup, salted_cross_join
from wardbook.operators.quantiles import (
    GENERAL_RESOLUTIONS,
    LOW_CARDINALITY_RESOLUTIONS,
    percentiles_of_counts,
)

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5
# Values within this distance of a fence are not outliers, to allow for floating-point error.
FENCE_TOLERANCE = 1e-6

_QUARTILES = {"q1": 25, "median": 50, "q3": 75}


def crosstab(df: DataFrame, row_col: str, pivot_col: str, count_col: str) -> DataFrame:
    """Count rows per pair of observed categories in long format, with 0 for absent combinations."""
    counts = (
        filter_not_null(df, [row_col, pivot_col])
        .groupBy(row_col, pivot_col)
        .agg(F.count("*").alias("n"))
    )
    # Always true, but it makes all three branches read the same columns and so reuse one shuffle.
    counts = counts.filter("n > 0")
    all_pairs = salted_cross_join(
        counts.select(row_col).distinct(), counts.select(pivot_col).distinct()
    )
    joined_df = all_pairs.join(counts, [row_col, pivot_col], "left")
    return joined_df.select(row_col, pivot_col, F.zeroifnull("n").alias(count_col))


def pivot_crosstab(
    counts: DataFrame,
    row_col: str,
    pivot_col: str,
    count_col: str,
    pivot_values: list | None = None,
) -> DataFrame:
    """Pivot a crosstab to wide format: one column per category, limited to `pivot_values` if given."""
    return counts.groupBy(row_col).pivot(pivot_col, pivot_values).sum(count_col)


def histogram(counts: DataFrame, bins: int) -> DataFrame:
    """Return `bin`, `bin_lo`, `bin_hi` and `n` for equal-width bins spanning the value range.

    Each bin includes its lower edge; the last also includes its upper edge. Empty bins are kept.
    If there is only one distinct value, the range extends 0.5 to either side of it.
    """
    min_max = counts.selectExpr("min(value) AS low", "max(value) AS high").filter(
        "low IS NOT NULL"
    )
    bounds = min_max.selectExpr(
        "if(low = high, low - 0.5D, low) AS low",
        "if(low = high, high + 0.5D, high) AS high",
    )
    edge_lambda = f"i -> if(i = {bins}, high, low + i * ((high - low) / {bins}))"
    edges = bounds.selectExpr(f"transform(sequence(0, {bins}), {edge_lambda}) AS edges")

    # Compare against the reported edges; dividing by the bin width would put some values in the wrong bin.
    bin_expr = f"least(size(filter(edges, edge -> edge <= value)), {bins}) - 1 AS bin"
    binned_counts = counts.withColumn("edges", edges.scalar()).selectExpr(bin_expr, "n")
    empty_bins = edges.selectExpr(
        f"posexplode(slice(edges, 1, {bins})) AS (bin, bin_lo)", "edges"
    )
    empty_bins = empty_bins.selectExpr(
        "bin", "bin_lo", "edges[bin + 1] AS bin_hi", "0L AS n"
    )
    by_bin = empty_bins.unionByName(binned_counts, allowMissingColumns=True).groupBy(
        "bin"
    )
    return by_bin.agg(
        F.max("bin_lo").alias("bin_lo"),
        F.max("bin_hi").alias("bin_hi"),
        F.sum("n").alias("n"),
    )


def quartile_fences(
    counts: DataFrame, by: str, resolutions: Sequence[int] = GENERAL_RESOLUTIONS
) -> DataFrame:
    """Compute exact `q1`, `median` and `q3` per group, plus outlier fences `fence_lo` and `fence_hi`."""
    quartiles = (
        percentiles_of_counts(counts, list(_QUARTILES.values()), [by], resolutions)
        .groupBy(by)
        .agg(
            *(
                F.expr(f"max(percentile) FILTER (WHERE percent = {percent}) AS {name}")
                for name, percent in _QUARTILES.items()
            )
        )
    )
    return _with_fences(quartiles)


def _with_fences(quartiles: DataFrame) -> DataFrame:
    offset = f"({WHISKER_IQR_MULTIPLIER}D * (q3 - q1) + {FENCE_TOLERANCE})"
    return quartiles.selectExpr(
        "*", f"q1 - {offset} AS fence_lo", f"q3 + {offset} AS fence_hi"
    )


def box_plot(
    counts: DataFrame, by: str, resolutions: Sequence[int] = GENERAL_RESOLUTIONS
) -> DataFrame:
    """Compute `n`, `mean`, the quartiles, `whisker_lo`, `whisker_hi` and `n_outliers` per group.

    A whisker ends at the most extreme value within its fence, but never inside the box.
    """
    is_inlier = "value BETWEEN fence_lo AND fence_hi"
    if resolutions == LOW_CARDINALITY_RESOLUTIONS:
        # A low-cardinality group fits in one task, so a window avoids the quantile search and join.
        quartile_exprs = (
            f"percentile(value, {percent / 100}, n) OVER (PARTITION BY `{by}`) AS {name}"
            for name, percent in _QUARTILES.items()
        )
        counts_with_fences = _with_fences(
            filter_not_null(counts, by).selectExpr("*", *quartile_exprs)
        )
    else:
        counts_with_fences = lookup(
            counts, quartile_fences(counts, by, resolutions), by, "inner"
        )
    return counts_with_fences.groupBy(by).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(value * n) / sum(n) AS mean"),
        F.expr("max(q1) AS q1"),
        F.expr("max(median) AS median"),
        F.expr("max(q3) AS q3"),
        F.expr(f"least(min(value) FILTER (WHERE {is_inlier}), max(q1)) AS whisker_lo"),
        F.expr(
            f"greatest(max(value) FILTER (WHERE {is_inlier}), max(q3)) AS whisker_hi"
        ),
        F.expr(f"sum(if({is_inlier}, 0, n)) AS n_outliers"),
    )
