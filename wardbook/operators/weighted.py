"""Operators on frequency-weighted rows, where each row represents `copies` identical rows.

A many-to-many join produces many duplicates of the same few values. Storing a count instead keeps
the cost of sampling and regression over such a join linear in its input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.ranking import top_k_per_group

MAX_COPIES_PER_ROW = 100_000
# Rows with at most this many copies cannot cause skew, and are not worth a shuffle.
MAX_COPIES_WITHOUT_SHUFFLE = 16


def repartition_copies(
    df: DataFrame, max_copies: int = MAX_COPIES_PER_ROW
) -> DataFrame:
    """Split high-weight rows into rows of at most `max_copies` copies, and repartition them.

    Rows with only a few copies are not shuffled.
    """
    value_cols = [name for name in df.columns if name != "copies"]
    threshold = min(MAX_COPIES_WITHOUT_SHUFFLE, max_copies)
    low_weight_df = df.filter(f"copies <= {threshold}")
    high_weight_df = df.filter(f"copies > {threshold}")
    split_df = high_weight_df.withColumn(
        "start", F.expr(f"explode(sequence(0L, copies - 1, {max_copies}L))")
    )
    split_df = split_df.withColumn(
        "copies", F.expr(f"least(copies - start, {max_copies})")
    )
    return low_weight_df.union(split_df.repartition(*value_cols, "start").drop("start"))


def explode_copies(df: DataFrame) -> DataFrame:
    """Explode into one row per copy. Expects the output of `repartition_copies`."""
    exploded_df = df.withColumn(
        "copy", F.expr("explode(array_repeat(true, int(copies)))")
    )
    return exploded_df.drop("copy", "copies")


def sample_per_group(
    df: DataFrame, group_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample `sample_size` copies per group without replacement, or all if there are fewer.

    Each copy gets an exponential arrival time, and the earliest are selected. The first of n
    arrivals is one draw divided by n, the gap to the second is a draw divided by n - 1, and so on.
    Only the `sample_size` rows with the earliest first arrivals can contribute, so only they are
    exploded. Draws hash the values and the seed, so they are stable across partitioning and retries.
    """
    value_cols = [name for name in df.columns if name != "copies"]

    def draw_interarrival_time(copy_index: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), *value_cols, copy_index), 11
        )
        return F.negative(F.log((hash_bits + 0.5) / 2**53)) / (
            F.col("copies") - copy_index
        )

    distinct_df = df.groupBy(value_cols).agg(F.sum("copies").alias("copies"))
    first_arrivals_df = distinct_df.withColumn("wait", draw_interarrival_time(F.lit(0)))
    candidates_df = top_k_per_group(
        first_arrivals_df, group_col, ["wait", *value_cols], sample_size, "place"
    )
    copy_indices = F.expr(
        f"explode(sequence(0, int(least(copies, {sample_size} + 1 - place)) - 1))"
    )
    cumulative_window = Window.partitionBy(group_col, "place").orderBy("copy")
    exploded_df = candidates_df.withColumn("copy", copy_indices).withColumn(
        "wait", F.sum(draw_interarrival_time(F.col("copy"))).over(cumulative_window)
    )
    arrival_rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy("wait", "place")
    )
    return (
        exploded_df.withColumn("finish", arrival_rank)
        .filter(f"finish <= {sample_size}")
        .select(*value_cols)
    )


def fit_linear_regressions(df: DataFrame, group_col: str, x: str, y: str) -> DataFrame:
    """Fit a least-squares line of y on x per group, with `n`, the `total` of y and the correlation.

    x must have low cardinality, as ages do. Values are mean-centred before summing, which avoids
    the catastrophic cancellation of raw sums of squares.
    """
    stats_df = df.groupBy(group_col, F.col(x).alias("x"), "copies").agg(
        F.expr("count(*) * copies AS n"),
        F.avg(y).alias("y"),
        F.var_pop(y).alias("y_variance"),
        F.min(y).alias("y_min"),
        F.max(y).alias("y_max"),
    )
    over_clause = f"OVER (PARTITION BY `{group_col}`)"
    centred_df = stats_df.selectExpr(
        "*",
        f"x - sum(n * x) {over_clause} / sum(n) {over_clause} AS dx",
        f"y - sum(n * y) {over_clause} / sum(n) {over_clause} AS dy",
    )
    moments_df = centred_df.groupBy(group_col).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(n * x) AS x_total"),
        F.expr("sum(n * y) AS total"),
        F.expr("sum(n * dx * dy) AS xy"),
        F.expr("if(min(x) < max(x), sum(n * dx * dx), NULL) AS xx"),
        F.expr(
            "if(min(y_min) < max(y_max), sum(n * (dy * dy + y_variance)), NULL) AS yy"
        ),
    )
    return moments_df.selectExpr(
        group_col,
        "n",
        "total",
        "xy / xx AS slope",
        "(total - xy / xx * x_total) / n AS intercept",
        "try_divide(xy, sqrt(xx) * sqrt(yy)) AS correlation",
    )
