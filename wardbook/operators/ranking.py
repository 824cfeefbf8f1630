"""Ranking and top-k operators. Callers must give a total ordering, as Spark keeps no input order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.text import as_column
from wardbook.operators.frames import as_list, estimated_bytes, filter_not_null
from wardbook.sources.storage import materialize

# Floating-point sums vary slightly with summation order, so they are rounded before comparison.
MONEY_DECIMALS = 3

# Up to this size, ranking in a single task is faster than range partitioning.
MAX_ONE_TASK_BYTES = 16 << 20

_SALT_BUCKETS_PER_GROUP = 64


def money_desc(total_col: str) -> Column:
    """Return a descending sort key for monetary totals. Totals equal to three decimals tie."""
    return F.negative(F.round(total_col, MONEY_DECIMALS))


def money_ratio(numerator: str, denominator: str) -> Column:
    """Divide two monetary totals, returning null if the denominator is zero to three decimals."""
    return F.expr(
        f"if(round({denominator}, {MONEY_DECIMALS}) = 0, NULL, {numerator} / {denominator})"
    )


def nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort keys for the columns, with nulls last."""
    return [key for name in columns for key in (F.isnull(name), F.col(name))]


def first_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column | str],
    last: bool = False,
) -> DataFrame:
    """Return the first (or `last`) row per key in sort order, with the key's row count `num_rows`.

    Uses an aggregation rather than a window, so hot keys are reduced before the shuffle.
    """
    agg_func = F.max_by if last else F.min_by
    keys = as_list(key)
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    aggregated_df = df.groupBy(keys).agg(
        agg_func(value_struct, F.struct(*order)).alias("row"),
        F.count("*").alias("num_rows"),
    )
    return aggregated_df.select(*keys, "row.*", "num_rows")


def top_k(
    df: DataFrame, order: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the first k rows in ascending sort order, numbered from 1 in `rank_col`."""
    top_df = df.orderBy(*order).limit(k)
    entry = F.struct(F.struct(*order).alias("sort_key"), F.struct("*").alias("row"))
    collected_df = top_df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    ranked_df = collected_df.select(F.posexplode("entries.row").alias("place", "row"))
    return ranked_df.selectExpr(f"place + 1 AS {rank_col}", "row.*")


def rank_all(
    df: DataFrame,
    order: Sequence[Column | str],
    rank_col: str,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Add a global row number in sort order, starting from 1, as `rank_col`.

    Unless `df` (or `bound`, a DataFrame at least as large) is estimated to be small, rows are range
    partitioned and numbered in parallel. Only one row per partition is collected and broadcast.
    """
    if estimated_bytes(df if bound is None else bound) <= MAX_ONE_TASK_BYTES:
        return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    # Range boundaries are sampled, so materialize to give both consumers the same partitions.
    partitioned_df = df.repartitionByRange(*order)
    materialized_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    counts_df = materialized_df.groupBy("_range").count()
    offsets_df = counts_df.selectExpr(
        "_range", "sum(count) OVER (ORDER BY _range) - count AS _before"
    )
    row_number = F.col("_before") + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order)
    )
    ranked_df = materialized_df.join(F.broadcast(offsets_df), "_range").withColumn(
        rank_col, row_number.cast("int")
    )
    return ranked_df.drop("_range", "_before")


def top_k_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return each group's first k rows in ascending sort order, numbered from 1 in `rank_col`.

    Takes the top k per salt bucket first, which bounds the final window regardless of group size.
    """
    order = [as_column(key) for key in order]

    def keep_top_k(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(
            f"{rank_col} <= {k}"
        )

    salt = F.pmod(F.hash(*order), _SALT_BUCKETS_PER_GROUP)
    return keep_top_k(keep_top_k(df, group_col, salt), group_col)


def top_groups(df: DataFrame, by: str, measure: Column | str, k: int) -> DataFrame:
    """Return the k non-null groups with the largest sum (`total`), breaking ties by smallest key."""
    totals_df = filter_not_null(df, by).groupBy(by).agg(F.sum(measure).alias("total"))
    return totals_df.orderBy(money_desc("total").asc_nulls_last(), by).limit(k)


def keep_top_groups(df: DataFrame, by: str, measure: Column | str, k: int) -> DataFrame:
    """Filter to rows in the k groups with the largest sum. Only k rows are broadcast."""
    return df.join(F.broadcast(top_groups(df, by, measure, k).select(by)), by)
