"""Frequent value (heavy hitter) detection without grouping by every distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.frames import filter_not_null


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return each `value` whose count `n` is at least `min_support` times the non-null `total`.

    A fixed-size Misra-Gries sketch yields at most 2 / min_support candidates with no false negatives.
    A second pass counts only those candidates, so the result is exact and the shuffle is small.
    """
    values = filter_not_null(df, column).select(F.col(column).alias("value"))
    candidates = values.freqItems(["value"], support=min_support / 2).scalar()
    # Group all non-candidates under null so that they still count towards the total.
    candidate = F.when(F.array_contains(candidates, F.col("value")), F.col("value"))
    counts = (
        values.withColumn("value", candidate)
        .groupBy("value")
        .agg(F.count("*").alias("n"))
    )
    return (
        counts.selectExpr("collect_list(struct(value, n)) AS counts", "sum(n) AS total")
        .selectExpr("inline(counts)", "total")
        .filter(f"value IS NOT NULL AND n >= total * {min_support}")
    )
