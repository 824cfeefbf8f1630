"""Daily ward census and high-occupancy periods derived from bed sensor readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.ranking import first_per_key


def is_valid_reading() -> Column:
    """Return a predicate, never null, for readings from an open ward with a working sensor."""
    return F.expr("coalesce(beds > 0 AND occupied >= 0, false)")


def build_daily_census(readings: DataFrame) -> DataFrame:
    """Return the valid reading with the highest id per ward and day, so corrections take effect."""
    valid_readings = readings.filter(is_valid_reading())
    latest = first_per_key(
        valid_readings, ["ward_id", "census_date"], ["reading_id"], last=True
    )
    return latest.drop("num_rows")


def find_days_above_target(census: DataFrame, target_percent: int) -> DataFrame:
    """Return the `build_daily_census` rows above the occupancy target as single-day periods."""
    return census.filter(
        f"100L * occupied > {target_percent} * bigint(beds)"
    ).selectExpr(
        "ward_id",
        "census_date AS first_date",
        "census_date AS last_date",
        "occupied / beds AS peak_occupancy",
    )


def merge_adjacent_periods(periods: DataFrame, *group_cols: str) -> DataFrame:
    """Merge contiguous periods within each group, collecting the original periods in `parts`.

    Periods must not overlap, so each window partition has at most one row per calendar day.
    """
    window = Window.partitionBy(*group_cols).orderBy("first_date")
    after_gap = F.datediff("first_date", F.lag("last_date").over(window)) > 1
    return (
        periods.withColumn("after_gap", after_gap)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy(*group_cols, "run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.max("peak_occupancy").alias("peak_occupancy"),
            F.collect_list(F.struct("first_date", "last_date", "peak_occupancy")).alias(
                "parts"
            ),
        )
        .drop("run")
    )
