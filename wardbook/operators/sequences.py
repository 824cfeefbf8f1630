"""Operators over each key's ordered events, for keys whose history is too long for one task.

A window partitioned by key would sort a catch-all account's whole history in one task. These
operators split the history into chunks, such as days, process each chunk, and then combine the
chunks using their first and last events. `chunk` must be non-decreasing in the event order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(
    events: DataFrame, key: str, chunk: Column, order: Sequence[str], value: str
) -> DataFrame:
    """Return the non-null `earlier` and `later` values of each pair of consecutive events per key."""
    chunk_window = Window.partitionBy(key, "chunk").orderBy(*order)
    chunked_df = events.withColumn("chunk", chunk).select(
        key,
        "chunk",
        F.lag(value).over(chunk_window).alias("earlier"),
        F.col(value).alias("later"),
        F.isnull(F.lead(value).over(chunk_window)).alias("is_last"),
    )
    boundaries_df = chunked_df.groupBy(key, "chunk").agg(
        F.expr("max(later) FILTER (WHERE earlier IS NULL) AS later"),
        F.expr("max(later) FILTER (WHERE is_last) AS last_value"),
    )
    key_window = Window.partitionBy(key).orderBy("chunk")
    boundary_pairs_df = boundaries_df.select(
        key, F.lag("last_value").over(key_window).alias("earlier"), "later"
    )
    return (
        chunked_df.select(key, "earlier", "later")
        .union(boundary_pairs_df)
        .filter("earlier IS NOT NULL")
    )


def runs_of_equal_state(
    events: DataFrame,
    key: str,
    chunk: Column,
    time_col: str,
    tiebreaker_col: str,
    state_col: str,
) -> DataFrame:
    """Collapse each key's consecutive events with the same non-null state into one row per run.

    Returns the key, `run_number` from 1, the state, `starts_at`, `ends_at` (the next run's start,
    null for the last run) and `num_events`.
    """
    chunk_window = Window.partitionBy(key, "chunk").orderBy(time_col, tiebreaker_col)
    state_changed = ~F.equal_null(state_col, F.lag(state_col).over(chunk_window))
    partial_runs_df = (
        events.withColumn("chunk", chunk)
        .withColumn("changed", state_changed)
        .withColumn("piece", F.count_if("changed").over(chunk_window))
        .groupBy(key, "chunk", "piece", state_col)
        .agg(F.min(time_col).alias("starts_at"), F.count("*").alias("num_events"))
    )

    key_window = Window.partitionBy(key).orderBy("chunk")
    continues_run = F.equal_null(
        "first_state", F.lag("last_state").over(key_window)
    ).cast("int")
    boundaries_df = (
        partial_runs_df.groupBy(key, "chunk")
        .agg(
            F.max("piece").alias("num_pieces"),
            F.min_by(state_col, "piece").alias("first_state"),
            F.max_by(state_col, "piece").alias("last_state"),
            F.min("starts_at").alias("chunk_starts_at"),
        )
        .withColumn("new_runs", F.col("num_pieces") - continues_run)
        .select(
            key,
            "chunk",
            (F.sum("new_runs").over(key_window) - F.col("num_pieces")).alias(
                "runs_before"
            ),
            F.lead("chunk_starts_at").over(key_window).alias("next_chunk_at"),
        )
    )

    next_run_start = F.lead("starts_at").over(
        Window.partitionBy(key, "chunk").orderBy("piece")
    )
    return (
        partial_runs_df.withColumn("next_piece_at", next_run_start)
        .join(boundaries_df, [key, "chunk"])
        .groupBy(key, F.expr("runs_before + piece AS run_number"), state_col)
        .agg(
            F.min("starts_at").alias("starts_at"),
            F.max_by(F.coalesce("next_piece_at", "next_chunk_at"), "chunk").alias(
                "ends_at"
            ),
            F.sum("num_events").alias("num_events"),
        )
    )


def merge_periods(periods: DataFrame, key: str, max_gap_days: int) -> DataFrame:
    """Merge each key's periods that overlap or are at most `max_gap_days` apart.

    Periods have a `first_date`, a `last_date` and a count `n`, which is summed. Periods with the
    same start date are pre-aggregated, so the window sees at most one row per calendar day.
    """
    daily_df = periods.groupBy(key, "first_date").agg(
        F.max("last_date").alias("last_date"), F.sum("n").alias("n")
    )
    key_window = Window.partitionBy(key).orderBy("first_date")
    max_previous_end = F.max("last_date").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_df.withColumn(
            "after_gap", F.datediff("first_date", max_previous_end) > max_gap_days
        )
        .withColumn("merged", F.count_if("after_gap").over(key_window))
        .groupBy(key, "merged")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n").alias("n"),
        )
        .drop("merged")
    )
