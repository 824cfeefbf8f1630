"""DataFrame and Column helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.sources.storage import materialize

# Words are delimited by ASCII whitespace, consistent with `bytes.split`.
SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def require_at_least(lower_bound: float, **settings: float) -> None:
    """Fail fast on settings below `lower_bound`, which would silently produce wrong results."""
    for name, value in settings.items():
        if not value >= lower_bound:
            raise ValueError(f"{name} must be at least {lower_bound}, but is {value}")


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def wrap_rows_in_struct(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a `row` struct alongside `extra_cols` to avoid name collisions."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def with_field(struct_col: str, field_name: str, value: Column) -> Column:
    """Add or replace a field in a struct column, preserving the column's name."""
    return (
        F.col(struct_col)
        .withField("`" + field_name.replace("`", "``") + "`", value)
        .alias(struct_col)
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame, in shared storage by default, and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def long_array(values: Iterable[int]) -> Column:
    """Build an `array<long>` literal without a separate JVM call for each element."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `body` uses it inside a higher-order array function."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than `value` in an ascending array, using binary search."""

    def advance(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            acc
        )

    bits = F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0))
    return F.aggregate(bits, F.lit(0), advance)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add a running total, excluding the current row, for each named integer column in `values`.

    Rows are range-partitioned and summed in parallel; only per-partition totals are collected to
    the driver. `df` is evaluated twice, so it should be materialized or cheap to recompute.
    """
    partitioned = df.repartitionByRange(shuffle_partitions(df), *order_by)
    with_range_ids = store(partitioned.withColumn("_range", F.spark_partition_id()))
    sum_exprs = (F.sum(value).alias(name) for name, value in values.items())
    totals = {
        row["_range"]: row
        for row in with_range_ids.groupBy("_range").agg(*sum_exprs).collect()
    }
    num_ranges = max(totals, default=0) + 1
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_running_total(name: str) -> Column:
        range_totals = (
            totals[index][name] if index in totals else 0 for index in range(num_ranges)
        )
        range_offset = long_array(accumulate(range_totals, initial=0))[F.col("_range")]
        return range_offset + F.coalesce(
            F.sum(values[name]).over(preceding_window), F.lit(0)
        )

    repartitioned = with_range_ids.repartitionById(num_ranges, "_range")
    with_totals = repartitioned.withColumns(
        {name: build_running_total(name) for name in values}
    )
    return with_totals.drop("_range")
