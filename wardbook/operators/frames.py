"""Helpers for creating, combining and estimating the size of DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows take about 50x their on-disk size in a hash table, so this uses about 100 MB per task.
STORED_BYTES_PER_TASK = 2 << 20
MAX_TASKS = 100_000
# Spark estimates a DataFrame of unknown size at exabytes, so treat anything above this as unknown.
_LARGEST_KNOWN_BYTES = 1 << 50


def as_list(names: str | Sequence[str]) -> list[str]:
    """Convert a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a `label_col` column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def filter_not_null(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike dropna, this pushes down to a Parquet scan."""
    return df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in as_list(columns)) or "true"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few status rows, avoiding the Python workers createDataFrame starts."""
    names = StructType.fromDDL(schema).names
    rows_json = json.dumps(
        [dict(zip(names, row, strict=True)) for row in rows], default=str
    )
    structs = F.from_json(
        F.lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(structs))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, based on its source files, without running a job."""
    return df._jdf.queryExecution().analyzed().stats().sizeInBytes()


def estimate_grouping_partitions(df: DataFrame) -> int:
    """How many tasks can group mostly distinct rows in the same memory, whatever their number."""
    spark = df.sparkSession
    num_bytes = estimated_bytes(df)
    if num_bytes > _LARGEST_KNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(num_bytes // STORED_BYTES_PER_TASK + 1, MAX_TASKS)
    return max(num_partitions, spark.sparkContext.defaultParallelism)
