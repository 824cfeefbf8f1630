"""Helpers for comparing results with expected rows or with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.plain_sql import SqlCatalog
from wardbook.schemas import RAW_SCHEMAS

PLAIN_SQL = SqlCatalog()

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` in DuckDB over `data_dir` and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        # Some queries trigger an internal DuckDB assertion failure when run multithreaded.
        connection.execute("SET threads = 1")
        for name in RAW_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        types = (_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types)
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def run_reference_query(
    name: str, data_dir: str, select: str = "*", clauses: str = ""
) -> list[tuple]:
    """Run a named reference query as `SELECT <select> FROM (<query>) <clauses>` and return its rows."""
    return run_sql(
        f"SELECT {select} FROM ({PLAIN_SQL.statement(name)}) {clauses}", data_dir
    )[1]


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _cells_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-8)
    return a == b


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for row, other in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(other) and all(
            map(_cells_equal, row, other)
        ), f"{row} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, but expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same column names, types and rows as the result of `sql`."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_rows_equal(actual, expected_rows)


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session config for the duration of a `with` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After `df` is collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of `df`."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def evaluate(
    spark: SparkSession, column_fn: Callable[[str], Column], texts: Sequence
) -> list:
    """Apply a column function to each input string and return the results."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [row[0] for row in df.coalesce(1).select(column_fn("text")).collect()]
