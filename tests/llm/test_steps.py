"""Tests for prefix sums, binary search and atomic file writes."""

from bisect import bisect_left
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from wardbook.llm.files import open_file, publish, resolve_new_output_uri
from wardbook.llm.steps import count_below, long_array, with_running_totals


def test_running_totals_carry_across_range_partitions(spark):
    df = spark.range(500).selectExpr("-id AS place", "id % 7 AS size")
    result_df = with_running_totals(
        df, [F.desc("place")], before=F.col("size"), rank=F.lit(1)
    )
    expected_totals = accumulate((n % 7 for n in range(499)), initial=0)
    assert_rows_equal(
        result_df, [(-n, n % 7, total, n) for n, total in enumerate(expected_totals)]
    )


@pytest.mark.parametrize("values", [[], [3], [1, 1, 4], [0, 2, 2, 2, 5, 6, 8, 8]])
def test_binary_search(spark, values):
    result_df = spark.range(-1, 10).select(
        "id", count_below(long_array(values), F.col("id"))
    )
    assert_rows_equal(result_df, [(n, bisect_left(values, n)) for n in range(-1, 10)])


def test_failed_write_leaves_no_visible_file(spark, tmp_path):
    output_uri = resolve_new_output_uri(spark, str(tmp_path / "100% new"))
    with pytest.raises(OSError, match="made-up"), publish(output_uri, "part") as file:
        file.write(b"half")
        raise OSError("made-up lost executor")
    assert not (tmp_path / "100% new" / "part").exists()
    with publish(output_uri, "part") as file:
        file.write(b"whole")
    assert open_file(f"{output_uri}/part").read() == b"whole"


def test_rejects_existing_output_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        resolve_new_output_uri(spark, str(tmp_path))
