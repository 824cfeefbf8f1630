"""Test that chunked sequence operators match results computed over each key's full history."""

import random
from datetime import date, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from wardbook.operators.sequences import (
    consecutive_pairs,
    merge_periods,
    runs_of_equal_state,
)

CHUNK_SIZES = [1, 7, 1000]


@pytest.fixture(scope="module")
def histories():
    rng = random.Random(5)
    return {
        key: sorted(
            (rng.randrange(100), number, rng.choice("aaab")) for number in range(size)
        )
        for key, size in {"hot": 400, "some": 12, "single": 1}.items()
    }


@pytest.fixture(scope="module")
def events(spark, histories):
    rows = [(key, *event) for key, history in histories.items() for event in history]
    return spark.createDataFrame(
        rows[::-1], "key string, time int, number int, state string"
    )


@pytest.mark.parametrize("chunk_size", CHUNK_SIZES)
def test_consecutive_pairs(events, histories, chunk_size):
    chunk = F.expr(f"time div {chunk_size}")
    assert_rows_equal(
        consecutive_pairs(events, "key", chunk, ["time", "number"], "state"),
        [
            (key, a[2], b[2])
            for key, history in histories.items()
            for a, b in pairwise(history)
        ],
    )


@pytest.mark.parametrize("chunk_size", CHUNK_SIZES)
def test_runs_of_equal_state(events, histories, chunk_size):
    expected = []
    for key, history in histories.items():
        runs = [list(run) for _, run in groupby(history, lambda event: event[2])]
        starts = [run[0][0] for run in runs] + [None]
        for i, run in enumerate(runs):
            expected.append((key, i + 1, run[0][2], starts[i], starts[i + 1], len(run)))
    chunk = F.expr(f"time div {chunk_size}")
    assert_rows_equal(
        runs_of_equal_state(events, "key", chunk, "time", "number", "state"), expected
    )


def test_merge_periods_respects_max_gap_and_handles_nested_periods(spark):
    def make_period(start, end, n):
        return (
            "p",
            date(2024, 1, 1) + timedelta(start),
            date(2024, 1, 1) + timedelta(end),
            n,
        )

    rows = [make_period(0, 100, 5), make_period(0, 0, 1), make_period(9, 9, 1)]
    rows += [make_period(130, 130, 2), make_period(161, 161, 1)]
    df = spark.createDataFrame(
        rows, "key string, first_date date, last_date date, n bigint"
    )
    assert_rows_equal(
        merge_periods(df, "key", 30), [make_period(0, 130, 9), make_period(161, 161, 1)]
    )
