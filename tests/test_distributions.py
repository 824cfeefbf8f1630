"""Tests for percentiles, histograms, box plots and crosstabs, using NumPy as a reference."""

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.support import assert_rows_equal, get_physical_plan
from wardbook.operators import quantiles
from wardbook.operators.distributions import (
    box_plot,
    crosstab,
    histogram,
    pivot_crosstab,
)
from wardbook.operators.frequent import frequent_values
from wardbook.operators.quantiles import (
    GENERAL_RESOLUTIONS,
    LOW_CARDINALITY_RESOLUTIONS,
    MONEY_RESOLUTIONS,
    median_of_counts,
    percentiles_of_counts,
    value_counts,
)

PERCENTS = [0, 25, 50, 99, 100]


@pytest.fixture(scope="module", autouse=True)
def narrow_even_small_inputs():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quantiles, "SMALL_INPUT_BYTES", -1)
        yield


def make_value_counts(spark, values):
    return value_counts(
        spark.createDataFrame([(float(v),) for v in values], "x double"), "x"
    )


@given(st.lists(st.floats(-1e300, 1e300), min_size=1))
@example([-5e-324, 5e-324])
@example([-1e300, -0.0, 0.0, 1e300])
@example([1.0, 1.0 + 2**-52, 1.0 + 2**-51])
def test_median_matches_numpy_exactly(spark, values):
    assert median_of_counts(make_value_counts(spark, values)).first()[0] == np.median(
        values
    )


@pytest.mark.parametrize(
    "search", [GENERAL_RESOLUTIONS, MONEY_RESOLUTIONS, LOW_CARDINALITY_RESOLUTIONS]
)
def test_grouped_percentiles_match_numpy_for_all_resolutions(spark, search):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.normal(0, 1e6, 2000),
        "narrow": 5_550_000_000 + rng.permutation(2000),
        "one third alike": np.append(rng.lognormal(5, 1, 1000).round(2), [150.0] * 500),
        "far apart": np.array([-3.0, 1e9]),
        None: np.array([7.0]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = spark.createDataFrame([*rows, ("only null", None)], "g string, x double")
    assert_rows_equal(
        percentiles_of_counts(value_counts(df, "x", ["g"]), PERCENTS, ["g"], search),
        [
            (g, p, float(np.percentile(values, p)))
            for g, values in groups.items()
            for p in PERCENTS
        ],
    )


def test_median_scans_input_once(spark):
    median_df = median_of_counts(
        value_counts(spark.range(1001).selectExpr("double(id) AS x"), "x")
    )
    assert_rows_equal(median_df, [(500.0,)])
    assert (
        get_physical_plan(median_df).split("== Initial Plan ==")[0].count("Range (")
        == 1
    )


@pytest.mark.parametrize(
    "values",
    [[0, 10], [1, 1], list(np.linspace(-0.7, 123.4, 41)), [i / 10 for i in range(41)]],
    ids=["ends", "constant", "on edges", "near edges"],
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=40)
    expected = zip(
        range(40), edges.tolist(), edges[1:].tolist(), counts.tolist(), strict=False
    )
    assert_rows_equal(histogram(make_value_counts(spark, values), 40), expected)


def test_box_plot_whiskers_lie_between_quartiles_and_fences(spark):
    groups = {
        "plain": [1, 1, 3, 3, 8, 9],
        "lopsided": [0, 0, 0, 100],
        "on fence": [0, 1, 2, 3, 6],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    counts_df = value_counts(
        spark.createDataFrame(rows, "g string, x double"), "x", ["g"]
    )
    assert_rows_equal(
        box_plot(counts_df, "g").drop("mean"),
        [
            ("plain", 6, 1.5, 3.0, 6.75, 1.0, 9.0, 0),
            ("lopsided", 4, 0.0, 0.0, 25.0, 0.0, 25.0, 1),
            ("on fence", 5, 1.0, 2.0, 3.0, 0.0, 6.0, 0),
        ],
    )


def test_crosstab_zero_fills_missing_pairs_and_ignores_nulls(spark):
    rows = [("a", "x"), ("a", "x"), ("b", "y"), (None, "z"), ("c", None)]
    crosstab_df = crosstab(
        spark.createDataFrame(rows, "r string, c string"), "r", "c", "n"
    )
    assert_rows_equal(
        crosstab_df, [("a", "x", 2), ("a", "y", 0), ("b", "x", 0), ("b", "y", 1)]
    )
    assert_rows_equal(
        pivot_crosstab(crosstab_df, "r", "c", "n").select("r", "x", "y"),
        [("a", 2, 0), ("b", 0, 1)],
    )


def test_finds_frequent_values_in_high_cardinality_column(spark):
    key_expr = "if(id % 100 = 0, -1, if(id > 70000, -2, if(id < 900, -3, id)))"
    df = spark.range(0, 100_000, numPartitions=7).selectExpr(
        f"string({key_expr}) AS key"
    )
    expected = [("-1", 1000, 100_000), ("-2", 29_700, 100_000)]
    assert_rows_equal(frequent_values(df, "key", 0.01), expected)
