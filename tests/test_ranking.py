"""Test top-k ranking, first-row-per-key selection and weighted row operators."""

from collections import Counter

import numpy as np
import pytest

from tests.support import assert_rows_equal, largest_partition_share, settings_applied
from wardbook.operators import weighted
from wardbook.operators.ranking import (
    first_per_key,
    keep_top_groups,
    money_desc,
    nulls_last,
    top_k,
    top_k_per_group,
)


def test_sums_equal_to_three_decimals_tie(spark):
    rows = [("b", 10.0004), ("a", 10.0), ("c", 10.002), ("d", 1.0)]
    df = spark.createDataFrame(rows, "name string, total double")
    ranked = top_k(df, [money_desc("total"), "name"], 3, "rank")
    assert_rows_equal(ranked.drop("total"), [(1, "c"), (2, "a"), (3, "b")])


def test_top_k_per_group_handles_large_and_small_groups(spark):
    df = spark.range(5000).selectExpr("if(id < 2, 'small', 'large') AS g", "id")
    expected = [
        ("small", 0, 1),
        ("small", 1, 2),
        ("large", 2, 1),
        ("large", 3, 2),
        ("large", 4, 3),
    ]
    assert_rows_equal(top_k_per_group(df, "g", ["id"], 3, "rank"), expected)


def test_first_per_key_selects_entire_row_with_nulls_last(spark):
    rows = [("k", None, "a"), ("k", "z", None), ("k", "z", "y")]
    df = spark.createDataFrame(rows, "key string, u string, v string")
    assert_rows_equal(
        first_per_key(df, "key", nulls_last(["u", "v"])), [("k", "z", "y", 3)]
    )


def test_keep_top_groups_excludes_null_group_and_breaks_ties_by_key(spark):
    rows = [(None, 9.0), ("b", 2.0), ("a", 1.0), ("a", 1.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    assert_rows_equal(keep_top_groups(df, "g", "x", 1), [("a", 1.0)] * 2)


def make_weighted_table(spark, rows):
    return spark.createDataFrame(rows, "g string, x int, copies bigint")


def test_high_weight_row_is_exploded_across_partitions(spark):
    df = make_weighted_table(spark, [("a", 1, 10_001), ("a", 2, 1)])
    exploded = weighted.explode_copies(weighted.repartition_copies(df, max_copies=100))
    assert_rows_equal(exploded.groupBy("x").count(), [(1, 10_001), (2, 1)])
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert largest_partition_share(exploded) < 0.25


def test_low_weight_rows_stay_in_original_partitions(spark):
    ids = spark.range(100, numPartitions=4)
    df = ids.selectExpr("id", "spark_partition_id() AS origin", "2L AS copies")
    exploded = weighted.explode_copies(weighted.repartition_copies(df))
    assert_rows_equal(
        exploded.selectExpr("origin = spark_partition_id()"), [(True,)] * 200
    )


def test_sampling_is_uniform_over_row_copies(spark):
    weights = [1, 2, 3, 14]
    num_groups = 3000
    sample_size = 5
    rows = [(str(g), x, n) for g in range(num_groups) for x, n in enumerate(weights)]
    sample_counts = Counter(
        weighted.sample_per_group(
            make_weighted_table(spark, rows), "g", sample_size, 1
        ).collect()
    )
    assert sample_counts.total() == num_groups * sample_size
    assert all(count <= weights[x] for (_, x), count in sample_counts.items())
    for x, n in enumerate(weights):
        rate = sum(sample_counts[str(g), x] for g in range(num_groups)) / (
            num_groups * n
        )
        assert rate == pytest.approx(sample_size / sum(weights), abs=0.025)


def test_sampling_is_deterministic_per_seed_and_does_not_explode_population(spark):
    df = make_weighted_table(
        spark, [("big", x, 10**15) for x in range(500)] + [("few", 1, 2)] * 2
    )

    def collect_sample(population, seed):
        return sorted(weighted.sample_per_group(population, "g", 50, seed).collect())

    sample = collect_sample(df, 1)
    assert Counter(row.g for row in sample) == {"big": 50, "few": 4}
    assert sample == collect_sample(df.repartition(5), 1) != collect_sample(df, 2)


def test_weighted_linear_regression_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x, weights = rng.integers(0, 30, 200) / 10, rng.integers(1, 4, 200)
    y = 1e6 + 3 * x + rng.normal(size=200)
    rows = [
        ("line", *point)
        for point in zip(x.tolist(), y.tolist(), weights.tolist(), strict=True)
    ]
    rows += [("one x", 0.1, 1.0, 3), ("one x", 0.1, 2.0, 7)]
    rows += [("one y", 1.0, 0.1, 3), ("one y", 2.0, 0.1, 7)]
    df = spark.createDataFrame(
        rows, "g string, age double, amount double, copies bigint"
    )
    fits = {
        row.g: row
        for row in weighted.fit_linear_regressions(df, "g", "age", "amount").collect()
    }

    x, y = x.repeat(weights), y.repeat(weights)
    assert fits["line"][3:] == pytest.approx(
        (*np.polyfit(x, y, 1), np.corrcoef(x, y)[0, 1]), 1e-8
    )
    assert fits["one x"][3:] == (None, None, None)
    assert fits["one y"][3:] == (pytest.approx(0), pytest.approx(0.1), None)
