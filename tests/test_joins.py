"""Test that join operators match plain joins and distribute a hot key with a third of all rows."""

import pytest

from tests.support import (
    assert_rows_equal,
    largest_partition_share,
    get_physical_plan,
    settings_applied,
)
from wardbook.operators import joins
from wardbook.operators.joins import (
    count_rows_per_key,
    lookup,
    pad_unmatched,
    salted_left_join,
    salted_lookup,
    unambiguous_values_per_key,
    tiled_join,
)
from wardbook.plans import facts, wide
from wardbook.schemas import REPORTING_DATE, SOURCE_COLUMNS, Dataset

# Simulate cluster-scale data by disabling automatic broadcast joins and partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def at_scale(spark):
    with settings_applied(spark, LARGE_SCALE_CONF):
        yield


def make_skewed_rows(spark, hot="'k0'"):
    key_expr = f"if(id % 3 = 0, {hot}, 'k' || id % 1000)"
    return spark.range(0, 45_000, numPartitions=16).selectExpr(
        "id", f"{key_expr} AS key"
    )


def details(spark):
    df = spark.range(1800).selectExpr(
        "'k' || id % 900 AS key", "string(id % 900) AS detail"
    )
    return unambiguous_values_per_key(df, "key", "detail")


def test_lookup_avoids_partition_skew_of_plain_join(spark, at_scale):
    left = make_skewed_rows(spark)
    right = details(spark)
    with settings_applied(spark, SMALL_PARTITION_CONF):
        assert largest_partition_share(left.join(right, "key", "left")) > 0.33
        assert largest_partition_share(lookup(left, right, "key")) < 0.1


@pytest.mark.parametrize("hot", ["'k0'", "'unmatched'", "NULL"])
def test_salted_lookup_distributes_hot_key_without_aqe_skew_join(spark, at_scale, hot):
    joined = salted_lookup(make_skewed_rows(spark, hot), details(spark), "key")
    assert largest_partition_share(joined) < 0.12


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, at_scale, how):
    left = make_skewed_rows(spark)
    right = details(spark).union(details(spark))
    joined = salted_lookup(left, right, "key", how)
    assert_rows_equal(
        joined, left.join(right, "key", how).select(joined.columns).collect()
    )


def test_salted_lookup_is_correct_with_unrepresentative_sample(spark, at_scale):
    left = make_skewed_rows(spark)
    right = details(spark)
    joined = salted_lookup(left, right, "key", like=make_skewed_rows(spark, hot="'k1'"))
    assert_rows_equal(joined, lookup(left, right, "key").collect())


@pytest.mark.parametrize(
    ("hot", "match_nulls"), [("'k0'", False), ("NULL", False), ("NULL", True)]
)
def test_salted_left_join_distributes_right_side_hot_key(
    spark, at_scale, hot, match_nulls
):
    left = details(spark).union(
        spark.createDataFrame([(None, "a"), ("unmatched", "b")])
    )
    right = make_skewed_rows(spark, hot)
    joined = salted_left_join(left, right, "key", left, match_nulls)
    assert_rows_equal(
        joined, lookup(left, right, "key", match_nulls=match_nulls).collect()
    )
    assert largest_partition_share(joined) < 0.12


@pytest.mark.parametrize("join", [lookup, salted_lookup])
def test_null_safe_matching_is_opt_in(spark, at_scale, join):
    left = spark.createDataFrame([(None,)], "key string")
    right = spark.createDataFrame([(None, 1), ("", 2)], "key string, detail int")
    assert_rows_equal(join(left, right, "key"), [(None, None)])
    assert_rows_equal(join(left, right, "key", match_nulls=True), [(None, 1)])


def test_small_table_is_broadcast_without_salting(spark):
    plan = get_physical_plan(
        salted_lookup(make_skewed_rows(spark), details(spark), "key")
    )
    assert "BroadcastHashJoin" in plan and "_slice" not in plan


def test_unambiguous_values_are_resolved_per_column(spark):
    rows = [("a", "x", "1"), ("a", "x", "2"), ("a", None, "1"), ("b", None, None)]
    df = spark.createDataFrame(rows, "key string, u string, v string")
    assert_rows_equal(
        unambiguous_values_per_key(df, "key", ["u", "v"]),
        [("a", "x", None), ("b", None, None)],
    )


@pytest.mark.parametrize("max_tiled_keys", [1, 100])
def test_padded_tiled_join_matches_left_join(spark, monkeypatch, max_tiled_keys):
    monkeypatch.setattr(joins, "MAX_TILED_KEYS", max_tiled_keys)
    left = spark.range(300).selectExpr("least(id % 20, 12) AS key", "id % 7 AS a")
    right = spark.range(200).selectExpr(
        "greatest(id % 30, 9) + 2 AS key", "id % 5 AS b"
    )
    key_counts = count_rows_per_key(left, right, "key")
    joined = tiled_join(
        left, pad_unmatched(right, key_counts), "key", key_counts, tile_side=4
    )
    assert_rows_equal(joined, left.join(right, "key", "left").collect())


@pytest.mark.parametrize("payload", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_tiled_join_distributes_single_key_output(spark, at_scale, payload):
    df = spark.range(0, 200, numPartitions=16)
    left = df.selectExpr("string(id div 1000) AS key", f"{payload} AS a")
    right = df.selectExpr("string(id div 1000) AS key", f"{payload} AS b")
    assert largest_partition_share(tiled_join(left, right, "key", tile_side=10)) < 0.12


@pytest.mark.parametrize("join", [salted_lookup, tiled_join])
def test_partition_assignment_is_independent_of_row_order(spark, at_scale, join):
    """A task retried after executor loss receives the same rows, possibly in a different order."""

    def collect_partition_ids(sort_col):
        joined = join(
            make_skewed_rows(spark).sortWithinPartitions(sort_col),
            details(spark),
            "key",
        )
        return joined.selectExpr("id", "spark_partition_id()").collect()

    assert_rows_equal(collect_partition_ids("id"), collect_partition_ids("key"))


def test_salted_lookup_distributes_hot_key_from_single_partition(spark, at_scale):
    joined = salted_lookup(
        make_skewed_rows(spark).repartition("key"), details(spark), "key"
    )
    assert largest_partition_share(joined) < 0.12


def make_tables_with_hot_key(spark, table, column):
    """Build clean tables that join one-to-one, except for a hot key in a third of one column."""

    def build_column_expr(name, field):
        if field.endswith("_id"):
            is_skewed = (name, field) == (table, column)
            return "string(if(id % 3 = 0, 0, id))" if is_skewed else "string(id)"
        return "date_add('2000-01-01', int(id))" if "date" in field else "string(id)"

    df = spark.range(0, 15_000, numPartitions=4)
    return Dataset.build(
        lambda name: df.selectExpr(
            *(f"{build_column_expr(name, c)} AS {c}" for c in SOURCE_COLUMNS[name])
        )
    )


@pytest.fixture
def unaided(spark, at_scale, monkeypatch):
    """Disable AQE skew join handling and scale the tile size down to suit the test tables."""
    monkeypatch.setattr(joins, "TILE_SIDE", 100)
    with settings_applied(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        yield


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("appointments", "patient_id"),
        ("billing", "patient_id"),
        ("doctors", "doctor_id"),
        ("patients", "patient_id"),
        ("treatments", "treatment_id"),
    ],
)
def test_wide_table_avoids_partition_skew(spark, unaided, table, column):
    wide_df = wide.analysis_table(
        make_tables_with_hot_key(spark, table, column), REPORTING_DATE
    )
    assert largest_partition_share(wide_df) < 0.12


def test_attributed_bills_distributes_treatment_id_skewed_only_in_billing(
    spark, unaided
):
    bills = facts.attributed_bills(
        make_tables_with_hot_key(spark, "billing", "treatment_id")
    )
    assert largest_partition_share(bills) < 0.12
