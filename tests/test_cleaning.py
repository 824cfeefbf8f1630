"""Tests for the cleaning steps and the order in which they are applied."""

import statistics
from dataclasses import replace
from datetime import date

from tests.support import assert_rows_equal, get_physical_plan
from wardbook.functions.parsing import parse_date, parse_number
from wardbook.functions.text import strip_upper
from wardbook.operators import quantiles
from wardbook.operators.cleaning import (
    Constant,
    Median,
    Mode,
    CleaningConfig,
    audit,
    clean,
    get_dropped_rows,
    resolve_fill_values,
)
from wardbook.plans.queries import clean_appointments
from wardbook.plans.recipes import CLEANING_CONFIGS
from wardbook.quality.completeness import complete_rows
from wardbook.sources.tables import read_raw


def make_raw_table(spark, config, rows):
    return spark.createDataFrame(
        rows, ", ".join(f"`{name}` string" for name in config.columns)
    )


def test_keeps_row_exactly_at_missing_threshold(spark):
    config = CleaningConfig([f"c{i}" for i in range(10)])
    rows = [("seven", "ERROR", " ", *["NA"] * 7), ("eight", "x", *[None] * 8)]
    raw_df = make_raw_table(spark, config, rows)
    assert_rows_equal(clean(raw_df, config, ["c0"]), [("seven",)])
    assert_rows_equal(clean(raw_df, replace(config, max_missing_percent=69)), [])


def test_median_includes_incomplete_rows_and_excludes_sparse_rows(spark):
    config = CleaningConfig(
        ["id", "a", "b", "net amount"],
        parsers={"net amount": parse_number},
        fills={"net amount": Median()},
        drop_incomplete=True,
    )
    rows = [
        ("sound", "x", "x", "1"),
        ("filled", "x", "x", "junk"),
        ("incomplete", "x", None, "2"),
        (None, None, None, "1000"),
    ]
    raw_df = make_raw_table(spark, config, rows)
    assert_rows_equal(
        clean(raw_df, config, ["id", "net amount"]), [("sound", 1.0), ("filled", 1.5)]
    )
    assert_rows_equal(audit(raw_df, config).drop("columns"), [(4, 1, 1, 2)])
    assert_rows_equal(
        get_dropped_rows(raw_df, config),
        [(*rows[2], "incomplete", "b", ""), (*rows[3], "sparse", "id,a,b", "")],
    )


def test_mode_counts_parsed_dates_and_breaks_ties_by_earliest(spark):
    config = CleaningConfig(
        ["id", "day"], parsers={"day": parse_date}, fills={"day": Mode()}
    )
    days = ["2024-03-03", "2024-03-03", "2024-01-01", "2024-1-1", "2020-01-01"]
    raw_df = make_raw_table(
        spark, config, [("x", day) for day in days] + [("gap", "junk")] * 3
    )
    assert_rows_equal(
        clean(raw_df, config).filter("id = 'gap'"), [("gap", date(2024, 1, 1))] * 3
    )


def test_resolved_medians_are_exact_for_close_and_extreme_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_PARTS", 8)
    series = {
        "close": [5_550_000_000 + n * n / 7 for n in range(300)],
        "split": [-1e308, -1e-300] * 75 + [5e-324, 1.7e308] * 75,
        "tied": [0.0, -0.0, 3.0] * 100,
        "huge": [1.6e308, 1.7e308] * 150,
    }
    parsers = dict.fromkeys(series, parse_number)
    fills = dict.fromkeys(series, Median())
    config = CleaningConfig(list(series), parsers, fills=fills)
    rows = [tuple(map(repr, row)) for row in zip(*series.values(), strict=True)]
    (resolved_config,) = resolve_fill_values(
        [(make_raw_table(spark, config, rows), config)]
    )
    assert resolved_config.fills == {
        name: Constant(
            statistics.median_low(values) / 2 + statistics.median_high(values) / 2
        )
        for name, values in series.items()
    }


def test_fill_value_is_not_normalized(spark):
    config = CleaningConfig(
        ["id", "g"], spellings={"g": strip_upper}, fills={"g": Constant("Unknown")}
    )
    raw_df = make_raw_table(spark, config, [("1", "unknown"), ("2", "n/a"), ("3", " ")])
    assert_rows_equal(
        clean(raw_df, config), [("1", "UNKNOWN"), ("2", "Unknown"), ("3", "")]
    )


def test_drops_sparse_rows_before_imputation(spark):
    fills = {name: Constant("-") for name in "abc"}
    config = CleaningConfig(["id", *fills], fills=fills, drop_incomplete=True)
    raw_df = make_raw_table(
        spark, config, [("1", None, None, None), ("2", "x", None, None)]
    )
    assert_rows_equal(clean(raw_df, config), [("2", "x", "-", "-")])


def test_input_columns_do_not_collide_with_intermediate_columns(spark):
    config = CleaningConfig(
        ["value", "n"], parsers={"n": parse_number}, fills={"n": Median()}
    )
    raw_df = make_raw_table(spark, config, [("a", "4"), ("b", None)])
    assert_rows_equal(clean(raw_df, config), [("a", 4.0), ("b", 4.0)])


def test_unused_columns_are_pruned_from_plan(spark, small_dir):
    bills_df = clean(read_raw(spark, small_dir, "billing"), CLEANING_CONFIGS["billing"])
    assert "Window" in get_physical_plan(bills_df.select("amount"))
    assert "Window" not in get_physical_plan(bills_df.select("payment_method"))
    patient_ids_df = clean_appointments(spark, small_dir).select("patient_id")
    assert "reason_for_visit" not in get_physical_plan(patient_ids_df)
