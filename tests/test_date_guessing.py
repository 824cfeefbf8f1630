"""Tests for date and time format inference."""

from datetime import date

from tests.support import assert_rows_equal
from wardbook.operators.date_guessing import infer_dates_and_times
from wardbook.quality.queries import free_form_datetime_parse


def infer_temporal_columns(spark, rows):
    schema = "column_name string, raw_value string, n bigint"
    return infer_dates_and_times(spark.createDataFrame(rows, schema))


def test_infers_date_and_time_formats(spark):
    day = date(2023, 8, 19)
    cases = {
        " 2023/8/19\t": ("YMD", day, None),
        "20230819": ("YMD", day, None),
        "2023-08-19T14:30:07.65Z": ("YMD", day, "14:30:07"),
        "2023-08-19 14:30+02:00": ("YMD", day, "14:30:00"),
        "19.08.23": ("DMY", day, None),
        "19-AUG-2023": ("DMY", day, None),
        "Saturday, August 19th, 2023 at 2 p.m.": ("MDY", day, "14:00:00"),
        "8/19/70": ("MDY", date(1970, 8, 19), None),
        "Sept 2023": ("MY", date(2023, 9, 1), None),
        "2023-08": ("YM", date(2023, 8, 1), None),
        "2023": ("Y", date(2023, 1, 1), None),
        "12:05am": (None, None, "00:05:00"),
    }
    invalid_values = [
        "2023-02-29",
        "25:00",
        "--:--",
        "0930",
        "unknown",
        "19 Foo 2023",
        "1/2/3/2023",
        " ",
    ]
    cases |= dict.fromkeys(invalid_values, (None, None, None))
    inferred_rows = infer_temporal_columns(
        spark, [("column", text, 1) for text in cases]
    ).collect()
    assert {row.raw_value: row[2:5] for row in inferred_rows} == cases


def test_resolves_ambiguous_dates_by_majority_per_column_and_pattern(spark):
    rows = [
        *[("european", "03/04/2024", 1), ("european", "13/04/2024", 5)],
        *[("european", "04/13/2024", 1), ("european", "04/14/2024", 1)],
        *[("european", "03-04-2024", 1), ("undecided", "03/04/2024", 1)],
    ]
    assert_rows_equal(
        infer_temporal_columns(spark, rows)
        .filter("is_ambiguous")
        .select("column_name", "raw_value", "parsed_date"),
        [
            ("european", "03/04/2024", date(2024, 4, 3)),
            ("european", "03-04-2024", date(2024, 3, 4)),
            ("undecided", "03/04/2024", date(2024, 3, 4)),
        ],
    )
