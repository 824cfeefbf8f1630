"""Test parsers and text functions on edge cases and against their Python equivalents."""

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import evaluate, settings_applied
from wardbook.functions.dates import month_of, plausible_age, weekday_of
from wardbook.functions.missing import MISSING_TOKENS, or_null
from wardbook.functions.parsing import (
    parse_date,
    parse_date_formats,
    parse_number,
    parse_time,
)
from wardbook.functions.text import WHITE_SPACE, strip, strip_title


def assert_cases(spark, function, cases):
    assert (
        dict(zip(cases, evaluate(spark, function, list(cases)), strict=True)) == cases
    )


def test_missing_tokens_require_exact_match(spark):
    non_missing = [" NA", "na", "Null", " ", "ERROR", "NA\n"]
    assert_cases(
        spark,
        or_null,
        dict.fromkeys([*MISSING_TOKENS, None]) | {text: text for text in non_missing},
    )


@pytest.mark.parametrize("parser", [parse_date, parse_number, parse_time])
def test_parsers_return_null_for_missing_tokens(spark, parser):
    assert_cases(spark, parser, dict.fromkeys([*MISSING_TOKENS, None]))


def test_parse_date(spark):
    valid = {
        "2023-8-9": date(2023, 8, 9),
        "2000-02-29": date(2000, 2, 29),
        "0001-01-01": date.min,
    }
    invalid = [
        "1900-02-29",
        "2023-13-01",
        "0000-01-01",
        "2023",
        "2023-08",
        "08/09/2023",
    ]
    malformed = [
        " 2023-08-09",
        "2023-08-09\n",
        "2023-08-09 00:00:00",
        "+2023-08-09",
        "２０２３-08-09",
    ]
    assert_cases(spark, parse_date, valid | dict.fromkeys(invalid + malformed))


def test_parse_number(spark):
    valid = {
        " 12 ": 12.0,
        "\v.5\f": 0.5,
        "5.": 5.0,
        "-1": -1.0,
        "+1E3": 1000.0,
        "1e-999": 0.0,
    }
    invalid = [
        "1,000",
        "$5",
        "12d",
        "1f",
        "0x1p3",
        "1_000",
        "inf",
        "1e999",
        ".",
        "1e",
        "\xa012",
    ]
    assert_cases(spark, parse_number, valid | dict.fromkeys(invalid))


def test_parse_time(spark):
    valid = {
        "8:00": "08:00:00",
        " 8:15:30": "08:15:30",
        "\xa023:59:59.999999\t": "23:59:59",
        "3:15 pm": "15:15:00",
        "12:05 AM": "00:05:00",
        "12:05:07 Pm ": "12:05:07",
        "2024-2-29 7:45": "07:45:00",
    }
    out_of_range = [
        "24:00",
        "8:60",
        "8:00:60",
        "0:30 AM",
        "13:00 PM",
        "2023-02-29 7:45",
    ]
    malformed = [
        "8:5",
        "0930",
        "8:00.5",
        "8:00:00.1234567",
        "3:15pm",
        "2024-02-29 7:45:00.5",
    ]
    assert_cases(spark, parse_time, valid | dict.fromkeys(out_of_range + malformed))


@given(st.lists(st.dates(), min_size=50))
def test_parse_date_round_trip(spark, dates):
    assert (
        evaluate(
            spark, parse_date, [f"{d.year:04}-{d.month}-{d.day:02}" for d in dates]
        )
        == dates
    )


@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_parse_number_round_trip(spark, numbers):
    assert (
        evaluate(spark, parse_number, [repr(number) for number in numbers]) == numbers
    )


@given(st.lists(st.times(), min_size=50))
def test_parse_time_is_consistent_across_formats(spark, times):
    formats = ["%H:%M:%S", "%H:%M:%S.%f", "%I:%M:%S %p", "2024-01-31 %H:%M:%S"]
    texts = [time.strftime(fmt).removeprefix("0") for time in times for fmt in formats]
    expected = [f"{time:%H:%M:%S}" for time in times for _ in formats]
    assert evaluate(spark, parse_time, texts) == expected


def test_parse_date_formats_uses_first_valid_match(spark):
    formats = ["M/d/yyyy", "d/M/yyyy", "d MMM yyyy", "yyyy-M-d H:mm:ss"]
    cases = {
        "03/04/2024": ("M/d/yyyy", date(2024, 3, 4)),
        " 13/04/2024\t": ("d/M/yyyy", date(2024, 4, 13)),
        "9 sEP 2023": ("d MMM yyyy", date(2023, 9, 9)),
        **dict.fromkeys(["31/04/2024", "1/1/0000", "9 Sept 2023", "2024-1-1 24:00:00"]),
    }
    assert_cases(spark, lambda text: parse_date_formats(text, formats), cases)


def test_parse_date_formats_rejects_unsupported_format(spark):
    with pytest.raises(ValueError, match="EEE"):
        parse_date_formats("text", ["EEE d/M/yyyy"])


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    zero_width = "\N{ZERO WIDTH SPACE}x"
    cases = {
        f"{WHITE_SPACE}a \tb{WHITE_SPACE}": "a \tb",
        WHITE_SPACE: "",
        zero_width: zero_width,
    }
    assert_cases(spark, strip, cases)


def test_title_case_matches_python(spark):
    texts = [
        "OB/GYN",
        " ear-nose o'neil\t",
        "3rd",
        "ÉVRANE löwen",
        "ΟΔΟΣ ΟΣ",
        "a_b",
        "\xa0",
    ]
    assert_cases(
        spark,
        strip_title,
        {text: text.strip().title() for text in texts} | {None: None},
    )


def test_age_limits_apply_after_rounding(spark):
    today = date(2026, 1, 1)
    ages = {-19: None, -18: 0.0, 3653: 10.0, 43_848: 120.0, 43_849: None}
    cases = {str(today - timedelta(days)): age for days, age in ages.items()}
    assert_cases(spark, lambda text: plausible_age(parse_date(text), today), cases)


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Pacific/Kiritimati"])
def test_results_are_independent_of_session_time_zone(spark, zone):
    with settings_applied(spark, {"spark.sql.session.timeZone": zone}):
        assert_cases(
            spark, lambda text: month_of(parse_date(text)), {"2018-11-01": "2018-11"}
        )
        assert_cases(
            spark, lambda text: weekday_of(parse_date(text)), {"2018-11-04": "Sunday"}
        )
        assert_cases(
            spark, parse_time, {"2018-11-04 0:30": "00:30:00", "12:30 am": "00:30:00"}
        )
