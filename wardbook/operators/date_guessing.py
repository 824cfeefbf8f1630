"""Date and time parsing with format inference.

A value such as '03/04/2024' is ambiguous on its own, so field order is inferred from its column: if
most unambiguous values with that layout are day-first, the ambiguous ones are parsed day-first too.
The majority vote covers the whole column, so the result is independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.parsing import parse_date, parse_time
from wardbook.functions.text import matches, strip_lower
from wardbook.operators.joins import lookup

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Two-digit years below this are in the 2000s and the others in the 1900s, as in POSIX.
CENTURY_PIVOT = 69

# Candidate field orders, by priority. A missing month or day defaults to 1.
_FIELD_ORDERS = ("YMD", "MDY", "DMY", "YM", "MY", "Y")

# Matches '14:30', 't14:30:07.65z', '2:30:07 p.m.' or '2pm'. Time zones are ignored; local time is kept.
_TIME_PATTERN = (
    r"(?:(?<=\d)t)?(?<![\d:])(\d\d?)(?=:\d\d| ?[ap]\.?m\b)"
    r"(?::(\d\d))?(?::(\d\d)(?:\.\d+)?)?(?![\d:])"
    r"(?: ?([ap])\.?m\b\.?)?(?: ?(?:z|utc|gmt|[+-]\d\d:?\d\d)\b)?"
)
_FILLER_PATTERN = (
    r"(?<=\d)(?:st|nd|rd|th)\b|\b(?:of|at|(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*)\b"
)


def infer_dates_and_times(raw_value_counts: DataFrame) -> DataFrame:
    """Parse each `raw_value`, given its `column_name` and occurrence count `n`.

    Adds `field_order` (such as 'DMY', or 'YM' for year and month only), `parsed_date`, `parsed_time`
    as 'HH:mm:ss', and `is_ambiguous`: whether the majority vote chose between two different dates.
    """
    text = F.col("text")
    candidates = (
        raw_value_counts.withColumn("text", strip_lower("raw_value"))
        .withColumn(
            "date_text",
            F.regexp_replace(text, f"{_TIME_PATTERN}|{_FILLER_PATTERN}", " "),
        )
        .withColumn("fields", _split_date_fields(F.col("date_text")))
        .withColumn("shape", _date_layout(F.col("date_text")))
        .withColumns(
            {
                order: _parse_date_fields(F.col("fields"), order)
                for order in _FIELD_ORDERS
            }
        )
    )
    votes = candidates.groupBy("column_name", "shape").agg(
        F.expr(
            "sum(n * (int(DMY IS NOT NULL) - int(MDY IS NOT NULL))) > 0 AS day_first"
        )
    )
    order_rules = [("day_first AND DMY IS NOT NULL", "DMY")]
    order_rules += [(f"{order} IS NOT NULL", order) for order in _FIELD_ORDERS]
    order_cases = " ".join(
        f"WHEN {condition} THEN '{order}'" for condition, order in order_rules
    )
    date_cases = " ".join(
        f"WHEN {condition} THEN {order}" for condition, order in order_rules
    )
    return (
        lookup(candidates, votes, ["column_name", "shape"], match_nulls=True)
        .withColumn("parsed_time", _extract_time(text))
        .selectExpr(
            "column_name",
            "raw_value",
            f"CASE {order_cases} END AS field_order",
            f"CASE {date_cases} END AS parsed_date",
            "parsed_time",
            "coalesce(MDY != DMY, false) AS is_ambiguous",
            "n",
        )
    )


def _extract_time(text: Column) -> Column:
    """Extract the first time of day in the text, normalise it and pass it to the strict parser."""
    hour, minute, second, am_pm = (
        F.regexp_extract(text, _TIME_PATTERN, group) for group in (1, 2, 3, 4)
    )
    time_text = F.concat_ws(":", hour, F.lpad(minute, 2, "0"), F.lpad(second, 2, "0"))
    return parse_time(F.concat(time_text, F.regexp_replace(am_pm, ".+", " $0m")))


def _split_date_fields(date_text: Column) -> Column:
    """Split a date string into word and number tokens, treating 'yyyyMMdd' as three fields."""
    delimited_text = F.regexp_replace(
        date_text, r"\A *(\d{4})(\d\d)(\d\d) *\z", "$1 $2 $3"
    )
    return F.regexp_extract_all(delimited_text, F.lit(r"\d+|[^\d ,./-]+"), 0)


def _date_layout(date_text: Column) -> Column:
    """Return the layout of a date string, such as '9/9/9' or '9 a 9'."""
    return F.trim(
        F.regexp_replace(F.regexp_replace(date_text, r"\d+", "9"), r"\p{L}+", "a")
    )


def _parse_date_fields(fields: Column, order: str) -> Column:
    """Parse the fields as a date in the given order, returning null if invalid."""
    date_parts = {
        letter: F.get(fields, position) for position, letter in enumerate(order)
    }
    year, month, day = (date_parts.get(letter, F.lit("1")) for letter in "YMD")
    if order == "Y":
        # A standalone number such as '0930' is more likely a time or a code than a year.
        year = F.when(matches(year, r"(?:19|20)\d\d"), year)
    if order in ("MDY", "DMY"):
        century = F.when(year < str(CENTURY_PIVOT), "20").otherwise("19")
        year = F.when(matches(year, r"\d\d"), F.concat(century, year)).otherwise(year)
    month_entries = ", ".join(
        f"'{alias}', '{month_number}'"
        for month_number, name in enumerate(MONTH_NAMES, start=1)
        for alias in sorted({name, name[:3], name[:4]})
    )
    month = F.coalesce(F.try_element_at(F.expr(f"map({month_entries})"), month), month)
    return F.when(
        F.size(fields) == len(order), parse_date(F.concat_ws("-", year, month, day))
    )
