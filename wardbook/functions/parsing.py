"""Strict parsers for dates, times and numbers. Unparseable strings become null.

Spark's casts are lenient: they accept '2023' as a date and '12d' as a number. Each parser therefore
validates its input against a regex first, which also avoids the cost of an exception inside Spark
for every malformed value.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.text import as_column, matches, strip

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d?-\d\d?"
_HOUR_24 = r"(?:[01]?\d|2[0-3])"
_HOUR_12 = r"(?:0?[1-9]|1[0-2])"
_MINUTE_OR_SECOND = r"[0-5]\d"
_NUMBER = r"\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+"

# Regex for each supported date format field.
_FORMAT_FIELDS = {
    "yyyy": _YEAR,
    "MMMM": "[A-Za-z]+",
    "MMM": "[A-Za-z]{3}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
    "HH": r"\d\d",
    "H": _HOUR_24,
    "mm": _MINUTE_OR_SECOND,
    "ss": _MINUTE_OR_SECOND,
}


@dataclass(frozen=True)
class Parser:
    """A callable that parses a string column into a typed column.

    Validation (`accepts`) is separate from conversion (`read`), so filters can skip the conversion.
    `read` never fails, but its result is only meaningful for values that pass `accepts`.
    """

    accepts: Callable[[Column], Column]
    read: Callable[[Column], Column]

    def __call__(self, text: Column | str) -> Column:
        text = as_column(text)
        return F.when(self.accepts(text), self.read(text))


def _read_date(text: Column) -> Column:
    return text.try_cast("date")


def _is_date(text: Column) -> Column:
    return matches(text, _DATE) & F.isnotnull(_read_date(text))


def _read_number(text: Column) -> Column:
    return text.try_cast("double")


def _is_number(text: Column) -> Column:
    return matches(text, _NUMBER) & (F.abs(_read_number(text)) < math.inf)


def _read_time(text: Column) -> Column:
    parsed_12h = F.try_to_timestamp(strip(text), F.lit("h:mm[:ss] a"))
    time_part = F.regexp_extract(text, r"\d+:[\d:]+", 0)
    zero_padded_time = F.regexp_replace(time_part, r"\A(?=\d:)", "0")
    return (
        F.when(matches(text, r"\d\d:\d\d:\d\d"), text)
        .when(F.regexp_like(text, F.lit("[Mm]")), F.date_format(parsed_12h, "HH:mm:ss"))
        .otherwise(F.rpad(zero_padded_time, 8, ":00"))
    )


def _is_time(text: Column) -> Column:
    padding = r"\p{IsWhite_Space}*+"
    min_sec = f":{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND})?"
    time_24h = (
        rf"{_HOUR_24}:{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND}(?:\.\d{{1,6}})?)?"
    )
    is_time_only = matches(
        text, f"{padding}(?:{time_24h}|{_HOUR_12}{min_sec} [AaPp][Mm]){padding}"
    )
    is_datetime = matches(text, f"{padding}{_DATE} {_HOUR_24}{min_sec}{padding}")
    return is_time_only | (
        is_datetime & F.isnotnull(_read_date(F.regexp_extract(text, _DATE, 0)))
    )


# Parses year-month-day strings such as '2023-8-9'. The entire string must be a valid date.
parse_date = Parser(_is_date, _read_date)

# Parses a finite decimal number, with optional sign, exponent and ASCII padding, to a double.
parse_number = Parser(_is_number, _read_number)

# Normalizes '8:15[:30[.25]]', '8:15[:30] pm' or '2023-8-9 8:15[:30]' to an 'HH:mm:ss' string.
# Surrounding whitespace is allowed.
parse_time = Parser(_is_time, _read_time)


def parse_date_formats(text: Column | str, formats: Sequence[str]) -> Column:
    """Parse the trimmed string by trying each date format in order.

    Returns a struct of the first matching `format` and the parsed `date`, or null if none match.
    """
    candidates = []
    for date_format in formats:
        parsed_date = _parse_date_with_format(text, date_format)
        result = F.named_struct(
            F.lit("format"), F.lit(date_format), F.lit("date"), parsed_date
        )
        candidates.append(F.when(F.isnotnull(parsed_date), result))
    return F.coalesce(*candidates)


def lenient_date_parser(formats: Sequence[str]) -> Parser:
    """Create a parser that tries `parse_date` first, then falls back to the given formats."""

    def parse(text: Column) -> Column:
        return F.coalesce(
            parse_date(text), *(_parse_date_with_format(text, fmt) for fmt in formats)
        )

    return Parser(accepts=lambda text: F.isnotnull(parse(text)), read=parse)


def _parse_date_with_format(text: Column | str, date_format: str) -> Column:
    text = strip(text)
    return F.when(
        matches(text, _date_format_to_regex(date_format)),
        F.try_to_date(text, date_format),
    )


def _date_format_to_regex(date_format: str) -> str:
    """Build a regex that matches strings in the given date format."""
    tokens = [match.group() for match in re.finditer(r"(.)\1*", date_format)]
    unsupported = [
        token for token in tokens if token.isalpha() and token not in _FORMAT_FIELDS
    ]
    if unsupported:
        raise ValueError(
            f"date format {date_format!r} has unsupported fields {unsupported}"
        )
    return "".join(_FORMAT_FIELDS.get(token, re.escape(token)) for token in tokens)
