"""Column functions for trimming, case normalisation and value mapping."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(column: Column | str) -> Column:
    """Return a Column, given either a Column or a column name."""
    return F.col(column) if isinstance(column, str) else column


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches a regex."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and no-break spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_upper(text: Column | str) -> Column:
    """Trim whitespace and convert to uppercase."""
    return F.upper(strip(text))


def strip_lower(text: Column | str) -> Column:
    """Trim whitespace and convert to lowercase, normalising labels for comparison."""
    return F.lower(strip(text))


def strip_title(text: Column | str) -> Column:
    """Trim whitespace and title-case each sequence of letters, so 'OB/GYN' becomes 'Ob/Gyn'.

    Spark's initcap is unsuitable because it treats only spaces as word boundaries.
    """

    def capitalise(token: Column) -> Column:
        initial = F.substring(token, 1, 1)
        # Lowercase the whole token before slicing: a Greek final sigma depends on what precedes it.
        rest = F.substr(F.lower(token), F.length(F.lower(initial)) + 1)
        return F.when(
            matches(initial, r"\p{L}"), F.concat(F.upper(initial), rest)
        ).otherwise(token)

    tokens = F.regexp_extract_all(strip(text), F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, capitalise), "")


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate first and last name with a space. Return null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def recode(column: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map codes to labels using a dictionary. Unmapped codes become null."""
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    return F.try_element_at(lookup_map, as_column(column))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
