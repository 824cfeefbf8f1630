"""Missing-value detection for raw extracts.

These helpers take column names and are applied to every column of a table, so each is written as
one SQL expression: building it from Column objects would cost one JVM call per token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Null placeholders written by spreadsheets, databases and dataframe libraries.
# Only exact matches count, so ' NA' is not treated as missing.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_TOKEN_LIST = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_MAX_TOKEN_BYTES = max(len(token.encode()) for token in MISSING_TOKENS)


def _is_missing_token_sql(name: str) -> str:
    """Build the token-match SQL predicate. A cheap length check skips the lookup on long values."""
    return f"(octet_length(`{name}`) <= {_MAX_TOKEN_BYTES} AND `{name}` IN ({_TOKEN_LIST}))"


def is_missing_sql(name: str) -> str:
    """Build a SQL predicate that matches missing values in a string column."""
    return f"(`{name}` IS NULL OR {_is_missing_token_sql(name)})"


def is_missing(name: str) -> Column:
    """Check whether a string column is null, empty or a missing-value token. Never returns null."""
    return F.expr(is_missing_sql(name))


def is_present(name: str) -> Column:
    """Check whether a string column has a non-missing value, valid or not. Never returns null."""
    return F.expr(f"NOT {is_missing_sql(name)}")


def or_null(name: str) -> Column:
    """Return the string column with missing values replaced by null."""
    return F.expr(f"if({_is_missing_token_sql(name)}, NULL, `{name}`)")


def count_missing(columns: Sequence[str]) -> Column:
    """Count the missing values in each row across the given columns."""
    return F.expr(" + ".join(f"int({is_missing_sql(name)})" for name in columns))


def replace_missing_with_null(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace missing values with null in the given string columns (default: all columns)."""
    return df.withColumns({name: or_null(name) for name in columns or df.columns})
