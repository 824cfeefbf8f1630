"""Profile how each distinct raw date, time, number or label value is parsed.

Raw values are aggregated first, so each distinct value is parsed only once.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.missing import is_present
from wardbook.functions.parsing import (
    Parser,
    parse_date,
    parse_date_formats,
    parse_time,
)
from wardbook.functions.text import strip_title, strip_upper
from wardbook.operators.date_guessing import infer_dates_and_times
from wardbook.operators.frames import union_all
from wardbook.operators.joins import lookup
from wardbook.plans.recipes import CLEANING_CONFIGS, RECOVERY_FORMATS
from wardbook.schemas import SOURCE_COLUMNS, Dataset

# Categorical columns: words are normalized to title case, codes and abbreviations to upper case.
TITLE_CASE_COLUMNS = (
    "status",
    "payment_method",
    "payment_status",
    "specialization",
    "hospital_branch",
)
UPPER_CASE_COLUMNS = ("gender", "treatment_type")


def count_raw_values(raw: Dataset, columns: Collection[str]) -> DataFrame:
    """Count the occurrences (`n`) of each non-missing `raw_value` per `column_name`."""
    unpivoted_dfs = []
    for name, df in raw.items():
        selected_columns = [
            column for column in SOURCE_COLUMNS[name] if column in columns
        ]
        if selected_columns:
            unpivoted_dfs.append(
                df.unpivot([], selected_columns, "column_name", "raw_value")
            )
    non_missing = union_all(unpivoted_dfs).filter(is_present("raw_value"))
    return non_missing.groupBy("column_name", "raw_value").agg(F.count("*").alias("n"))


def columns_parsed_by(*parsers: Parser) -> list[str]:
    """Return the columns whose cleaning config uses any of the given parsers."""
    rules = (
        rule for config in CLEANING_CONFIGS.values() for rule in config.parsers.items()
    )
    return [column for column, parser in rules if parser in parsers]


def parse_raw_values(raw: Dataset, parser: Parser) -> DataFrame:
    """Return each distinct raw value and its `parsed` value for the columns that use `parser`."""
    raw_counts = count_raw_values(raw, columns_parsed_by(parser))
    return raw_counts.select(
        "column_name", "raw_value", parser("raw_value").alias("parsed"), "n"
    )


def recoverable_dates(
    raw: Dataset, formats: Sequence[str] = RECOVERY_FORMATS
) -> DataFrame:
    """Return raw dates that cleaning cannot parse, each with its first matching fallback format."""
    unparsed = parse_raw_values(raw, parse_date).filter("parsed IS NULL")
    return unparsed.withColumn(
        "found", parse_date_formats("raw_value", formats)
    ).selectExpr(
        "column_name",
        "raw_value",
        "found.format AS matched_format",
        "found.date AS recovered",
        "n",
    )


def infer_date_values(raw: Dataset) -> DataFrame:
    """Parse each distinct value in the date and time columns by inferring its format."""
    return infer_dates_and_times(
        count_raw_values(raw, columns_parsed_by(parse_date, parse_time))
    )


def profile_label_variants(raw: Dataset) -> DataFrame:
    """Return each raw category value, its normalized `label` and that label's `num_spellings`."""
    is_code = F.col("column_name").isin(*UPPER_CASE_COLUMNS)
    label = F.when(is_code, strip_upper("raw_value")).otherwise(
        strip_title("raw_value")
    )
    raw_counts = count_raw_values(raw, TITLE_CASE_COLUMNS + UPPER_CASE_COLUMNS)
    labelled = raw_counts.select("column_name", "raw_value", label.alias("label"), "n")
    join_keys = ["column_name", "label"]
    # Referencing `n` makes both sides of the join read the same columns, so they share one scan.
    variant_counts = labelled.groupBy(join_keys).agg(
        F.expr("count_if(n > 0) AS num_spellings")
    )
    return lookup(labelled, variant_counts, join_keys, match_nulls=True)
