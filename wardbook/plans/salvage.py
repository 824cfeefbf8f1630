"""Recover data that standard cleaning would lose by normalizing raw values beforehand.

Dates and times that need format inference are rewritten in the standard format, and foreign keys
that differ from an id only by case or padding are replaced with that id. Missing values stay
missing, and present values stay present.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.parsing import parse_date, parse_time
from wardbook.operators.joins import salted_lookup
from wardbook.parallel import map_in_parallel
from wardbook.quality.keys import FOREIGN_KEYS, find_orphan_repairs
from wardbook.quality.spellings import columns_parsed_by, infer_date_values
from wardbook.schemas import SOURCE_COLUMNS, Dataset
from wardbook.sources.storage import materialize


@dataclass(frozen=True)
class RecoveryOptions:
    """Options that select which kinds of raw values to normalize."""

    guess_formats: bool = False
    repair_links: bool = False

    def __bool__(self) -> bool:
        return self.guess_formats or self.repair_links

    def respell(self, raw: Dataset) -> Dataset:
        """Normalize raw values, preserving each replaced value in `<column>_was`."""
        inferred = materialize(_infer_replacements(raw)) if self.guess_formats else None
        repairs = materialize(find_orphan_repairs(raw)) if self.repair_links else None

        def normalize_table(name: str) -> DataFrame:
            df = raw.table(name)
            for column in self._guessed(name):
                replacements = inferred.filter(F.col("column_name") == column).drop(
                    "column_name"
                )
                df = _replace_values(df, column, replacements, like=raw.table(name))
            for column in self._repaired(name):
                replacements = repairs.filter(
                    f"table_name = '{name}' AND column_name = '{column}'"
                )
                df = _replace_values(
                    df,
                    column,
                    replacements["orphan_id", "repaired_id"],
                    like=raw.table(name),
                )
            return df

        return Dataset(**map_in_parallel(raw.spark, SOURCE_COLUMNS, normalize_table))

    def changes(self, table: str) -> dict[str, Column]:
        """Return expressions counting the recovered values and repaired foreign keys per row."""

        def count_replaced(columns: list[str]) -> Column:
            return sum(
                (F.isnotnull(f"{name}_was").cast("int") for name in columns), F.lit(0)
            )

        return {
            "recovered_cells": count_replaced(self._guessed(table)),
            "repaired_links": count_replaced(self._repaired(table)),
        }

    def _guessed(self, table: str) -> list[str]:
        columns = (
            columns_parsed_by(parse_date, parse_time) if self.guess_formats else []
        )
        return [column for column in columns if column in SOURCE_COLUMNS[table]]

    def _repaired(self, table: str) -> list[str]:
        return [
            column
            for name, column, _ in FOREIGN_KEYS
            if self.repair_links and name == table
        ]


def _infer_replacements(raw: Dataset) -> DataFrame:
    """Map raw values that need format inference to their standard form, per column."""
    is_time = F.col("column_name").isin(columns_parsed_by(parse_time))
    strict_date = parse_date("raw_value").cast("string")
    strict_value = F.when(is_time, parse_time("raw_value")).otherwise(strict_date)
    inferred = F.when(is_time, F.col("parsed_time")).otherwise(
        F.col("parsed_date").cast("string")
    )
    recoverable = infer_date_values(raw).filter(
        F.isnull(strict_value) & F.isnotnull(inferred)
    )
    return recoverable.select("column_name", "raw_value", inferred.alias("standard"))


def _replace_values(
    df: DataFrame, column: str, replacements: DataFrame, like: DataFrame
) -> DataFrame:
    joined = salted_lookup(
        df, replacements.toDF(column, "respelled"), column, like=like
    )
    original = F.when(F.isnotnull("respelled"), F.col(column))
    replaced = joined.withColumns(
        {column: F.coalesce("respelled", column), f"{column}_was": original}
    )
    return replaced.drop("respelled")
