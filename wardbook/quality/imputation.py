"""Audits of imputed values, and of how imputation and dropped rows affect reported metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.dates import AGE_RANGE, age_on, month_of
from wardbook.functions.missing import or_null
from wardbook.operators import cleaning
from wardbook.operators.cleaning import Median, clean, drop_sparse_rows, fill_value
from wardbook.operators.frames import union_with_label, union_all
from wardbook.plans.recipes import CLEANING_CONFIGS
from wardbook.schemas import Dataset, get_id_column

# Numeric columns in which a negative value is a range violation.
NON_NEGATIVE_COLUMNS = {
    "doctors": "years_experience",
    "billing": "amount",
    "treatments": "cost",
}

# The relative rank error of an approximate median is at most 1 / _MEDIAN_ACCURACY.
_MEDIAN_ACCURACY = 2000


def fill_statistics(raw: Dataset) -> DataFrame:
    """Return each exact median and mode fill value, with the column's valid and null counts."""
    tables = {}
    for name, config in CLEANING_CONFIGS.items():
        if not config.statistics:
            continue
        filtered = drop_sparse_rows(raw.table(name), config)
        typed = filtered.withColumns(
            {column: config.converted(column) for column in config.statistics}
        )
        counts = typed.selectExpr(
            "count(*) AS num_rows",
            *(f"count({column}) AS {column}" for column in config.statistics),
        )
        fills = {
            f"{column}_fill": fill_value(filtered, config, column)
            for column in config.statistics
        }
        structs = []
        for column, strategy in config.statistics.items():
            fill_column = f"{column}_fill"
            number_expr, date_expr = (
                (fill_column, "NULL")
                if isinstance(strategy, Median)
                else ("NULL", fill_column)
            )
            structs.append(
                f"struct('{column}' AS column_name, '{strategy.method}' AS method, "
                f"double({number_expr}) AS fill_number, date({date_expr}) AS fill_date, "
                f"{column} AS valid_count, num_rows - {column} AS gap_count)"
            )
        tables[name] = counts.withColumns(fills).selectExpr(
            f"inline(array({', '.join(structs)}))"
        )
    return union_with_label(tables, "table_name")


def approximate_medians(raw: Dataset) -> DataFrame:
    """Estimate the fill medians with a mergeable sketch: one pass per table, no value shuffle."""
    tables = {}
    for name, config in CLEANING_CONFIGS.items():
        columns = [
            column
            for column, strategy in config.fills.items()
            if isinstance(strategy, Median)
        ]
        if not columns:
            continue
        filtered = drop_sparse_rows(raw.table(name), config)
        structs = (
            f"struct('{column}' AS column_name, count({column}) AS valid_count, "
            f"count(*) - count({column}) AS gap_count, "
            f"percentile_approx({column}, 0.5, {_MEDIAN_ACCURACY}) AS approx_median)"
            for column in columns
        )
        typed = filtered.withColumns(
            {column: config.converted(column) for column in columns}
        )
        tables[name] = typed.selectExpr(f"inline(array({', '.join(structs)}))")
    return union_with_label(tables, "table_name")


def filled_cells(raw: Dataset, method: str) -> DataFrame:
    """List cells imputed by `method` ('constant', 'median' or 'mode'), with their raw values."""
    cell_dfs = []
    for name, config in CLEANING_CONFIGS.items():
        columns = [
            column
            for column, strategy in config.fills.items()
            if strategy.method == method
        ]
        if not columns:
            continue
        filtered = drop_sparse_rows(raw.table(name), config)
        cells = (
            F.struct(
                F.lit(column).alias("column_name"),
                or_null(column).alias("raw_value"),
                fill_value(filtered, config, column).alias("filled_value"),
                F.isnull(config.converted(column)).alias("is_gap"),
            )
            for column in columns
        )
        df = filtered.withColumns(
            {"row_id": or_null(get_id_column(name)), "cells": F.array(*cells)}
        )
        cell_dfs.append(
            df.selectExpr(f"'{name}' AS table_name", "row_id", "inline_outer(cells)")
        )
    return union_all(cell_dfs).filter("is_gap").drop("is_gap")


def billing_impact(raw_bills: DataFrame) -> DataFrame:
    """Reconcile monthly billing: the raw amount, minus dropped amounts, plus imputed amounts."""
    config = CLEANING_CONFIGS["billing"]
    median = fill_value(drop_sparse_rows(raw_bills, config), config, "amount")
    bills = cleaning.flag_rows(raw_bills, config).withColumns(
        {
            "month": month_of(config.converted("bill_date")),
            "amount": config.converted("amount"),
            "is_kept": F.col("outcome") == cleaning.KEPT,
        }
    )
    monthly = bills.groupBy("month").agg(
        F.expr("count(month) AS raw_bills"),
        F.expr("sum(coalesce(amount, 0)) AS raw_amount"),
        F.expr("count_if(NOT is_kept) AS dropped_bills"),
        F.expr("sum(if(is_kept, 0, coalesce(amount, 0))) AS dropped_amount"),
        F.expr("count_if(is_kept AND amount IS NULL) AS filled_bills"),
        F.expr("sum(if(is_kept, coalesce(amount, 0), 0)) AS kept_amount"),
    )
    return (
        monthly.filter("raw_bills > 0")
        .withColumn(
            "filled_amount", F.col("filled_bills") * F.coalesce(median, F.lit(0.0))
        )
        .withColumn("clean_amount", F.expr("kept_amount + filled_amount"))
        .drop("kept_amount")
    )


def range_violations(raw: Dataset, as_of: date) -> DataFrame:
    """Find cleaned rows with an out-of-range age, or a negative experience, amount or cost."""

    def select_measure(name: str, column: str) -> DataFrame:
        df = clean(
            raw.table(name), CLEANING_CONFIGS[name], [get_id_column(name), column]
        )
        return df.toDF("row_id", "measured_value").withColumn("measure", F.lit(column))

    violations = {
        name: select_measure(name, column).filter("measured_value < 0")
        for name, column in NON_NEGATIVE_COLUMNS.items()
    }
    ages = select_measure("patients", "date_of_birth").withColumns(
        {"measured_value": age_on("measured_value", as_of), "measure": F.lit("age")}
    )
    violations["patients"] = ages.filter(~F.col("measured_value").between(*AGE_RANGE))
    return union_with_label(violations, "table_name").select(
        "table_name", "row_id", "measure", "measured_value"
    )
