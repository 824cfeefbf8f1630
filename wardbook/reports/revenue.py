"""Standard revenue reports. Those built on the wide table inherit its double counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.text import full_name
from wardbook.operators.distributions import crosstab, histogram
from wardbook.operators.frames import filter_not_null
from wardbook.operators.quantiles import (
    MONEY_RESOLUTIONS,
    median_of_counts,
    value_counts,
)
from wardbook.operators.ranking import money_desc, top_k
from wardbook.plans import wide
from wardbook.schemas import Dataset
from wardbook.sources.storage import materialize


def revenue_trend(tables: Dataset) -> DataFrame:
    """Sum the wide table's amounts per billing month."""
    return wide.monthly_totals(tables).selectExpr("month", "reported AS revenue")


def top_doctors_by_revenue(tables: Dataset, k: int = 10) -> DataFrame:
    """Return the top k doctors by wide-table revenue. Doctors with the same name are combined."""
    name_columns = ["doctor_first_name", "doctor_last_name"]
    revenue = (
        filter_not_null(wide.doctor_amounts(tables), name_columns)
        .groupBy(name_columns)
        .agg(F.sum("amount").alias("revenue"))
    )
    ranked = top_k(revenue, [money_desc("revenue"), *name_columns], k, "revenue_rank")
    return ranked.select(
        "revenue_rank", full_name(*name_columns).alias("doctor_name"), "revenue"
    )


def payment_status_by_method(bills: DataFrame) -> DataFrame:
    """Count bills by unnormalized payment method and status, with 0 for missing combinations."""
    return crosstab(bills, "payment_method", "payment_status", "num_bills")


def billing_distribution(bills: DataFrame, num_bins: int = 40) -> DataFrame:
    """Return a histogram of bill amounts, with the overall mean and exact median on every row."""
    counts = materialize(value_counts(bills, "amount"))
    mean = counts.selectExpr("sum(value * n) / sum(n)")
    return (
        histogram(counts, num_bins)
        .withColumnRenamed("n", "num_bills")
        .withColumns(
            {
                "mean": mean.scalar(),
                "median": median_of_counts(counts, MONEY_RESOLUTIONS).scalar(),
            }
        )
    )
