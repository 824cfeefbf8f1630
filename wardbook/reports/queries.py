"""Entry points that build the standard reports from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardbook.plans.inputs import load_reporting_dataset, load_reporting_table
from wardbook.reports import activity, ages, revenue
from wardbook.schemas import REPORTING_DATE

# Imputed columns used by the age vs. amount scatter plot.
_SCATTER_COLUMNS = ("amount", "date_of_birth")


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue from the wide table, which counts each bill once per appointment."""
    return revenue.revenue_trend(load_reporting_dataset(spark, data_dir, ["amount"]))


def new_patients_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient registrations per month."""
    return activity.new_patients_trend(
        load_reporting_table(spark, data_dir, "patients")
    )


def top_doctors_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten doctor names by wide-table revenue."""
    return revenue.top_doctors_by_revenue(
        load_reporting_dataset(spark, data_dir, ["amount"])
    )


def appointments_by_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billed patients' appointments per specialization."""
    return activity.appointments_by_specialization(
        load_reporting_dataset(spark, data_dir, [])
    )


def payment_status_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bills for every combination of payment method and payment status."""
    return revenue.payment_status_by_method(
        load_reporting_table(spark, data_dir, "billing", [])
    )


def appointment_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments by weekday and hour."""
    return activity.appointment_heatmap(
        load_reporting_table(spark, data_dir, "appointments")
    )


def billing_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of bill amounts in 40 equal-width bins, with the mean and median."""
    return revenue.billing_distribution(
        load_reporting_table(spark, data_dir, "billing", ["amount"])
    )


def age_vs_billing(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return all age vs. amount scatter points for the top six specializations by revenue."""
    return ages.age_vs_billing(
        load_reporting_dataset(spark, data_dir, _SCATTER_COLUMNS), as_of
    )


def age_by_gender(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return age quartiles, whiskers and outliers for billed male and female patients."""
    bills = load_reporting_table(spark, data_dir, "billing", [])
    return ages.age_by_gender(
        bills, load_reporting_table(spark, data_dir, "patients"), as_of
    )


def age_vs_billing_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 1000, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of the scatter points, small enough to plot."""
    tables = load_reporting_dataset(spark, data_dir, _SCATTER_COLUMNS)
    return ages.age_vs_billing_sample(tables, REPORTING_DATE, sample_size, seed)


def age_amount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of bill amount on age for each specialization in the scatter plot."""
    return ages.age_amount_trend(
        load_reporting_dataset(spark, data_dir, _SCATTER_COLUMNS), REPORTING_DATE
    )
