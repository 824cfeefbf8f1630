"""Entry points that train and score each model on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardbook.models.costs import predict_costs
from wardbook.models.forecast import forecast_billing
from wardbook.models.risks import predict_no_show_risk, predict_payment_failure_risk
from wardbook.models.segments import segment_patients
from wardbook.plans.facts import attributed_bills
from wardbook.plans.inputs import load_reporting_dataset, load_reporting_table
from wardbook.sources.tables import read_raw

# By default, score the last six months of the extract and forecast its last four weeks.
SCORE_FROM = date(2025, 7, 1)
FORECAST_FROM = date(2025, 12, 4)


def no_show_model(
    spark: SparkSession, data_dir: str, cutoff: date = SCORE_FROM
) -> DataFrame:
    """Train on appointments before `cutoff` and predict the no-show probability of later ones."""
    appointments = load_reporting_table(spark, data_dir, "appointments")
    return predict_no_show_risk(
        appointments, load_reporting_table(spark, data_dir, "patients"), cutoff
    )


def payment_failure_model(
    spark: SparkSession, data_dir: str, cutoff: date = SCORE_FROM
) -> DataFrame:
    """Predict payment failure probability for bills from `cutoff` onward, including pending ones."""
    bills = load_reporting_table(spark, data_dir, "billing")
    return predict_payment_failure_risk(
        bills, load_reporting_table(spark, data_dir, "patients"), cutoff
    )


def treatment_cost_model(
    spark: SparkSession, data_dir: str, cutoff: date = SCORE_FROM
) -> DataFrame:
    """Predict costs for treatments that are on or after `cutoff`, undated or lack a valid cost."""
    return predict_costs(read_raw(spark, data_dir, "treatments"), cutoff)


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients into five segments by bookings, no-shows and spend."""
    appointments = load_reporting_table(spark, data_dir, "appointments")
    return segment_patients(
        appointments, load_reporting_table(spark, data_dir, "billing")
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Return a four-week forecast of daily billing per branch, alongside the actuals."""
    return forecast_billing(
        attributed_bills(load_reporting_dataset(spark, data_dir)), first_day
    )
