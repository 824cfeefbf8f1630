"""Billed and collected revenue metrics that count each bill once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.dates import month_of
from wardbook.functions.text import strip_upper
from wardbook.operators.frames import filter_not_null
from wardbook.operators.ranking import money_desc, money_ratio, top_k_per_group
from wardbook.plans import facts, wide
from wardbook.plans.labels import ALL, FAILED, PAID, PENDING, UNKNOWN, payment_is
from wardbook.schemas import Dataset
from wardbook.sources.storage import materialize

# Inclusive upper bound of each aging bucket. Older bills go in a final, open-ended bucket.
AGING_BUCKET_DAYS = (30, 60, 90)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 500


def compute_overstatement(tables: Dataset) -> DataFrame:
    """Return each month's billed total, the total the wide table reports, and their `ratio`."""
    return wide.monthly_totals(tables).withColumn(
        "ratio", money_ratio("reported", "billed")
    )


def rank_doctors_by_revenue(bill_facts: DataFrame, k: int = 10) -> DataFrame:
    """Return each specialization's top k doctor IDs by revenue, with their share of its total."""
    doctor_revenue = materialize(
        filter_not_null(bill_facts, "specialization")
        .groupBy("specialization", "doctor_id")
        .agg(F.count("*").alias("num_bills"), F.sum("amount").alias("revenue"))
    )
    totals = doctor_revenue.groupBy("specialization").agg(
        F.sum("revenue").alias("total")
    )
    order_by = [money_desc("revenue"), "doctor_id"]
    top_doctors = top_k_per_group(
        doctor_revenue, "specialization", order_by, k, "revenue_rank"
    )
    return top_doctors.join(totals, "specialization").select(
        "specialization",
        "revenue_rank",
        "doctor_id",
        "num_bills",
        "revenue",
        money_ratio("revenue", "total").alias("revenue_share"),
    )


def build_branch_rollup(bill_facts: DataFrame) -> DataFrame:
    """Roll up bills, patients and amounts by branch, specialization and month, with subtotals."""
    rollup_cols = ["hospital_branch", "specialization", "month"]
    grain_sql = (
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'specialization' "
        "WHEN 3 THEN 'branch' ELSE 'total' END AS grain"
    )
    return (
        bill_facts.fillna(UNKNOWN, rollup_cols)
        .withColumn(
            "collected", F.when(payment_is(PAID), F.col("amount")).otherwise(0.0)
        )
        .rollup(rollup_cols)
        .agg(
            F.expr(grain_sql),
            F.count("*").alias("num_bills"),
            F.count_distinct("patient_id").alias("num_patients"),
            F.sum("amount").alias("billed"),
            F.sum("collected").alias("collected"),
        )
        .fillna(ALL, rollup_cols)
        .select(
            "grain", *rollup_cols, "num_bills", "num_patients", "billed", "collected"
        )
    )


def compute_receivables_aging(
    bills: DataFrame, patients: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate pending and failed bills by insurer and aging bucket."""
    days_open = F.datediff(F.lit(as_of), "bill_date")
    lower_bounds = (0, *(upper + 1 for upper in AGING_BUCKET_DAYS))
    bucket_exprs = (
        F.when(days_open <= upper, f"{lower}-{upper}")
        for lower, upper in zip(lower_bounds, AGING_BUCKET_DAYS, strict=False)
    )
    # Pre-aggregate by patient to avoid join skew: a catch-all account becomes one row per bucket.
    patient_totals = (
        bills.filter(payment_is(PENDING, FAILED) & (days_open >= 0))
        .groupBy(
            "patient_id",
            F.coalesce(*bucket_exprs, F.lit(f"{lower_bounds[-1]}+")).alias("days_open"),
        )
        .agg(
            F.count("*").alias("num_bills"),
            F.sum("amount").alias("outstanding"),
            F.min("bill_date").alias("oldest_bill"),
        )
    )
    return (
        patient_totals.join(facts.patient_insurers(patients), "patient_id", "left")
        .fillna({"insurance_provider": UNKNOWN})
        .groupBy("insurance_provider", "days_open")
        .agg(
            F.sum("num_bills").alias("num_bills"),
            F.sum("outstanding").alias("outstanding"),
            F.min("oldest_bill").alias("oldest_bill"),
        )
    )


def build_daily_series(bills: DataFrame) -> DataFrame:
    """Compute daily, 7-day and month-to-date totals for each day from the first to last bill."""
    daily_totals = materialize(
        bills.groupBy("bill_date").agg(
            F.count("*").alias("num_bills"), F.sum("amount").alias("billed")
        )
    )
    date_spine = daily_totals.selectExpr(
        "explode(sequence(min(bill_date), max(bill_date))) AS bill_date"
    )
    # Explode each day into the seven rolling windows that contain it to avoid a global sort.
    rolling_totals = (
        daily_totals.withColumn("ahead", F.expr("explode(sequence(0, 6))"))
        .groupBy(F.date_add("bill_date", "ahead").alias("bill_date"))
        .agg(
            F.expr("sum(num_bills) FILTER (WHERE ahead = 0) AS num_bills"),
            F.expr("sum(billed) FILTER (WHERE ahead = 0) AS billed"),
            F.expr("sum(billed) AS billed_7d"),
        )
    )
    month_to_date_window = Window.partitionBy(month_of("bill_date")).orderBy(
        "bill_date"
    )
    series = date_spine.join(rolling_totals, "bill_date", "left").fillna(0)
    return series.withColumn(
        "month_to_date", F.sum("billed").over(month_to_date_window)
    )


def estimate_amount_percentiles(
    bills: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate bill amount percentiles by payment method and month, using one sketch per group."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = bills.groupBy(
        strip_upper("payment_method").alias("payment_method"),
        month_of("bill_date").alias("month"),
    ).agg(
        F.count("*").alias("num_bills"),
        F.percentile_approx("amount", probabilities, _PERCENTILE_ACCURACY).alias(
            "amounts"
        ),
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "amounts")
    return estimates.select(
        "*", F.explode(percentile_map).alias("percentile", "approx_amount")
    ).select("payment_method", "month", "percentile", "num_bills", "approx_amount")
