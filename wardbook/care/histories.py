"""Patient history metrics: per-patient totals, return visit rates and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.dates import month_of
from wardbook.functions.missing import is_present
from wardbook.functions.parsing import parse_date
from wardbook.plans.labels import (
    COMPLETED,
    FAILED,
    NO_SHOW,
    PENDING,
    UNKNOWN,
    payment_is,
    status_is,
)

RETURN_WINDOW_DAYS = 30


def aggregate_billing_by_patient(bills: DataFrame) -> DataFrame:
    """Return each patient's bill count (`num_bills`) and total `billed` and `unpaid` amounts."""
    unpaid_amount = F.when(payment_is(PENDING, FAILED), F.col("amount")).otherwise(0.0)
    return bills.groupBy("patient_id").agg(
        F.count("*").alias("num_bills"),
        F.sum("amount").alias("billed"),
        F.sum(unpaid_amount).alias("unpaid"),
    )


def summarize_patients(
    appointments: DataFrame, bills: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return attendance and billing totals for each patient id in any of the three tables.

    Each table is aggregated to one row per patient before joining to avoid fan-out.
    """
    per_doctor = appointments.groupBy("patient_id", "doctor_id").agg(
        F.count("*").alias("n"),
        F.count_if(status_is(NO_SHOW)).alias("no_shows"),
        F.min("appointment_date").alias("first_appointment"),
        F.max("appointment_date").alias("last_appointment"),
    )
    main_doctor_sql = (
        f"min_by(doctor_id, (-n, doctor_id)) FILTER (WHERE doctor_id != '{UNKNOWN}')"
    )
    attendance = per_doctor.groupBy("patient_id").agg(
        F.sum("n").alias("num_appointments"),
        F.sum("no_shows").alias("no_shows"),
        F.min("first_appointment").alias("first_appointment"),
        F.max("last_appointment").alias("last_appointment"),
        F.expr(f"{main_doctor_sql} AS main_doctor_id"),
    )
    registered_ids = (
        patients.select("patient_id").filter("patient_id IS NOT NULL").distinct()
    )
    return (
        registered_ids.withColumn("is_registered", F.lit(True))
        .join(attendance, "patient_id", "full")
        .join(aggregate_billing_by_patient(bills), "patient_id", "full")
        .fillna(False)
        .fillna(0)
    )


def return_rate(
    appointments: DataFrame, window_days: int = RETURN_WINDOW_DAYS
) -> DataFrame:
    """Compute the monthly share of visits after which the patient returns within `window_days`.

    A visit is a day on which a patient completed an appointment. This bounds each patient's
    partition to one row per calendar day, and the median to at most `window_days` distinct values.
    """
    visits = appointments.filter(status_is(COMPLETED)).select(
        "patient_id", "appointment_date"
    )
    patient_window = Window.partitionBy("patient_id").orderBy("appointment_date")
    gap_days = F.datediff(
        F.lead("appointment_date").over(patient_window), "appointment_date"
    )
    return (
        visits.distinct()
        .withColumn("gap", gap_days)
        .withColumn("days", F.expr(f"if(gap <= {window_days}, gap, NULL)"))
        .groupBy(month_of("appointment_date").alias("month"))
        .agg(
            F.expr("count(*) AS num_visits"),
            F.expr("count(days) AS num_returns"),
            F.expr("count(days) / count(*) AS return_rate"),
            F.expr("median(days) AS median_days"),
        )
    )


def compute_cohort_retention(
    appointments: DataFrame, raw_patients: DataFrame
) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by month of first registration.

    Cohorts use the raw patients table because imputed dates would inflate a single cohort.
    """
    cohorts = (
        raw_patients.filter(is_present("patient_id"))
        .groupBy("patient_id")
        .agg(F.trunc(F.min(parse_date("registration_date")), "month").alias("cohort"))
        .filter("cohort IS NOT NULL")
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    active_months = (
        appointments.filter(status_is(COMPLETED))
        .select("patient_id", F.trunc("appointment_date", "month").alias("active"))
        .distinct()
    )
    active_counts = (
        active_months.join(cohorts, "patient_id")
        .filter("active >= cohort")
        .groupBy(
            "cohort", F.expr("int(months_between(active, cohort)) AS months_since")
        )
        .agg(F.count("*").alias("active_patients"))
    )
    return active_counts.join(cohort_sizes, "cohort").select(
        month_of("cohort").alias("cohort_month"),
        "months_since",
        "active_patients",
        "cohort_size",
        F.expr("active_patients / cohort_size AS retention"),
    )
