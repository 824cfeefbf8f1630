"""Exploratory queries and aggregations over the cleaned tables of a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.dates import (
    WEEKDAYS,
    age_on,
    hour_of,
    month_of,
    plausible_age,
    weekday_of,
)
from wardbook.functions.text import full_name, recode, strip_title, strip_upper
from wardbook.operators.distributions import box_plot, crosstab, histogram
from wardbook.operators.frames import filter_not_null
from wardbook.operators.quantiles import (
    MONEY_RESOLUTIONS,
    percentiles_of_counts,
    value_counts,
)
from wardbook.operators.ranking import keep_top_groups, money_desc, top_groups, top_k
from wardbook.plans import wide
from wardbook.plans.inputs import load_reporting_dataset, load_reporting_table
from wardbook.plans.labels import FAILED, GENDER_CAPTIONS, PENDING, payment_is
from wardbook.plans.queries import clean_appointments, clean_billing, clean_treatments
from wardbook.quality.keys import deduplicate_by_completeness
from wardbook.schemas import REPORTING_DATE
from wardbook.sources.storage import materialize
from wardbook.sources.tables import read_raw


def doctor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's name and specialization, using the report column names."""
    return wide.select_doctor_details(load_reporting_table(spark, data_dir, "doctors"))


def doctor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's full name, or null if the first or last name is missing."""
    doctors = load_reporting_table(spark, data_dir, "doctors")
    return doctors.select(
        "doctor_id", full_name("first_name", "last_name").alias("doctor_name")
    )


def doctor_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's normalized branch name. Cleaning alone does not normalize it."""
    doctors = load_reporting_table(spark, data_dir, "doctors")
    return doctors.select(
        "doctor_id",
        "specialization",
        strip_title("hospital_branch").alias("hospital_branch"),
    )


def branch_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doctors by branch and specialization, filling missing combinations with 0."""
    doctors = doctor_branches(spark, data_dir)
    return crosstab(doctors, "hospital_branch", "specialization", "num_doctors")


def dedupe_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw doctor records by ID, keeping the most complete row."""
    return deduplicate_by_completeness(read_raw(spark, data_dir, "doctors"))


def patients_per_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct patients booked with each doctor."""
    by_doctor = clean_appointments(spark, data_dir).groupBy("doctor_id")
    return by_doctor.agg(F.count_distinct("patient_id").alias("num_patients"))


def patient_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's gender code and label (null for codes excluded from reports)."""
    patients = load_reporting_table(spark, data_dir, "patients")
    gender_label = recode("gender", GENDER_CAPTIONS).alias("caption")
    return patients.select("patient_id", "gender", gender_label)


def recorded_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's age from their date of birth, without range validation."""
    patients = load_reporting_table(spark, data_dir, "patients")
    age = age_on("date_of_birth", REPORTING_DATE).alias("age")
    return patients.select("patient_id", "date_of_birth", age)


def patients_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient records by 10-year age bucket, grouping out-of-range ages under null."""
    decade = F.floor(plausible_age("date_of_birth", REPORTING_DATE) / 10) * 10
    patients = load_reporting_table(spark, data_dir, "patients")
    return patients.groupBy(decade.alias("decade")).agg(
        F.count("*").alias("num_patients")
    )


def appointments_with_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich appointments with the doctor's name and specialization."""
    tables = load_reporting_dataset(spark, data_dir)
    return wide.with_doctors(tables.appointments, tables)


def appointments_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments by status, without normalizing the status values."""
    by_status = clean_appointments(spark, data_dir).groupBy("status")
    return by_status.agg(F.count("*").alias("num_appointments"))


def appointments_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments by hour of day."""
    by_hour = clean_appointments(spark, data_dir).groupBy(
        hour_of("appointment_time").alias("hour")
    )
    return by_hour.agg(F.count("*").alias("num_appointments"))


def appointments_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments by weekday, Monday (1) to Sunday (7), with null for days with none."""
    count_exprs = (
        f"nullif(count_if(weekday(appointment_date) = {day}), 0)" for day in range(7)
    )
    counts = clean_appointments(spark, data_dir).selectExpr(
        f"array({', '.join(count_exprs)}) AS n"
    )
    days = counts.select(
        "n", F.posexplode(F.lit(list(WEEKDAYS))).alias("day", "day_of_week")
    )
    return days.selectExpr(
        "day + 1 AS day_number", "day_of_week", "n[day] AS num_appointments"
    )


def traceable_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatments whose join keys, `treatment_id` and `appointment_id`, are both non-null."""
    return filter_not_null(
        clean_treatments(spark, data_dir), ["treatment_id", "appointment_id"]
    )


def treatments_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count treatments by normalized treatment type."""
    treatments = load_reporting_table(spark, data_dir, "treatments")
    by_type = treatments.groupBy(strip_upper("treatment_type").alias("treatment_type"))
    return by_type.agg(F.count("*").alias("num_treatments"))


def treatments_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count treatments by calendar month."""
    treatments = load_reporting_table(spark, data_dir, "treatments")
    by_month = treatments.groupBy(month_of("treatment_date").alias("month"))
    return by_month.agg(F.count("*").alias("num_treatments"))


def costliest_treatment_types(
    spark: SparkSession, data_dir: str, k: int = 6
) -> DataFrame:
    """Return the top k treatment types by total cost."""
    return top_groups(clean_treatments(spark, data_dir), "treatment_type", "cost", k)


def treatments_of_costliest_types(
    spark: SparkSession, data_dir: str, k: int = 6
) -> DataFrame:
    """Return all treatments in the top k treatment types by total cost."""
    treatments = clean_treatments(spark, data_dir).select(
        "treatment_type", "treatment_id", "cost"
    )
    return keep_top_groups(treatments, "treatment_type", "cost", k)


def cost_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Compute a histogram of treatment costs with equal-width bins."""
    return histogram(
        materialize(value_counts(clean_treatments(spark, data_dir), "cost")), bins
    )


def unpaid_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills with a pending or failed payment status."""
    return clean_billing(spark, data_dir).filter(payment_is(PENDING, FAILED))


def bills_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the billing month and age in days to each bill."""
    days_old = F.datediff(F.lit(REPORTING_DATE), "bill_date")
    bills = clean_billing(spark, data_dir)
    return bills.withColumns({"month": month_of("bill_date"), "days_old": days_old})


def bills_with_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bill to all of its patient's appointments. This fan-out inflates the wide table."""
    return wide.bills_with_appointments(load_reporting_dataset(spark, data_dir))


def bills_with_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich bills with the patient's name, date of birth and gender."""
    tables = load_reporting_dataset(spark, data_dir)
    return wide.with_patients(tables.billing, tables)


def bills_with_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich bills with the treatment date and type."""
    tables = load_reporting_dataset(spark, data_dir)
    return wide.with_treatments(tables.billing, tables)


def largest_bills(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top k bills by amount."""
    bills = clean_billing(spark, data_dir)
    return top_k(bills, [F.negative("amount"), *bills.columns], k, "amount_rank")


def patients_by_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total billed per patient, in descending order."""
    by_patient = clean_billing(spark, data_dir).groupBy("patient_id")
    totals = by_patient.agg(F.sum("amount").alias("billed"))
    return totals.orderBy(money_desc("billed"), "patient_id")


def billed_per_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum billed amounts by payment method, without normalizing the method values."""
    by_method = clean_billing(spark, data_dir).groupBy("payment_method")
    return by_method.agg(F.sum("amount").alias("billed"))


def billed_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum billed amounts by the weekday of the bill date."""
    by_day = clean_billing(spark, data_dir).groupBy(
        weekday_of("bill_date").alias("day_of_week")
    )
    return by_day.agg(F.sum("amount").alias("billed"))


def _count_amounts_by_group(
    spark: SparkSession, data_dir: str, group_col: str
) -> DataFrame:
    bills = clean_billing(spark, data_dir).withColumn(group_col, strip_upper(group_col))
    return materialize(value_counts(bills, "amount", [group_col]))


def typical_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median bill amount by normalized payment status."""
    group_col = "payment_status"
    counts = _count_amounts_by_group(spark, data_dir, group_col)
    means = counts.groupBy(group_col).agg(F.expr("sum(value * n) / sum(n) AS mean"))
    medians = percentiles_of_counts(counts, [50], [group_col], MONEY_RESOLUTIONS)
    return means.join(medians.selectExpr(group_col, "percentile AS median"), group_col)


def amount_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for bill amounts by normalized payment method."""
    return box_plot(
        _count_amounts_by_group(spark, data_dir, "payment_method"),
        "payment_method",
        MONEY_RESOLUTIONS,
    )
