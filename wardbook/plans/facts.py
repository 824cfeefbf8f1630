"""Bills and appointments enriched with dimension attributes, without row loss or join fan-out.

IDs are not unique in the cleaned tables. An attribute therefore has a value only if all rows with
that ID agree on it, and is null if they conflict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.dates import month_of
from wardbook.functions.text import strip
from wardbook.operators.joins import salted_lookup, unambiguous_values_per_key
from wardbook.plans.labels import UNKNOWN
from wardbook.schemas import Dataset


def attributed_bills(tables: Dataset) -> DataFrame:
    """Return one row per bill, joined to its doctor through its treatment and appointment."""
    treatments = unambiguous_values_per_key(
        tables.treatments, "treatment_id", ["treatment_type", "appointment_id"]
    )
    appointments = unambiguous_values_per_key(
        tables.appointments, "appointment_id", "doctor_id"
    )
    doctors = unambiguous_values_per_key(
        tables.doctors.withColumn("hospital_branch", strip("hospital_branch")),
        "doctor_id",
        ["specialization", "hospital_branch"],
    )
    bills = tables.billing.withColumn("month", month_of("bill_date"))
    # Join from doctors back to bills, so each join handles only its own table's hot keys.
    stored = tables.stored
    appointments = salted_lookup(
        appointments, doctors, "doctor_id", like=stored.appointments
    )
    treatments = salted_lookup(
        treatments, appointments, "appointment_id", like=stored.treatments
    )
    return salted_lookup(bills, treatments, "treatment_id", like=stored.billing)


def patient_insurers(patients: DataFrame) -> DataFrame:
    """Return one `insurance_provider` per `patient_id`."""
    return unambiguous_values_per_key(patients, "patient_id", "insurance_provider")


def bill_facts(tables: Dataset) -> DataFrame:
    """Return one row per bill, with its month, treatment, doctor, branch and insurer."""
    bills = attributed_bills(tables)
    insurers = patient_insurers(tables.patients)
    return salted_lookup(bills, insurers, "patient_id", like=tables.stored.billing)


def doctor_specializations(doctors: DataFrame) -> DataFrame:
    """Return one `specialization` per `doctor_id`."""
    return unambiguous_values_per_key(doctors, "doctor_id", "specialization")


def with_specialization(
    appointments: DataFrame, specializations: DataFrame
) -> DataFrame:
    """Add the doctor's `specialization` from `doctor_specializations`, defaulting to 'Unknown'."""
    joined_df = salted_lookup(appointments, specializations, "doctor_id")
    return joined_df.fillna({"specialization": UNKNOWN})


def sum_per_specialization(
    doctor_metrics: DataFrame, specializations: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Roll up metrics per doctor and `by` into totals per specialization (or 'Unknown') and `by`.

    Pre-aggregating by doctor avoids skew: a duty roster ID has as few rows as any other doctor.
    """
    metric_cols = [
        name for name in doctor_metrics.columns if name not in ("doctor_id", *by)
    ]
    return (
        doctor_metrics.join(specializations, "doctor_id", "left")
        .fillna({"specialization": UNKNOWN})
        .groupBy("specialization", *by)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
