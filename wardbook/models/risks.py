"""Risk models for appointment no-shows and payment failures.

Each model trains on rows dated before a cutoff date and scores rows on or after it.
To prevent target leakage, features never use outcomes on or after the cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.dates import hour_of, plausible_age
from wardbook.functions.text import strip_lower
from wardbook.models.regression import Features, predict_probability
from wardbook.operators.joins import salted_lookup, unambiguous_values_per_key
from wardbook.plans.facts import patient_insurers
from wardbook.plans.labels import (
    COMPLETED,
    FAILED,
    NO_SHOW,
    PAID,
    PENDING,
    payment_is,
    status_is,
)
from wardbook.sources.storage import materialize

NO_SHOW_FEATURES = Features(
    labels=["reason", "weekday", "hour"],
    numbers=["age", "missed_share", "history_weight"],
)
PAYMENT_FEATURES = Features(labels=["method", "method_and_insurer"], numbers=["size"])

# Smoothing prior: at this many appointments, a patient's history and the overall rate weigh equally.
_HISTORY_PRIOR = 6
# Age is centred on this value, so a missing age, which contributes 0, is treated as typical.
_TYPICAL_AGE = 50


def predict_no_show_risk(
    appointments: DataFrame, patients: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the no-show `probability` of completed and missed appointments on or after the cutoff.

    Features are the visit reason, weekday, hour, patient age and prior attendance history.
    """
    examples = materialize(
        appointments.filter(status_is(COMPLETED, NO_SHOW)).select(
            "appointment_id",
            "patient_id",
            "appointment_date",
            status_is(NO_SHOW).cast("int").alias("label"),
            (F.col("appointment_date") < cutoff).alias("is_training"),
            strip_lower("reason_for_visit").alias("reason"),
            F.weekday("appointment_date").alias("weekday"),
            hour_of("appointment_time").alias("hour"),
        )
    )
    age = F.round(plausible_age("date_of_birth", cutoff) / _TYPICAL_AGE - 1, 1).alias(
        "age"
    )
    ages = unambiguous_values_per_key(patients, "patient_id", "date_of_birth").select(
        "patient_id", age
    )
    patient_days = _attendance_history(examples).join(ages, "patient_id", "left")
    features_df = salted_lookup(
        examples, patient_days, ["patient_id", "appointment_date"]
    )
    return predict_probability(features_df, NO_SHOW_FEATURES, "appointment_id").select(
        "appointment_id", "patient_id", "appointment_date", "label", "probability"
    )


def _attendance_history(examples: DataFrame) -> DataFrame:
    """Compute attendance features per patient and date from earlier training dates.

    Rows are aggregated first, so the window processes one row per patient per day.
    """
    daily_counts = examples.groupBy("patient_id", "appointment_date").agg(
        F.expr("count_if(is_training) AS booked"),
        F.expr("count_if(is_training AND label = 1) AS missed"),
    )
    patient_window = Window.partitionBy("patient_id").orderBy("appointment_date")
    history_window = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    booked = F.sum("booked").over(history_window)
    missed = F.sum("missed").over(history_window)
    return daily_counts.select(
        "patient_id",
        "appointment_date",
        (F.round(missed / (booked + _HISTORY_PRIOR) * 20) / 20).alias("missed_share"),
        F.round(booked / (booked + _HISTORY_PRIOR), 1).alias("history_weight"),
    )


def predict_payment_failure_risk(
    bills: DataFrame, patients: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the failure `probability` of paid, failed and pending bills on or after the cutoff.

    Features are the payment method, its interaction with the insurer, and the log bill amount.
    """
    method = strip_lower("payment_method")
    is_training = F.col("bill_date") < cutoff
    eligible_bills = bills.filter(
        payment_is(PAID, FAILED) | payment_is(PENDING) & ~is_training
    )
    features_df = salted_lookup(
        eligible_bills, patient_insurers(patients), "patient_id"
    ).select(
        "bill_id",
        "bill_date",
        "amount",
        F.when(payment_is(FAILED), 1).when(payment_is(PAID), 0).alias("label"),
        is_training.alias("is_training"),
        method.alias("method"),
        F.concat(method, F.lit("/"), "insurance_provider").alias("method_and_insurer"),
        F.round(F.log10(F.abs("amount") + 1), 1).alias("size"),
    )
    return predict_probability(features_df, PAYMENT_FEATURES, "bill_id").select(
        "bill_id", "bill_date", "amount", "label", "probability"
    )
