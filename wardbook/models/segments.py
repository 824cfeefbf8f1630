"""Patient segmentation by appointment count, no-shows and billed amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.care.histories import aggregate_billing_by_patient
from wardbook.operators.clustering import k_means
from wardbook.plans.labels import NO_SHOW, status_is
from wardbook.sources.storage import materialize

MEASURES = ("num_appointments", "no_shows", "billed")


def segment_patients(
    appointments: DataFrame, bills: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return the three measures and the `segment` of each patient with appointments.

    The measures are long-tailed, so they are log-transformed and standardised before clustering.
    Segments are numbered in ascending order of appointment count.
    """
    attendance = appointments.groupBy("patient_id").agg(
        F.count("*").alias("num_appointments"),
        F.count_if(status_is(NO_SHOW)).alias("no_shows"),
    )
    billing_totals = aggregate_billing_by_patient(bills).select("patient_id", "billed")
    patients = materialize(
        attendance.join(billing_totals, "patient_id", "left").fillna({"billed": 0.0})
    )
    # Round so that floating-point noise in the sums, which varies by run, does not affect clustering.
    log_features = [
        F.expr(f"log1p(greatest(round({name}, 4), 0))") for name in MEASURES
    ]
    return k_means(patients, log_features, num_segments, seed).withColumnRenamed(
        "cluster", "segment"
    )
