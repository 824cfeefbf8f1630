"""Scheduling analytics: outcomes, workload, double bookings and patient flow between doctors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.dates import month_of
from wardbook.operators.frames import estimate_grouping_partitions
from wardbook.operators.graphs import pagerank
from wardbook.operators.sequences import consecutive_pairs
from wardbook.plans.facts import (
    doctor_specializations,
    sum_per_specialization,
    with_specialization,
)
from wardbook.plans.labels import ALL, CANCELLED, COMPLETED, NO_SHOW, UNKNOWN, status_is
from wardbook.sources.storage import materialize

# 2^14 registers: a standard error of 0.8% in a sketch of at most 16 kB.
_HLL_LG_CONFIG_K = 14


def summarize_outcomes(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Return appointment counts by status and the no-show rate per specialization and month."""
    status_by_col = {
        "completed": COMPLETED,
        "no_shows": NO_SHOW,
        "cancelled": CANCELLED,
    }
    per_doctor = appointments.groupBy(
        "doctor_id", month_of("appointment_date").alias("month")
    ).agg(
        F.count("*").alias("num_appointments"),
        *(
            F.count_if(status_is(status)).alias(name)
            for name, status in status_by_col.items()
        ),
    )
    outcome_counts = sum_per_specialization(
        per_doctor, doctor_specializations(doctors), ["month"]
    )
    return outcome_counts.selectExpr(
        "*",
        "num_appointments - completed - no_shows - cancelled AS other_status",
        "try_divide(no_shows, completed + no_shows) AS no_show_rate",
    )


def estimate_distinct_patients(
    appointments: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Estimate distinct patients per specialization and month, with an 'All' months rollup.

    The rollup merges the monthly HyperLogLog sketches instead of rescanning the data.
    """
    monthly_sketches = (
        with_specialization(appointments, doctor_specializations(doctors))
        .groupBy("specialization", month_of("appointment_date").alias("month"))
        .agg(
            F.count("*").alias("num_appointments"),
            F.hll_sketch_agg("patient_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn("month", F.explode(F.array("month", F.lit(ALL))))
        .groupBy("specialization", "month")
        .agg(
            F.sum("num_appointments").alias("num_appointments"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_patients"),
        )
    )


def compute_workload(appointments: DataFrame) -> DataFrame:
    """Count distinct appointments, patients and working days per doctor and month.

    Also returns the busiest day. Cancelled appointments are excluded. Nearly all rows are unique,
    so map-side aggregation is skipped by repartitioning first. The partition count scales with
    table size to keep per-task memory constant.
    """
    group_cols = ["doctor_id", "month"]
    num_partitions = estimate_grouping_partitions(appointments)
    # Expand into three grouping sets per doctor and month. Columns outside a set are null.
    grouping_sets_sql = """stack(3, appointment_date, appointment_id, NULL,
                        NULL, appointment_id, NULL,
                        NULL, NULL, patient_id) AS (day, appointment_id, patient_id)"""
    # Salt to spread a skewed catch-all doctor. Each id has one salt, so distinct counts add up.
    partial_counts = (
        appointments.filter(~status_is(CANCELLED))
        .selectExpr(
            "doctor_id", "trunc(appointment_date, 'MM') AS month", grouping_sets_sql
        )
        .withColumn(
            "slice", F.pmod(F.hash("appointment_id", "patient_id"), num_partitions)
        )
        .repartition(num_partitions, *group_cols, "slice")
        .distinct()
        .groupBy(*group_cols, "slice", "day")
        .agg(
            F.count("appointment_id").alias("booked"),
            F.count("patient_id").alias("patients"),
        )
    )
    per_day = (
        partial_counts.repartition(num_partitions, *group_cols)
        .groupBy(*group_cols, "day")
        .agg(F.sum("booked").alias("booked"), F.sum("patients").alias("patients"))
    )
    per_month = per_day.groupBy(group_cols).agg(
        F.expr("max(booked) FILTER (WHERE day IS NULL) AS num_appointments"),
        F.expr("max(patients) AS num_patients"),
        F.expr("int(count(day)) AS active_days"),
        F.expr(
            "min(struct(-booked AS lull, day)) FILTER (WHERE day IS NOT NULL) AS peak"
        ),
    )
    return per_month.withColumn("month", month_of("month")).selectExpr(
        "* EXCEPT (peak)",
        "peak.day AS busiest_day",
        "-peak.lull AS busiest_day_appointments",
    )


def find_double_bookings(appointments: DataFrame) -> DataFrame:
    """Return slots where a known doctor has non-cancelled appointments with multiple patients."""
    return (
        appointments.filter((F.col("doctor_id") != UNKNOWN) & ~status_is(CANCELLED))
        .groupBy("doctor_id", "appointment_date", "appointment_time")
        .agg(
            F.count_distinct("patient_id").alias("num_patients"),
            F.count_distinct("appointment_id").alias("num_appointments"),
            F.min("appointment_id").alias("first_appointment_id"),
        )
        .filter("num_patients > 1")
    )


def count_patient_transitions(appointments: DataFrame) -> DataFrame:
    """Count patient transitions between different doctors as (source, target, weight) edges."""
    visits = (
        appointments.filter(F.col("doctor_id") != UNKNOWN)
        .select("patient_id", "appointment_date", "appointment_time", "doctor_id")
        .distinct()
    )
    doctor_pairs = consecutive_pairs(
        visits,
        key="patient_id",
        chunk=F.col("appointment_date"),
        order=["appointment_time", "doctor_id"],
        value="doctor_id",
    )
    transitions = (
        doctor_pairs.filter("earlier != later").groupBy("earlier", "later").count()
    )
    return transitions.toDF("source", "target", "weight")


def compute_doctor_pagerank(appointments: DataFrame) -> DataFrame:
    """Return each doctor's incoming and outgoing patient transition counts and PageRank `score`."""
    edges = materialize(count_patient_transitions(appointments))
    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0L, source, 0L, weight) AS (doctor_id, moves_in, moves_out)"
    )
    degrees = endpoints.groupBy("doctor_id").agg(
        F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out")
    )
    return degrees.join(
        pagerank(edges).withColumnRenamed("node", "doctor_id"), "doctor_id"
    )
