"""Scheduling and patient queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.care import histories, identity, scheduling, scorecard
from wardbook.plans.inputs import load_reporting_table
from wardbook.plans.queries import clean_appointments
from wardbook.sources.tables import read_raw


def appointment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed, no-show and cancelled appointments per specialization and month."""
    doctors = load_reporting_table(spark, data_dir, "doctors")
    return scheduling.summarize_outcomes(clean_appointments(spark, data_dir), doctors)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per specialization, by month and overall."""
    doctors = load_reporting_table(spark, data_dir, "doctors")
    return scheduling.estimate_distinct_patients(
        clean_appointments(spark, data_dir), doctors
    )


def doctor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each doctor's monthly appointments, patients, working days and busiest day."""
    return scheduling.compute_workload(clean_appointments(spark, data_dir))


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time slots in which a doctor is booked for multiple patients."""
    return scheduling.find_double_bookings(clean_appointments(spark, data_dir))


def doctor_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each doctor's PageRank in the graph of patient transitions between doctors."""
    return scheduling.compute_doctor_pagerank(clean_appointments(spark, data_dir))


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each patient's appointments, main doctor, billed total and unpaid balance."""
    return histories.summarize_patients(
        clean_appointments(spark, data_dir),
        load_reporting_table(spark, data_dir, "billing"),
        load_reporting_table(spark, data_dir, "patients"),
    )


def return_visit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of visits followed by a return visit within 30 days."""
    return histories.return_rate(clean_appointments(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly patient retention for each registration cohort."""
    raw_patients = read_raw(spark, data_dir, "patients")
    return histories.compute_cohort_retention(
        clean_appointments(spark, data_dir), raw_patients
    )


def patient_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient id pairs with the same birth date and similar names for duplicate review."""
    return identity.find_match_candidates(read_raw(spark, data_dir, "patients"))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one person id to registrations transitively linked by shared contact details."""
    return identity.build_identity_clusters(read_raw(spark, data_dir, "patients"))


def patient_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per person from the latest non-null values across their registrations."""
    return identity.build_master_records(read_raw(spark, data_dir, "patients"))


def hospital_kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly wait time, bed occupancy, readmissions and satisfaction with targets."""
    kpi_observations = {
        "average_wait": scorecard.compute_wait_times(
            read_raw(spark, data_dir, "visit_times")
        ),
        "bed_occupancy": scorecard.compute_occupancy(
            read_raw(spark, data_dir, "bed_census")
        ),
        "readmission_rate": scorecard.flag_readmissions(
            read_raw(spark, data_dir, "admissions")
        ),
        "patient_satisfaction": scorecard.get_valid_ratings(
            read_raw(spark, data_dir, "patient_ratings")
        ),
    }
    return scorecard.score(kpi_observations)
