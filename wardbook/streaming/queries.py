"""Streaming job entry points. Each processes the available data and returns its result.

Pass the `folder` of a previous run to resume from its checkpoint and process only new files.
Without one, the job processes all files and writes to a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.plans.inputs import load_reporting_table
from wardbook.sources.storage import create_scratch_folder
from wardbook.sources.tables import stream_raw
from wardbook.streaming import ingest, summaries
from wardbook.streaming.base import SummaryJob
from wardbook.streaming.beds import TARGET_OCCUPANCY_PERCENT, BedAlertJob
from wardbook.streaming.heatmap import SpecializationHeatmapJob
from wardbook.streaming.matching import BillMatchJob
from wardbook.streaming.merges import CareEpisodeJob, PaymentStatusJob


def _resolve_job_folder(spark: SparkSession, folder: str | None) -> str:
    return folder or create_scratch_folder(spark, "stream")


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest each new patient file once and count registrations per month."""
    files = stream_raw(spark, data_dir, "patient_files")
    registrations = ingest.build_patient_file_ingest_job(
        files, _resolve_job_folder(spark, folder)
    ).catch_up()
    return ingest.count_registrations_per_month(registrations)


def stream_clean_appointments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Clean and store incoming appointments, quarantining invalid rows."""
    appointments = stream_raw(spark, data_dir, "appointments")
    return ingest.build_appointment_ingest_job(
        appointments, _resolve_job_folder(spark, folder)
    ).catch_up()


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update monthly billed and collected totals from incoming bills."""
    totals = summaries.aggregate_monthly_revenue(stream_raw(spark, data_dir, "billing"))
    return SummaryJob(totals, _resolve_job_folder(spark, folder)).catch_up()


def stream_specialization_heatmap(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update appointment counts by specialization, weekday and hour."""
    appointments = stream_raw(spark, data_dir, "appointments")
    doctors = load_reporting_table(spark, data_dir, "doctors")
    return SpecializationHeatmapJob(
        appointments, doctors, _resolve_job_folder(spark, folder)
    ).catch_up()


def stream_feed_quality(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Monitor the billing feed's daily volume, deletions, late updates and missing values."""
    updates = stream_raw(spark, data_dir, "billing_updates")
    return summaries.FeedQualityJob(
        updates, _resolve_job_folder(spark, folder)
    ).catch_up()


def stream_payment_status(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply billing updates to the bill totals by payment method and status."""
    updates = stream_raw(spark, data_dir, "billing_updates")
    return PaymentStatusJob(updates, _resolve_job_folder(spark, folder)).catch_up()


def stream_bill_treatment_match(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join incoming bills to treatments, returning the delay, treatment cost and billed amount."""
    bills = stream_raw(spark, data_dir, "billing")
    treatments = stream_raw(spark, data_dir, "treatments")
    return BillMatchJob(
        bills, treatments, _resolve_job_folder(spark, folder)
    ).catch_up()


def stream_care_episodes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally sessionize each patient's completed appointments into care episodes."""
    appointments = stream_raw(spark, data_dir, "appointments")
    return CareEpisodeJob(appointments, _resolve_job_folder(spark, folder)).catch_up()


def stream_bed_alerts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    target_percent: int = TARGET_OCCUPANCY_PERCENT,
) -> DataFrame:
    """Track periods of consecutive days on which each ward exceeded its target occupancy."""
    readings = stream_raw(spark, data_dir, "bed_census")
    return BedAlertJob(
        readings, _resolve_job_folder(spark, folder), target_percent
    ).catch_up()
