"""Streaming ingestion jobs that append valid rows to a table and quarantine invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.dates import month_of
from wardbook.functions.parsing import parse_date
from wardbook.operators.cleaning import clean, get_dropped_rows
from wardbook.plans.labels import UNKNOWN
from wardbook.plans.recipes import CLEANING_CONFIGS
from wardbook.schemas import SOURCE_COLUMNS
from wardbook.sources import csv_text
from wardbook.streaming.base import RoutingJob


def build_appointment_ingest_job(
    raw_appointments: DataFrame, folder: str
) -> RoutingJob:
    """Build a job routing cleaned rows to `appointments` and rejected raw rows to `quarantine`."""
    cleaning_config = CLEANING_CONFIGS["appointments"]
    routes = {
        "appointments": lambda batch_df: clean(batch_df, cleaning_config),
        "quarantine": lambda batch_df: get_dropped_rows(batch_df, cleaning_config),
    }
    return RoutingJob(raw_appointments, folder, routes)


def build_patient_file_ingest_job(files: DataFrame, folder: str) -> RoutingJob:
    """Build a job parsing patient files into `registrations`, `rejected_records` and `file_audit`."""
    columns = SOURCE_COLUMNS["patients"]
    routes = {
        "registrations": lambda records: csv_text.parse_accepted_rows(records, columns),
        "rejected_records": lambda records: csv_text.rejected_records(records, columns),
        "file_audit": lambda records: csv_text.audit_files(records, columns),
    }
    return RoutingJob(csv_text.split_records(files, columns), folder, routes)


def count_registrations_per_month(registrations: DataFrame) -> DataFrame:
    """Count ingested rows and distinct source files per registration month."""
    month = F.coalesce(month_of(parse_date("registration_date")), F.lit(UNKNOWN))
    return registrations.groupBy(month.alias("month")).agg(
        F.count("*").alias("new_patients"),
        F.count_distinct("file_id").alias("num_files"),
    )
