"""Queries that build the cleaned tables, the wide table and the bill facts from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardbook.operators.cleaning import clean, resolve_fill_values
from wardbook.plans import facts, wide
from wardbook.plans.inputs import load_reporting_dataset
from wardbook.plans.recipes import CLEANING_CONFIGS
from wardbook.schemas import REPORTING_DATE
from wardbook.sources.tables import read_raw
from wardbook.sources.warehouse import ParquetWarehouse, Warehouse


def _clean(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    raw_df = read_raw(spark, data_dir, table_name)
    (config,) = resolve_fill_values([(raw_df, CLEANING_CONFIGS[table_name])])
    return clean(raw_df, config)


def clean_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, typed appointments, with placeholders for a missing doctor, reason or status."""
    return _clean(spark, data_dir, "appointments")


def clean_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, typed bills, with missing or invalid amounts imputed with the median."""
    return _clean(spark, data_dir, "billing")


def clean_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed doctor records, with specializations normalized and missing values filled."""
    return _clean(spark, data_dir, "doctors")


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed patient records, with upper-case gender codes and missing values filled."""
    return _clean(spark, data_dir, "patients")


def clean_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed treatments, with missing costs, dates and labels filled."""
    return _clean(spark, data_dir, "treatments")


def analysis_table(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Join each bill to every appointment of its patient, with doctor, patient and treatment details."""
    tables = load_reporting_dataset(
        spark, data_dir, ["amount", "date_of_birth", "treatment_date"]
    )
    return wide.analysis_table(tables, as_of)


def bill_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one row per bill, with its doctor, branch and insurer, to the warehouse and read it back."""
    warehouse = warehouse or ParquetWarehouse.scratch(spark)
    warehouse.replace(
        "bill_facts", facts.bill_facts(load_reporting_dataset(spark, data_dir))
    )
    return warehouse.read("bill_facts")
