"""Individual refresh steps that run against a data folder.

Output is written to a scratch warehouse unless another is provided.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardbook.jobs import drift
from wardbook.jobs.export import describe_export, export_reports
from wardbook.jobs.refresh import open_run_log
from wardbook.jobs.report import summarize_reports, write_reports
from wardbook.operators.frames import union_with_label
from wardbook.parallel import run_in_parallel
from wardbook.plans.recipes import clean_all, resolve_all_fill_values
from wardbook.quality.completeness import audit_tables, sparse_rows, summarize_tables
from wardbook.schemas import REPORTING_DATE, SOURCE_COLUMNS, WAREHOUSE_TABLE_NAMES
from wardbook.sources import csv_text
from wardbook.sources.storage import create_scratch_folder
from wardbook.sources.tables import read_raw, read_raw_dataset
from wardbook.sources.warehouse import JdbcWarehouse, ParquetWarehouse, Warehouse

JDBC_URL_SETTING = "spark.wardbook.jdbc.url"


def csv_scan(
    spark: SparkSession, data_dir: str, quarantine: Warehouse | None = None
) -> DataFrame:
    """Parse the patient files and return the accepted rows, quarantining rejected files and records."""
    columns = SOURCE_COLUMNS["patients"]
    records_df = csv_text.split_records(
        read_raw(spark, data_dir, "patient_files"), columns
    )
    quarantine = quarantine or ParquetWarehouse.scratch(spark)
    quarantine.replace(
        "rejected_records", csv_text.rejected_records(records_df, columns)
    )
    return csv_text.parse_accepted_rows(records_df, columns)
