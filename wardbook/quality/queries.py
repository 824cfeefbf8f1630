"""Data quality queries over the extracts in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.parsing import parse_date, parse_number, parse_time
from wardbook.plans.recipes import with_date_recovery
from wardbook.quality import completeness, imputation, keys, spellings
from wardbook.schemas import REPORTING_DATE, SOURCE_COLUMNS
from wardbook.sources import csv_text
from wardbook.sources.tables import read_raw, read_raw_dataset
from wardbook.sources.warehouse import ParquetWarehouse, Warehouse


def _audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return completeness.audit_tables(read_raw_dataset(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's extracted rows and the rows left to load after cleaning."""
    audit = _audit(spark, data_dir)
    return audit.selectExpr(
        "table_name", "rows_in AS rows_extracted", "rows_out AS rows_to_load"
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per table and column, before and after cleaning."""
    return completeness.null_profile(_audit(spark, data_dir))


def residual_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls left in each table after cleaning, and flag tables that have none."""
    summary = completeness.summarize_tables(_audit(spark, data_dir))
    return summary.select("table_name", "nulls_after", "is_clean")


def drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows before and after the sparse-row filter, and then the incomplete-row filter."""
    return completeness.summarize_drop_steps(_audit(spark, data_dir))


def sparse_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows dropped as sparse, with their fraction of missing values."""
    return completeness.sparse_rows(read_raw_dataset(spark, data_dir))


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that pass the sparse-row filter, with their fraction of missing values."""
    missingness = completeness.row_missingness(read_raw_dataset(spark, data_dir))
    return missingness.filter("NOT is_sparse").drop("is_sparse")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of retained appointments and bills: no nulls after parsing and imputation."""
    return completeness.complete_rows(read_raw_dataset(spark, data_dir))


def drop_threshold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and dropped at each sparse-row threshold, to help tune it."""
    return completeness.threshold_sweep(read_raw_dataset(spark, data_dir))


def rejected_rows(
    spark: SparkSession, data_dir: str, quarantine: Warehouse | None = None
) -> DataFrame:
    """Quarantine incomplete appointments and bills with their raw text, and list the reasons."""
    quarantine = quarantine or ParquetWarehouse.scratch(spark)
    rejected = completeness.incomplete_rows(read_raw_dataset(spark, data_dir))
    quarantine.replace("rejected_rows", rejected)
    return quarantine.read("rejected_rows").drop("raw_values")


def rescuable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected appointments and bills that a refresh with date recovery would keep."""
    return completeness.recoverable_rows(
        read_raw_dataset(spark, data_dir), with_date_recovery()
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each patient CSV file for a valid header and well-formed records."""
    columns = SOURCE_COLUMNS["patients"]
    records = csv_text.split_records(
        read_raw(spark, data_dir, "patient_files"), columns
    )
    return csv_text.audit_files(records, columns)


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how cleaning parses each distinct raw value in the date columns."""
    return spellings.parse_raw_values(read_raw_dataset(spark, data_dir), parse_date)


def coerce_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how cleaning parses each distinct raw appointment time."""
    parsed = spellings.parse_raw_values(read_raw_dataset(spark, data_dir), parse_time)
    return parsed.drop("column_name")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how cleaning parses each distinct raw value in the numeric columns."""
    return spellings.parse_raw_values(read_raw_dataset(spark, data_dir), parse_number)


def date_format_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates that cleaning discards, and which of them the recovery formats can parse."""
    return spellings.recoverable_dates(read_raw_dataset(spark, data_dir))


def free_form_datetime_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates and times by inferring their format, resolving ambiguous dates per column."""
    return spellings.infer_date_values(read_raw_dataset(spark, data_dir))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category variant to one label, showing report groups split by case or padding."""
    return spellings.profile_label_variants(read_raw_dataset(spark, data_dir))


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact medians and modes used for imputation, and how many nulls each fills."""
    return imputation.fill_statistics(read_raw_dataset(spark, data_dir))


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fill medians in one scan, with a rank error of at most 0.05%."""
    return imputation.approximate_medians(read_raw_dataset(spark, data_dir))


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cell imputed with a constant label."""
    return imputation.filled_cells(read_raw_dataset(spark, data_dir), "constant")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cell imputed with its column's median, along with its raw value."""
    return imputation.filled_cells(read_raw_dataset(spark, data_dir), "median")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cell imputed with its column's most frequent date, along with its raw value."""
    return imputation.filled_cells(read_raw_dataset(spark, data_dir), "mode")


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed amounts that cleaning drops and imputes per month."""
    return imputation.billing_impact(read_raw(spark, data_dir, "billing"))


def range_violations(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find out-of-range ages and negative values that remain after cleaning."""
    return imputation.range_violations(read_raw_dataset(spark, data_dir), as_of)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, which fan out the wide table, and their conflicting columns."""
    return keys.find_duplicate_ids(read_raw_dataset(spark, data_dir))


def dedupe_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate patients, keeping the most complete record for each id."""
    return keys.deduplicate_by_completeness(read_raw(spark, data_dir, "patients"))


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that reference a nonexistent id, per foreign key."""
    return keys.audit_foreign_keys(read_raw_dataset(spark, data_dir))


def orphan_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys orphaned only by case or padding, with the matching valid id."""
    return keys.find_orphan_repairs(read_raw_dataset(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find catch-all doctor and patient ids that cover at least 1% of rows."""
    return keys.find_catch_all_ids(read_raw_dataset(spark, data_dir))
