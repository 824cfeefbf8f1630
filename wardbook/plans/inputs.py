"""Load and clean tables from a data directory, for queries that run without a persisted warehouse."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wardbook.operators.cleaning import CleaningConfig, clean, resolve_fill_values
from wardbook.parallel import map_in_parallel
from wardbook.plans.recipes import CLEANING_CONFIGS, resolve_all_fill_values
from wardbook.schemas import Dataset
from wardbook.sources.tables import read_raw, read_raw_dataset

# No report reads these columns, and each would make Spark plan an exact median only to discard it.
_UNREPORTED_COLUMNS = {"phone_number", "years_experience", "contact_number", "cost"}


def _clean_for_reporting(
    raw_df: DataFrame, config: CleaningConfig, imputed_cols: Collection[str] | None
) -> DataFrame:
    excluded_cols = _UNREPORTED_COLUMNS if imputed_cols is None else config.statistics
    return clean(
        raw_df,
        config,
        [column for column in config.columns if column not in excluded_cols],
    )


def load_reporting_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    imputed_cols: Collection[str] | None = None,
) -> DataFrame:
    """Load and clean a table, excluding the median-imputed columns that no report reads.

    A query can list the imputed columns it needs in `imputed_cols`. Their medians and modes are
    then computed eagerly in one batch, and all other median- or mode-imputed columns are excluded.
    """
    raw_df = read_raw(spark, data_dir, table_name)
    (config,) = resolve_fill_values(
        [(raw_df, CLEANING_CONFIGS[table_name])], imputed_cols or ()
    )
    return _clean_for_reporting(raw_df, config, imputed_cols)


def load_reporting_dataset(
    spark: SparkSession, data_dir: str, imputed_cols: Collection[str] | None = None
) -> Dataset:
    """Load and clean all five reporting tables."""
    raw = read_raw_dataset(spark, data_dir)
    configs = resolve_all_fill_values(raw, columns=imputed_cols or ())
    tables = map_in_parallel(
        spark,
        configs,
        lambda name: _clean_for_reporting(raw.table(name), configs[name], imputed_cols),
    )
    return Dataset(**tables, raw=raw)
