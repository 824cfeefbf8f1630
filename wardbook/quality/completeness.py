"""Completeness audits: missing values and the rows dropped because of them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.missing import count_missing, or_null
from wardbook.operators import cleaning
from wardbook.operators.cleaning import CleaningConfig
from wardbook.operators.frames import union_with_label
from wardbook.parallel import map_in_parallel
from wardbook.plans.recipes import CLEANING_CONFIGS
from wardbook.schemas import Dataset, get_id_column

CleaningConfigs = Mapping[str, CleaningConfig]


def audit_tables(
    raw: Dataset, configs: CleaningConfigs = CLEANING_CONFIGS
) -> DataFrame:
    """Return one `cleaning.audit` row per table, the input to the next three functions."""
    audits = {name: cleaning.audit(df, configs[name]) for name, df in raw.items()}
    return union_with_label(audits, "table_name")


def summarize_tables(audit: DataFrame) -> DataFrame:
    """Summarize each table's row outcomes and its null counts before and after cleaning."""

    def sum_expr(field: str) -> str:
        return f"aggregate(columns.{field}, 0L, (a, b) -> a + b) AS {field}"

    totals = audit.selectExpr(
        "*", sum_expr("nulls_before"), sum_expr("nulls_after")
    ).drop("columns")
    return totals.selectExpr("*", "nulls_after = 0 AS is_clean")


def null_profile(audit: DataFrame) -> DataFrame:
    """Return the nonzero null counts per column, 'before' and 'after' cleaning."""
    stages = (
        "stack(2, 'before', nulls_before, 'after', nulls_after) AS (stage, null_count)"
    )
    return (
        audit.selectExpr("table_name", "inline(columns)")
        .selectExpr("table_name", "column_name", stages)
        .filter("null_count > 0")
        .select("stage", "table_name", "column_name", "null_count")
    )


def summarize_drop_steps(audit: DataFrame) -> DataFrame:
    """Return each table's row counts before and after the sparse and incomplete row filters."""
    steps = (
        f"stack(2, '{cleaning.SPARSE}', rows_in, sparse_dropped, "
        f"'{cleaning.INCOMPLETE}', rows_in - sparse_dropped, incomplete_dropped) "
        "AS (step, rows_before, rows_dropped)"
    )
    return audit.selectExpr("table_name", steps).selectExpr(
        "*", "rows_before - rows_dropped AS rows_after"
    )


def row_missingness(
    raw: Dataset, configs: CleaningConfigs = CLEANING_CONFIGS
) -> DataFrame:
    """Return each raw row's id, count and fraction of missing values, and `is_sparse` flag."""

    def compute_missingness(name: str) -> DataFrame:
        config = configs[name]
        null_counts = raw.table(name).withColumns(
            {
                "row_id": or_null(get_id_column(name)),
                "null_count": count_missing(config.columns),
            }
        )
        return null_counts.selectExpr(
            "row_id",
            "null_count",
            f"null_count / {len(config.columns)} AS null_weight",
            f"null_count > {config.max_missing} AS is_sparse",
        )

    return union_with_label(
        {name: compute_missingness(name) for name in configs}, "table_name"
    )


def sparse_rows(raw: Dataset, configs: CleaningConfigs = CLEANING_CONFIGS) -> DataFrame:
    """Return the rows that cleaning drops for exceeding the sparse-row threshold."""
    return row_missingness(raw, configs).filter("is_sparse").drop("is_sparse")


def threshold_sweep(raw: Dataset, step: int = 10) -> DataFrame:
    """Count kept and dropped rows per table at each sparse-row threshold from 0 to 100 percent."""

    def sweep_table(df: DataFrame) -> DataFrame:
        num_columns = len(df.columns)
        histogram = df.groupBy(count_missing(df.columns).alias("missing")).count()
        threshold_exprs = (
            f"struct({percent} AS threshold_percent, "
            f"coalesce(sum(if(missing * 100 <= {percent * num_columns}, count, 0)), 0) AS rows_kept)"
            for percent in range(0, 101, step)
        )
        return histogram.selectExpr(
            f"array({', '.join(threshold_exprs)}) AS settings",
            "coalesce(sum(count), 0) AS num_rows",
        )

    return (
        union_with_label(
            {name: sweep_table(df) for name, df in raw.items()}, "table_name"
        )
        .selectExpr("table_name", "inline(settings)", "num_rows")
        .withColumn("rows_dropped", F.expr("num_rows - rows_kept"))
        .drop("num_rows")
    )


def quarantine(raw: Dataset, configs: CleaningConfigs = CLEANING_CONFIGS) -> DataFrame:
    """Return every row that cleaning drops, with its `outcome` and the failing columns.

    `raw_values` maps each column to its source text, so the row can be repaired. For a value
    normalized before cleaning, that is the original stored in `<column>_was`.
    """

    def get_rejected_rows(name: str) -> DataFrame:
        df, config = raw.table(name), configs[name]
        raw_exprs = {
            column: (
                f"nvl({column}_was, {column})"
                if f"{column}_was" in df.columns
                else column
            )
            for column in config.columns
        }
        map_entries = ", ".join(
            f"'{column}', {expr}" for column, expr in raw_exprs.items()
        )
        return cleaning.get_dropped_rows(df, config).select(
            or_null(get_id_column(name)).alias("row_id"),
            "outcome",
            "missing_columns",
            "unparsed_columns",
            F.expr(f"map({map_entries}) AS raw_values"),
        )

    return union_with_label(
        map_in_parallel(raw.spark, configs, get_rejected_rows), "table_name"
    )


def incomplete_rows(
    raw: Dataset, configs: CleaningConfigs = CLEANING_CONFIGS
) -> DataFrame:
    """Return the `quarantine` rows dropped for a null that cannot be imputed."""
    dropped = quarantine(
        raw, {name: configs[name] for name in _tables_requiring_completeness(configs)}
    )
    return dropped.filter(f"outcome = '{cleaning.INCOMPLETE}'").drop("outcome")


def complete_rows(
    raw: Dataset, configs: CleaningConfigs = CLEANING_CONFIGS
) -> DataFrame:
    """Return the ids of rows that pass cleaning in the tables that must be complete."""

    def get_valid_ids(name: str) -> DataFrame:
        return cleaning.clean(
            raw.table(name), configs[name], [get_id_column(name)]
        ).toDF("row_id")

    return union_with_label(
        {name: get_valid_ids(name) for name in _tables_requiring_completeness(configs)},
        "table_name",
    )


def recoverable_rows(
    raw: Dataset,
    lenient_configs: CleaningConfigs,
    configs: CleaningConfigs = CLEANING_CONFIGS,
) -> DataFrame:
    """Return rows dropped as incomplete only for values that `lenient_configs` can parse."""

    def find_recoverable(name: str) -> DataFrame:
        df = cleaning.get_dropped_rows(raw.table(name), configs[name])
        df = df.filter(f"outcome = '{cleaning.INCOMPLETE}' AND missing_columns = ''")
        for column in lenient_configs[name].parsers:
            was_parsed = F.find_in_set(F.lit(column), "unparsed_columns") == 0
            df = df.filter(was_parsed | lenient_configs[name].has_value(column))
        return df.select(F.col(get_id_column(name)).alias("row_id"), "unparsed_columns")

    return union_with_label(
        {
            name: find_recoverable(name)
            for name in _tables_requiring_completeness(configs)
        },
        "table_name",
    )


def _tables_requiring_completeness(configs: CleaningConfigs) -> list[str]:
    return [name for name, config in configs.items() if config.drop_incomplete]
