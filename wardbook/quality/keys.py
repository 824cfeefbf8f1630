"""Key audits: duplicate ids, orphaned foreign keys and high-frequency catch-all ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.missing import count_missing, or_null, replace_missing_with_null
from wardbook.functions.text import concat_matching_names, strip_upper
from wardbook.operators.frames import filter_not_null, union_with_label, union_all
from wardbook.operators.frequent import frequent_values
from wardbook.operators.joins import salted_lookup, unambiguous_values_per_key
from wardbook.operators.quantiles import value_counts
from wardbook.operators.ranking import first_per_key, nulls_last
from wardbook.schemas import Dataset, get_id_column

# Each entry is (table, foreign key column, referenced table).
FOREIGN_KEYS = (
    ("appointments", "patient_id", "patients"),
    ("appointments", "doctor_id", "doctors"),
    ("billing", "patient_id", "patients"),
    ("billing", "treatment_id", "treatments"),
    ("treatments", "appointment_id", "appointments"),
)

# Columns in which staff enter a shared placeholder id when the real one is unknown.
CATCH_ALL_COLUMNS = (
    ("appointments", "doctor_id"),
    ("appointments", "patient_id"),
    ("billing", "patient_id"),
)


def find_duplicate_ids(raw: Dataset) -> DataFrame:
    """Find duplicate ids, with their row count, distinct version count and conflicting columns."""
    return union_with_label(
        {name: _find_table_duplicate_ids(df) for name, df in raw.items()}, "table_name"
    )


def _find_table_duplicate_ids(df: DataFrame) -> DataFrame:
    key, *value_columns = df.columns
    normalized = replace_missing_with_null(df)
    # Find the duplicate ids first, so only their rows need a full comparison.
    duplicate_ids = (
        filter_not_null(normalized, key).groupBy(key).count().filter("count > 1")
    )
    duplicate_rows = salted_lookup(normalized, duplicate_ids, key, "semi")
    versions = duplicate_rows.groupBy(df.columns).count()
    conflict_flags = {
        name: F.expr(
            f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        )
        for name in value_columns
    }
    return versions.groupBy(F.col(key).alias("row_id")).agg(
        F.expr("sum(count) AS num_rows"),
        F.expr("count(*) AS num_versions"),
        concat_matching_names(conflict_flags).alias("differing_columns"),
    )


def deduplicate_by_completeness(df: DataFrame) -> DataFrame:
    """Keep the raw row with the fewest missing values per id, and add the id's `num_rows`.

    Ties are broken by sorting on each column in turn, so the result is independent of row order.
    """
    key, *value_columns = df.columns
    keyed = filter_not_null(replace_missing_with_null(df), key)
    return first_per_key(
        keyed, key, [count_missing(value_columns), *nulls_last(value_columns)]
    )


def audit_foreign_keys(raw: Dataset) -> DataFrame:
    """Count the rows in which each foreign key is missing, matched or orphaned."""
    return union_all(
        _check_foreign_key(raw, *foreign_key) for foreign_key in FOREIGN_KEYS
    )


def _check_foreign_key(raw: Dataset, table: str, column: str, target: str) -> DataFrame:
    """Audit one foreign key by grouping both sides by id, avoiding join skew from hot keys."""
    source_ids = raw.table(table).select(or_null(column), F.lit(False))
    target_ids = raw.table(target).select(or_null(get_id_column(target)), F.lit(True))
    per_id = (
        source_ids.union(target_ids)
        .toDF("id", "is_target")
        .groupBy("id")
        .agg(
            F.expr("count_if(NOT is_target) AS n"),
            F.expr("bool_or(is_target) AS is_known"),
        )
    )

    def count_where(condition: str) -> str:
        return f"coalesce(sum(n) FILTER (WHERE {condition}), 0)"

    is_orphan = "id IS NOT NULL AND NOT is_known"
    return per_id.selectExpr(
        f"'{table}' AS table_name",
        f"'{column}' AS column_name",
        f"{count_where('true')} AS num_rows",
        f"{count_where('id IS NULL')} AS missing_rows",
        f"{count_where('id IS NOT NULL AND is_known')} AS matched_rows",
        f"{count_where(is_orphan)} AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_ids",
    )


def find_orphan_repairs(raw: Dataset) -> DataFrame:
    """Find orphaned foreign keys that match exactly one valid id, ignoring case and padding."""
    return union_all(
        _repair_foreign_key(raw, *foreign_key) for foreign_key in FOREIGN_KEYS
    )


def _repair_foreign_key(
    raw: Dataset, table: str, column: str, target: str
) -> DataFrame:
    source_counts = value_counts(
        replace_missing_with_null(raw.table(table), [column]), column
    )
    target_ids = raw.table(target).select(
        or_null(get_id_column(target)).alias("repaired_id")
    )
    target_ids = target_ids.withColumn("form", strip_upper("repaired_id"))
    return (
        source_counts.withColumn("form", strip_upper("value"))
        .join(unambiguous_values_per_key(target_ids, "form", "repaired_id"), "form")
        .filter("value != repaired_id")
        .selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            "value AS orphan_id",
            "repaired_id",
            "n AS num_rows",
        )
    )


def find_catch_all_ids(raw: Dataset, min_share: float = 0.01) -> DataFrame:
    """Find doctor and patient ids that account for at least `min_share` of their column."""
    results = []
    for table, column in CATCH_ALL_COLUMNS:
        frequent = frequent_values(
            replace_missing_with_null(raw.table(table), [column]), column, min_share
        )
        results.append(
            frequent.selectExpr(
                f"'{table}' AS table_name",
                f"'{column}' AS column_name",
                "value AS id_value",
                "n AS approx_rows",
                "total AS total_rows",
            )
        )
    return union_all(results)
