"""Export the nine reports as CSV with headers for downstream tools, pivoting crosstabs to matrices."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.dates import WEEKDAYS
from wardbook.jobs.report import REPORTS
from wardbook.operators.distributions import pivot_crosstab
from wardbook.operators.frames import union_with_label
from wardbook.parallel import map_in_parallel
from wardbook.sources.csv_files import read_csv_verbatim, write_csv
from wardbook.sources.storage import materialize, move, generate_version_id, set_aside
from wardbook.sources.warehouse import Warehouse

# Each matrix is a single file meant for a spreadsheet, so reject any that exceed spreadsheet limits.
MAX_MATRIX_COLUMNS = 16_383
MAX_MATRIX_ROWS = 1_048_575

_TEXT_COLUMNS = ("month", "doctor_name", "specialization", "gender")


class MatrixSpec(NamedTuple):
    """A crosstab's row and column dimensions. Labels sort ascending unless `row_order` applies."""

    down: str
    across: str
    row_order: tuple[str, ...] = ()


MATRIX_SPECS = {
    "payment_status_by_method": MatrixSpec("payment_method", "payment_status"),
    "appointment_heatmap": MatrixSpec("day_of_week", "hour", WEEKDAYS),
}


def export_reports(
    warehouse: Warehouse, export_dir: str, as_of: date | None = None
) -> None:
    """Write each report to the folder `<name>.csv`.

    The previous export stays in place until the new one is complete, then moves to `_set_aside/`.
    """
    tables = warehouse.read_dataset()
    as_of = as_of or date.today()

    def export_report(name: str) -> None:
        report_df = REPORTS[name].build(tables, as_of)
        path = f"{export_dir}/{name}.csv"
        if name in MATRIX_SPECS:
            report_df = _build_matrix_rows(
                materialize(report_df), MATRIX_SPECS[name], REPORTS[name].measure
            )
        staging_path = f"{export_dir}/_incoming/{name}-{generate_version_id()}"
        write_csv(report_df, staging_path, header=name not in MATRIX_SPECS)
        set_aside(warehouse.spark, path)
        move(warehouse.spark, staging_path, path)

    map_in_parallel(warehouse.spark, REPORTS, export_report)


def _build_matrix_rows(cells: DataFrame, spec: MatrixSpec, measure: str) -> DataFrame:
    """Pivot crosstab cells into a sorted matrix with the header as its first row.

    Labels cannot be column names: Spark is case-insensitive, so 'Paid' and 'paid' would collide.
    """
    index_column, pivot_column, row_order = spec
    labels = sorted(
        row[0]
        for row in cells.select(pivot_column).distinct().take(MAX_MATRIX_COLUMNS + 1)
    )
    if len(labels) > MAX_MATRIX_COLUMNS or cells.count() > MAX_MATRIX_ROWS * len(
        labels
    ):
        raise ValueError(
            f"there are too many values of {index_column} or {pivot_column} for a matrix"
        )
    pivoted_df = pivot_crosstab(cells, index_column, pivot_column, measure, labels)
    pivoted_df = pivoted_df.toDF(*(f"cell_{index}" for index in range(len(labels) + 1)))
    rank = (
        F.array_position(F.lit(list(row_order)), F.col("cell_0"))
        if row_order
        else F.lit(1)
    )
    body_df = pivoted_df.select(
        rank.alias("rank"), *(F.col(name).cast("string") for name in pivoted_df.columns)
    )
    header_columns = (F.lit(str(label)) for label in (index_column, *labels))
    matrix_df = body_df.union(cells.sparkSession.range(1).select("id", *header_columns))
    return matrix_df.repartition(1).sortWithinPartitions("rank", "cell_0").drop("rank")


def describe_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export and return each report column's name, row count, `total` and matrix `cells`."""

    def describe_report(name: str) -> DataFrame:
        path = f"{export_dir}/{name}.csv"
        if name in MATRIX_SPECS:
            return _describe_matrix(read_csv_verbatim(spark, path, header=False))
        return _describe_table(read_csv_verbatim(spark, path))

    return union_with_label(
        map_in_parallel(spark, REPORTS, describe_report), "report_name"
    )


def _describe_table(df: DataFrame) -> DataFrame:
    struct_exprs = (
        f"({position} AS column_position, '{name}' AS column_name, count(*) AS row_count, "
        f"sum(double({'NULL' if name in _TEXT_COLUMNS else name})) AS total, string(NULL) AS cells)"
        for position, name in enumerate(df.columns, start=1)
    )
    return df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")


def _describe_matrix(matrix_df: DataFrame) -> DataFrame:
    numbered_df = matrix_df.selectExpr(
        "monotonically_increasing_id() AS line", "array(*) AS row"
    )
    ordered_cells = F.sort_array(
        F.collect_list(F.struct("line", F.nvl("col", F.lit("")).alias("text")))
    )
    return (
        numbered_df.select("line", F.posexplode("row"))
        .groupBy("pos")
        .agg(
            ordered_cells["text"].alias("texts"),
            F.expr(
                "sum(if(pos > 0 AND line > 0, try_cast(col AS double), NULL)) AS total"
            ),
        )
        .selectExpr(
            "pos + 1 AS column_position",
            "texts[0] AS column_name",
            "size(texts) - 1L AS row_count",
            "total",
            "array_join(slice(texts, 2, size(texts)), '|') AS cells",
        )
    )
