"""Build the nine standard reports from the warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardbook.operators.frames import union_with_label
from wardbook.parallel import map_in_parallel
from wardbook.reports import activity, ages, revenue
from wardbook.schemas import Dataset
from wardbook.sources.storage import observe_metrics
from wardbook.sources.warehouse import ParquetWarehouse, Warehouse


class ReportSpec(NamedTuple):
    """A report's primary measure and its builder, which takes the clean tables and an as-of date."""

    measure: str
    build: Callable[[Dataset, date], DataFrame]


REPORTS = {
    "revenue_trend": ReportSpec(
        "revenue", lambda tables, _: revenue.revenue_trend(tables)
    ),
    "new_patients_trend": ReportSpec(
        "new_patients", lambda tables, _: activity.new_patients_trend(tables.patients)
    ),
    "top_doctors_by_revenue": ReportSpec(
        "revenue", lambda tables, _: revenue.top_doctors_by_revenue(tables)
    ),
    "appointments_by_specialization": ReportSpec(
        "num_appointments",
        lambda tables, _: activity.appointments_by_specialization(tables),
    ),
    "payment_status_by_method": ReportSpec(
        "num_bills", lambda tables, _: revenue.payment_status_by_method(tables.billing)
    ),
    "appointment_heatmap": ReportSpec(
        "num_appointments",
        lambda tables, _: activity.appointment_heatmap(tables.appointments),
    ),
    "billing_distribution": ReportSpec(
        "num_bills", lambda tables, _: revenue.billing_distribution(tables.billing)
    ),
    "age_vs_billing": ReportSpec("amount", ages.age_vs_billing),
    "age_by_gender": ReportSpec(
        "n",
        lambda tables, as_of: ages.age_by_gender(
            tables.billing, tables.patients, as_of
        ),
    ),
}


class WriteMetrics(NamedTuple):
    """A report's row count and the sum of its primary measure, observed during the write."""

    row_count: int
    total: float | None


def write_reports(
    warehouse: Warehouse, report_warehouse: ParquetWarehouse, as_of: date | None = None
) -> dict[str, WriteMetrics]:
    """Overwrite all nine report tables. Ages are computed at `as_of`, which defaults to today."""
    tables = warehouse.read_dataset()
    as_of = as_of or date.today()

    def write_report(name: str) -> WriteMetrics:
        measure, build = REPORTS[name]
        total_sql = f"sum(double({measure}))"
        report_df, observation = observe_metrics(
            build(tables, as_of), row_count="count(*)", total=total_sql
        )
        report_warehouse.replace(name, report_df)
        return WriteMetrics(**observation.get)

    return map_in_parallel(warehouse.spark, REPORTS, write_report)


def summarize_reports(report_warehouse: Warehouse) -> DataFrame:
    """Return each stored report's row count and the sum, min and max of its primary measure."""

    def summarize_report(name: str) -> DataFrame:
        measure_sql = f"double({REPORTS[name].measure})"
        return report_warehouse.read(name).selectExpr(
            "count(*) AS row_count",
            f"sum({measure_sql}) AS total",
            f"min({measure_sql}) AS smallest",
            f"max({measure_sql}) AS largest",
        )

    return union_with_label(
        map_in_parallel(report_warehouse.spark, REPORTS, summarize_report),
        "report_name",
    )
