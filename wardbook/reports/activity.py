"""Standard reports on registrations and appointments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.dates import WEEKDAYS, hour_of, month_of
from wardbook.operators.frames import filter_not_null
from wardbook.operators.ranking import rank_all
from wardbook.plans import wide
from wardbook.schemas import Dataset


def new_patients_trend(patients: DataFrame) -> DataFrame:
    """Count patient rows per registration month. Imputed dates count toward the imputed month."""
    months = patients.select(month_of("registration_date").alias("month"))
    monthly_counts = months.groupBy("month").agg(F.count("month").alias("new_patients"))
    return monthly_counts.filter("new_patients > 0")


def appointments_by_specialization(tables: Dataset) -> DataFrame:
    """Count billed patients' distinct appointments per specialization, ranked highest first."""
    counts = (
        filter_not_null(wide.billed_visits(tables), "specialization")
        .groupBy("specialization")
        .agg(F.count_distinct("appointment_id").alias("num_appointments"))
    )
    sort_order = [F.desc("num_appointments"), "specialization"]
    return rank_all(counts, sort_order, "count_rank", bound=tables.stored.doctors)


def appointment_heatmap(appointments: DataFrame) -> DataFrame:
    """Count appointments for all seven days of the week at every hour present in the data.

    Empty cells are 0, or null if the weekday has no appointments at all.
    """
    counts = appointments.groupBy(
        hour_of("appointment_time").alias("hour"),
        F.weekday("appointment_date").alias("weekday"),
    ).count()
    by_hour = counts.groupBy("hour").agg(
        F.expr("map_from_entries(collect_list(struct(weekday, count))) AS counts")
    )
    grid = by_hour.select(
        "*", F.posexplode(F.lit(list(WEEKDAYS))).alias("weekday", "day_of_week")
    )
    fill_value = "if(count(counts[weekday]) OVER (PARTITION BY weekday) > 0, 0, NULL)"
    return grid.selectExpr(
        "day_of_week",
        "hour",
        f"coalesce(counts[weekday], {fill_value}) AS num_appointments",
    )
