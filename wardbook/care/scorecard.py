"""Monthly KPI scorecard: wait time, bed occupancy, readmissions and satisfaction against targets.

Each KPI is computed from its own source table, in the unit of its target. Each source is first
converted to observations with columns `hospital_branch`, `day`, `amount` (numerator) and `base`
(denominator). The KPI value is `sum(amount) / sum(base)`.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.care.beds import build_daily_census
from wardbook.functions.dates import month_of
from wardbook.functions.text import strip_title
from wardbook.operators.frames import union_all
from wardbook.operators.sequences import merge_periods
from wardbook.plans.labels import ALL, UNKNOWN


class KpiTarget(NamedTuple):
    """An inclusive upper or lower threshold for a KPI."""

    limit: float
    unit: str
    is_ceiling: bool


# The hospital group's default targets.
KPI_TARGETS = {
    "average_wait": KpiTarget(30.0, "minutes", is_ceiling=True),
    "bed_occupancy": KpiTarget(0.85, "share of beds", is_ceiling=True),
    "readmission_rate": KpiTarget(0.10, "share of discharges", is_ceiling=True),
    "patient_satisfaction": KpiTarget(4.0, "points out of 5", is_ceiling=False),
}

READMISSION_WINDOW_DAYS = 30


def score(
    kpis: Mapping[str, DataFrame], targets: Mapping[str, KpiTarget] = KPI_TARGETS
) -> DataFrame:
    """Return the `value`, `target` and `is_met` flag for each KPI, month and branch.

    Branch names are normalized. Rows flagged `is_total` roll up all branches.
    """

    def score_kpi(name: str, observations: DataFrame) -> DataFrame:
        limit, unit, is_ceiling = targets[name]
        per_raw_branch = observations.groupBy(
            month_of("day").alias("month"), "hospital_branch"
        ).agg(
            F.sum("amount").alias("amount"),
            F.sum("base").alias("base"),
            F.count("*").alias("n"),
        )
        branch = F.coalesce(strip_title("hospital_branch"), F.lit(UNKNOWN))
        value = F.col("value")
        return (
            per_raw_branch.withColumn("is_total", F.explode(F.lit([False, True])))
            .withColumn(
                "hospital_branch", F.when(F.col("is_total"), ALL).otherwise(branch)
            )
            .groupBy("month", "hospital_branch", "is_total")
            .agg(
                F.expr("sum(n) AS num_observations"),
                F.expr("sum(amount) / sum(base) AS value"),
            )
            .select(
                F.lit(name).alias("kpi"),
                "*",
                F.lit(limit).alias("target"),
                F.lit(unit).alias("unit"),
                (value <= limit if is_ceiling else value >= limit).alias("is_met"),
            )
        )

    return union_all(
        score_kpi(name, observations) for name, observations in kpis.items()
    )


def compute_wait_times(visit_times: DataFrame) -> DataFrame:
    """Return deduplicated waits from check-in to consultation, with `amount / base` in minutes.

    Excludes visits whose consultation time is missing, before check-in or at least a day after it.
    """
    is_plausible = (
        "checked_in_at <= seen_at AND seen_at < checked_in_at + INTERVAL 1 DAY"
    )
    valid_visits = visit_times.filter(is_plausible)
    return valid_visits.selectExpr(
        "visit_id",
        "hospital_branch",
        "date(checked_in_at) AS day",
        "timestampdiff(MILLISECOND, checked_in_at, seen_at) AS amount",
        "60 * 1000 AS base",
    ).distinct()


def compute_occupancy(bed_census: DataFrame) -> DataFrame:
    """Return occupied and in-service bed counts per ward and census day, including empty wards."""
    return build_daily_census(bed_census).selectExpr(
        "hospital_branch", "census_date AS day", "occupied AS amount", "beds AS base"
    )


def flag_readmissions(admissions: DataFrame) -> DataFrame:
    """Flag discharges followed by an admission to any branch within `READMISSION_WINDOW_DAYS`.

    Stays that overlap or share a boundary date merge into one hospital spell, so a transfer is
    neither a discharge nor a readmission. Discharges without a full follow-up window are excluded.
    """
    stays = admissions.filter("patient_id IS NOT NULL").selectExpr(
        "patient_id",
        "hospital_branch",
        "date(admitted_at) AS first_date",
        "greatest(admitted_at, discharged_at) AS last_seen",
        "NOT coalesce(discharged_at >= admitted_at, false) AS is_open",
    )
    stays = stays.selectExpr("*", "date(last_seen) AS last_date", "1 AS n")
    # Pre-aggregation limits the window and join inputs to one row per patient and day.
    stay_ends = stays.groupBy("patient_id", "last_date").agg(
        F.max(F.struct("last_seen", "is_open", "hospital_branch")).alias("ending")
    )
    next_start = F.lead("first_date").over(
        Window.partitionBy("patient_id").orderBy("first_date")
    )
    follow_up_end = stays.agg(F.max("first_date")).scalar()
    return (
        merge_periods(stays, "patient_id", max_gap_days=0)
        .withColumn("gap", F.datediff(next_start, "last_date"))
        .join(stay_ends, ["patient_id", "last_date"])
        .filter(F.datediff(follow_up_end, "last_date") >= READMISSION_WINDOW_DAYS)
        .filter("NOT ending.is_open")
        .selectExpr(
            "ending.hospital_branch",
            "last_date AS day",
            f"if(gap <= {READMISSION_WINDOW_DAYS}, 1, 0) AS amount",
            "1 AS base",
        )
    )


def get_valid_ratings(patient_ratings: DataFrame) -> DataFrame:
    """Return deduplicated, dated ratings from 1 to 5. Other scores indicate a declined question."""
    valid_ratings = patient_ratings.filter(
        "score BETWEEN 1 AND 5 AND rated_at IS NOT NULL"
    )
    return valid_ratings.selectExpr(
        "rating_id",
        "hospital_branch",
        "date(rated_at) AS day",
        "score AS amount",
        "1 AS base",
    ).distinct()
