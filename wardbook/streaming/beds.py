"""Streaming alerts for periods in which a ward's bed occupancy exceeded its target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.care.beds import (
    find_days_above_target,
    build_daily_census,
    is_valid_reading,
    merge_adjacent_periods,
)
from wardbook.operators.frames import union_all
from wardbook.sources.batches import BatchLog, KeyedTable
from wardbook.streaming.base import StreamJob

TARGET_OCCUPANCY_PERCENT = 85

_PERIOD_SCHEMA = "first_date date, last_date date, peak_occupancy double"


def _build_ward_month_key(date_column: str) -> Column:
    return F.concat_ws("/", "ward_id", F.trunc(date_column, "month"))


class BedAlertJob(StreamJob):
    """Tracks periods of consecutive days on which a ward exceeded its target occupancy.

    A late reading can extend, merge, split or remove a period. Each batch rewrites only the
    ward-months it has readings for. Stored periods include their monthly segments, so a ward's
    periods can be rebuilt without reading the daily census for its other months.
    """

    def __init__(
        self,
        readings: DataFrame,
        folder: str,
        target_percent: int = TARGET_OCCUPANCY_PERCENT,
    ) -> None:
        super().__init__(readings, folder)
        self.target_percent = target_percent
        self.set_aside = BatchLog(self.spark, f"{folder}/unusable", readings.schema)
        census_schema = self._usable(readings).schema
        self.days = KeyedTable(
            self.spark, f"{folder}/days", "ward_month", census_schema
        )
        alert_schema = (
            f"ward_id bigint, {_PERIOD_SCHEMA}, parts array<struct<{_PERIOD_SCHEMA}>>"
        )
        self.runs = KeyedTable(self.spark, f"{folder}/runs", "ward_id", alert_schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.set_aside.add(batch_id, batch_df.filter(~is_valid_reading()))
        with self._held(self._usable(batch_df)) as readings:
            existing_census = self.days.read(before=batch_id, keys=readings)
            self.days.replace(
                batch_id, build_daily_census(existing_census.unionByName(readings))
            )

        updated_census = self.days.changes.read([batch_id])
        ward_month = _build_ward_month_key("first_date")
        days_above_target = find_days_above_target(
            updated_census, self.target_percent
        ).withColumn("ward_month", ward_month)
        unchanged_segments = (
            self.runs.read(before=batch_id, keys=updated_census)
            .select("ward_id", F.inline("parts"))
            .withColumn("ward_month", ward_month)
            .join(updated_census.select("ward_month").distinct(), "ward_month", "anti")
        )
        segments = unchanged_segments.unionByName(
            merge_adjacent_periods(days_above_target, "ward_id", "ward_month").drop(
                "parts"
            )
        )
        # A tombstone row per ward overwrites its old periods even when it has none left.
        tombstones = updated_census.select("ward_id").distinct()
        self.runs.replace(
            batch_id,
            union_all([merge_adjacent_periods(segments, "ward_id"), tombstones]),
        )

    def result(self) -> DataFrame:
        periods = self.runs.read().filter("first_date IS NOT NULL")
        num_days = "datediff(last_date, first_date) + 1 AS num_days"
        return periods.selectExpr(
            "ward_id", "first_date", "last_date", num_days, "peak_occupancy"
        )

    def _usable(self, readings: DataFrame) -> DataFrame:
        valid_readings = readings.filter(is_valid_reading()).drop("hospital_branch")
        return valid_readings.withColumn(
            "ward_month", _build_ward_month_key("census_date")
        )
