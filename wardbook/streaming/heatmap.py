"""Streaming appointment counts by specialization, weekday and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.dates import hour_of, weekday_of
from wardbook.operators.cleaning import clean
from wardbook.plans.facts import doctor_specializations, sum_per_specialization
from wardbook.plans.recipes import CLEANING_CONFIGS
from wardbook.sources.batches import BatchLog
from wardbook.sources.storage import materialize
from wardbook.streaming.base import StreamJob

_TIME_SLOT_COLUMNS = ["day_of_week", "hour"]
_HEATMAP_SCHEMA = (
    "specialization string, day_of_week string, hour int, num_appointments bigint"
)


class SpecializationHeatmapJob(StreamJob):
    """Adds each batch's counts to the stored heatmap. `doctors` is a static, cleaned table.

    Each batch is pre-aggregated by doctor before the join. Spark does not split skewed joins in a
    stateful stream, so a direct join would send all rows of a hot key (a duty roster) to one task.
    """

    def __init__(
        self, raw_appointments: DataFrame, doctors: DataFrame, folder: str
    ) -> None:
        appointments = clean(raw_appointments, CLEANING_CONFIGS["appointments"]).select(
            "doctor_id",
            weekday_of("appointment_date").alias("day_of_week"),
            hour_of("appointment_time").alias("hour"),
        )
        super().__init__(appointments, folder)
        self.specializations = materialize(doctor_specializations(doctors))
        self.versions = BatchLog(self.spark, f"{folder}/heatmap", _HEATMAP_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        doctor_counts = batch_df.groupBy("doctor_id", *_TIME_SLOT_COLUMNS).agg(
            F.count("*").alias("num_appointments")
        )
        heatmap = (
            sum_per_specialization(
                doctor_counts, self.specializations, _TIME_SLOT_COLUMNS
            )
            .unionByName(self.versions.read_last(before=batch_id))
            .groupBy("specialization", *_TIME_SLOT_COLUMNS)
            .agg(F.sum("num_appointments").alias("num_appointments"))
        )
        self.versions.add(batch_id, heatmap)

    def result(self) -> DataFrame:
        return self.versions.read_last()
