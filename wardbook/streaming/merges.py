"""Streaming jobs that upsert state into keyed tables, as new rows can change earlier results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardbook.finance.ledger import BillLedger, create_payment_totals
from wardbook.operators.cleaning import clean
from wardbook.operators.sequences import merge_periods
from wardbook.plans.labels import COMPLETED, status_is
from wardbook.plans.recipes import CLEANING_CONFIGS
from wardbook.sources.batches import KeyedTable
from wardbook.streaming.base import StreamJob

EPISODE_GAP_DAYS = 30


class PaymentStatusJob(StreamJob):
    """Maintains bill totals by payment method and status as updates move bills between groups."""

    def __init__(self, updates: DataFrame, folder: str) -> None:
        super().__init__(updates, folder)
        self.ledger = BillLedger(self.spark, folder)
        self.totals = create_payment_totals(self.spark, f"{folder}/totals")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._held(batch_df) as updates:
            self.ledger.merge(batch_id, updates)
        self.totals.follow(self.ledger, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class CareEpisodeJob(StreamJob):
    """Sessionizes each patient's completed appointments into care episodes using `max_gap_days`.

    Each batch rewrites episodes only for the patients it contains. A late appointment can extend an
    episode or merge two. This only needs episode boundaries, so individual visits are not stored.
    """

    def __init__(
        self,
        raw_appointments: DataFrame,
        folder: str,
        max_gap_days: int = EPISODE_GAP_DAYS,
    ) -> None:
        completed = clean(raw_appointments, CLEANING_CONFIGS["appointments"]).filter(
            status_is(COMPLETED)
        )
        visits = completed.selectExpr(
            "patient_id",
            "appointment_date AS first_date",
            "appointment_date AS last_date",
            "1L AS n",
        )
        super().__init__(visits, folder)
        self.max_gap_days = max_gap_days
        self.episodes = KeyedTable(
            self.spark, f"{folder}/episodes", "patient_id", visits.schema
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._held(batch_df) as visits:
            existing_episodes = self.episodes.read(before=batch_id, keys=visits)
            merged_episodes = merge_periods(
                existing_episodes.unionByName(visits), "patient_id", self.max_gap_days
            )
            self.episodes.replace(batch_id, merged_episodes)

    def result(self) -> DataFrame:
        return self.episodes.read().withColumnRenamed("n", "num_appointments")
