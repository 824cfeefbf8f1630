"""Monthly and daily streaming aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.dates import month_of
from wardbook.functions.missing import count_missing
from wardbook.plans.labels import PAID, payment_is
from wardbook.plans.recipes import CLEANING_CONFIGS
from wardbook.schemas import SOURCE_COLUMNS
from wardbook.streaming.base import SummaryJob

LATE_AFTER_HOURS = 24


def aggregate_monthly_revenue(raw_bills: DataFrame) -> DataFrame:
    """Return monthly counts and billed and collected totals for bills with all required fields.

    Missing amounts are counted in `unpriced_bills` rather than imputed, because later bills would
    change the median.
    """
    cleaning_config = CLEANING_CONFIGS["billing"]
    for column in cleaning_config.unfilled:
        raw_bills = raw_bills.filter(cleaning_config.has_value(column))
    bills = raw_bills.select(
        month_of(cleaning_config.converted("bill_date")).alias("month"),
        cleaning_config.converted("amount").alias("amount"),
        payment_is(PAID).alias("is_paid"),
    )
    return bills.groupBy("month").agg(
        F.expr("count(*) AS num_bills"),
        F.expr("count_if(amount IS NULL) AS unpriced_bills"),
        F.expr("coalesce(sum(amount), 0) AS billed"),
        F.expr("coalesce(sum(if(is_paid, amount, 0)), 0) AS collected"),
    )


class FeedQualityJob(SummaryJob):
    """Tracks the billing feed's volume, deletions, late updates and missing values by change date.

    Redelivered updates are deduplicated however late they arrive, so every update stays in state
    with its first-seen batch time. Deduplicating with an aggregation collapses repeatedly resent
    updates before the shuffle. Each batch adds its new updates to the stored daily metrics.
    """

    output_mode = "update"

    def __init__(self, updates: DataFrame, folder: str) -> None:
        missing_count = F.when(F.col("is_deleted"), 0).otherwise(
            count_missing(SOURCE_COLUMNS["billing"])
        )
        flagged_updates = updates.withColumn("missing", missing_count).selectExpr(
            "update_id",
            "date(changed_at) AS change_date",
            "is_deleted",
            f"received_at > changed_at + INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late",
            "missing",
        )
        grouped_updates = flagged_updates.withColumn(
            "batch_time", F.current_timestamp()
        ).groupBy(flagged_updates.columns)
        deduped_updates = grouped_updates.agg(
            F.expr("min(batch_time) = max(batch_time) AS is_new")
        )
        super().__init__(deduped_updates, folder, self._tally(deduped_updates).schema)

    def summarize(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        daily_metrics = self.versions.read_last(before=batch_id).union(
            self._tally(batch_df)
        )
        date_column, *metric_columns = daily_metrics.columns
        return daily_metrics.groupBy(date_column).agg(
            *(F.sum(name).alias(name) for name in metric_columns)
        )

    def _tally(self, updates: DataFrame) -> DataFrame:
        updates_by_day = updates.filter("is_new").groupBy("change_date")
        return updates_by_day.agg(
            F.expr("count(*) AS num_updates"),
            F.expr("count_if(is_deleted) AS deletions"),
            F.expr("count_if(is_late) AS late_updates"),
            F.expr("sum(missing) AS missing_cells"),
            F.expr("count_if(missing > 0) AS incomplete_updates"),
        )
