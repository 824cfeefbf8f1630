"""Join a stream of bills to a stream of treatments, regardless of arrival order.

Without a watermark, Spark's stream-stream join would keep every row in the state store forever,
with all rows for a hot key (a catch-all treatment ID) in one partition. Instead, historical rows
are stored as Parquet and each micro-batch runs a regular batch join that can be salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.missing import is_present, or_null
from wardbook.functions.parsing import parse_date, parse_number
from wardbook.operators.frames import union_all
from wardbook.operators.joins import salted_lookup, tiled_join
from wardbook.sources.batches import BatchLog, TieredLog
from wardbook.streaming.base import StreamJob

MAX_DELAY_DAYS = 30
# Width of a time bucket (`period`) as a multiple of the max delay. Bucketing limits a hot key's
# rows to joining those close in time. Treatments near a bucket's end are replicated into the next.
_PERIOD_IN_DELAYS = 4

_MATCH_SCHEMA = (
    "treatment_id string, bill_id string, treatment_date date, bill_date date, delay_days int, "
    "cost double, amount double"
)


class BillMatchJob(StreamJob):
    """Matches each treatment to all of its bills dated 0 to `max_delay_days` days later."""

    def __init__(
        self,
        raw_bills: DataFrame,
        raw_treatments: DataFrame,
        folder: str,
        max_delay_days: int = MAX_DELAY_DAYS,
    ) -> None:
        self.max_delay_days = max_delay_days
        bills = raw_bills.withColumns(
            {"bill_id": or_null("bill_id"), "is_bill": F.lit(True)}
        )
        treatments = raw_treatments.selectExpr(
            "*", "string(NULL) AS bill_id", "false AS is_bill"
        )
        events = self._dated(bills, "bill_date", "amount").union(
            self._dated(treatments, "treatment_date", "cost")
        )
        super().__init__(events, folder)
        batch_log = BatchLog(self.spark, f"{folder}/arrivals", events.schema)
        self.arrivals = TieredLog(batch_log, order="period")
        self.pairs = BatchLog(self.spark, f"{folder}/pairs", _MATCH_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the matches completed by a row in this batch, so each is emitted exactly once."""
        self.arrivals.add(batch_id, batch_df)
        new_df = self.arrivals.batches.read([batch_id])
        if batch_id == 0:
            self.pairs.add(batch_id, self._pair(bills=new_df, treatments=new_df))
            return
        with self._held(self._earlier_partners(new_df, batch_id)) as history_df:
            matches = [
                self._pair(bills=new_df, treatments=new_df.union(history_df)),
                self._pair(bills=history_df, treatments=new_df),
            ]
            self.pairs.add(batch_id, union_all(matches))

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _dated(
        self, raw_df: DataFrame, date_column: str, price_column: str
    ) -> DataFrame:
        """Normalize rows that have a treatment ID and a valid date, and assign their `period`.

        Matching rows always fall in the same or adjacent periods.
        """
        event_date = parse_date.read(F.col(date_column))
        valid_df = raw_df.filter(
            is_present("treatment_id") & parse_date.accepts(F.col(date_column))
        )
        return valid_df.select(
            "is_bill",
            "treatment_id",
            "bill_id",
            event_date.alias("day"),
            parse_number(price_column).alias("price"),
        ).withColumn("period", self._period_of("day"))

    def _period_of(self, date_column: Column | str) -> Column:
        return F.floor(
            F.unix_date(date_column) / (_PERIOD_IN_DELAYS * (self.max_delay_days + 1))
        )

    def _earlier_partners(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Return historical rows that may match `new_df`. Filter pushdown skips other periods."""
        periods_df = new_df.selectExpr(
            "explode(sequence(period - 1, period + 1))"
        ).distinct()
        periods = [period for (period,) in periods_df.collect()]
        history_df = self.arrivals.read(before=batch_id).filter(
            F.col("period").isin(periods)
        )
        new_ids = new_df.select("treatment_id").distinct()
        return salted_lookup(history_df, new_ids, "treatment_id", "semi")

    def _pair(self, bills: DataFrame, treatments: DataFrame) -> DataFrame:
        bills = bills.filter("is_bill").selectExpr(
            "treatment_id", "period", "bill_id", "day AS bill_date", "price AS amount"
        )
        last_period = self._period_of(F.date_add("day", self.max_delay_days))
        treatments = (
            treatments.filter("NOT is_bill")
            .withColumn("period", F.explode(F.sequence("period", last_period)))
            .selectExpr(
                "treatment_id", "period", "day AS treatment_date", "price AS cost"
            )
        )
        return (
            tiled_join(bills, treatments, ["treatment_id", "period"])
            .withColumn("delay_days", F.datediff("bill_date", "treatment_date"))
            .filter(f"delay_days BETWEEN 0 AND {self.max_delay_days}")
        )
