"""Bills and totals maintained incrementally from the billing change data capture (CDC) feed.

The feed delivers full bill records, which may be late, out of order or duplicated. The current
version of a bill is the update with the latest `changed_at`, with ties broken by the highest
`update_id`. Deleted bills are kept as tombstones so that a late-arriving older update cannot
reinsert them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.dates import month_of
from wardbook.functions.missing import (
    is_missing,
    is_present,
    or_null,
    replace_missing_with_null,
)
from wardbook.functions.parsing import parse_date, parse_number
from wardbook.functions.text import strip_upper
from wardbook.operators.frames import filter_not_null, union_all
from wardbook.operators.ranking import first_per_key
from wardbook.operators.sequences import runs_of_equal_state
from wardbook.plans.labels import UNKNOWN
from wardbook.schemas import RAW_SCHEMAS, SOURCE_COLUMNS
from wardbook.sources.batches import INITIAL_BATCH, BatchLog, KeyedTable

BILL_COLUMNS = SOURCE_COLUMNS["billing"]
_VERSION_COLUMNS = ("changed_at", "update_id")
_STORED_SCHEMA = f"{RAW_SCHEMAS['billing']}, update_id bigint, changed_at timestamp_ntz, is_deleted boolean"


class BillLedger:
    """A file-backed table of raw bills, updated by merging numbered batches of changes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, f"{path}/bills", "bill_id", _STORED_SCHEMA)
        self.set_aside = BatchLog(
            spark, f"{path}/without_bill_id", RAW_SCHEMAS["billing_updates"]
        )

    def initialize(self, raw_bills: DataFrame) -> None:
        """Write the initial snapshot that the change feed is applied to."""
        self.table.initialize(
            replace_missing_with_null(raw_bills).selectExpr(
                "*",
                "bigint(NULL) AS update_id",
                "cast(NULL AS timestamp_ntz) AS changed_at",
                "false AS is_deleted",
            )
        )

    def merge(self, batch_id: int, updates: DataFrame) -> None:
        """Apply upserts and deletes, ignoring updates that are no newer than the stored version."""
        self.set_aside.add(batch_id, updates.filter(is_missing("bill_id")))
        incoming = replace_missing_with_null(
            updates.filter(is_present("bill_id")), BILL_COLUMNS
        )
        # Any update supersedes an initial snapshot row; Parquet statistics let the scan skip those.
        existing = self.table.read(before=batch_id, keys=incoming).filter(
            "update_id IS NOT NULL"
        )
        candidates = [
            incoming.selectExpr("*", "false AS is_stored"),
            existing.selectExpr("bill_id", *_VERSION_COLUMNS, "true AS is_stored"),
        ]
        latest = first_per_key(
            union_all(candidates),
            "bill_id",
            [*_VERSION_COLUMNS, "is_stored"],
            last=True,
        )
        self.table.replace(batch_id, latest.filter("NOT is_stored"))

    def bills(self) -> DataFrame:
        """Return the current bills with their last applied `update_id` (null if never updated)."""
        return _drop_deleted(self.table.read())

    def changes(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows that a merged batch added, and the rows that it deleted or replaced."""
        if batch_id == INITIAL_BATCH:
            initial_bills = _drop_deleted(self.table.snapshots.read([batch_id]))
            return initial_bills, initial_bills.limit(0)
        changed = self.table.changes.read([batch_id])
        return _drop_deleted(changed), _drop_deleted(
            self.table.read(before=batch_id, keys=changed)
        )


def _drop_deleted(df: DataFrame) -> DataFrame:
    return df.filter("NOT is_deleted").select(*BILL_COLUMNS, "update_id")


class RunningTotals:
    """Persisted bill counts and sums per group, updated incrementally from each ledger batch.

    `classify` adds the string columns in `group_cols` to the bills. Bills with a null in any of
    them are excluded. Sums are stored separately per order of magnitude, so correcting an extreme
    mistyped amount leaves no residual floating-point error.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_cols: Sequence[str],
        classify: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.groups = list(group_cols)
        self.classify = classify
        group_ddl = "".join(f"{name} string, " for name in group_cols)
        self.versions = BatchLog(
            spark, path, f"{group_ddl}magnitude bigint, num_bills bigint, billed double"
        )

    def follow(self, ledger: BillLedger, batch_id: int) -> None:
        """Update and persist the totals for a batch that the ledger has already merged."""
        added, removed = ledger.changes(batch_id)
        previous_totals = self.versions.read_last(before=batch_id)
        entries = union_all(
            [previous_totals, self._entries(added, 1), self._entries(removed, -1)]
        )
        self.versions.add(
            batch_id, self._add_up(entries, "magnitude").filter("num_bills > 0")
        )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return `num_bills` and `billed` per group as of `batch_id` (default: latest batch)."""
        totals = (
            self.versions.read_last()
            if batch_id is None
            else self.versions.read([batch_id])
        )
        return self._add_up(filter_not_null(totals, self.groups))

    def _entries(self, bills: DataFrame, sign: int) -> DataFrame:
        parsed_bills = self.classify(bills).withColumn("amount", parse_number("amount"))
        return parsed_bills.selectExpr(
            *self.groups,
            "floor(log10(abs(amount))) AS magnitude",
            f"{sign}L AS num_bills",
            f"{sign} * coalesce(amount, 0) AS billed",
        )

    def _add_up(self, entries: DataFrame, *extra_group_cols: str) -> DataFrame:
        return entries.groupBy(*self.groups, *extra_group_cols).agg(
            F.sum("num_bills").alias("num_bills"), F.sum("billed").alias("billed")
        )


def monthly_totals(spark: SparkSession, path: str) -> RunningTotals:
    """Create running totals grouped by the month of the bill date."""

    def add_month(bills: DataFrame) -> DataFrame:
        return bills.withColumn("month", month_of(parse_date("bill_date")))

    return RunningTotals(spark, path, ["month"], add_month)


def create_payment_totals(spark: SparkSession, path: str) -> RunningTotals:
    """Create running totals grouped by payment method and status, both trimmed and uppercased."""
    group_cols = ["payment_method", "payment_status"]

    def normalize_group_cols(bills: DataFrame) -> DataFrame:
        return bills.withColumns({name: strip_upper(name) for name in group_cols})

    return RunningTotals(spark, path, group_cols, normalize_group_cols)


def split_by_arrival_time(updates: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split a backlog of updates into batches covering equal intervals of arrival time."""
    arrival_ts = F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    )
    min_ts, max_ts = updates.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    if min_ts is None:
        return
    interval_seconds = (max_ts - min_ts) // num_batches + 1
    for start in range(
        min_ts, min_ts + num_batches * interval_seconds, interval_seconds
    ):
        yield updates.filter(arrival_ts.between(start, start + interval_seconds - 1))


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 payment status history for each bill, with periods numbered from 1."""
    state = F.when(F.col("is_deleted"), "DELETED").otherwise(
        F.coalesce(strip_upper(or_null("payment_status")), F.lit(UNKNOWN.upper()))
    )
    changes = (
        updates.filter(is_present("bill_id"))
        .select("bill_id", *_VERSION_COLUMNS, state.alias("bill_state"))
        .distinct()
    )
    epoch_hour = F.unix_date(F.col("changed_at").cast("date")) * 24 + F.hour(
        "changed_at"
    )
    return runs_of_equal_state(
        changes, "bill_id", epoch_hour, *_VERSION_COLUMNS, "bill_state"
    ).selectExpr(
        "bill_id",
        "int(run_number) AS period_number",
        "bill_state",
        "starts_at AS valid_from",
        "ends_at AS valid_to",
        "ends_at IS NULL AS is_current",
        "num_events AS num_updates",
    )
