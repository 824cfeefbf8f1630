"""Test persisted bills and totals with late-arriving, duplicate and rebatched updates."""

import pytest

from tests.made_up import row, update
from tests.support import assert_rows_equal
from wardbook.finance.ledger import BillLedger, monthly_totals
from wardbook.finance.queries import billing_upsert, incremental_monthly_revenue
from wardbook.schemas import RAW_SCHEMAS
from wardbook.sources.batches import INITIAL_BATCH


class LedgerHarness:
    """Test harness that keeps a ledger and its monthly totals in sync."""

    def __init__(self, spark, folder, bills):
        self.spark = spark
        self.ledger = BillLedger(spark, str(folder))
        self.totals = monthly_totals(spark, str(folder / "totals"))
        self.ledger.initialize(spark.createDataFrame(bills, RAW_SCHEMAS["billing"]))
        self.totals.follow(self.ledger, INITIAL_BATCH)

    def merge(self, batch_id, *updates):
        batch = self.spark.createDataFrame(updates, RAW_SCHEMAS["billing_updates"])
        self.ledger.merge(batch_id, batch)
        self.totals.follow(self.ledger, batch_id)

    def bills(self):
        return self.ledger.bills().select("bill_id", "amount", "update_id")


def test_only_newer_update_restores_deleted_bill(spark, tmp_path):
    harness = LedgerHarness(spark, tmp_path, [row("billing")] * 2)
    harness.merge(0, update(2, hour=5, is_deleted=True))
    harness.merge(1, update(1, hour=5, amount="7"), update(9, hour=4, amount="8"))
    assert_rows_equal(harness.bills(), [])
    assert_rows_equal(harness.totals.read(), [])
    harness.merge(2, update(3, hour=5, amount="NA", bill_date="2024-2-1"))
    assert_rows_equal(harness.bills(), [("B1", None, 3)])
    assert_rows_equal(harness.totals.read(), [("2024-02", 1, 0.0)])


def test_batch_replay_is_idempotent_with_same_or_new_batch_id(spark, tmp_path):
    harness = LedgerHarness(
        spark, tmp_path, [row("billing"), row("billing", bill_id="")]
    )
    for batch_id in (0, 0, 1):
        harness.merge(
            batch_id, update(1, hour=1, amount="5"), update(2, hour=1, bill_id="NULL")
        )
        assert_rows_equal(harness.bills(), [("B1", "5", 1), (None, "100", None)])
        assert_rows_equal(harness.totals.read(), [("2024-01", 2, 105.0)])
    assert_rows_equal(harness.ledger.set_aside.read([0]).select("update_id"), [(2,)])


def test_correcting_large_amount_leaves_no_rounding_error(spark, tmp_path):
    bills = [row("billing", amount="1e20"), row("billing", bill_id="B2", amount="0.25")]
    harness = LedgerHarness(spark, tmp_path, bills)
    harness.merge(0, update(1, hour=1, amount="120"))
    assert harness.totals.read().first().billed == 120.25
