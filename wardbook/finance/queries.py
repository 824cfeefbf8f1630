"""Finance queries over a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardbook.finance import costs, revenue
from wardbook.finance.ledger import (
    BillLedger,
    split_by_arrival_time,
    monthly_totals,
    build_status_history,
)
from wardbook.plans.facts import attributed_bills
from wardbook.plans.inputs import load_reporting_dataset, load_reporting_table
from wardbook.schemas import REPORTING_DATE
from wardbook.sources.batches import INITIAL_BATCH
from wardbook.sources.storage import create_scratch_folder
from wardbook.sources.tables import read_raw


def revenue_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much double counting in the wide table overstates monthly revenue."""
    return revenue.compute_overstatement(load_reporting_dataset(spark, data_dir))


def top_doctors_per_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 doctors in each specialization by amount billed for their treatments."""
    bills = attributed_bills(load_reporting_dataset(spark, data_dir))
    return revenue.rank_doctors_by_revenue(bills)


def branch_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up billed and collected amounts by branch, specialization and month, with subtotals."""
    return revenue.build_branch_rollup(
        attributed_bills(load_reporting_dataset(spark, data_dir))
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarize outstanding receivables by insurer and aging bucket."""
    bills = load_reporting_table(spark, data_dir, "billing")
    return revenue.compute_receivables_aging(
        bills, load_reporting_table(spark, data_dir, "patients"), as_of
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily billing series without gaps, with trailing-week and month-to-date totals."""
    return revenue.build_daily_series(load_reporting_table(spark, data_dir, "billing"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of bill amounts by payment method and month."""
    return revenue.estimate_amount_percentiles(
        load_reporting_table(spark, data_dir, "billing")
    )


def bill_treatment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bills against costs to identify unbilled, overbilled and underbilled treatments."""
    bills = read_raw(spark, data_dir, "billing")
    return costs.reconcile(bills, read_raw(spark, data_dir, "treatments"))


def treatment_cost_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost statistics by treatment type: mean, exact quartiles, whiskers and outliers."""
    return costs.compute_cost_statistics(read_raw(spark, data_dir, "treatments"))


def treatment_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List treatments that need review because their cost is an outlier for their type."""
    return costs.find_cost_outliers(read_raw(spark, data_dir, "treatments"))


def bill_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment status history, with validity periods, of each bill in the change feed."""
    return build_status_history(read_raw(spark, data_dir, "billing_updates"))


def billing_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Load the initial bills, merge the change feed in batches and return the current bills."""
    ledger = BillLedger(spark, create_scratch_folder(spark, "ledger"))
    ledger.initialize(read_raw(spark, data_dir, "billing"))
    batches = split_by_arrival_time(
        read_raw(spark, data_dir, "billing_updates"), num_batches
    )
    for batch_id, updates in enumerate(batches):
        ledger.merge(batch_id, updates)
    return ledger.bills()


def incremental_monthly_revenue(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Update monthly totals incrementally from the change feed; return initial and final totals."""
    ledger_dir = create_scratch_folder(spark, "ledger")
    ledger = BillLedger(spark, ledger_dir)
    totals = monthly_totals(spark, f"{ledger_dir}/monthly_totals")
    ledger.initialize(read_raw(spark, data_dir, "billing"))
    totals.follow(ledger, INITIAL_BATCH)
    batches = split_by_arrival_time(
        read_raw(spark, data_dir, "billing_updates"), num_batches
    )
    for batch_id, updates in enumerate(batches):
        ledger.merge(batch_id, updates)
        totals.follow(ledger, batch_id)
    initial_totals = totals.read(INITIAL_BATCH).toDF(
        "month", "initial_bills", "initial_billed"
    )
    return initial_totals.join(totals.read(), "month", "full").fillna(0)
