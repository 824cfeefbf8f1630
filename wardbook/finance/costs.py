"""Treatment cost analysis. Uses raw rows so that imputed values do not distort the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.missing import or_null, replace_missing_with_null
from wardbook.functions.parsing import parse_number
from wardbook.functions.text import strip_upper
from wardbook.operators.distributions import box_plot, quartile_fences
from wardbook.operators.frames import filter_not_null, union_with_label
from wardbook.operators.joins import salted_lookup
from wardbook.operators.quantiles import MONEY_RESOLUTIONS, value_counts
from wardbook.plans.labels import UNKNOWN
from wardbook.sources.storage import materialize

# A bill matches a cost if they differ by less than half a cent.
MATCH_TOLERANCE = 0.005


def _parse_recorded_costs(raw_treatments: DataFrame) -> DataFrame:
    treatment_type = F.coalesce(
        strip_upper(or_null("treatment_type")), F.lit(UNKNOWN.upper())
    )
    return raw_treatments.filter(parse_number.accepts(F.col("cost"))).select(
        or_null("treatment_id").alias("treatment_id"),
        treatment_type.alias("treatment_type"),
        parse_number.read(F.col("cost")).alias("cost"),
    )


def _count_costs_by_type(raw_treatments: DataFrame) -> DataFrame:
    return materialize(
        value_counts(_parse_recorded_costs(raw_treatments), "cost", ["treatment_type"])
    )


def compute_cost_statistics(raw_treatments: DataFrame) -> DataFrame:
    """Compute the mean cost and box plot statistics for each treatment type."""
    return box_plot(
        _count_costs_by_type(raw_treatments), "treatment_type", MONEY_RESOLUTIONS
    )


def find_cost_outliers(raw_treatments: DataFrame) -> DataFrame:
    """Return treatments with costs outside their type's IQR fences, with `side` and type median."""
    fences = materialize(
        quartile_fences(
            _count_costs_by_type(raw_treatments), "treatment_type", MONEY_RESOLUTIONS
        )
    )
    return (
        salted_lookup(
            _parse_recorded_costs(raw_treatments), fences, "treatment_type", "inner"
        )
        .filter("cost NOT BETWEEN fence_lo AND fence_hi")
        .selectExpr(
            "treatment_id",
            "treatment_type",
            "cost",
            "if(cost < fence_lo, 'low', 'high') AS side",
            "median AS type_median",
        )
    )


def reconcile(raw_bills: DataFrame, raw_treatments: DataFrame) -> DataFrame:
    """Reconcile costs against billed amounts by treatment ID and classify the `outcome`.

    Duplicate rows are counted once.
    """

    def extract_prices(df: DataFrame, price_col: str) -> DataFrame:
        deduplicated = filter_not_null(
            replace_missing_with_null(df), "treatment_id"
        ).distinct()
        return deduplicated.select(
            "treatment_id", parse_number(price_col).alias("price")
        )

    prices_by_side = {
        "treatment": extract_prices(raw_treatments, "cost"),
        "bill": extract_prices(raw_bills, "amount"),
    }
    totals = (
        union_with_label(prices_by_side, "side")
        .groupBy("treatment_id")
        .agg(
            F.expr("count_if(side = 'treatment') AS num_treatments"),
            F.expr("count_if(side = 'bill') AS num_bills"),
            F.expr("sum(price) FILTER (WHERE side = 'treatment') AS cost"),
            F.expr("sum(price) FILTER (WHERE side = 'bill') AS billed"),
            F.expr("bool_or(price IS NULL) AS lacks_price"),
        )
    )
    outcome_sql = f"""
        CASE WHEN num_bills = 0 THEN 'unbilled'
             WHEN num_treatments = 0 THEN 'no_treatment'
             WHEN lacks_price THEN 'unpriced'
             WHEN abs(billed - cost) < {MATCH_TOLERANCE} THEN 'matched'
             WHEN billed > cost THEN 'overbilled'
             ELSE 'underbilled' END"""
    return totals.withColumn("outcome", F.expr(outcome_sql)).drop("lacks_price")
