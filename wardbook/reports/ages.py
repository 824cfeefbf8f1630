"""Standard reports on patient age, plus two summaries of the age vs. amount scatter plot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.dates import plausible_age
from wardbook.functions.text import recode
from wardbook.operators import weighted
from wardbook.operators.distributions import box_plot
from wardbook.operators.frames import filter_not_null
from wardbook.operators.quantiles import LOW_CARDINALITY_RESOLUTIONS, value_counts
from wardbook.operators.ranking import first_per_key, money_desc
from wardbook.plans import wide
from wardbook.plans.labels import GENDER_CAPTIONS
from wardbook.schemas import Dataset
from wardbook.sources.storage import materialize

# Number of top specializations by revenue to include in the scatter plot.
MAX_SCATTER_SPECIALIZATIONS = 6


def _get_top_specializations(totals: DataFrame) -> DataFrame:
    ranked = totals.orderBy(money_desc("total"), "specialization")
    return ranked.limit(MAX_SCATTER_SPECIALIZATIONS).drop("total")


def _get_top_specialization_points(
    tables: Dataset, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Return scatter points weighted by `copies`, and each top specialization's `population`."""
    points = materialize(wide.age_amount_points(tables, as_of))
    totals = points.groupBy("specialization").agg(
        F.expr("sum(amount * copies) AS total"), F.expr("sum(copies) AS population")
    )
    top_specializations = F.broadcast(_get_top_specializations(totals))
    return (
        points.join(top_specializations, "specialization").drop("population"),
        top_specializations,
    )


def age_vs_billing(tables: Dataset, as_of: date) -> DataFrame:
    """Return the age and amount of every wide-table row in the top specializations by revenue."""
    points, _ = _get_top_specialization_points(tables, as_of)
    return weighted.explode_copies(weighted.repartition_copies(points))


def age_vs_billing_sample(
    tables: Dataset, as_of: date, sample_size: int, seed: int
) -> DataFrame:
    """Sample `age_vs_billing` uniformly per specialization and include the `population` size."""
    points, top_specializations = _get_top_specialization_points(tables, as_of)
    sample = weighted.sample_per_group(points, "specialization", sample_size, seed)
    return sample.join(top_specializations, "specialization")


def age_amount_trend(tables: Dataset, as_of: date) -> DataFrame:
    """Fit a least-squares regression line for each specialization in `age_vs_billing`."""
    points = wide.age_amount_points(tables, as_of)
    return _get_top_specializations(
        weighted.fit_linear_regressions(points, "specialization", x="age", y="amount")
    )


def age_by_gender(bills: DataFrame, patients: DataFrame, as_of: date) -> DataFrame:
    """Compute box plot statistics for the ages of billed patients with gender code M or F.

    Patients are deduplicated by ID. Conflicts are resolved by lowest age, then F before M.
    """
    demographics = patients.select(
        "patient_id",
        plausible_age("date_of_birth", as_of).alias("age"),
        recode("gender", GENDER_CAPTIONS).alias("gender"),
    )
    columns = ["age", "gender"]
    demographics = first_per_key(
        filter_not_null(demographics, columns), "patient_id", columns
    )
    billed = demographics.join(bills.select("patient_id").distinct(), "patient_id")
    return box_plot(
        value_counts(billed, "age", ["gender"]), "gender", LOW_CARDINALITY_RESOLUTIONS
    ).drop("mean")
