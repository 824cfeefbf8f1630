"""Predict treatment costs from group medians, which impute missing costs better than a global one.

The median minimizes absolute error and is robust to a long right tail. All medians are exact and
stay in DataFrames, so there is no limit on the cardinality of types and descriptions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.missing import or_null
from wardbook.functions.parsing import parse_date, parse_number
from wardbook.functions.text import strip_lower
from wardbook.operators.joins import salted_lookup
from wardbook.operators.quantiles import (
    MONEY_RESOLUTIONS,
    percentiles_of_counts,
    value_counts,
)
from wardbook.parallel import map_in_parallel
from wardbook.sources.storage import materialize, materialize_with_metrics

_VARIANT_KEY = ["kind", "description"]
# Maps each median column to its grouping keys.
_LEVELS = {
    "overall": [],
    "of_kind": ["kind"],
    "of_variant": _VARIANT_KEY,
    "of_half": [*_VARIANT_KEY, "half"],
}
# Use descriptions only if they reduce held-out error by more than this many standard errors.
_SIGNIFICANCE_THRESHOLD = 2


def predict_costs(raw_treatments: DataFrame, cutoff: date) -> DataFrame:
    """Train on positive costs dated before `cutoff` and predict a cost for all remaining rows.

    The baseline is the median for the treatment type, or the global median if the type is null or
    unseen. The median by type and description replaces it where it cross-validates better.
    """
    treatments = raw_treatments.select(
        or_null("treatment_id").alias("treatment_id"),
        parse_date("treatment_date").alias("treatment_date"),
        parse_number("cost").alias("cost"),
        strip_lower(or_null("treatment_type")).alias("kind"),
        strip_lower(or_null("description")).alias("description"),
    )
    is_training = (F.col("cost") > 0) & (F.col("treatment_date") < cutoff)
    fold = F.hash("treatment_id", "treatment_date") < 0
    training = treatments.filter(is_training).withColumn("half", fold)
    counts = materialize(value_counts(training, "cost", _LEVELS["of_half"]))
    medians = map_in_parallel(
        treatments.sparkSession, _LEVELS, lambda level: _compute_medians(counts, level)
    )

    def with_baseline_cost(df: DataFrame) -> DataFrame:
        baseline = F.coalesce("of_kind", medians["overall"].scalar())
        return salted_lookup(df, medians["of_kind"], "kind").withColumn(
            "usual", baseline
        )

    predictive_variants = _select_predictive_variants(
        with_baseline_cost(counts), medians["of_half"]
    )
    variant_medians = salted_lookup(
        medians["of_variant"],
        predictive_variants,
        _VARIANT_KEY,
        "semi",
        match_nulls=True,
    )
    to_score = treatments.filter(~F.equal_null(is_training, F.lit(True)))
    scored = salted_lookup(
        with_baseline_cost(to_score), variant_medians, _VARIANT_KEY, match_nulls=True
    )
    prediction = F.coalesce("of_variant", "usual").alias("predicted_cost")
    return scored.select("treatment_id", "treatment_date", "cost", prediction)


def _compute_medians(counts: DataFrame, level: str) -> DataFrame:
    group_cols = _LEVELS[level]
    level_counts = counts.groupBy(*group_cols, "value").agg(F.sum("n").alias("n"))
    medians = percentiles_of_counts(level_counts, [50], group_cols, MONEY_RESOLUTIONS)
    return materialize(medians.select(*group_cols, F.col("percentile").alias(level)))


def _select_predictive_variants(
    counts: DataFrame, fold_medians: DataFrame
) -> DataFrame:
    """Select the variants whose median beats the `usual` baseline in two-fold cross-validation.

    Returns no rows unless the overall gain is significant, since some variants improve by chance.
    """
    out_of_fold_medians = fold_medians.withColumn("half", ~F.col("half"))
    validation = salted_lookup(
        counts, out_of_fold_medians, _LEVELS["of_half"], "inner", match_nulls=True
    )
    gain_sql = "n * (abs(value - usual) - abs(value - of_half))"
    gains, metrics = materialize_with_metrics(
        validation.groupBy(_VARIANT_KEY).agg(
            F.expr(f"sum({gain_sql}) AS gain"),
            F.expr(f"sum(pow({gain_sql}, 2) / n) AS variance"),
        ),
        is_clear=f"coalesce(sum(gain) > {_SIGNIFICANCE_THRESHOLD} * sqrt(sum(variance)), false)",
    )
    return gains.filter(F.lit(metrics["is_clear"]) & (F.round("gain", 6) > 0))
