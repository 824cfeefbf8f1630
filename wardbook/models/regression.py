"""Binary classification from high-cardinality categorical features and coarse numeric features.

Categorical features are target-encoded with an aggregation and a join, so no category is collected
to the driver or dropped. A logistic regression then combines the encoded and numeric features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.joins import salted_lookup
from wardbook.sources.storage import materialize, materialize_with_metrics

# Row count at which a category's own rate has the same weight as the global rate.
_PRIOR_ROWS = 30
# L2 regularization strength, relative to the loss summed over all rows.
_RIDGE = 8.0
# Newton's method converges quadratically, so the error after a step this small is negligible.
_TOLERANCE = 1e-3
# Round away floating-point noise from summation order so results are reproducible.
_COEFFICIENT_DECIMALS = 5
# Number of probability bins used to approximate AUC when comparing models.
_AUC_BINS = 2000


@dataclass(frozen=True)
class Features:
    """Feature columns: categorical `labels`, most predictive first, and numeric `numbers`.

    Null numeric values and null or unseen categories add no signal to a score.
    """

    labels: Sequence[str]
    numbers: Sequence[str] = ()


def predict_probability(df: DataFrame, features: Features, id_col: str) -> DataFrame:
    """Train on the binary `label` of `is_training` rows and predict a `probability` for the rest.

    To avoid target leakage from rare categories, coefficients are fitted on half of the training
    rows using encodings from the other half. Scoring uses encodings from all training rows. Falls
    back to the first categorical feature's raw rate unless the regression clearly improves AUC.
    """
    df, metrics = materialize_with_metrics(
        df.withColumn("is_probe", F.col("is_training") & (F.hash(id_col) < 0)),
        total="count_if(is_training)",
        ones="count_if(is_training AND label = 1)",
        rarer="least(count_if(is_probe AND label = 0), count_if(is_probe AND label = 1))",
    )
    if metrics["ones"] in (0, metrics["total"]):
        # With fewer than two classes to train on, fall back to Laplace's rule of succession.
        laplace_estimate = F.lit((metrics["ones"] + 1) / (metrics["total"] + 2))
        return df.filter("NOT is_training").withColumn("probability", laplace_estimate)

    encoded = df.filter("is_probe OR NOT is_training")
    for column in features.labels:
        encoded = _with_target_encoding(
            encoded, df, column, metrics["ones"] / metrics["total"]
        )
    encoded = materialize(encoded)
    probability = F.col(f"{features.labels[0]}_rate")
    if metrics["rarer"]:
        fit_df = encoded.filter("is_probe")
        feature_cols = [
            *(f"{column}_odds" for column in features.labels),
            *features.numbers,
        ]
        model_probability = 1 / (
            1 + F.exp(-_fit_logistic_regression(fit_df, feature_cols))
        )
        # In-sample AUC is optimistic by about this margin, which shrinks with sample size.
        margin = 0.2 / metrics["rarer"] ** 0.5
        if (
            _area_under_curve(fit_df, model_probability)
            > _area_under_curve(fit_df, probability) + margin
        ):
            probability = model_probability
    return encoded.filter("NOT is_training").withColumn("probability", probability)


def _with_target_encoding(
    df: DataFrame, examples: DataFrame, column: str, global_rate: float
) -> DataFrame:
    """Add each category's raw rate as `<column>_rate` and smoothed log odds as `<column>_odds`."""
    count_exprs = (
        F.expr(
            f"(count_if({condition}) AS n, count_if({condition} AND label = 1) AS ones) AS {name}"
        )
        for name, condition in {"_whole": "true", "_half": "NOT is_probe"}.items()
    )
    category_counts = examples.filter("is_training").groupBy(column).agg(*count_exprs)
    counts = F.expr("if(is_probe, _half, _whole)")
    n = F.zeroifnull(counts["n"])
    positives = F.zeroifnull(counts["ones"])
    smoothed_rate = (positives + _PRIOR_ROWS * global_rate) / (n + _PRIOR_ROWS)
    encodings = {
        f"{column}_rate": F.coalesce(F.try_divide(positives, n), F.lit(global_rate)),
        f"{column}_odds": F.log(smoothed_rate / (1 - smoothed_rate)),
    }
    joined = salted_lookup(df, category_counts, column, like=examples)
    return joined.withColumns(encodings).drop("_whole", "_half")


def _fit_logistic_regression(
    examples: DataFrame, feature_cols: Sequence[str]
) -> Column:
    """Fit a logistic regression and return its log odds as a column expression.

    Rows with the same rounded features are first aggregated into one weighted row, so the cost of
    each MLlib iteration scales with the number of distinct feature vectors, not the row count.
    """
    values = [F.zeroifnull(column).cast("double") for column in feature_cols]
    bin_key = F.array(*(F.round(value, 2) for value in values)).alias("inputs")
    aggregated = examples.groupBy(bin_key).agg(
        F.count("*").alias("weight"), F.avg("label").alias("label")
    )
    bins, metrics = materialize_with_metrics(aggregated, rows="sum(weight)")
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=_RIDGE / metrics["rows"],
        tol=_TOLERANCE,
    )
    model = estimator.fit(bins.withColumn("features", array_to_vector(F.col("inputs"))))
    intercept, *coefficients = np.round(
        [model.intercept, *model.coefficients], _COEFFICIENT_DECIMALS
    )
    terms = (
        value * float(coef) for value, coef in zip(values, coefficients, strict=True)
    )
    return sum(terms, F.lit(float(intercept)))


def _area_under_curve(examples: DataFrame, probability: Column) -> float:
    """Approximate ROC AUC: the probability that a positive row ranks above a negative one."""
    bins = examples.groupBy(F.floor(probability * _AUC_BINS))
    bin_counts = bins.agg(
        F.expr("count_if(label = 0)"), F.expr("count_if(label = 1)")
    ).collect()
    _, negatives, positives = np.array(sorted(bin_counts), float).T
    return (
        positives
        @ (np.cumsum(negatives) - negatives / 2)
        / (positives.sum() * negatives.sum())
    )
