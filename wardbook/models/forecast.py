"""Short-term forecast of daily billing for each branch."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.plans.labels import UNKNOWN
from wardbook.sources.storage import materialize

# Half-lives, in days, for exponentially weighting the full history. The level tracks recent weeks;
# weekly seasonality and trend change slowly, so they are estimated from years of data.
LEVEL_HALF_LIFE = 21
PATTERN_HALF_LIFE = 365
# Bill count at which a branch's own seasonality has the same weight as the global seasonality.
_SEASONALITY_PRIOR_BILLS = 2000
# Slopes from a short history are unreliable, so cap daily growth at this fraction of the mean.
_MAX_DAILY_GROWTH = 0.002


def forecast_billing(
    bill_facts: DataFrame, first_day: date, num_days: int = 28
) -> DataFrame:
    """Return `forecast` and `actual` billing per branch and day, starting at `first_day`.

    The forecast is the branch's weekly billing level, extrapolated along the global trend and
    multiplied by the weekday's seasonal share. It is fitted only on the full history before
    `first_day`, and covers the branches with bills in that period.
    """
    daily_billing = materialize(
        bill_facts.fillna({"hospital_branch": UNKNOWN})
        .groupBy("hospital_branch", "bill_date")
        .agg(F.sum("amount").alias("actual"), F.count("*").alias("num_bills"))
    )
    history = daily_billing.withColumn(
        "ago", F.datediff(F.lit(first_day), "bill_date")
    ).filter("ago > 0")
    level_decay, pattern_decay = (
        F.pow(0.5, F.col("ago") / n) for n in (LEVEL_HALF_LIFE, PATTERN_HALF_LIFE)
    )
    weighted_amount = pattern_decay * F.col("actual")
    weekday = F.weekday("bill_date")
    weekday_sums = (F.sum(F.when(weekday == day, weighted_amount)) for day in range(7))
    seasonality = F.array(*(F.greatest(amount, F.lit(0)) for amount in weekday_sums))
    history_days, global_seasonality, total, moment = history.agg(
        F.max("ago"),
        seasonality,
        F.sum(weighted_amount),
        F.sum(weighted_amount * F.col("ago")),
    ).first()

    # Days without bills have no row but count as 0, so sum the weights over all calendar days.
    days_ago = np.arange(1, (history_days or 1) + 1)
    level_weights = 0.5 ** (days_ago / LEVEL_HALF_LIFE)
    pattern_weights = 0.5 ** (days_ago / PATTERN_HALF_LIFE)
    level_days, pattern_days = (
        F.lit(np.bincount((first_day.weekday() - days_ago) % 7, weights, 7).tolist())
        for weights in (level_weights, pattern_weights)
    )
    level_age = float(np.average(days_ago, weights=level_weights))
    growth = _daily_growth(days_ago, pattern_weights, total or 0.0, moment or 0.0)

    branch_stats = history.groupBy("hospital_branch").agg(
        F.greatest(F.sum(level_decay * F.col("actual")), F.lit(0)).alias("billed"),
        F.sum(pattern_decay * F.col("num_bills")).alias("evidence"),
        seasonality.alias("rhythm"),
    )
    branch_weight = F.col("evidence") / (F.col("evidence") + _SEASONALITY_PRIOR_BILLS)
    shares = F.zip_with(
        _weekday_shares(F.col("rhythm"), pattern_days),
        _weekday_shares(F.lit(global_seasonality), pattern_days),
        lambda branch_share, global_share: branch_weight * branch_share
        + (1 - branch_weight) * global_share,
    )
    effective_weeks = _array_sum(
        F.zip_with("shares", level_days, lambda share, days: share * days)
    )
    trend = 1 + growth * (level_age + F.datediff("bill_date", F.lit(first_day)))
    forecast = (
        F.try_divide("billed", effective_weeks) * F.col("shares")[weekday] * trend
    )
    horizon = F.sequence(F.lit(first_day), F.date_add(F.lit(first_day), num_days - 1))
    return (
        branch_stats.withColumn("shares", shares)
        .withColumn("bill_date", F.explode(horizon))
        .join(daily_billing, ["hospital_branch", "bill_date"], "left")
        .select(
            "hospital_branch",
            "bill_date",
            F.zeroifnull("actual").alias("actual"),
            F.greatest(forecast, F.lit(0)).alias("forecast"),
        )
    )


def _daily_growth(
    days_ago: np.ndarray, weights: np.ndarray, total: float, moment: float
) -> float:
    """Return the weighted least-squares slope over time, as a fraction of the mean.

    `total` is the weighted sum of daily amounts; `moment` is the weighted sum of amount times age.
    """
    mean_age = np.average(days_ago, weights=weights)
    variance = np.average((days_ago - mean_age) ** 2, weights=weights)
    if total <= 0 or len(days_ago) < 2:
        return 0.0
    slope = (mean_age - moment / total) / variance
    return float(np.clip(slope, -_MAX_DAILY_GROWTH, _MAX_DAILY_GROWTH))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _weekday_shares(sums: Column, day_counts: Column) -> Column:
    """Return each weekday's share of weekly billing, or equal shares with under a week of data."""
    means = F.zip_with(sums, day_counts, F.try_divide)
    return F.transform(
        means, lambda mean: F.nvl(F.try_divide(mean, _array_sum(means)), F.lit(1 / 7))
    )
