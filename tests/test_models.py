"""Test models for holdout performance against a baseline, determinism and target leakage."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.support import assert_rows_equal, run_reference_query
from wardbook.catalog import get_topic_queries
from wardbook.models import queries as models
from wardbook.models.forecast import forecast_billing
from wardbook.models.queries import FORECAST_FROM, SCORE_FROM
from wardbook.operators.clustering import k_means


def load_reference_pdf(name, data_dir, where="true", **columns):
    rows = run_reference_query(
        name, data_dir, ", ".join(columns.values()), f"WHERE {where}"
    )
    return pd.DataFrame(rows, columns=list(columns))


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def compute_gain_over_baseline(scored, examples):
    """Return the ROC AUC gain over a baseline that predicts each group's mean training label.

    `examples` must have `day`, `label` and `group` columns.
    """
    train = examples[examples.day < SCORE_FROM]
    holdout = examples[examples.day >= SCORE_FROM]
    baseline = holdout.group.map(train.groupby("group").label.mean()).fillna(
        train.label.mean()
    )
    assert len(scored) == len(holdout) >= 1000
    assert scored.probability.mean() == pytest.approx(scored.label.mean(), abs=0.05)
    baseline_auc = compute_roc_auc(holdout.label, baseline)
    return compute_roc_auc(scored.label, scored.probability) - baseline_auc


def make_examples_with_rates(rates, count):
    """Generate examples whose label probability depends only on their group."""
    rng = np.random.default_rng(0)
    groups = pd.Series(rng.choice(list(rates), count))
    labels = (rng.random(count) < groups.map(rates)).astype(int)
    days = rng.choice([date(2024, 1, 1), date(2025, 1, 1), SCORE_FROM], count)
    return pd.DataFrame({"day": days, "label": labels, "group": groups})


def test_no_show_model_distinguishes_reasons_with_common_prefix(spark, tmp_path):
    examples = make_examples_with_rates(
        {"Visit: routine": 0.1, "Visit: urgent": 0.6}, 4000
    )
    rows = [
        made_up.row("appointments", appointment_id=f"A{n}", appointment_date=str(day))
        | {"status": ["Completed", "No-Show"][label], "reason_for_visit": group}
        for n, day, label, group in examples.itertuples()
    ]
    scored = models.no_show_model(
        spark, made_up.write_tables(tmp_path, appointments=rows)
    )
    assert compute_gain_over_baseline(scored.toPandas(), examples) >= 0


def test_payment_failure_model_handles_high_cardinality_payment_method(spark, tmp_path):
    examples = make_examples_with_rates(
        {f"method {n}": n / 600 for n in range(600)}, 30_000
    )
    rows = [
        made_up.row("billing", bill_id=f"B{n}", bill_date=str(day), amount=str(n % 977))
        | {"payment_status": ["Paid", "Failed"][label], "payment_method": group}
        for n, day, label, group in examples.itertuples()
    ]
    scored = models.payment_failure_model(
        spark, made_up.write_tables(tmp_path, billing=rows)
    )
    assert compute_gain_over_baseline(scored.toPandas(), examples) >= 0


def test_cost_model_predicts_median_per_type_with_long_tailed_costs(spark, tmp_path):
    rng = np.random.default_rng(0)
    type_ids = np.arange(20_000) % 400
    tail_multipliers = rng.choice([1, 1, 1, 1, 20], 20_000)
    costs = ((10 + type_ids) * rng.uniform(1, 2, 20_000) * tail_multipliers).round(2)
    rows = [
        made_up.row(
            "treatments", treatment_id=f"T{n}", treatment_type=f"type {type_ids[n]}"
        )
        | {"cost": str(costs[n]), "description": f"says nothing {n % 3}"}
        for n in range(20_000)
    ]
    rows += [
        made_up.row(
            "treatments", treatment_id=str(n), treatment_type=f" TYPE {n}", cost=None
        )
        for n in range(401)
    ]
    scored = models.treatment_cost_model(
        spark, made_up.write_tables(tmp_path, treatments=rows)
    )
    medians = [*pd.Series(costs).groupby(type_ids).median(), np.median(costs)]
    assert_rows_equal(
        scored.selectExpr("int(treatment_id)", "predicted_cost"), enumerate(medians)
    )


def test_forecast_uses_multi_year_billing_history(spark):
    def run_forecast(amount_in_2023):
        days = spark.range(1068).selectExpr(
            "date_add('2023-01-01', int(id)) AS bill_date"
        )
        amount_expr = f"if(year(bill_date) = 2023, {amount_in_2023}, 100D) AS amount"
        bills = days.selectExpr("'North' AS hospital_branch", "bill_date", amount_expr)
        return forecast_billing(bills, FORECAST_FROM).toPandas().forecast

    assert run_forecast(100).tolist() == pytest.approx([100] * 28)
    assert run_forecast(50).between(100.5, 105).all()


@pytest.mark.parametrize("values", [[1.0], [1.0, 2.0], [0.0, 1e-6, 2e-6, 3e-6, 50.0]])
def test_k_means_assigns_one_cluster_per_distinct_point_up_to_k(spark, values):
    df = spark.createDataFrame(
        [(value, 7.0) for value in values] * 3, "x double, y double"
    )
    assignments = k_means(df, [F.col("x"), F.col("y")], k=5, seed=1).distinct()
    assert_rows_equal(
        assignments, [(value, 7.0, cluster) for cluster, value in enumerate(values)]
    )


def make_value_swapper(first, second):
    return lambda text: {first: second, second: first}.get(text, text)


@pytest.mark.parametrize(
    ("query", "table", "answer", "falsify", "revealed"),
    [
        (
            models.no_show_model,
            "appointments",
            "status",
            make_value_swapper("Completed", "No-Show"),
            "label",
        ),
        (
            models.payment_failure_model,
            "billing",
            "payment_status",
            make_value_swapper("Paid", "Failed"),
            "label",
        ),
        (models.treatment_cost_model, "treatments", "cost", lambda _: "99999", "cost"),
        (models.revenue_forecast, "billing", "treatment_id", lambda _: None, "actual"),
        (models.patient_segments, "billing", "amount", lambda amount: amount, "billed"),
    ],
    ids=["no-show", "payment", "cost", "forecast", "segments"],
)
def test_predictions_are_independent_of_row_order_and_holdout_labels(
    spark, odd_dir, tmp_path, query, table, answer, falsify, revealed
):
    tables = made_up.read_tables(odd_dir)
    date_col = next(column for column in tables[table][0] if column.endswith("_date"))
    for row in tables[table]:
        if (row[date_col] or "").startswith(("2025-12-1", "2025-12-2", "2025-12-3")):
            row[answer] = falsify(row[answer])
    for name, rows in tables.items():
        random.Random(3).shuffle(rows)
        for part in range(3):
            made_up.write_rows(
                tmp_path / f"{name}.parquet/{part}.parquet", name, rows[part::3]
            )
    original = query(spark, odd_dir).drop(revealed).collect()
    assert original and all(row[-1] is not None for row in original)
    assert_rows_equal(query(spark, str(tmp_path)).drop(revealed), original)


def test_empty_training_set_predicts_default_probability_and_null_cost(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        appointments=[made_up.row("appointments", appointment_date=str(SCORE_FROM))],
        treatments=[made_up.row("treatments", cost="0")],
    )
    assert_rows_equal(
        models.no_show_model(spark, data_dir).select("probability"), [(0.5,)]
    )
    assert_rows_equal(
        models.treatment_cost_model(spark, data_dir).select("predicted_cost"), [(None,)]
    )


@pytest.mark.parametrize("name", get_topic_queries("models"))
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert_rows_equal(get_topic_queries("models")[name](spark, empty_dir), [])
