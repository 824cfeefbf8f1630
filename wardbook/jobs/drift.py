"""Drift detection: flag metrics that deviate from a rolling baseline of previous runs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.dates import month_of
from wardbook.functions.missing import count_missing
from wardbook.jobs.report import WriteMetrics
from wardbook.jobs.run_log import Run
from wardbook.operators import cleaning
from wardbook.operators.cleaning import CleaningConfig
from wardbook.operators.frames import create_literal_df, union_with_label, union_all
from wardbook.operators.joins import salted_cross_join
from wardbook.plans import wide
from wardbook.schemas import Dataset
from wardbook.sources.storage import materialize

logger = logging.getLogger(__name__)

# Minimum number of previous runs required before drift is flagged.
MIN_HISTORY_RUNS = 3

# The date column that assigns each table's rows to a monthly batch.
DATE_COLUMN_BY_TABLE = {
    "appointments": "appointment_date",
    "billing": "bill_date",
    "patients": "registration_date",
    "treatments": "treatment_date",
}

# The period label for rows without a parseable date, and the alert threshold for their share.
UNDATED = "undated"
MAX_UNDATED_SHARE = 0.1

# Scales a median absolute deviation (MAD) to the standard deviation of normally distributed data.
_MAD_TO_SIGMA = 1.4826


def flag_drift(
    history_df: DataFrame,
    order_column: str,
    lookback: int = 6,
    max_change: float = 0.2,
    max_sigmas: float = 3.0,
) -> DataFrame:
    """Compare each `metric`'s `value` with the previous `lookback` runs, ordered by `order_column`.

    `baseline` is their median and `spread` is their scaled median absolute deviation, so one
    outlier does not mask the next. `is_drifting` is true if the relative change from the baseline
    exceeds `max_change` and the deviation exceeds `max_sigmas` spreads, or if the value has become
    null.
    """

    def build_median_sql(array_sql: str) -> str:
        element_template = f"get(array_sort({array_sql}), (earlier_runs - {{}}) div 2)"
        return f"({element_template.format(0)} + {element_template.format(1)}) / 2"

    lookback_window = (
        Window.partitionBy("metric").orderBy(order_column).rowsBetween(-lookback, -1)
    )
    deviations = "transform(earlier, figure -> abs(figure - baseline))"
    threshold = f"greatest({max_change} * abs(baseline), {max_sigmas} * spread)"
    is_anomalous = f"coalesce(abs(value - baseline) > {threshold}, true)"
    return (
        history_df.withColumn("earlier", F.collect_list("value").over(lookback_window))
        .withColumn("earlier_runs", F.size("earlier"))
        .withColumn("baseline", F.expr(build_median_sql("earlier")))
        .withColumn(
            "spread", F.expr(f"{_MAD_TO_SIGMA} * {build_median_sql(deviations)}")
        )
        .selectExpr(
            "* EXCEPT (earlier)",
            "try_divide(value - baseline, abs(baseline)) AS relative_change",
            f"earlier_runs >= {MIN_HISTORY_RUNS} AND {is_anomalous} AS is_drifting",
        )
    )


def _unpivot_metrics(
    df: DataFrame, prefix_sql: str, id_columns: list[str], **measures: str
) -> DataFrame:
    """Unpivot measures into `metric` and `value` rows, naming each metric '<prefix>.<measure>'."""
    pairs = ", ".join(
        f"{prefix_sql} || '.{name}', double({sql})" for name, sql in measures.items()
    )
    return df.selectExpr(
        *id_columns, f"stack({len(measures)}, {pairs}) AS (metric, value)"
    )


def _compute_table_metrics(summary_df: DataFrame, id_columns: list[str]) -> DataFrame:
    return _unpivot_metrics(
        summary_df,
        "table_name",
        id_columns,
        rows_in="rows_in",
        rows_out="rows_out",
        nulls_before="nulls_before",
        dropped_share="1 - try_divide(rows_out, rows_in)",
    )


def compute_run_metrics(
    summary_df: DataFrame, reports: Mapping[str, WriteMetrics]
) -> DataFrame:
    """Compute the table and report metrics used to compare a refresh with previous ones."""
    rows = [(name, *write_metrics) for name, write_metrics in reports.items()]
    reports_df = create_literal_df(
        summary_df.sparkSession, rows, "name string, n bigint, total double"
    )
    report_metrics_df = _unpivot_metrics(
        reports_df, "name", [], rows="n", total="total"
    )
    return _compute_table_metrics(summary_df, []).union(report_metrics_df)


def build_metric_history(log_df: DataFrame) -> DataFrame:
    """Sum previous refreshes' log entries across clinics into a `value` per `metric` and `run_date`.

    A metric that is missing from a run but was logged by an earlier one gets a null value.
    """
    totals_df = log_df.groupBy("run_date", "metric").agg(
        F.sum("logged_value").alias("value")
    )
    first_seen_df = totals_df.groupBy("metric").agg(F.min("run_date").alias("since"))
    spine_df = salted_cross_join(
        first_seen_df, totals_df.select("run_date").distinct()
    ).filter("run_date >= since")
    return spine_df.drop("since").join(totals_df, ["run_date", "metric"], "left")


def detect_refresh_drift(
    log_df: DataFrame, run_date: date, current_df: DataFrame, monthly_df: DataFrame
) -> DataFrame:
    """Detect drift across refreshes (`scope` 'refresh') and across the latest one's months ('month').

    `log_df` holds the entries logged by refreshes before `run_date`. `current_df` and `monthly_df`
    are that day's results from `compute_run_metrics` and `compute_monthly_metrics`. The monthly
    comparison catches data loss that overall totals hide. Undated rows have no month, so they are
    flagged when their share of the table exceeds `MAX_UNDATED_SHARE`.
    """
    history_df = build_metric_history(log_df.filter(F.col("run_date") < run_date))
    runs_df = history_df.unionByName(current_df.withColumn("run_date", F.lit(run_date)))
    by_run_df = runs_df.selectExpr("string(run_date) AS period", "metric", "value")
    by_month_df = monthly_df.withColumnRenamed("month", "period")
    undated_df = by_month_df.filter(F.col("period") == UNDATED)
    monthly_drift_dfs = [
        flag_drift(by_month_df.filter(F.col("period") != UNDATED), "period"),
        undated_df.withColumn("is_drifting", F.col("value") > MAX_UNDATED_SHARE),
    ]
    return union_with_label(
        {
            "refresh": flag_drift(by_run_df, "period"),
            "month": union_all(monthly_drift_dfs),
        },
        "scope",
    )


def record_and_alert(run: Run, metrics_df: DataFrame) -> None:
    """Write a run's metrics to the run log, then record and warn about any that have drifted."""
    run.record("metrics", metrics_df)
    if run.number <= MIN_HISTORY_RUNS:
        return
    flagged_df = flag_drift(run.log.findings("metrics"), "run_number")
    alerts_df = flagged_df.filter(f"is_drifting AND run_number = {run.number}").drop(
        "run_number"
    )
    # Safe to collect: there is at most one alert per metric, and only a few dozen metrics per run.
    for alert in run.record("drift_alerts", alerts_df).collect():
        logger.warning(
            "%s is %s, but used to be %s", alert.metric, alert.value, alert.baseline
        )


def compute_monthly_metrics(
    raw: Dataset, clean: Dataset, configs: Mapping[str, CleaningConfig]
) -> DataFrame:
    """Compute volume, quality and revenue metrics per `month`, plus each table's undated row share.

    Each metric has a row for every month from its first to the latest in any table. Gaps are null.
    """

    def summarize_by_month(name: str, date_column: str) -> DataFrame:
        config = configs[name]
        month = month_of(config.converted(date_column)).alias("month")
        return (
            cleaning.flag_rows(raw.table(name), config)
            .groupBy(month)
            .agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("rows_in"),
                F.count_if(F.col("outcome") == cleaning.KEPT).alias("rows_out"),
                F.sum(count_missing(config.columns)).alias("nulls_before"),
            )
        )

    summary_df = materialize(
        union_all(summarize_by_month(*entry) for entry in DATE_COLUMN_BY_TABLE.items())
    )
    revenue_df = _unpivot_metrics(
        wide.monthly_totals(clean),
        "'revenue_trend'",
        ["month"],
        total="reported",
        billed="billed",
        mean_bill="billed / num_bills",
    )
    dated_df = materialize(
        _compute_table_metrics(summary_df.filter("month IS NOT NULL"), ["month"]).union(
            revenue_df
        )
    )
    month_start = F.to_date("month", "yyyy-MM")
    month_sequence = F.sequence(
        "since", dated_df.agg(F.max(month_start)).scalar(), F.expr("INTERVAL 1 MONTH")
    )
    first_seen_df = dated_df.groupBy("metric").agg(F.min(month_start).alias("since"))
    month_starts_df = first_seen_df.withColumn("days", month_sequence).select(
        "metric", F.explode("days").alias("day")
    )
    spine_df = month_starts_df.select(month_of("day").alias("month"), "metric")
    undated_df = summary_df.groupBy("table_name").agg(
        F.lit(UNDATED).alias("month"),
        F.expr("sum(if(month IS NULL, rows_in, 0)) / sum(rows_in) AS share"),
    )
    undated_metrics_df = _unpivot_metrics(
        undated_df, "table_name", ["month"], undated_share="share"
    )
    return spine_df.join(dated_df, ["month", "metric"], "left").union(
        undated_metrics_df
    )
