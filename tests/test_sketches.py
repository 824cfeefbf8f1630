"""Test that approximate aggregates stay within their documented error bounds."""

import numpy as np

from tests.support import assert_rows_equal
from wardbook.care.queries import approx_distinct_patients
from wardbook.care.scheduling import estimate_distinct_patients
from wardbook.finance.queries import approx_amount_quantiles
from wardbook.finance.revenue import estimate_amount_percentiles
from wardbook.quality.queries import approx_fill_medians


def assert_rank_within_error(estimate, values, quantile, relative_error):
    values = np.array(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values > estimate).sum() <= (1 - quantile + relative_error) * len(
        values
    ) + 1


def test_median_is_null_without_numeric_values(spark, junk_dir):
    medians = approx_fill_medians(spark, junk_dir).select(
        "valid_count", "approx_median"
    )
    assert_rows_equal(medians, [(0, None)] * 5)


def test_amount_percentiles_for_large_group_across_partitions(spark):
    bills = spark.range(0, 200_000, numPartitions=40).selectExpr(
        "'Cash' AS payment_method",
        "DATE '2024-01-01' AS bill_date",
        "double(id * id) AS amount",
    )
    for row in estimate_amount_percentiles(bills).collect():
        assert_rank_within_error(
            row.approx_amount, np.arange(200_000) ** 2, row.percentile / 100, 0.01
        )


def test_overall_distinct_count_deduplicates_patients_across_months(spark):
    appointments = spark.range(300_000).selectExpr(
        "'P' || id % 100000 AS patient_id",
        "'D1' AS doctor_id",
        "make_date(2024, int(id div 100000) + 1, 1) AS appointment_date",
    )
    doctors = spark.createDataFrame([], "doctor_id string, specialization string")
    estimates = estimate_distinct_patients(appointments, doctors).collect()
    assert len(estimates) == 4
    assert all(95_000 <= row.approx_patients <= 105_000 for row in estimates)
