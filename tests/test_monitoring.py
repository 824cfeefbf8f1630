"""Test the KPI scorecard and drift detection."""

from datetime import datetime, timedelta

import pytest

from tests.made_up import make_feed_rows, make_bed_reading, row, write_tables
from tests.support import assert_rows_equal
from wardbook.care.queries import hospital_kpi_scorecard
from wardbook.jobs.drift import flag_drift, record_and_alert


def make_timestamp(days, minutes=0):
    return datetime(2024, 1, 1, 9) + timedelta(days, minutes=minutes)


def test_monthly_scorecard_matches_hand_computed_kpis(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        visit_times=make_feed_rows(
            "visit_times",
            *[(1, "A1", "North", make_timestamp(0), make_timestamp(0, 10))] * 2,
            (2, None, " NORTH", make_timestamp(1), make_timestamp(1, 50)),
            (3, "A3", None, make_timestamp(1), make_timestamp(1, 90)),
            *(
                (n, "A4", "North", make_timestamp(2), seen_at)
                for n, seen_at in enumerate(
                    [None, make_timestamp(1), make_timestamp(3)], 4
                )
            ),
        ),
        bed_census=[
            make_bed_reading(1, ward=1, day=0, beds=10, occupied=2),
            *[make_bed_reading(2, ward=1, day=0, beds=10, occupied=12)] * 2,
            make_bed_reading(3, ward=1, day=0, beds=10, occupied=-1),
            make_bed_reading(4, ward=1, day=1, beds=30, occupied=0),
            make_bed_reading(5, ward=2, day=1, beds=0, occupied=0),
        ],
        admissions=make_feed_rows(
            "admissions",
            (
                1,
                "transferred, then back",
                "South",
                make_timestamp(0),
                make_timestamp(2),
            ),
            (
                2,
                "transferred, then back",
                "North",
                make_timestamp(2),
                make_timestamp(5),
            ),
            (3, "transferred, then back", "South", make_timestamp(35), None),
            (4, "back too late", "North", make_timestamp(0), make_timestamp(9)),
            (5, "back too late", "South", make_timestamp(1), make_timestamp(2)),
            (6, "back too late", "North", make_timestamp(40), make_timestamp(41)),
            (7, "ends before it starts", "North", make_timestamp(3), make_timestamp(1)),
            (8, None, "North", make_timestamp(0), make_timestamp(1)),
        ),
        patient_ratings=make_feed_rows(
            "patient_ratings",
            *[(1, None, "North", make_timestamp(0), 5)] * 2,
            *(
                (n, None, "North", make_timestamp(0), score)
                for n, score in enumerate([3, 0, 9, None], 2)
            ),
        ),
    )
    scorecard = hospital_kpi_scorecard(spark, data_dir).drop("unit").collect()
    assert {row.month for row in scorecard} == {"2024-01"}
    north_kpis = [
        ("bed_occupancy", 2, 0.3, 0.85, True),
        ("readmission_rate", 2, 0.5, 0.1, False),
        ("patient_satisfaction", 2, 4.0, 4.0, True),
    ]
    assert_rows_equal(
        [(row.hospital_branch, row.kpi, *row[4:]) for row in scorecard],
        [
            ("North", "average_wait", 2, 30.0, 30.0, True),
            ("Unknown", "average_wait", 1, 90.0, 30.0, False),
            ("All", "average_wait", 3, 50.0, 30.0, False),
            *((branch, *kpi) for branch in ("North", "All") for kpi in north_kpis),
        ],
    )


def test_scorecard_is_empty_without_feeds(spark, empty_dir):
    assert_rows_equal(hospital_kpi_scorecard(spark, empty_dir), [])


def test_flag_drift_requires_large_and_anomalous_change(spark):
    series = {
        "spike": [100, 101, 99, 100, 300, 100],
        "small step": [100, 100, 100, 100, 110, 110],
        "always noisy": [100, 200, 150, 60, 220, 90],
        "too new": [1, 1, 50],
        "from zero": [0, 0, 0, 1],
        "vanished": [5, 5, 5, None],
    }
    rows = [
        (metric, run, None if value is None else float(value))
        for metric, values in series.items()
        for run, value in enumerate(values)
    ]
    history = spark.createDataFrame(rows, "metric string, run int, value double")
    assert_rows_equal(
        flag_drift(history, "run")
        .filter("is_drifting")
        .select("metric", "run", "relative_change"),
        [("spike", 4, 2.0), ("from zero", 3, None), ("vanished", 3, None)],
    )
