"""Test the intended edge-case behavior of the standard reports on small tables."""

import numpy as np

from tests.made_up import row, write_tables
from tests.support import assert_rows_equal, get_physical_plan, settings_applied
from wardbook.finance.queries import revenue_overstatement
from wardbook.reports import queries as reports


def test_revenue_trend_counts_bill_once_per_patient_appointment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, billing=[row("billing")], appointments=[row("appointments")] * 3
    )
    assert_rows_equal(reports.revenue_trend(spark, data_dir), [("2024-01", 300.0)])


def test_revenue_trend_uses_broadcast_join_for_few_duplicate_treatments(
    spark, tmp_path
):
    treatments = [row("treatments", treatment_id=f"T{n}") for n in (1, *range(20_000))]
    data_dir = write_tables(tmp_path, billing=[row("billing")], treatments=treatments)
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        revenue = reports.revenue_trend(spark, data_dir)
        plan_lines = get_physical_plan(revenue).splitlines()
        (join,) = (
            line for line in plan_lines if "Join" in line and "treatment_id" in line
        )
        assert "BroadcastHashJoin" in join
        assert_rows_equal(revenue, [("2024-01", 200.0)])


def test_monthly_revenue_does_not_materialize_wide_table(spark, tmp_path):
    n = 3000
    table_names = ("appointments", "billing", "doctors", "patients", "treatments")
    data_dir = write_tables(tmp_path, **{name: [row(name)] * n for name in table_names})
    assert_rows_equal(
        revenue_overstatement(spark, data_dir),
        [("2024-01", n, 100.0 * n, n**5, 100.0 * n**5, n**4, float(n**4))],
    )


def test_bill_without_appointments_joins_to_doctors_with_null_id(spark, tmp_path):
    doctors = [row("doctors", doctor_id=None), row("doctors", first_name="Other")]
    data_dir = write_tables(tmp_path, billing=[row("billing")], doctors=doctors)
    assert_rows_equal(
        reports.top_doctors_by_revenue(spark, data_dir), [(1, "Ana Test", 100.0)]
    )
    assert_rows_equal(
        reports.appointments_by_specialization(spark, data_dir), [("Cardiology", 0, 1)]
    )


def test_top_doctors_are_grouped_by_name(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        billing=[row("billing")],
        appointments=[
            row("appointments", doctor_id=doctor) for doctor in ("D1", "D2", None)
        ],
        doctors=[row("doctors", doctor_id=doctor) for doctor in ("D1", "D2")],
    )
    assert_rows_equal(
        reports.top_doctors_by_revenue(spark, data_dir), [(1, "Ana Test", 200.0)]
    )


def test_heatmap_uses_zero_for_empty_hours_and_null_for_empty_days(spark, tmp_path):
    monday = row("appointments", appointment_date="2024-01-01", appointment_time="9:00")
    tuesday = row(
        "appointments", appointment_date="2024-01-02", appointment_time="10:59"
    )
    data_dir = write_tables(tmp_path, appointments=[monday, tuesday])
    heatmap = reports.appointment_heatmap(spark, data_dir)
    cells = {(day, hour): count for day, hour, count in heatmap.collect()}
    assert len(cells) == 14
    assert (cells["Monday", 9], cells["Monday", 10], cells["Wednesday", 9]) == (
        1,
        0,
        None,
    )
