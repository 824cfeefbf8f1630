"""Test that doctor workloads are exact and the partition count scales with input size."""

from datetime import date

from tests.made_up import row, write_tables
from tests.support import assert_rows_equal, get_physical_plan
from wardbook.care.queries import doctor_workload
from wardbook.operators import frames


def test_appointments_are_repartitioned_before_aggregation(spark, tmp_path):
    appointments = [
        row(
            "appointments",
            appointment_id=f"A{n}",
            patient_id=f"P{n % 7}",
            appointment_date=day,
        )
        for day, start_id in (("2024-01-09", 0), ("2024-01-02", 20))
        for n in range(start_id, start_id + 50)
    ]
    workload = doctor_workload(
        spark, write_tables(tmp_path, appointments=appointments * 2)
    )
    plan = get_physical_plan(workload)
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    assert "ENSURE_REQUIREMENTS" not in plan
    assert_rows_equal(workload, [("D1", "2024-01", 70, 7, 2, date(2024, 1, 2), 50)])


def test_grouping_partition_count_scales_with_input_size(spark):
    rows_per_task = frames.STORED_BYTES_PER_TASK // 8
    for num_tasks in (1000, 10_000):
        assert (
            frames.estimate_grouping_partitions(
                spark.range(num_tasks * rows_per_task - 1)
            )
            == num_tasks
        )
    unknown_size_df = spark.createDataFrame([(1,)], "id int")
    assert frames.estimate_grouping_partitions(unknown_size_df) < 1000
