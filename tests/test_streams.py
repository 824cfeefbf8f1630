"""Tests that streaming matches batch results with out-of-order, incremental input and crashes."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.support import assert_rows_equal
from wardbook.catalog import get_topic_queries
from wardbook.jobs.queries import csv_scan
from wardbook.schemas import SOURCE_COLUMNS
from wardbook.sources.batches import BatchLog
from wardbook.sources.tables import stream_raw
from wardbook.streaming import summaries
from wardbook.streaming.base import SummaryJob
from wardbook.streaming.ingest import build_appointment_ingest_job
from wardbook.streaming.queries import (
    stream_bed_alerts,
    stream_care_episodes,
    stream_csv_ingest,
)

STREAMING_QUERIES = get_topic_queries("streaming")


def write_input_batch(input_dir, table, batch_id, rows):
    made_up.write_rows(
        input_dir / f"{table}.parquet" / f"{batch_id}.parquet", table, rows
    )


def run_incrementally_with_crash(spark, query, data_dir, work_dir):
    """Run the query over three input batches, injecting a crash after a write in the second."""
    input_dir = work_dir / "inbox"
    state_dir = str(work_dir / "state")
    tables = made_up.read_tables(data_dir)
    write_input_batch(input_dir, "doctors", 0, tables.pop("doctors"))
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    original_add = BatchLog.add

    def add_and_crash(*args):
        original_add(*args)
        raise OSError("made-up crash")

    for batch_id in range(3):
        for table, rows in tables.items():
            write_input_batch(input_dir, table, batch_id, rows[batch_id::3])
        if batch_id == 1:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(BatchLog, "add", add_and_crash)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    query(spark, str(input_dir), state_dir)
        result = query(spark, str(input_dir), state_dir)
    return result


def test_each_file_is_ingested_exactly_once(spark, odd_dir, tmp_path):
    run_incrementally_with_crash(spark, stream_csv_ingest, odd_dir, tmp_path)
    ingested = BatchLog(spark, str(tmp_path / "state" / "registrations")).read()
    assert_rows_equal(ingested, csv_scan(spark, odd_dir).collect())


def test_csv_ingest_identifies_files_by_id_and_counts_by_month(spark, tmp_path):
    content = (
        f"{made_up.HEADER}\nP1,,,,,,,2026-1-5\nP1,,,,,,,2026-1-5\nP2,,,,,,,5/1/2026\nP3"
    )
    files = made_up.make_patient_file_rows([content, content, "wrong,header\n1,2"])
    monthly_counts = stream_csv_ingest(
        spark, made_up.write_tables(tmp_path, patient_files=files)
    )
    assert_rows_equal(monthly_counts, [("2026-01", 4, 2), ("Unknown", 4, 2)])


def test_every_appointment_is_loaded_or_quarantined(spark, odd_dir, tmp_path):
    job = build_appointment_ingest_job(
        stream_raw(spark, odd_dir, "appointments"), str(tmp_path)
    )
    num_clean = job.catch_up().count()
    quarantined = (
        job.tables["quarantine"]
        .read()
        .select(*SOURCE_COLUMNS["appointments"])
        .collect()
    )
    source_rows = [
        tuple(row.values()) for row in made_up.read_tables(odd_dir)["appointments"]
    ]
    assert num_clean + len(quarantined) == len(source_rows)
    assert Counter(quarantined) <= Counter(source_rows)


def test_late_arriving_appointment_merges_two_episodes(spark, tmp_path):
    def run_batch(batch_id, *days):
        rows = [made_up.row("appointments", appointment_date=day) for day in days]
        write_input_batch(tmp_path, "appointments", batch_id, rows)
        episodes = stream_care_episodes(spark, str(tmp_path), str(tmp_path / "state"))
        return episodes.selectExpr(
            "string(first_date)", "string(last_date)", "num_appointments"
        )

    separate_episodes = [
        ("2024-01-01", "2024-01-01", 1),
        ("2024-02-01", "2024-02-01", 1),
    ]
    assert_rows_equal(run_batch(0, "2024-01-01", "2024-02-01"), separate_episodes)
    assert_rows_equal(run_batch(1, "2024-01-02"), [("2024-01-01", "2024-02-01", 3)])


def test_corrected_readings_merge_and_retract_bed_alerts(spark, tmp_path):
    def run_batch(batch_id, *readings):
        rows = [
            made_up.make_bed_reading(100 * batch_id + day, 1, day, 20, occupied)
            for day, occupied in readings
        ]
        write_input_batch(tmp_path, "bed_census", batch_id, rows)
        alerts = stream_bed_alerts(spark, str(tmp_path), str(tmp_path / "state"))
        return alerts.selectExpr("string(first_date)", "num_days", "peak_occupancy")

    separate_alerts = [("2024-01-30", 1, 0.9), ("2024-02-01", 1, 1.25)]
    assert_rows_equal(run_batch(0, (29, 18), (30, 17), (31, 25)), separate_alerts)
    assert_rows_equal(run_batch(1, (30, 19), (29, -1)), [("2024-01-30", 3, 1.25)])
    assert_rows_equal(run_batch(2, (29, 0), (30, 0), (31, 0)), [])


def test_running_job_updates_result_as_files_arrive(spark, tmp_path):
    write_input_batch(tmp_path, "billing", 0, [made_up.row("billing")])
    totals = summaries.aggregate_monthly_revenue(
        stream_raw(spark, str(tmp_path), "billing")
    )
    job = SummaryJob(totals, str(tmp_path / "state"))
    original_conf = spark.conf.getAll
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows_equal(job.result(), [("2024-01", 1, 0, 100.0, 100.0)])
        # Stage the file and rename it atomically so the stream never reads a partial write.
        made_up.write_rows(
            tmp_path / "next", "billing", [made_up.row("billing", amount="?")]
        )
        (tmp_path / "next").rename(tmp_path / "billing.parquet" / "1.parquet")
        query.processAllAvailable()
        assert_rows_equal(job.result(), [("2024-01", 2, 1, 100.0, 100.0)])
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
