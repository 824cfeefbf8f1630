"""Tests that archived extracts are immutable and can be compared and replayed."""

import pytest

from tests.made_up import row, write_tables
from tests.support import assert_rows_equal, get_physical_plan
from wardbook import cli
from wardbook.jobs.archive import RawArchive, compare_versions
from wardbook.operators import joins
from wardbook.sources.tables import read_raw_dataset
from wardbook.sources.warehouse import ParquetWarehouse


def test_compares_two_snapshots_and_replays_first(spark, tmp_path):
    def make_dataset(name, *bills):
        rows = [
            row("billing", bill_id=bill_id, amount=amount) for bill_id, amount in bills
        ]
        return read_raw_dataset(spark, write_tables(tmp_path / name, billing=rows))

    def read_first_snapshot():
        return {
            file: file.read_bytes() for file in tmp_path.glob("archive/run-00001-*/*/*")
        }

    archive = RawArchive(spark, str(tmp_path / "archive"))
    common_bills = [("same", None), ("repeated", "1"), ("forked", "1")]
    archive.add(
        make_dataset(
            "first", *common_bills, ("edited", "1"), ("gone", "1"), (None, "1")
        )
    )
    original_snapshot = read_first_snapshot()
    (tmp_path / "archive" / "run-00002-unfinished").mkdir()
    later_bills = [
        ("repeated", "1"),
        ("forked", "2"),
        ("edited", None),
        ("new", "1"),
        (None, "2"),
    ]
    archive.add(make_dataset("second", *common_bills, *later_bills))

    assert archive.run_numbers() == [1, 3]
    with pytest.raises(LookupError, match="no whole copy of run 2"):
        archive.read(2)
    assert_rows_equal(
        archive.changes(1).filter("archived_rows > 0"), [("billing", 6, 5, 0, 0)]
    )
    empty_table_counts = [
        (name, 0, 0, 0, 0)
        for name in ("appointments", "doctors", "patients", "treatments")
    ]
    assert_rows_equal(
        archive.changes(3), [("billing", 8, 1, 1, 2), *empty_table_counts]
    )

    cli.main(["replay", archive.path, "1", "--warehouse", str(tmp_path / "replayed")])
    bills_df = ParquetWarehouse(spark, str(tmp_path / "replayed")).read("bills")
    assert {bill.bill_id for bill in bills_df.collect()} == {
        *dict(common_bills),
        "edited",
        "gone",
    }
    assert original_snapshot and read_first_snapshot() == original_snapshot


def test_compare_versions_uses_single_shuffle_without_skew(spark):
    old_df = spark.range(100).selectExpr("string(id) AS id", "'a' AS cell")
    new_df = spark.range(10, 120).selectExpr(
        "string(id) AS id", "if(id < 15, NULL, 'a') AS cell"
    )
    changes_df = compare_versions(old_df, new_df)
    assert get_physical_plan(changes_df).count("Exchange hashpartitioning") == 1
    assert_rows_equal(changes_df, [(110, 20, 10, 5)])


def test_first_run_changes_read_only_id_columns(spark, tmp_path):
    archive = RawArchive(spark, str(tmp_path / "archive"))
    archive.add(
        read_raw_dataset(
            spark, write_tables(tmp_path / "raw", billing=[row("billing")])
        )
    )
    assert "payment_status" not in get_physical_plan(archive.changes(1))


def test_compare_versions_handles_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "MIN_SALTED_ROWS", 3)
    common_rows = [
        ("same", "a"),
        ("same", None),
        ("edited", "a"),
        ("edited", "c"),
        (None, "a"),
    ]
    old_rows = [*common_rows, *[("gone", "a")] * 3, ("rare", "a")]
    new_rows = [*common_rows * 2, ("edited", "b"), *[("new", "a")] * 3, ("rare", "A")]
    dfs = (
        spark.createDataFrame(rows, "id string, cell string")
        for rows in (old_rows, new_rows)
    )
    assert_rows_equal(compare_versions(*dfs), [(15, 1, 1, 2)])
