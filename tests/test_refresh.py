"""Test the refresh pipeline from CSV sources to reports, including failure and recovery."""

import csv
import json
from datetime import date

import pytest

from tests import made_up
from tests.support import assert_rows_equal
from wardbook import cli
from wardbook.jobs.archive import RawArchive
from wardbook.jobs.refresh import read_last_refresh_audit, open_run_log, refresh
from wardbook.quality.completeness import summarize_tables
from wardbook.schemas import SOURCE_COLUMNS
from wardbook.sources.warehouse import ParquetWarehouse


@pytest.fixture(scope="module")
def sources(odd_dir, tmp_path_factory):
    return write_csv_sources(
        made_up.read_tables(odd_dir), tmp_path_factory.mktemp("sources")
    )


def write_csv_sources(tables, output_dir):
    """Write each table to a single CSV file using a non-Spark writer."""
    for name, columns in SOURCE_COLUMNS.items():
        with open(
            output_dir / f"{name}_etl.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(file, columns, lineterminator="\n")
            writer.writeheader()
            writer.writerows(tables[name])
    return str(output_dir)


class DiskFullWarehouse(ParquetWarehouse):
    def replace(self, name, df):
        if name == "bills":
            raise OSError("made-up full disk")
        super().replace(name, df)


def test_unfinished_run_is_marked_failed_when_next_run_starts(spark, tmp_path):
    log = open_run_log(spark, str(tmp_path))
    with log.run(), log.run():
        assert_rows_equal(
            log.runs().select("run_number", "run_status"),
            [(1, "failed"), (2, "running")],
        )


def test_cli_refresh_report_and_runs_commands(spark, sources, tmp_path, capsys):
    path_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--reports",
        str(tmp_path / "reports"),
    ]
    cli.main(["refresh", "--sources", sources, *path_args])
    assert "age_by_gender" in capsys.readouterr().out
    cli.main(["report", *path_args, "--as-of", "2300-01-01"])
    assert spark.read.parquet(str(tmp_path / "reports" / "age_by_gender")).isEmpty()
    cli.main(["runs", *path_args[2:]])
    assert "complete" in capsys.readouterr().out


def test_refresh_repairs_recoverable_rows_and_quarantines_invalid_rows(spark, tmp_path):
    make_row = made_up.row
    invalid_row = make_row(
        "appointments", appointment_date="9 Aug 2023", appointment_time="25:00"
    )
    tables = {
        "appointments": [
            make_row(
                "appointments",
                patient_id=" p1",
                doctor_id="d1",
                appointment_time="2:30PM",
            ),
            make_row("appointments", doctor_id="D9", appointment_date="13/04/2024"),
            invalid_row,
        ],
        "billing": [make_row("billing", treatment_id="t1")] * 2,
        "doctors": [make_row("doctors")],
        "patients": [
            make_row("patients", date_of_birth=day) for day in ("1 Feb 1980", "junk")
        ],
        "treatments": [make_row("treatments"), {"treatment_id": "T2", "cost": "900"}],
    }
    paths = {name: str(tmp_path / name) for name in ("warehouse", "reports", "archive")}
    options = [f"--{name}={path}" for name, path in paths.items()]
    options += ["--guess-formats", "--repair-links", "--threshold=50"]
    cli.main(["refresh", "--sources", write_csv_sources(tables, tmp_path), *options])

    audit = read_last_refresh_audit(spark, paths["reports"])
    assert audit.filter("kind = 'report' AND recovered_cells IS NULL").count() == 9
    assert_rows_equal(
        audit.filter("kind = 'table'").drop("kind"),
        [
            ("appointments", 2, None, 0, 1, 2, 2),
            ("bills", 2, 200.0, 0, 0, 0, 2),
            ("doctors", 1, 10.0, 0, 0, 0, 0),
            ("patients", 2, None, 0, 0, 1, 0),
            ("treatments", 1, 100.0, 1, 0, 0, 0),
        ],
    )
    dataset = ParquetWarehouse(spark, paths["warehouse"]).read_dataset()
    assert_rows_equal(
        dataset.appointments.drop("appointment_id", "reason_for_visit", "status"),
        [
            ("P1", "D1", date(2024, 1, 1), "14:30:00"),
            ("P1", "D9", date(2024, 4, 13), "09:00:00"),
        ],
    )
    assert_rows_equal(
        dataset.patients.select("date_of_birth"), [(date(1980, 2, 1),)] * 2
    )
    quarantine = open_run_log(spark, paths["reports"]).findings("quarantine")
    assert quarantine.filter("outcome = 'incomplete'").first().raw_values == invalid_row
    archived = RawArchive(spark, paths["archive"]).read(1).appointments
    assert_rows_equal(archived, (record.values() for record in tables["appointments"]))


def test_cli_lists_queries_and_reports_usage_errors(capsys):
    cli.main(["list"])
    assert "  daily_revenue: A daily billing series" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no query 'nonesuch'"):
        cli.main(["query", "nonesuch", "--data", "anywhere"])
    with pytest.raises(SystemExit, match="does not take --state"):
        cli.main(["query", "null_profile", "--data", "anywhere", "--state", "anywhere"])
