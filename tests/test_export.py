"""Tests for exporting reports to CSV."""

import csv
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from wardbook.jobs import export as export_job
from wardbook.jobs.export import export_reports
from wardbook.jobs.report import REPORTS, ReportSpec


def sum_counts(counts):
    return sum(float(count) for count in counts if count)


def test_failed_export_preserves_previous_output(spark, tmp_path, monkeypatch):
    failing_df = spark.range(1).selectExpr(
        "double(raise_error('made-up failure')) AS total"
    )
    monkeypatch.setattr(
        export_job, "REPORTS", {"totals": ReportSpec("total", lambda *_: failing_df)}
    )
    (tmp_path / "totals.csv").write_text("total\n1\n")
    with pytest.raises(PySparkException, match="made-up failure"):
        export_reports(SimpleNamespace(spark=spark, read_dataset=dict), str(tmp_path))
    assert (tmp_path / "totals.csv").read_text() == "total\n1\n"
