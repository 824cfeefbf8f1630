"""Tests that a failed run resumes after its last completed stage and rejects stale checkpoints."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.support import assert_rows_equal
from wardbook.llm.stages import run_stages, summarize_stages


def drop_blank(spark, docs, data_dir):
    return docs.filter("text != ''")


def measure(spark, docs, data_dir):
    return docs.select("doc_id", F.length("text").alias("length"))


def fail_while_writing(spark, docs, data_dir):
    return docs.select(F.raise_error("stopped").cast("long").alias("doc_id"))


@pytest.fixture
def folders(spark, tmp_path):
    rows = [(1, "one"), (2, None), (3, "three"), (4, "")]
    documents(spark, rows).write.parquet(str(tmp_path / "data" / "documents.parquet"))
    return str(tmp_path / "data"), str(tmp_path / "output")


def test_resume_reruns_only_incomplete_stages(spark, folders):
    first_attempt = [("filter", drop_blank), ("measure", fail_while_writing)]
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(spark, first_attempt, *folders)
    completed = [("0_documents", 4, 8), ("1_filter", 2, 8)]
    assert_rows_equal(summarize_stages(spark, first_attempt, *folders), completed)

    second_attempt = [("filter", fail_while_writing), ("measure", measure)]
    assert_rows_equal(run_stages(spark, second_attempt, *folders), [(1, 3), (3, 5)])
    assert_rows_equal(
        summarize_stages(spark, second_attempt, *folders),
        [*completed, ("2_measure", 2, None)],
    )


@pytest.mark.parametrize("table", ["documents", "labels"])
def test_rejects_checkpoint_when_input_changes(spark, folders, table):
    run_stages(spark, [("filter", drop_blank)], *folders)
    documents(spark, [(5, "new")]).write.parquet(
        f"{folders[0]}/{table}.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="other input"):
        run_stages(spark, [("filter", drop_blank)], *folders)


def test_rejects_checkpoint_when_upstream_stage_changes(spark, folders):
    run_stages(spark, [("filter", drop_blank), ("measure", measure)], *folders)
    with pytest.raises(ValueError, match="stages"):
        run_stages(
            spark, [("other_filter", drop_blank), ("measure", measure)], *folders
        )
