"""Full refresh: extract, clean, load, verify and report. Safe to rerun after any failure."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardbook.jobs import drift
from wardbook.jobs.archive import RawArchive
from wardbook.jobs.extract import extract, stage
from wardbook.jobs.load import load_in_run, preview
from wardbook.jobs.report import write_reports
from wardbook.jobs.run_log import RunLog
from wardbook.operators import cleaning
from wardbook.operators.cleaning import CleaningConfig
from wardbook.operators.frames import create_literal_df
from wardbook.parallel import map_in_parallel, run_in_parallel
from wardbook.plans.recipes import CLEANING_CONFIGS, clean_all, resolve_all_fill_values
from wardbook.plans.salvage import RecoveryOptions
from wardbook.quality import completeness
from wardbook.schemas import SOURCE_COLUMNS, WAREHOUSE_TABLE_NAMES, Dataset
from wardbook.sources.storage import materialize, scratch_folder
from wardbook.sources.warehouse import ParquetWarehouse, Warehouse, open_warehouse

RUN_LOG_FOLDER = "run_log"

_NO_SALVAGE = RecoveryOptions()
_REFRESH_AUDIT_SCHEMA = (
    f"{cleaning.AUDIT_SCHEMA}, recovered_cells bigint, repaired_links bigint"
)
_OUTPUTS_SCHEMA = "output_name string, kind string, row_count bigint, total double"


def open_run_log(spark: SparkSession, report_dir: str) -> RunLog:
    """Open the run log for the refreshes that write their reports to `report_dir`."""
    return RunLog(spark, f"{report_dir}/{RUN_LOG_FOLDER}")


def refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | Warehouse,
    report_dir: str,
    as_of: date | None = None,
    recipes: Mapping[str, CleaningConfig] = CLEANING_CONFIGS,
    multiline: bool = True,
    salvage: RecoveryOptions = _NO_SALVAGE,
    archive_dir: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse and the reports from the five CSV sources.

    Returns the `row_count` and control `total` of each table and report as written. A missing
    source aborts the run before anything is overwritten, and a failed table load aborts it before
    the reports. In both cases the run log records the outcome and any findings so far, with every
    dropped row in its `quarantine`. If `archive_dir` is set, the raw extract is archived there
    permanently.
    """
    warehouse = open_warehouse(spark, warehouse)
    report_warehouse = ParquetWarehouse(spark, report_dir)
    with open_run_log(spark, report_dir).run() as run:
        with scratch_folder(spark, "extract") as scratch_dir:
            raw = extract(spark, source_dir, multiline)
            staging_dir = (
                RawArchive(spark, archive_dir).next_folder()
                if archive_dir
                else scratch_dir
            )
            if salvage:
                raw, staging_dir = (
                    salvage.respell(stage(raw, staging_dir)),
                    f"{scratch_dir}/respelled",
                )
            is_archive = bool(archive_dir) and not salvage
            raw, recipes, audit_df = _stage_and_audit(
                raw, staging_dir, recipes, salvage, is_archive
            )
            resolved_configs = resolve_all_fill_values(raw, recipes)
            load_results, audit_df, _ = run_in_parallel(
                spark,
                lambda: load_in_run(run, clean_all(raw, resolved_configs), warehouse),
                lambda: run.record("cleaning_audit", audit_df),
                lambda: run.record(
                    "quarantine", completeness.quarantine(raw, resolved_configs)
                ),
            )
        _, report_metrics = run_in_parallel(
            spark,
            lambda: run.record("previews", preview(warehouse)),
            lambda: write_reports(warehouse, report_warehouse, as_of),
        )
        output_rows = [
            (result.table_name, "table", result.rows_stored, result.total)
            for result in load_results
        ]
        output_rows += [
            (name, "report", *metrics) for name, metrics in report_metrics.items()
        ]
        outputs_df = run.record(
            "outputs", create_literal_df(spark, output_rows, _OUTPUTS_SCHEMA)
        )
        drift.record_and_alert(
            run,
            drift.compute_run_metrics(
                completeness.summarize_tables(audit_df), report_metrics
            ),
        )
    return outputs_df


def read_last_refresh_audit(spark: SparkSession, report_dir: str) -> DataFrame:
    """Return the latest completed refresh's outputs with each table's drop and recovery counts."""
    run_log = open_run_log(spark, report_dir)
    outputs_df = run_log.findings("outputs")
    audit_df = run_log.findings("cleaning_audit").replace(
        WAREHOUSE_TABLE_NAMES, subset="table_name"
    )
    count_columns = [
        "sparse_dropped",
        "incomplete_dropped",
        "recovered_cells",
        "repaired_links",
    ]
    counts_df = audit_df.select(
        "run_number", F.col("table_name").alias("output_name"), *count_columns
    )
    latest_df = outputs_df.filter(
        F.col("run_number") == outputs_df.agg(F.max("run_number")).scalar()
    )
    return latest_df.join(counts_df, ["run_number", "output_name"], "left").drop(
        "run_number"
    )


def _stage_and_audit(
    raw: Dataset,
    data_dir: str,
    recipes: Mapping[str, CleaningConfig],
    salvage: RecoveryOptions,
    is_archive: bool,
) -> tuple[Dataset, Mapping[str, CleaningConfig], DataFrame]:
    """Stage the tables in `data_dir`, collecting cleaning audit metrics during the write.

    Unless writing to an archive, rows are stored with their audit flags and the returned configs
    read those flags. The statistics, load and quarantine steps then avoid revalidating each value.
    """
    observations = {name: Observation() for name in SOURCE_COLUMNS}
    staged_configs = (
        recipes
        if is_archive
        else {
            name: cleaning.with_stored_flags(config) for name, config in recipes.items()
        }
    )

    def stage_table(name: str) -> DataFrame:
        raw_df = raw.table(name)
        flagged_df, measures = cleaning.prepare_audit(
            raw_df, recipes[name], **salvage.changes(name)
        )
        observed_df = flagged_df.observe(
            observations[name], F.to_json(F.struct(*measures)).alias("audit")
        )
        output_df = observed_df.select(*raw_df.columns, *staged_configs[name].flags)
        return materialize(output_df, f"{data_dir}/{name}.parquet")

    staged = Dataset(**map_in_parallel(raw.spark, SOURCE_COLUMNS, stage_table))
    audit_rows = [
        (name, observation.get["audit"]) for name, observation in observations.items()
    ]
    audit_json_df = create_literal_df(
        raw.spark, audit_rows, "table_name string, audit string"
    )
    parsed_df = audit_json_df.withColumn(
        "audit", F.from_json("audit", _REFRESH_AUDIT_SCHEMA)
    )
    return staged, staged_configs, parsed_df.select("table_name", "audit.*")
