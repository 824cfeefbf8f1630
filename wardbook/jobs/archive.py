"""Permanent archive of each run's raw extract, for auditing, change detection and replay."""

from __future__ import annotations

import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.jobs.extract import stage
from wardbook.jobs.load import LoadReport, load
from wardbook.operators.frames import (
    estimate_grouping_partitions,
    filter_not_null,
    union_with_label,
)
from wardbook.operators.joins import has_hot_key
from wardbook.parallel import map_in_parallel
from wardbook.plans.recipes import clean_all
from wardbook.schemas import SOURCE_COLUMNS, Dataset, get_id_column
from wardbook.sources import storage
from wardbook.sources.tables import read_raw_dataset
from wardbook.sources.warehouse import Warehouse


class RawArchive:
    """An append-only archive with one snapshot folder per extract, named `run-<number>-<UTC time>`.

    A partially written snapshot keeps its run number but is not listed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def next_folder(self) -> str:
        """Return the output path for the next snapshot."""
        run_number = max(self._folders(), default=0) + 1
        return f"{self.path}/run-{run_number:05d}-{datetime.now(UTC):%Y%m%dT%H%M%SZ}"

    def add(self, raw: Dataset) -> Dataset:
        """Archive the five raw tables and return them read back from the snapshot."""
        return stage(raw, self.next_folder())

    def run_numbers(self) -> list[int]:
        """Return the numbers of the runs with all five tables committed, in ascending order."""
        return sorted(
            number for number, path in self._folders().items() if self._is_whole(path)
        )

    def read(self, run_number: int) -> Dataset:
        """Read the raw tables archived for a run."""
        snapshot_dir = self._folders().get(run_number)
        if snapshot_dir is None or not self._is_whole(snapshot_dir):
            raise LookupError(f"{self.path} holds no whole copy of run {run_number}")
        return read_raw_dataset(self.spark, snapshot_dir)

    def replay(self, run_number: int, warehouse: Warehouse) -> LoadReport:
        """Rebuild a warehouse using only the given run's snapshot."""
        report = load(clean_all(self.read(run_number)), warehouse)
        report.raise_if_failed()
        return report

    def changes(self, run_number: int) -> DataFrame:
        """Return each table's `archived_rows` and its ID change counts since the previous run."""
        current = self.read(run_number)
        earlier_runs = [number for number in self.run_numbers() if number < run_number]
        previous = self.read(earlier_runs[-1]) if earlier_runs else None

        def compare_table(name: str) -> DataFrame:
            if previous:
                return compare_versions(previous.table(name), current.table(name))
            # Every ID is new in the first run, so the other columns are not needed.
            ids_df = current.table(name).select(get_id_column(name))
            return compare_versions(ids_df.limit(0), ids_df)

        return union_with_label(
            map_in_parallel(self.spark, SOURCE_COLUMNS, compare_table), "table_name"
        )

    def _folders(self) -> dict[int, str]:
        paths = storage.glob(self.spark, f"{self.path}/run-[0-9]*-*")
        return {int(re.findall(r"/run-(\d+)", path)[-1]): path for path in paths}

    def _is_whole(self, snapshot_dir: str) -> bool:
        table_paths = (f"{snapshot_dir}/{name}.parquet" for name in SOURCE_COLUMNS)
        return all(storage.is_committed(self.spark, path) for path in table_paths)


def compare_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row with the new row count and the counts of added, removed and changed IDs.

    The first column is the ID. An ID has changed if its set of distinct rows differs. The tables
    are unioned and aggregated, which avoids the fan-out of joining on duplicate IDs or rows.
    """
    key = new_df.columns[0]
    combined_df = old_df.selectExpr("*", "false AS is_new").union(
        new_df.selectExpr("*", "true")
    )
    keyed_df = filter_not_null(combined_df, key)
    is_hot_key = has_hot_key(keyed_df, key)
    # Nearly all rows are distinct, so map-side aggregation would only waste memory. Repartitioning
    # by ID avoids a second shuffle. Hot keys are pre-aggregated and shuffled on all columns.
    non_skewed_df = keyed_df.filter(~is_hot_key).repartition(
        estimate_grouping_partitions(combined_df), key
    )
    flags_df = _compute_change_flags(non_skewed_df, new_df.columns).union(
        _compute_change_flags(keyed_df.filter(is_hot_key), new_df.columns)
    )
    counts_df = flags_df.selectExpr(
        "count_if(NOT was_there) AS ids_added",
        "count_if(NOT is_there) AS ids_removed",
        "count_if(was_there AND is_there AND differs) AS ids_changed",
    )
    return counts_df.select(
        new_df.selectExpr("count(*)").scalar().alias("archived_rows"), "*"
    )


def _compute_change_flags(df: DataFrame, columns: list[str]) -> DataFrame:
    """Flag, per ID, which versions contain it and whether any of its rows is in only one."""
    distinct_rows_df = df.groupBy(columns).agg(
        F.expr("bool_or(NOT is_new) AS was_there"),
        F.expr("bool_or(is_new) AS is_there"),
    )
    return distinct_rows_df.groupBy(columns[0]).agg(
        F.expr("bool_or(was_there) AS was_there"),
        F.expr("bool_or(is_there) AS is_there"),
        F.expr("bool_or(was_there != is_there) AS differs"),
    )
