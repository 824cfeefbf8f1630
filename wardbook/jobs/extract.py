"""Extract the five CSV sources into a dataset of string-typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.parallel import map_in_parallel
from wardbook.schemas import SOURCE_COLUMNS, Dataset
from wardbook.sources import storage
from wardbook.sources.csv_files import read_csv


class MissingSourceError(FileNotFoundError):
    """Raised when any of the five sources is missing."""


def source_path(source_dir: str, name: str) -> str:
    """Return a source's input path, which may be a single file or a folder of files."""
    return f"{source_dir}/{name}_etl.csv"


def extract(spark: SparkSession, source_dir: str, multiline: bool = True) -> Dataset:
    """Read all five sources with missing values as null. Raise an error listing any not found."""
    paths = {name: source_path(source_dir, name) for name in SOURCE_COLUMNS}
    missing_sources = [
        f"{name} ({path})"
        for name, path in paths.items()
        if not storage.exists(spark, path)
    ]
    if missing_sources:
        raise MissingSourceError(f"source not found: {', '.join(missing_sources)}")

    def read_source(name: str) -> DataFrame:
        return read_csv(spark, paths[name], SOURCE_COLUMNS[name], multiline)

    return Dataset(**map_in_parallel(spark, paths, read_source))


def stage(raw: Dataset, data_dir: str) -> Dataset:
    """Write the extracted tables to a new data folder as Parquet and read them back.

    Cleaning scans each table several times. Staging parses the CSV only once and gives later
    passes splittable, columnar files.
    """

    def stage_table(name: str) -> DataFrame:
        return storage.materialize(raw.table(name), f"{data_dir}/{name}.parquet")

    return Dataset(**map_in_parallel(raw.spark, SOURCE_COLUMNS, stage_table))
