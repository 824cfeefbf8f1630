"""Utilities for storage shared by all executors, on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Marker file that Spark adds to an output folder once the write is committed.
COMMIT_MARKER = "_SUCCESS"
# Parquet footer metadata key under which Spark stores the schema.
_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path via the JVM, as PySpark has no wrapper for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def has_file_larger_than(spark: SparkSession, path: str, num_bytes: int) -> bool:
    """Return whether a file, or any single file in a folder, exceeds `num_bytes`."""
    if get_size_bytes(spark, path) <= num_bytes:
        return False
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .filter(f"length > {num_bytes}")
        .isEmpty()
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or of all files under a folder, without running a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to `new_path`, which must not already exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not move {path} to {new_path}")


def set_aside(spark: SparkSession, path: str) -> None:
    """Free `path` for a new write by moving any existing data to a sibling `_set_aside/` folder.

    The data is usually left over from an incomplete write, but is kept in case it is not ours.
    """
    if exists(spark, path):
        parent, _, name = qualify_path(spark, path).rpartition("/")
        move(spark, path, f"{parent}/_set_aside/{name}/{generate_version_id()}")


def generate_version_id() -> str:
    """Generate a unique version ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}_{uuid.uuid4().hex[:8]}"


def write_parquet(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a new Parquet folder with a commit marker, even if the cluster disables markers."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(path, compression=compression)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder, using Spark's footer schema if present to avoid an inference job."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{path}/part-*.parquet")
    part_files = fs.globStatus(hadoop_path)
    if not part_files:
        return spark.read.parquet(path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    footer = parquet.ParquetFileReader.readFooter(fs.getConf(), part_files[0])
    schema_json = footer.getFileMetaData().getKeyValueMetaData().get(_SCHEMA_KEY)
    schema = schema_json and StructType.fromJson(json.loads(schema_json))
    return spark.read.load(path, format="parquet", schema=schema)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has a commit marker, meaning its write completed."""
    return exists(spark, f"{path}/{COMMIT_MARKER}")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share the driver's disk and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data. Only local mode defaults to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardbook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique subfolder of the shared folder that is deleted on application exit."""
    path = f"{get_shared_folder(spark)}/wardbook-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch folder and delete it when the `with` block exits."""
    path = create_scratch_folder(spark, label)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet folder (a scratch folder by default) and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives the
    optimizer accurate size statistics and allows column pruning downstream.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark, 'step')}/rows"
    write_parquet(rows, path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, path: str | None = None, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute SQL aggregates over it in the same pass."""
    observed_df, observation = observe_metrics(rows, **aggregates)
    return materialize(observed_df, path), observation.get


def observe_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an Observation that holds the SQL aggregates after it is written."""
    observation = Observation()
    metric_exprs = (F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    return rows.observe(observation, *metric_exprs), observation


def rotate_iteration_folders(spark: SparkSession) -> Iterator[str]:
    """Yield a new output path per iteration. Each iteration may read only the previous output.

    Older outputs are deleted along the way. The last two remain until the application exits.
    """
    folders: list[str] = []
    while True:
        if len(folders) == 2:
            fs, hadoop_path = _get_fs_and_path(spark, folders.pop(0))
            fs.delete(hadoop_path, True)
        folders.append(create_scratch_folder(spark, "pass"))
        yield f"{folders[-1]}/rows"
