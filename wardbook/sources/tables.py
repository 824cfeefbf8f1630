"""Readers for raw extracts and feeds, each stored as a `<name>.parquet` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.schemas import RAW_SCHEMAS, Dataset


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table exactly as delivered, without any cleaning."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_raw_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Read the five raw extracts."""
    return Dataset.build(lambda name: read_raw(spark, data_dir, name))


def stream_raw(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read a raw table as a stream that processes each new file once.

    A backlog is split into batches of about `max_batch_bytes` to limit the work lost on a restart.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    # The streaming file source rejects a single file's path, but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(pattern)
