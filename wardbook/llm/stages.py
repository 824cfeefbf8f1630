"""Sequential pipeline execution with per-stage checkpoints, so that interrupted runs can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.queries import read_table
from wardbook.llm.steps import store
from wardbook.operators.frames import union_with_label
from wardbook.sources import storage

logger = logging.getLogger(__name__)

# A (name, transform) pair. The transform takes the session, remaining documents and data folder.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_INPUT_TABLES = ("documents", "labels")


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Apply the stages to the `documents` table in `data_dir` and return the final result.

    Each result is checkpointed as Parquet in `<output_dir>/<number>_<name>` and read back by the
    next stage. Stages with a committed checkpoint are skipped. To avoid reusing stale results,
    `output_dir` is rejected if the input files or stage names have changed. Changes to a stage's
    logic are not detected and require a new `output_dir`.
    """
    _write_or_validate_manifest(
        output_dir, _build_run_manifest(spark, stages, data_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    for name, (_, transform) in zip(_stage_folder_names(stages), stages, strict=True):
        stage_dir = f"{output_dir}/{name}"
        if storage.is_committed(spark, stage_dir):
            logger.info("%s is already done", name)
            docs = storage.read_parquet(spark, stage_dir)
        else:
            logger.info("running %s", name)
            storage.set_aside(spark, stage_dir)
            docs = store(transform(spark, docs, data_dir), stage_dir)
    return docs


def summarize_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Count the `rows` and `characters` in the input and in each completed `stage`.

    `characters` is null for results without a `text` column.
    """
    results = {"0_documents": read_table(spark, data_dir, "documents")}
    for name in _stage_folder_names(stages):
        if storage.is_committed(spark, f"{output_dir}/{name}"):
            results[name] = storage.read_parquet(spark, f"{output_dir}/{name}")

    def compute_metrics(df: DataFrame) -> DataFrame:
        length = F.length("text") if "text" in df.columns else F.lit(None).cast("int")
        return df.agg(F.count("*").alias("rows"), F.sum(length).alias("characters"))

    return union_with_label(
        {name: compute_metrics(df) for name, df in results.items()}, "stage"
    )


def _stage_folder_names(stages: Sequence[Stage]) -> list[str]:
    return [f"{number}_{name}" for number, (name, _) in enumerate(stages, 1)]


def _build_run_manifest(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str
) -> DataFrame:
    """Return one row with the stage names and a hash of the input files' paths, sizes and mtimes."""
    paths = [f"{data_dir}/{name}.parquet" for name in _INPUT_TABLES]
    existing_paths = [path for path in paths if storage.exists(spark, path)]
    return spark.read.load(
        existing_paths, format="binaryFile", recursiveFileLookup=True
    ).agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("files"),
        F.lit(" ".join(_stage_folder_names(stages))).alias("stages"),
    )


def _write_or_validate_manifest(output_dir: str, manifest: DataFrame) -> None:
    spark = manifest.sparkSession
    manifest_dir = f"{output_dir}/origin"
    if not storage.is_committed(spark, manifest_dir):
        storage.set_aside(spark, manifest_dir)
        storage.write_parquet(manifest, manifest_dir)
    elif storage.read_parquet(spark, manifest_dir).first() != manifest.first():
        raise ValueError(
            f"{output_dir} was begun with other input files or stages; name a new folder"
        )
