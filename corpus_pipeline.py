"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its output
is checkpointed to Parquet and read back, so a failure loses at most one stage of work.

    spark-submit corpus_pipeline.py --data data --output corpus
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import queries
from wardbook.llm.mixing import plan_mix
from wardbook.llm.quality import filter_by_quality_score
from wardbook.llm.simhash import drop_near_duplicates
from wardbook.llm.stages import run_stages, summarize_stages
from wardbook.llm.suffix_dedup import remove_repeats
from wardbook.session import get_session
from wardbook.sources.storage import create_scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`."""
    return filter_by_quality_score(
        docs, queries.quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, dropping any document this empties."""
    return _recompute_n_chars(remove_repeats(docs, queries.MIN_REPEATED_WORDS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    mix = plan_mix(docs, queries.SOURCE_WEIGHTS, max_epochs=queries.MAX_EPOCHS)
    return _recompute_n_chars(mix.documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a sequence and offset to each piece of every row, including repeats and null texts."""
    return queries.build_packing_plan(docs)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces an empty result.

    If `output_dir` is set, checkpoints outlive the application and a later call resumes from them.
    """
    return run_stages(
        spark, STAGES, sf_dir, output_dir or create_scratch_folder(spark, "pipeline")
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and show the output size of each stage."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the documents and labels tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of every stage"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardbook").setLevel(logging.INFO)
    spark = get_session()
    run(spark, args.data, args.output)
    summarize_stages(spark, STAGES, args.data, args.output).orderBy("stage").show(
        truncate=False
    )


if __name__ == "__main__":
    main()
