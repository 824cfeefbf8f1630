"""Queries that run the operators with production settings on the corpus tables in a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.byte_network import ByteNetwork
from wardbook.llm.mixing import plan_mix
from wardbook.llm.packing import cut_pieces, place_pieces
from wardbook.llm.quality import fit_quality_model, score_quality
from wardbook.llm.simhash import near_duplicate_groups
from wardbook.llm.suffix_dedup import find_repeats
from wardbook.llm.token_counts import count_tokens, read_vocabulary
from wardbook.llm.token_files import read_token_files, write_token_files
from wardbook.llm.tokenizing import Encoder, resolve_tokenizer_path
from wardbook.llm.top_k import quantize, top_k_inner_products
from wardbook.sources.storage import create_scratch_folder

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_REPEATED_WORDS = 50
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings` or `pages`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of documents held out for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece to a sequence, replacing its token ids with a CRC32 checksum."""
    encoder = Encoder(
        docs.sparkSession, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), 0
    )
    pieces = cut_pieces(docs, encoder, SEQUENCE_TOKENS)
    return place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and out-of-vocabulary words per document."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return one row per piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, quality_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a weighted mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS).allocation()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and report the removed spans."""
    return find_repeats(read_table(spark, data_dir, "documents"), MIN_REPEATED_WORDS)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to files, then read them back and summarise each document."""
    output = output or create_scratch_folder(spark, "tokens")
    encoder = Encoder(
        spark, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), 1
    )
    write_token_files(read_table(spark, data_dir, "documents"), encoder, output)
    return (
        read_token_files(spark, output)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product of every 50th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
