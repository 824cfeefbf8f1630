"""Exact top-k maximum inner product search using norm buckets.

Candidates are range-partitioned into blocks by descending norm. Each query searches the
highest-norm block first to get a score threshold, then prunes blocks whose norms are too small to
reach it. A task holds one query block and one candidate block at a time; neither side is broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.norm_buckets import NO_SCORE, SLACK, VectorBlock, search
from wardbook.llm.shipping import ship_library
from wardbook.llm.steps import count_below, long_array, store

BLOCK_CANDIDATES = 16_384
BLOCK_QUERIES = 16_384

# Maximum number of evenly spaced blocks whose norms are used to route queries.
_ROUTING_STEPS = 1024
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(("query", "query_id", "vec_id", "score"), pa.int64())
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`, or null if it does not fit in an int64."""

    def quantize_component(x: Column) -> Column:
        scaled = scale * x.cast("double")
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_candidates: int = BLOCK_CANDIDATES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both DataFrames contain integer vectors. Ties are broken by ascending id, and candidates with
    the query's own id are excluded. Neither side is deduplicated. Shorter vectors are zero-padded,
    so an empty vector scores 0. Rows with a null id, vector or component are dropped. Scores are
    clamped to the int64 range. Other columns are ignored.
    """
    ship_library(candidates.sparkSession)
    valid_candidates = store(_usable(candidates, id_col, vector_col))
    num_blocks = max(1, math.ceil(valid_candidates.count() / block_candidates))
    by_norm = valid_candidates.repartitionByRange(
        num_blocks, F.desc("norm"), "id", "number"
    )
    blocks = store(
        by_norm.select("id", "vector", "norm", F.spark_partition_id().alias("block"))
    )

    valid_queries = store(_usable(queries, id_col, vector_col)).withColumnRenamed(
        "number", "query"
    )
    num_groups = max(1, math.ceil(valid_queries.count() / block_queries))
    valid_queries = valid_queries.withColumn(
        "group", F.pmod(F.hash("query"), F.lit(num_groups))
    )
    tiles = blocks.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
    )

    first_block_queries = valid_queries.withColumns(
        {"block": F.lit(0), "floor": F.lit(NO_SCORE)}
    )
    first_hits = store(_search_tiles(first_block_queries, tiles.filter("block = 0"), k))
    kth_score = F.when(F.count("*") == k, F.min("score"))
    thresholds = first_hits.groupBy("query").agg(kth_score.alias("floor"))
    queries_with_threshold = valid_queries.join(thresholds, "query", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(NO_SCORE))
    )
    remaining_hits = _search_tiles(
        _route_queries(queries_with_threshold, blocks), tiles.filter("block > 0"), k
    )

    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (
        first_hits.union(remaining_hits)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed = vectors.select(
        vectors[id_col].cast("long").alias("id"),
        vectors[vector_col].cast("array<long>").alias("vector"),
        F.monotonically_increasing_id().alias("number"),
    )
    norm = F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))")
    return typed.withColumn("norm", norm).filter("id IS NOT NULL AND norm IS NOT NULL")


def _route_queries(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate each query to every `block` after the first that could meet its score threshold."""
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    stride = last_block // _ROUTING_STEPS + 1
    bounds = blocks.groupBy(F.expr(f"block div {stride}")).agg(
        F.max("norm"), F.max("block")
    )
    sorted_bounds = sorted(bounds.collect(), reverse=True)
    norms = F.lit([norm * (1 + SLACK) for _, norm, _ in sorted_bounds]).cast(
        "array<double>"
    )
    num_pruned = count_below(norms, F.col("floor") / F.greatest("norm", F.lit(1.0)))
    max_block = long_array([*(block for _, _, block in sorted_bounds), 0])[
        num_pruned
    ].cast("int")
    return queries.filter(max_block > 0).withColumn(
        "block", F.explode(F.sequence(F.lit(1), max_block))
    )


def _search_tiles(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(candidate_table):
            return _HITS_SCHEMA.empty_table()
        lengths = (
            pc.list_value_length(table["vector"])
            for table in (query_table, candidate_table)
        )
        dim = max(pc.max(table_lengths).as_py() for table_lengths in lengths)
        thresholds = query_table["floor"].to_numpy()
        scores, ids = search(
            _to_block(query_table, dim), thresholds, _to_block(candidate_table, dim), k
        )
        rows, cols = np.nonzero(scores != NO_SCORE)
        query_keys = query_table.select(["query", "id"]).take(rows).columns
        return pa.table(
            [*query_keys, ids[rows, cols], scores[rows, cols]], schema=_HITS_SCHEMA
        )

    tile_key = ["group", "block"]
    return (
        queries.groupBy(tile_key)
        .cogroup(candidates.groupBy(tile_key))
        .applyInArrow(search_tile, "query long, query_id long, vec_id long, score long")
    )


def _to_block(table: pa.Table, dim: int) -> VectorBlock:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    values = np.zeros((len(table), dim), np.int64)
    values[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return VectorBlock(table["id"].to_numpy(), values, table["norm"].to_numpy())
