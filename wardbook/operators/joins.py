"""Joins that handle data skew, where one key holds a large share of the rows.

- `salted_lookup` joins records to a table with few rows per key, and salts the hot keys.
- `salted_left_join` also handles hot keys in the lookup table.
- `lookup` is for distinct rows, and relies on adaptive query execution (AQE) to handle skew.
- `tiled_join` performs a many-to-many join, and salts both sides.
- `salted_cross_join` builds a Cartesian product, such as all combinations of two sets of labels.

When both sides are aggregated to a few rows per key, prefer a plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.frames import as_list, estimated_bytes, filter_not_null
from wardbook.sources.storage import materialize

# Only the most frequent keys are salted, which bounds the lists sent to every task. The others
# join as usual: a key outside the top 100 holds less than 1% of the rows.
MAX_SALTED_KEYS = 100
MAX_TILED_KEYS = 10_000

# Hot keys are detected by sampling. Keys with fewer than MIN_SALTED_ROWS rows are not worth salting.
SAMPLED_SHARE = 0.01
MIN_SALTED_ROWS = 2000
# A tile joins about this many rows from each side, so it yields about a million rows.
TILE_SIDE = 1000
MAX_SALT_BUCKETS = 4096


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup table, keeping the plan eligible for AQE skew join optimization.

    Spark broadcasts the table if it is small enough. Otherwise AQE splits skewed partitions of
    `rows`, but only if both sides come directly from a shuffle and nothing downstream relies on
    the join's partitioning. A plain join to a table that was just grouped by the join key does
    not qualify, so the hot key stays in one task. A null-safe join does qualify, because it is
    partitioned differently from the aggregation.

    `how` is 'left', 'inner', 'semi' or 'anti'. Null keys match only if `match_nulls` is set.
    """
    key_aliases = {key: f"_lookup_{key}" for key in as_list(on)}
    if not match_nulls:
        table = filter_not_null(table, on)
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup` that salts hot keys and replicates their `table` rows to every salt bucket.

    Spark measures skew in compressed bytes, so it misses keys whose rows are mostly duplicates.
    This function eagerly samples the keys instead, unless the table is small enough to broadcast.

    Pass `like` to sample a cheaper DataFrame with a key distribution similar to `rows`; the sample
    affects only partitioning. Null keys are always salted, since upstream joins may produce them.
    """
    if _fits_in_broadcast(table):
        return lookup(rows, table, on, how, match_nulls)
    keys = as_list(on)
    hot_key_hashes = _hot_key_hashes(rows if like is None else like, keys)
    is_hot = F.xxhash64(*keys).isin(hot_key_hashes) | F.isnull(keys[0])
    rows, table = _salt_and_replicate(rows, table, is_hot, "_slice")
    return lookup(rows, table, [*keys, "_slice"], how, match_nulls).drop("_slice")


def salted_left_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    like: DataFrame,
    match_nulls: bool = False,
) -> DataFrame:
    """Run a left `salted_lookup` against a table that may have hot keys of its own."""
    joinable_df = table if match_nulls else filter_not_null(table, key)
    hot_key_hashes = (
        [] if _fits_in_broadcast(table) else _hot_key_hashes(joinable_df, [key])
    )
    if not hot_key_hashes:
        return salted_lookup(rows, table, key, "left", match_nulls, like)
    is_hot = F.xxhash64(key).isin(hot_key_hashes)
    table, rows = _salt_and_replicate(
        table.withColumn("_found", F.lit(True)), rows, is_hot, "_part"
    )
    like = like.withColumn("_part", F.lit(0))
    joined_df = salted_lookup(rows, table, [key, "_part"], "left", match_nulls, like)
    # Hot keys were sampled from `table`, so they always match. Drop rows from empty salt buckets.
    return joined_df.filter(F.col("_found") | ~is_hot).drop("_found", "_part")


def _salt_and_replicate(
    skewed_df: DataFrame, other_df: DataFrame, is_hot: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt `skewed_df` and replicate `other_df` so that each matching pair joins exactly once."""
    num_buckets = _num_salt_buckets(skewed_df)
    # The row hash spreads a key that arrives in one partition, and the partition ID spreads exact
    # duplicates. Unlike a random salt, both are deterministic across task retries.
    salt = F.pmod(
        _row_hash(skewed_df).cast("long") + F.spark_partition_id(), num_buckets
    )
    max_salt = F.when(is_hot, num_buckets - 1).otherwise(0)
    return (
        skewed_df.withColumn(salt_col, F.when(is_hot, salt.cast("int")).otherwise(0)),
        other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), max_salt))),
    )


def _num_salt_buckets(rows: DataFrame) -> int:
    return min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_SALT_BUCKETS,
    )


def _row_hash(rows: DataFrame) -> Column:
    return F.hash(*(f"`{name}`" for name, dtype in rows.dtypes if "map<" not in dtype))


def salted_cross_join(
    rows: DataFrame, other_df: DataFrame, wanted: Column | None = None
) -> DataFrame:
    """Each of some distinct rows once per entry; or once, with nulls, if it is not `wanted`.

    The rows are dealt to slices and the entries copied to each, so no task gathers either side.
    """
    num_buckets = _num_salt_buckets(rows)
    salt = F.pmod(_row_hash(rows), num_buckets)
    if wanted is not None:
        salt = F.when(wanted, salt).otherwise(-1 - salt)
    replicated_df = other_df.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return (
        rows.withColumn("_slice", salt)
        .join(replicated_df, "_slice", "left")
        .drop("_slice")
    )


def has_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate that matches rows with a hot key. Eagerly samples `rows`."""
    return F.xxhash64(key).isin(_hot_key_hashes(rows, [key]))


def _hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    sample_df = rows.select(keys).sample(SAMPLED_SHARE, seed=0)
    counts_df = sample_df.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    hot_keys_df = counts_df.filter(
        f"count >= {MIN_SALTED_ROWS * SAMPLED_SHARE}"
    ).orderBy(F.desc("count"))
    return [row.key_hash for row in hot_keys_df.take(MAX_SALTED_KEYS)]


def _fits_in_broadcast(table: DataFrame) -> bool:
    return (
        estimated_bytes(table) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_for_broadcast(table: DataFrame) -> DataFrame:
    """Materialize a lookup table if its estimated size exceeds the broadcast threshold.

    Spark's estimate ignores filters, and the actual size is known only after shuffling both sides.
    """
    return table if _fits_in_broadcast(table) else materialize(table)


def unambiguous_values_per_key(
    table: DataFrame, key: str, columns: str | Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per key, keeping a column's value only if it is unambiguous.

    Nulls are ignored; a column with no value or conflicting values becomes null. Joining to the
    result never causes fan-out, however often an ID is duplicated.
    """
    agg_exprs = (
        F.expr(f"if(min(`{name}`) = max(`{name}`), min(`{name}`), NULL) AS `{name}`")
        for name in as_list(columns)
    )
    return table.groupBy(key).agg(*agg_exprs)


def count_rows_per_key(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the `left_rows` and `right_rows` counts for every non-null join key on either side."""
    keys = as_list(on)
    combined_df = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    grouped = filter_not_null(combined_df, keys).groupBy(keys)
    sizes = grouped.agg(
        F.expr("count_if(is_left) AS left_rows"),
        F.expr("count_if(NOT is_left) AS right_rows"),
    )
    # Always true, but it prevents either count from being pruned, so all consumers reuse one shuffle.
    return sizes.filter("left_rows + right_rows > 0")


def pad_unmatched(right: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add a row of nulls to `right` for each left-only key, according to `count_rows_per_key`.

    An inner join to the result is equivalent to a left join, and can be split on both sides.
    """
    unmatched_df = sizes.filter("right_rows = 0").drop("left_rows", "right_rows")
    return right.unionByName(unmatched_df, allowMissingColumns=True)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    sizes: DataFrame | None = None,
    tile_side: int | None = None,
) -> DataFrame:
    """Run a many-to-many inner join that distributes each hot key's output across many tasks.

    AQE looks only at input sizes, so it misses a key whose two moderately sized sides fan out
    into billions of rows. This join salts both sides of a hot key, and joins each pair of salt
    buckets (a tile) separately.

    `sizes` is the `count_rows_per_key` result for the two sides, or for cheaper DataFrames with
    similar key distributions. It affects only partitioning, never the result.
    """
    keys, tile_side = as_list(on), tile_side or TILE_SIDE
    sizes = count_rows_per_key(left, right, keys) if sizes is None else sizes

    def num_buckets_sql(side: str) -> str:
        return f"int(least({side}_rows div {tile_side} + 1, {MAX_SALT_BUCKETS})) AS _{side}_slices"

    hot_keys_df = (
        sizes.filter(f"greatest(left_rows, right_rows) >= {tile_side}")
        .selectExpr(*keys, num_buckets_sql("left"), num_buckets_sql("right"))
        .orderBy(F.expr("-_left_slices * _right_slices"), *keys)
        .limit(MAX_TILED_KEYS)
    )

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        # The partition ID spreads exact duplicates, and is deterministic across task retries.
        salt = F.pmod(F.hash(F.spark_partition_id(), "*"), f"_{side}_slices")
        return (
            rows.join(F.broadcast(hot_keys_df), keys, "left")
            .withColumn(f"_{side}_slice", F.coalesce(salt, F.lit(0)))
            .withColumn(
                f"_{other_side}_slice",
                F.expr(f"explode(sequence(0, coalesce(_{other_side}_slices, 1) - 1))"),
            )
            .drop("_left_slices", "_right_slices")
        )

    salt_cols = ["_left_slice", "_right_slice"]
    joined_df = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left"), keys + salt_cols
    )
    return joined_df.drop(*salt_cols)
