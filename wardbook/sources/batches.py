"""Parquet tables with idempotent writes keyed by batch ID.

Each batch has its own directory and becomes visible only after Spark commits it, so a job that
fails at any point can safely replay its last batch. Concurrent writers are not supported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wardbook.operators.frames import create_empty_df, union_all
from wardbook.operators.joins import salted_lookup
from wardbook.sources import storage

# Streaming batch IDs start at 0, so the initial load uses the preceding ID.
INITIAL_BATCH = -1

# Lookups of up to this many keys push down a key hash filter so Parquet can skip pages.
# With more keys, few pages could be skipped.
MAX_LOOKUP_KEYS = 10_000
# Compaction is worthwhile once pending batches reach this fraction of the snapshot's size.
COMPACTION_RATIO = 0.1


class BatchLog:
    """An append-only table written in batches.

    If `schema` is given, reading before the first batch returns an empty DataFrame.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def folder(self, batch_id: int) -> str:
        """Return the directory path for a batch."""
        return f"{self.path}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return storage.is_committed(self.spark, self.folder(batch_id))

    def batch_ids(self, before: float = math.inf) -> list[int]:
        """Return the committed batch IDs less than `before`, in ascending order."""
        markers = storage.glob(
            self.spark, f"{self.path}/batch=*/{storage.COMMIT_MARKER}"
        )
        committed_ids = (
            int(re.findall(r"/batch=(-?\d+)", marker)[-1]) for marker in markers
        )
        return sorted(batch_id for batch_id in committed_ids if batch_id < before)

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed, first moving aside any partial write."""
        if not self.has(batch_id):
            columns = self.schema.names if self.schema else df.columns
            storage.set_aside(self.spark, self.folder(batch_id))
            storage.write_parquet(df.select(columns), self.folder(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        if batch_ids:
            paths = [self.folder(batch_id) for batch_id in batch_ids]
            return self.spark.read.load(paths, format="parquet", schema=self.schema)
        if self.schema is None:
            raise LookupError(f"no batch has been stored in {self.path}")
        return create_empty_df(self.spark, self.schema)

    def read_last(self, before: float = math.inf) -> DataFrame:
        """Read the latest batch prior to `before`, for logs where each batch is a full snapshot."""
        if math.isfinite(before) and self.has(before - 1):
            # Fast path for the common streaming case: avoids listing all previous batches.
            return self.read([before - 1])
        return self.read(self.batch_ids(before)[-1:])


class TieredLog:
    """A batch log with tiered compaction, so reading even a long history touches few directories.

    Batch IDs must be consecutive from 0. Every `fan_in` batches in a tier are also written as one
    batch in the next tier, sorted by `order` so that filters on that column skip most of the data.
    """

    def __init__(self, batches: BatchLog, order: str, fan_in: int = 16) -> None:
        self.batches = batches
        self.order = order
        self.fan_in = fan_in

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch and compact each group it completes into the next tier."""
        self.batches.add(batch_id, df.sortWithinPartitions(self.order))
        level, count = 0, batch_id + 1
        while count % self.fan_in == 0:
            merged = self._tier(level).read(range(count - self.fan_in, count))
            level, count = level + 1, count // self.fan_in
            self._tier(level).add(count - 1, merged.orderBy(self.order))

    def read(self, before: int) -> DataFrame:
        """Read all batches with IDs less than `before`."""
        dfs, count = [], before
        while count or not dfs:
            dfs.append(
                self._tier(len(dfs)).read(range(count - count % self.fan_in, count))
            )
            count //= self.fan_in
        return union_all(dfs)

    def _tier(self, level: int) -> BatchLog:
        log = self.batches
        return (
            BatchLog(log.spark, f"{log.path}-tier-{level}", log.schema)
            if level
            else log
        )


class KeyedTable:
    """A merge-on-read table where each batch replaces all rows for the keys it contains.

    A batch writes only its own rows regardless of table size, and reads merge the batches with the
    latest snapshot. Rows are sorted by key hash, so looking up a few keys skips most of the data.
    Compaction into a new snapshot requires at least `compact_after` pending batches. If they are
    small relative to the snapshot, it is deferred until there are `compact_after` squared.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: StructType | str,
        compact_after: int = 16,
    ) -> None:
        self.key = key
        self.compact_after = compact_after
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        schema_with_hash = StructType(
            [*schema, StructField("_key_hash", IntegerType())]
        )
        self.snapshots = BatchLog(spark, f"{path}/snapshots", schema_with_hash)
        self.changes = BatchLog(spark, f"{path}/changes", self.snapshots.schema)

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot. Without one, the table starts empty."""
        self.snapshots.add(INITIAL_BATCH, self._hashed(df).orderBy("_key_hash"))

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch, replacing all existing rows with matching keys. Keys must not be null."""
        committed_ids = self.changes.batch_ids()
        if (
            committed_ids
            and batch_id < committed_ids[-1]
            and batch_id not in committed_ids
        ):
            raise ValueError(
                f"batch {batch_id} is new, but batch {committed_ids[-1]} is already stored"
            )
        self.changes.add(batch_id, self._hashed(df).sortWithinPartitions("_key_hash"))
        if self._should_compact(*self._layers(before=batch_id + 1)):
            current = self._hashed(self.read(before=batch_id + 1))
            self.snapshots.add(batch_id, current.orderBy("_key_hash"))

    def read(
        self, before: float = math.inf, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state, or the state `before` a batch, optionally filtered to `keys`."""
        snapshot_ids, pending_ids = self._layers(before)
        base, changes = self.snapshots.read(snapshot_ids), self.changes.read(
            pending_ids
        )
        if pending_ids:
            batch_id = F.regexp_extract("_metadata.file_path", r"batch=(\d+)/[^/]*$", 1)
            changes = changes.withColumn("_batch", batch_id.cast("long"))
        if keys is not None and (snapshot_ids or pending_ids):
            lookup_keys = keys.select(self.key).distinct()
            hash_filter = self._may_hold(lookup_keys)
            base, changes = (
                salted_lookup(df.filter(hash_filter), lookup_keys, self.key, "semi")
                for df in (base, changes)
            )
        merged = union_all([base, changes])
        if pending_ids:
            latest = changes.groupBy(self.key).agg(F.max("_batch").alias("_newest"))
            merged = salted_lookup(merged, latest, self.key, like=base).filter(
                "_batch <=> _newest"
            )
        return merged.drop("_batch", "_newest", "_key_hash")

    def obsolete_folders(self) -> list[str]:
        """List the directories that a retention job can safely delete, without deleting them.

        Excludes everything needed to replay the latest batch, since it may still be retried.
        """
        latest_ids = self.changes.batch_ids()[-1:]
        retained_ids = (
            self.snapshots.batch_ids(before=latest_ids[0])[-1:] if latest_ids else []
        )
        if not retained_ids:
            return []
        snapshot_dirs = map(
            self.snapshots.folder, self.snapshots.batch_ids(before=retained_ids[0])
        )
        change_dirs = map(
            self.changes.folder, self.changes.batch_ids(before=retained_ids[0] + 1)
        )
        return [*snapshot_dirs, *change_dirs]

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", F.hash(self.key))

    def _may_hold(self, keys: DataFrame) -> str:
        """Build a key hash predicate for Parquet pushdown. Rows stored without a hash pass it."""
        hashes = self._hashed(keys).select("_key_hash").take(MAX_LOOKUP_KEYS + 1)
        if len(hashes) > MAX_LOOKUP_KEYS:
            return "true"
        hash_list = ", ".join(str(row[0]) for row in hashes)
        return f"_key_hash IN ({hash_list}) OR _key_hash IS NULL" if hashes else "false"

    def _should_compact(self, snapshot_ids: list[int], pending_ids: list[int]) -> bool:
        if len(pending_ids) < self.compact_after:
            return False

        def sum_bytes(log: BatchLog, batch_ids: list[int]) -> int:
            return sum(
                storage.get_size_bytes(log.spark, log.folder(n)) for n in batch_ids
            )

        is_large = sum_bytes(self.changes, pending_ids) >= COMPACTION_RATIO * sum_bytes(
            self.snapshots, snapshot_ids
        )
        return is_large or len(pending_ids) >= self.compact_after**2

    def _layers(self, before: float) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of the change batches after it."""
        snapshot_ids = self.snapshots.batch_ids(before)[-1:]
        last_compacted_id = snapshot_ids[0] if snapshot_ids else -math.inf
        return snapshot_ids, [
            n for n in self.changes.batch_ids(before) if n > last_compacted_id
        ]
