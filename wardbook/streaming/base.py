"""Base classes for streaming jobs, each with an output folder, a checkpoint and a stored result."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardbook.parallel import map_in_parallel
from wardbook.sources.batches import BatchLog
from wardbook.sources.storage import scratch_folder, write_parquet

# State is never evicted, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables in one folder.

    When restarted on the same folder, it resumes from the checkpoint without double counting.
    """

    output_mode = "append"

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self.stream = stream
        self.spark = stream.sparkSession
        self.folder = folder

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's output. Must be idempotent: a restart may replay the last batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with an optional trigger, such as `processingTime="1 minute"`."""
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        with _apply_state_defaults(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    @contextmanager
    def _held(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Materialize a batch in a scratch folder for reuse and accurate join size estimates."""
        with scratch_folder(self.spark, "batch") as folder:
            write_parquet(batch_df, f"{folder}/rows")
            yield self.spark.read.schema(batch_df.schema).parquet(f"{folder}/rows")


class RoutingJob(StreamJob):
    """Appends each micro-batch of a stateless stream to multiple tables.

    `routes` maps each table name to a function that filters and transforms the batch for that
    table. The first table is the job's result.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        routes: Mapping[str, Callable[[DataFrame], DataFrame]],
    ) -> None:
        super().__init__(stream, folder)
        self.routes = routes
        self.tables = {
            name: BatchLog(self.spark, f"{folder}/{name}", transform(stream).schema)
            for name, transform in routes.items()
        }

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def append_to_table(name: str) -> None:
            self.tables[name].add(batch_id, self.routes[name](batch_df))

        map_in_parallel(self.spark, self.routes, append_to_table)

    def result(self) -> DataFrame:
        return next(iter(self.tables.values())).read()


class SummaryJob(StreamJob):
    """Writes a full snapshot of a small streaming aggregate after every micro-batch.

    Each snapshot is written to its own folder, so readers never see a partial write.
    """

    output_mode = "complete"

    def __init__(
        self, summary: DataFrame, folder: str, schema: StructType | None = None
    ) -> None:
        super().__init__(summary, folder)
        self.versions = BatchLog(
            self.spark, f"{folder}/summary", schema or summary.schema
        )

    def summarize(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the snapshot to write for this batch."""
        return batch_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.versions.has(batch_id):
            # Spark commits state only when the batch is evaluated, so a replay cannot be skipped.
            batch_df.write.save(format="noop", mode="append")
        else:
            self.versions.add(batch_id, self.summarize(batch_df, batch_id))

    def result(self) -> DataFrame:
        return self.versions.read_last()
