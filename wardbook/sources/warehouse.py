"""Parquet, catalog and JDBC warehouse backends for tables that are overwritten in full."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from wardbook.parallel import map_in_parallel
from wardbook.schemas import WAREHOUSE_TABLE_NAMES, Dataset
from wardbook.sources import storage


class MissingTableError(LookupError):
    """Raised when a table was never written or has no committed version."""


class Warehouse(ABC):
    """Base class for backends that read and write tables by name."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def replace(self, name: str, df: DataFrame) -> None:
        """Write a table, overwriting any existing data and schema."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Return a stored table, or raise if it cannot be read."""

    def replace_counted(self, name: str, df: DataFrame) -> int:
        """Overwrite a table and return the row count observed during the write."""
        observed_df, observation = storage.observe_metrics(df, rows="count(*)")
        self.replace(name, observed_df)
        return observation.get["rows"]

    def count(self, name: str) -> int:
        """Return a table's row count."""
        return self.read(name).count()

    def read_back(self, name: str, column: str | None) -> tuple[int, float | None]:
        """Return a table's row count and the sum of `column`, if given, in a single scan."""
        sum_sql = f"sum(double({column or 'NULL'}))"
        df, observation = storage.observe_metrics(
            self.read(name), rows="count(*)", total=sum_sql
        )
        df.select().write.save(format="noop", mode="append")
        return observation.get["rows"], observation.get["total"]

    def read_dataset(self) -> Dataset:
        """Read the five cleaned hospital tables."""
        tables = map_in_parallel(self.spark, WAREHOUSE_TABLE_NAMES.values(), self.read)
        return Dataset.build(lambda source: tables[WAREHOUSE_TABLE_NAMES[source]])


class ParquetWarehouse(Warehouse):
    """Warehouse backed by one Parquet folder per table under a root folder.

    A table whose first write was interrupted has no commit marker and is treated as missing.
    Overwrites are staged and then swapped in, so the last committed version stays readable after
    any failure. Previous versions remain under `_replaced/`, and incomplete ones under `_incoming/`
    or `_set_aside/`, until a retention job deletes them. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark)
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> ParquetWarehouse:
        """Create an empty warehouse in the shared folder that is deleted on application exit."""
        return cls(spark, storage.create_scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of a table's folder."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self._last_good(name) is not None

    def replaced_versions(self, name: str) -> list[str]:
        """Return the paths of a table's previous versions, oldest first."""
        return sorted(storage.glob(self.spark, f"{self.root}/_replaced/{name}/*"))

    def replace(self, name: str, df: DataFrame) -> None:
        path = self.path(name)
        if not storage.is_committed(self.spark, path):
            storage.set_aside(self.spark, path)
            storage.write_parquet(df, path)
            return
        version = f"{name}/{storage.generate_version_id()}"
        storage.write_parquet(df, f"{self.root}/_incoming/{version}")
        storage.move(self.spark, path, f"{self.root}/_replaced/{version}")
        storage.move(self.spark, f"{self.root}/_incoming/{version}", path)

    def read(self, name: str) -> DataFrame:
        path = self._last_good(name)
        if path is None:
            raise MissingTableError(f"no complete table {name!r} in {self.root}")
        return storage.read_parquet(self.spark, path)

    def _last_good(self, name: str) -> str | None:
        """Return the table's path, or its previous version's if a swap was interrupted."""
        if storage.is_committed(self.spark, self.path(name)):
            return self.path(name)
        return max(self.replaced_versions(name), default=None)


class CatalogWarehouse(Warehouse):
    """Warehouse backed by managed tables in an existing database of the session catalog.

    Each table is written under a staging name and renamed once complete, so the last committed
    version stays readable after any failure. Previous versions remain as `<name>__replaced_*` until
    a retention job drops them. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, database: str) -> None:
        super().__init__(spark)
        self.database = database

    def replaced_versions(self, name: str) -> list[str]:
        """Return the qualified names of a table's previous versions, oldest first."""
        tables_df = self.spark.sql(
            f"SHOW TABLES IN {self.database} LIKE '{name}__replaced_*'"
        )
        return sorted(f"{self.database}.{row.tableName}" for row in tables_df.collect())

    def replace(self, name: str, df: DataFrame) -> None:
        table = f"{self.database}.{name}"
        version = storage.generate_version_id()
        df.write.saveAsTable(f"{table}__incoming_{version}")
        if self.spark.catalog.tableExists(table):
            self._rename(table, f"{table}__replaced_{version}")
        self._rename(f"{table}__incoming_{version}", table)

    def read(self, name: str) -> DataFrame:
        table = f"{self.database}.{name}"
        if not self.spark.catalog.tableExists(table):
            table = max(self.replaced_versions(name), default=None)
        if table is None:
            raise MissingTableError(f"no complete table {name!r} in {self.database}")
        return self.spark.table(table)

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {table} RENAME TO {new_name}")


class JdbcWarehouse(Warehouse):
    """Warehouse backed by a SQL database, using at most `max_connections` per read or write.

    Data is staged in the shared folder before the database is modified, so the existing table is
    lost only if the transfer itself fails. `options`, such as `user` and `password`, are passed
    through to Spark's JDBC source.
    """

    _ROWS_PER_TRIP = "10000"
    _LARGEST_BOUND = 2**62

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ) -> None:
        super().__init__(spark)
        self._quote = "`" if url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        self._options = {
            "url": url,
            "numPartitions": str(max_connections),
            "batchsize": self._ROWS_PER_TRIP,
            "fetchsize": self._ROWS_PER_TRIP,
            **(options or {}),
        }

    @classmethod
    def embedded(cls, spark: SparkSession) -> JdbcWarehouse:
        """Create an empty Derby database in a scratch folder for local experimentation."""
        folder_uri = urlparse(storage.create_scratch_folder(spark, "database"))
        if not storage.is_local_mode(spark) or folder_uri.scheme not in ("", "file"):
            raise RuntimeError(
                "an embedded database needs a local session; give a JDBC URL"
            )
        # Derby would otherwise leave its log in the working directory.
        system_properties = spark._jvm.java.lang.System.getProperties()
        system_properties.putIfAbsent(
            "derby.stream.error.file", f"{folder_uri.path}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{folder_uri.path}/tables;create=true")

    def replace(self, name: str, df: DataFrame) -> None:
        self.replace_counted(name, df)

    def read(self, name: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on its first date or numeric column."""
        df = self._load(dbtable=name)
        partition_types = ("date", "double", "bigint", "int")
        partition_column = next(
            (col for col, dtype in df.dtypes if dtype in partition_types), None
        )
        if partition_column is None:
            return df
        quoted = f"{self._quote}{partition_column}{self._quote}"
        bounds_df = self._load(
            query=f"SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {name}"
        )
        lower_bound, upper_bound = bounds_df.first()
        if lower_bound is None:
            return df
        return self._load(
            dbtable=name,
            partitionColumn=partition_column,
            lowerBound=self._bound(lower_bound),
            upperBound=self._bound(upper_bound),
        )

    def replace_counted(self, name: str, df: DataFrame) -> int:
        with storage.scratch_folder(self.spark, "transfer") as folder:
            staged_df, metrics = storage.materialize_with_metrics(
                df, f"{folder}/rows", rows="count(*)"
            )
            staged_df.write.save(
                format="jdbc", mode="overwrite", dbtable=name, **self._options
            )
        return metrics["rows"]

    def count(self, name: str) -> int:
        return int(self._load(query=f"SELECT COUNT(*) AS n FROM {name}").first()[0])

    def read_back(self, name: str, column: str | None) -> tuple[int, float | None]:
        """Push the row count and column sum down to the database."""
        if column is None:
            return self.count(name), None
        total = f"SUM({self._quote}{column}{self._quote}) AS total"
        row_count, total = self._load(
            query=f"SELECT COUNT(*) AS n, {total} FROM {name}"
        ).first()
        return int(row_count), None if total is None else float(total)

    def _load(self, **options: str) -> DataFrame:
        return self.spark.read.load(format="jdbc", **self._options, **options)

    def _bound(self, value: object) -> str:
        """Format a partition bound, clamping and flooring floats because Spark requires integers.

        Bounds only determine the partition stride and do not filter out any rows.
        """
        if isinstance(value, float):
            value = math.floor(
                max(-self._LARGEST_BOUND, min(value, self._LARGEST_BOUND))
            )
        return str(value)


def open_warehouse(spark: SparkSession, location: str | Warehouse) -> Warehouse:
    """Open the warehouse at a JDBC URL, `catalog:<database>` or a folder path."""
    if isinstance(location, Warehouse):
        return location
    if location.startswith("jdbc:"):
        return JdbcWarehouse(spark, location)
    if location.startswith("catalog:"):
        return CatalogWarehouse(spark, location.removeprefix("catalog:"))
    return ParquetWarehouse(spark, location)
