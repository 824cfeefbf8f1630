"""Tests for warehouses, shared storage and incrementally written tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows_equal, settings_applied
from wardbook.sources import storage
from wardbook.sources.batches import BatchLog, KeyedTable, TieredLog
from wardbook.sources.warehouse import (
    CatalogWarehouse,
    JdbcWarehouse,
    MissingTableError,
    ParquetWarehouse,
    open_warehouse,
)


def make_failing_df(spark):
    """Return a DataFrame that raises an error when its last row is evaluated."""
    return spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('made-up failure')) AS id"
    )


@pytest.fixture(
    params=["folder", "catalog:default", "jdbc:derby:memory:storage;create=true"]
)
def warehouse(spark, tmp_path, request):
    return open_warehouse(
        spark, str(tmp_path) if request.param == "folder" else request.param
    )


def test_replace_overwrites_schema_and_round_trips_values(spark, warehouse):
    rows = [
        (" é\N{GRINNING FACE}\t ", date(1, 1, 1), -1e300),
        ("x" * 40_000, date(9999, 12, 31), 0.1),
        *[("", date(2024, 2, 29), 0.0)] * 2,
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "text string, day date, number double")
    warehouse.replace("things", spark.range(3))
    assert (
        warehouse.replace_counted("things", df)
        == warehouse.count("things")
        == len(rows)
    )
    assert warehouse.read("things").dtypes == df.dtypes
    assert_rows_equal(warehouse.read("things"), rows)


def test_failed_replace_preserves_existing_table(spark, warehouse):
    warehouse.replace("kept", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace("kept", make_failing_df(spark))
    assert_rows_equal(warehouse.read("kept"), [(0,), (1,)])


def test_replace_can_read_from_target_table(spark, warehouse):
    warehouse.replace("grown", spark.range(2))
    warehouse.replace("grown", warehouse.read("grown").selectExpr("id + 10 AS id"))
    assert_rows_equal(warehouse.read("grown"), [(10,), (11,)])


def test_catalog_table_recovers_from_interrupted_swap(spark):
    warehouse = CatalogWarehouse(spark, "default")
    original_rename = CatalogWarehouse._rename
    with pytest.raises(MissingTableError):
        warehouse.read("swapped")
    warehouse.replace("swapped", spark.range(1))

    def rename_and_fail(*args):
        original_rename(*args)
        raise OSError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up stop"
    ):
        patch.setattr(CatalogWarehouse, "_rename", rename_and_fail)
        warehouse.replace("swapped", spark.range(9))
    assert_rows_equal(warehouse.read("swapped"), [(0,)])
    warehouse.replace("swapped", spark.range(2))
    assert_rows_equal(warehouse.read("swapped"), [(0,), (1,)])
    assert len(warehouse.replaced_versions("swapped")) == 1


def test_jdbc_read_is_partitioned(spark):
    database = JdbcWarehouse.embedded(spark)
    database.replace(
        "things", spark.range(100).selectExpr("string(id) AS name", "id / 3 AS size")
    )
    assert database.read("things").rdd.getNumPartitions() == 8
    assert database.read("things").distinct().count() == 100


def test_table_is_missing_after_failed_first_write_until_rewritten(spark, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        warehouse.replace("things", make_failing_df(spark))
    with pytest.raises(MissingTableError):
        warehouse.read("things")
    warehouse.replace("things", spark.range(2))
    assert_rows_equal(warehouse.read("things"), [(0,), (1,)])


def test_existing_files_at_table_or_batch_path_are_backed_up(spark, tmp_path):
    for name in ("things", "batch=0"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "notes.txt").write_text(name)
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    log = BatchLog(spark, str(tmp_path))
    warehouse.replace("things", spark.range(1))
    log.add(0, spark.range(1))
    assert_rows_equal(warehouse.read("things").union(log.read()), [(0,), (0,)])
    backup_contents = {
        file.read_text() for file in tmp_path.glob("_set_aside/*/*/notes.txt")
    }
    assert backup_contents == {"things", "batch=0"}


def test_parquet_table_recovers_from_failed_write_and_interrupted_swap(spark, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    original_move = storage.move
    warehouse.replace("things", spark.range(1))
    with pytest.raises(PySparkException):
        warehouse.replace("things", make_failing_df(spark))
    assert_rows_equal(warehouse.read("things"), [(0,)])

    def move_and_fail(*args):
        original_move(*args)
        raise OSError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up stop"
    ):
        patch.setattr(storage, "move", move_and_fail)
        warehouse.replace("things", spark.range(9))
    assert_rows_equal(warehouse.read("things"), [(0,)])
    warehouse.replace("things", spark.range(2))
    assert_rows_equal(warehouse.read("things"), [(0,), (1,)])


def test_folder_rotation_retains_last_two_iterations(spark):
    folders = storage.rotate_iteration_folders(spark)
    paths = [next(folders).removesuffix("/rows") for _ in range(4)]
    assert [storage.exists(spark, path) for path in paths] == [False, False, True, True]


def make_stub_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.get_shared_folder(configured_session) == "hdfs:///shared"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            storage.get_shared_folder(make_stub_session(master, {}))


def test_scratch_folder_is_under_shared_folder_and_cleanup_preserves_siblings(spark):
    sibling = storage.create_scratch_folder(spark, "test")
    with storage.scratch_folder(spark, "test") as folder:
        assert folder.startswith(storage.get_shared_folder(spark)) and storage.exists(
            spark, folder
        )
    assert not storage.exists(spark, folder) and storage.exists(spark, sibling)


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    assert_rows_equal(log.read(), [])
    log.add(0, spark.range(2))
    log.add(0, spark.range(50))
    with pytest.raises(PySparkException):
        log.add(1, make_failing_df(spark))
    assert_rows_equal(log.read(), [(0,), (1,)])
    log.add(1, spark.range(1))
    assert_rows_equal(log.read(), [(0,), (1,), (0,)])


def test_keyed_table_reads_are_consistent_across_compaction(spark, tmp_path):
    schema = "key string, n int"
    table = KeyedTable(spark, str(tmp_path), "key", schema, compact_after=2)
    current = [("a", -1), ("a", -1), ("z", -1), (None, -1)]
    table.initialize(spark.createDataFrame(current, schema))
    for batch_id, keys in enumerate(["ab", "bbc", "a", "cd", "b"]):
        previous, updates = current, [(key, batch_id) for key in keys]
        current = [row for row in previous if row[0] not in set(keys)] + updates
        table.replace(batch_id, spark.createDataFrame(updates, schema))
        assert_rows_equal(table.read(), current)
        assert_rows_equal(table.read(before=batch_id), previous)

    obsolete = {
        str(Path(folder).relative_to(tmp_path)) for folder in table.obsolete_folders()
    }
    compacted = {f"changes/batch={i}" for i in range(4)}
    assert obsolete == {"snapshots/batch=-1", "snapshots/batch=1"} | compacted


def test_keyed_table_rejects_out_of_order_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", "id bigint")
    table.replace(5, spark.range(1))
    with pytest.raises(ValueError, match="batch 5 is already stored"):
        table.replace(4, spark.range(1))


def test_small_batch_avoids_full_table_scan_and_rewrite(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", "id bigint", compact_after=2)
    table.initialize(spark.range(1_000_000))
    for batch_id in (0, 1):
        table.replace(batch_id, spark.range(1))
    assert table.snapshots.batch_ids() == [-1]

    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = table.read(keys=spark.range(3))
        assert_rows_equal(result, [(0,), (1,), (2,)])
    leaves = result._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [
        leaves.apply(i).metrics().get("numOutputRows") for i in range(leaves.size())
    ]
    assert (
        3
        < sum(metric.get().value() for metric in metrics if metric.isDefined())
        < 100_000
    )


def test_tiered_log_reads_history_from_compacted_folders(spark, tmp_path):
    log = TieredLog(BatchLog(spark, str(tmp_path / "log"), "id bigint"), "id", fan_in=2)
    for batch_id in (0, 1, 2, 3, 3, 4):
        log.add(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    for before in range(6):
        assert_rows_equal(log.read(before), [(n,) for n in range(before)])
    assert len({Path(file).parent for file in log.read(5).inputFiles()}) == 2
