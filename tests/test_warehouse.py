"""Tests for warehouse tables: atomic commits, upserts and the shared checkpoint folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from shelfmill.schemas import LONG, TEXT, build_schema
from shelfmill.sources import workspace
from shelfmill.sources.warehouse import (
    ConcurrentWriteError,
    Table,
    Warehouse,
    get_tombstone_table,
)
from shelfmill.streaming.sink import compact_recent_folders
from tests.support import collect_rows

STOCK = Table("stock", build_schema(key=TEXT, n=LONG))
OTHER = Table("other", STOCK.schema)


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), STOCK.schema)


def test_multi_table_writes_commit_atomically(spark, warehouse, rows):
    with warehouse.change() as txn:
        txn.append(STOCK, rows(("a", 1)))
        txn.append(OTHER, txn.read(STOCK))
        txn.marks["step"] = 1
        assert warehouse.read(STOCK).isEmpty() and warehouse.change().marks == {}
    reopened = Warehouse(spark, warehouse.folder.uri)
    assert (
        collect_rows(reopened.read(STOCK))
        == collect_rows(reopened.read(OTHER))
        == [("a", 1)]
    )
    assert reopened.change().marks == {"step": 1}


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    with warehouse.change() as txn:
        txn.append(STOCK, rows(("a", 1)))
    failing_df = rows(("b", 2), ("c", 3)).where(
        assert_true(col("n") < 3, "lost").isNull()
    )
    with pytest.raises(Exception, match="lost"), warehouse.change() as txn:
        txn.replace(STOCK, rows(("z", 0)))
        txn.append(STOCK, failing_df)
    assert collect_rows(warehouse.read(STOCK)) == [("a", 1)]


def test_concurrent_writes_to_same_table_reject_second_commit(warehouse, rows):
    first_txn = warehouse.change()
    second_txn = warehouse.change()
    first_txn.append(STOCK, rows(("a", 1)))
    second_txn.append(STOCK, rows(("a", 2)))
    first_txn.commit()
    with pytest.raises(ConcurrentWriteError):
        second_txn.commit()
    assert collect_rows(warehouse.read(STOCK)) == [("a", 1)]


def test_writes_to_different_tables_commit_but_stale_read_conflicts(warehouse, rows):
    first_txn, second_txn, reader_txn = [warehouse.change() for _ in range(3)]
    for txn, table in ((first_txn, STOCK), (second_txn, OTHER)):
        txn.upsert(table, rows((table.name, 1)), ["key"])
        txn.marks[table.name] = True
    reader_txn.marks["rows"] = reader_txn.read(STOCK).count()
    first_txn.commit()
    second_txn.commit()
    with pytest.raises(ConcurrentWriteError, match=STOCK.name):
        reader_txn.commit()
    assert [collect_rows(warehouse.read(t)) for t in (STOCK, OTHER)] == [
        [("stock", 1)],
        [("other", 1)],
    ]
    assert warehouse.change().marks == {"stock": True, "other": True}


def test_reopened_warehouse_loads_latest_commit(spark, warehouse):
    for version in range(1, 20):
        with Warehouse(spark, warehouse.folder.uri).change() as txn:
            assert txn.marks.get("number", 0) == version - 1
            txn.marks["number"] = version


def test_reader_keeps_snapshot_and_replaced_folders_are_reported_as_unreferenced(
    warehouse, rows
):
    with warehouse.change() as txn:
        txn.append(STOCK, rows(("a", 1)))
    snapshot_df = warehouse.read(STOCK)
    old_paths = txn.paths(STOCK)
    with warehouse.change() as txn:
        txn.replace(STOCK, snapshot_df.withColumn("n", col("n") + 1))
    assert (collect_rows(snapshot_df), collect_rows(warehouse.read(STOCK))) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert warehouse.unlisted_folders() == old_paths


def test_registered_external_files_are_not_modified(warehouse, rows, tmp_path):
    rows(("a", 1)).write.parquet(str(tmp_path / "given"))
    original_files = sorted((tmp_path / "given").iterdir())
    extended_table = STOCK.plus(note=TEXT)
    with warehouse.change() as txn:
        txn.adopt(STOCK, str(tmp_path / "given"))
        txn.append(extended_table, rows(("b", 2)).withColumn("note", lit("new")))
    assert collect_rows(warehouse.read(extended_table)) == [
        ("a", 1, None),
        ("b", 2, "new"),
    ]
    assert sorted((tmp_path / "given").iterdir()) == original_files


def test_upserts_keep_latest_row_per_key_before_and_after_compaction(warehouse, rows):
    extended_table = STOCK.plus(note=TEXT)
    with warehouse.change() as txn:
        txn.append(STOCK, rows(("a", 1), ("b", 1), ("c", 1)))
    for updates in ([("a", 2), (None, 2)], [("b", 0)], [(None, None)], [("c", 0)]):
        with warehouse.change() as txn:
            txn.upsert(STOCK, rows(*updates), ["key"])
    with warehouse.change() as txn:
        txn.append(extended_table, rows(("c", 5)).withColumn("note", lit("back")))
    expected = [(None, None, None), ("a", 2, None), ("b", 0, None), ("c", 5, "back")]
    assert collect_rows(warehouse.read(extended_table)) == expected
    with warehouse.change() as txn:
        txn.compact(STOCK)
    assert (
        len(txn.paths(STOCK)) == 1
        and collect_rows(txn.read_history(extended_table)) == expected
    )


def test_tombstoned_rows_stay_deleted_across_compactions(spark, warehouse, monkeypatch):
    monkeypatch.setattr("shelfmill.streaming.sink.MAX_FOLDERS", 3)
    table = Table("numbers", build_schema(id=LONG))
    txn = warehouse.change()
    txn.append(table, spark.range(-20_000, 0))
    large_folder = txn.paths(table)[0]
    for i in range(6):
        txn.append(table, spark.range(2 * i, 2 * i + 2))
        txn.append(get_tombstone_table(table), spark.range(2 * i, 2 * i + 1))
        compact_recent_folders(txn, table)
        assert max(len(txn.paths(t)) for t in (table, get_tombstone_table(table))) <= 3
    assert txn.paths(table)[0] == large_folder
    odd_ids = [(n,) for n in range(1, 12, 2)]
    assert collect_rows(txn.read(table).where("id >= 0")) == odd_ids
    txn.compact(table)
    assert collect_rows(txn.read_history(table).where("id >= 0")) == odd_ids
    assert txn.paths(get_tombstone_table(table)) == []


@pytest.mark.parametrize(
    ("condition", "total"), [("id > 0", 3), ("id > 9", None), ("false", None)]
)
def test_checkpoint_collects_metrics_during_write(spark, condition, total):
    df = spark.range(3).where(condition).distinct()
    assert workspace.checkpoint_with_metrics(df, total=F.sum("id"))[1] == {
        "total": total
    }


def test_checkpoints_are_written_to_configured_folder(spark):
    checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_CONF_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = workspace.checkpoint(spark.range(3))
    # Spark may clean up earlier checkpoints at any time, so count only new ones.
    assert (
        len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
        and checkpointed_df.count() == 3
    )
    assert str(checkpoint_dir) in workspace.new_temp_path(spark, "job")


def test_scratch_folder_cleanup_deletes_only_its_own_files(spark):
    checkpointed_df = workspace.checkpoint(spark.range(3))
    with pytest.raises(OSError, match="made-up"), workspace.scratch_folder(
        spark
    ) as scratch_dir:
        workspace.checkpoint_iteration(checkpointed_df, scratch_dir)
        raise OSError("made-up crash")
    assert (
        not Path(scratch_dir.removeprefix("file:")).exists()
        and checkpointed_df.count() == 3
    )


def test_cluster_requires_shared_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_CONF_KEY):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
