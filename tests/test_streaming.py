"""Tests that streaming output is independent of batching, arrival order and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfmill.operators.cleaning import normalize
from shelfmill.plans import loading
from shelfmill.plans.tables import CLEAN, FILE_LEDGER, LANDED, QUARANTINE, RAW
from shelfmill.queries import loading_sql, streams, streams_sql
from shelfmill.queries.scratch import create_seeded_warehouse
from shelfmill.schemas import RECORD_FIELDS
from shelfmill.sources.inputs import get_input_path, read_inputs, stream_input
from shelfmill.sources.warehouse import Transaction
from shelfmill.streaming import ingest, monitors
from shelfmill.streaming.sink import drain
from tests import naive_pages as naive
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    products,
    make_records,
    collect_rows,
)


@pytest.fixture
def deliver_roughly(spark, messy_dir, tmp_path, monkeypatch):
    """Return a function that streams a table as three files of randomly ordered rows.

    Failures are injected into two batches: one just before the warehouse commit and one just
    after it. Each file's modification time is months earlier than the previous file's.
    """
    original_commit = Transaction.commit

    def fail_before_commit(txn):
        raise OSError("made-up crash")

    def fail_after_commit(txn):
        original_commit(txn)
        fail_before_commit(txn)

    def stream_with_failures(table_name, make_writer):
        table = pq.read_table(get_input_path(messy_dir, table_name))
        row_order = random.Random(3).sample(range(len(table)), len(table))
        input_dir = Path(get_input_path(str(tmp_path), table_name))
        input_dir.mkdir()
        for i, failing_commit in enumerate(
            (None, fail_after_commit, fail_before_commit)
        ):
            pq.write_table(table.take(row_order[i::3]), input_dir / f"{i}.parquet")
            os.utime(input_dir / f"{i}.parquet", (0, 10**9 - i * 10**7))
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Transaction, "commit", failing_commit)
                    drain(make_writer(stream_input(spark, str(tmp_path), table_name)))
            drain(make_writer(stream_input(spark, str(tmp_path), table_name)))

    return stream_with_failures


@pytest.mark.parametrize(
    ("monitor", "sql", "compact_after"),
    [
        (monitors.DAILY_TRENDS, streams_sql.STREAM_DAILY_TRENDS, 9),
        (monitors.QUALITY_COUNTERS, streams_sql.STREAM_QUALITY_COUNTERS, 1),
        (monitors.LATEST_PRICES, streams_sql.STREAM_LATEST_PRICES, 9),
        (monitors.BLOCKED_PAGES, streams_sql.STREAM_BLOCKED_PAGES, 2),
    ],
    ids=list(monitors.MONITORS),
)
def test_monitors_match_batch_sql(
    deliver_roughly, warehouse, messy_dir, monkeypatch, monitor, sql, compact_after
):
    monkeypatch.setattr(
        "shelfmill.streaming.sink.BATCHES_PER_COMPACTION", compact_after
    )
    deliver_roughly(
        monitor.input_table, lambda stream_df: monitor.writer(stream_df, warehouse)
    )
    assert_matches_sql(monitor.read(warehouse), sql, messy_dir)


def test_concurrent_monitors_can_share_a_warehouse(spark, warehouse, tiny_dir):
    writers = [
        monitor.writer(stream_input(spark, tiny_dir, monitor.input_table), warehouse)
        for monitor in monitors.MONITORS.values()
    ]
    for query in [writer.trigger(availableNow=True).start() for writer in writers]:
        query.awaitTermination()
    assert not any(
        monitor.read(warehouse).isEmpty() for monitor in monitors.MONITORS.values()
    )


@pytest.mark.parametrize("monitor", [monitors.DAILY_TRENDS, monitors.LATEST_PRICES])
def test_uses_rocksdb_state_store_regardless_of_session_default(
    spark, warehouse, tiny_dir, monitor
):
    writer = monitor.writer(
        stream_input(spark, tiny_dir, monitor.input_table), warehouse
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics


def test_hot_key_is_deduplicated_before_shuffle(spark, warehouse, tmp_path):
    base_record = {"source": "a", "category": "lamps"}
    duplicates = [{**base_record, "record_id": 2**60, "price": "10"}] * 3000
    input_df = make_records(
        spark, *duplicates, {**base_record, "record_id": 2**60 + 1, "price": "20"}
    )
    input_df.coalesce(1).write.parquet(get_input_path(str(tmp_path), "scraped_records"))
    stream_df = stream_input(spark, str(tmp_path), "scraped_records")
    query = (
        monitors.DAILY_TRENDS.writer(stream_df, warehouse)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert collect_rows(
        monitors.DAILY_TRENDS.read(warehouse), "sightings", "avg_price"
    ) == [(2, 15.0)]
    state_operators = {op.operatorName: op for op in query.lastProgress.stateOperators}
    assert state_operators["dedupe"].numRowsUpdated == 2
    assert state_operators["dedupe"].customMetrics["numDroppedDuplicateRows"] == 0


@pytest.mark.parametrize("max_folders", [2, 24])
def test_ingest_records(
    deliver_roughly, warehouse, messy_dir, monkeypatch, max_folders
):
    monkeypatch.setattr("shelfmill.streaming.sink.MAX_FOLDERS", max_folders)
    deliver_roughly(
        "scraped_records", lambda stream_df: ingest.ingest_records(stream_df, warehouse)
    )
    columns = ("record_id", *RECORD_FIELDS, "scraped_at")
    clean_df = warehouse.read(ingest.CLEAN_FROM_RECORDS).select(*columns)
    assert_matches_sql(clean_df, streams_sql.STREAM_INGEST_AND_CLEAN, messy_dir)
    raw_df = warehouse.read(ingest.RAW_FROM_RECORDS)
    first_per_url_sql = (
        "SELECT url, min(record_id) AS record_id FROM scraped_records GROUP BY url"
    )
    assert_matches_sql(raw_df.select("url", "record_id"), first_per_url_sql, messy_dir)
    assert raw_df.select("id").distinct().count() == raw_df.count()
    assert warehouse.read(CLEAN).exceptAll(normalize(warehouse.read(RAW))).isEmpty()


def test_ingest_pages(spark, deliver_roughly, warehouse, messy_dir):
    shops_df, rules_df = read_inputs(spark, messy_dir, "shops", "selector_rules")
    deliver_roughly(
        "listing_pages",
        lambda stream_df: ingest.ingest_pages(stream_df, shops_df, rules_df, warehouse),
    )
    raw_df = warehouse.read(ingest.RAW_FROM_PAGES).drop("id")
    expected = naive.deduplicate_by_url(naive.scraped_records(messy_dir))
    assert_same_rows(
        collect_rows(raw_df), naive.select_columns(expected, raw_df.columns)
    )


def test_ingest_pages_from_single_file(spark, sample_dir):
    raw_df = streams.stream_pages_to_raw(spark, sample_dir)
    expected = naive.deduplicate_by_url(naive.scraped_records(sample_dir))
    assert_same_rows(
        collect_rows(raw_df), naive.select_columns(expected, raw_df.columns)
    )


def test_ingest_files(deliver_roughly, warehouse, messy_dir):
    deliver_roughly(
        "record_files", lambda stream_df: ingest.ingest_files(stream_df, warehouse)
    )
    ledger_df = warehouse.read(FILE_LEDGER)
    landed_df = warehouse.read(LANDED)
    assert_matches_sql(ledger_df, streams_sql.STREAM_JSON_FILES, messy_dir)
    assert_matches_sql(
        landed_df.drop("scraped_at"), loading_sql.LOAD_JSON_FILES, messy_dir
    )
    rejected_files = collect_rows(ledger_df.where("NOT accepted"), "file_name")
    assert rejected_files and rejected_files == collect_rows(
        warehouse.read(QUARANTINE), "file_name"
    )


def test_stream_preserves_rows_written_by_batch_job(spark, warehouse, tmp_path):
    with warehouse.change() as txn:
        existing_df = make_records(spark, {"url": "u", "title": "stored"})
        loading.store_raw(
            txn, existing_df.withColumnRenamed("record_id", "file_id"), ["file_id"]
        )
    input_df = make_records(spark, {"url": "u"}, {"url": "v"})
    input_df.write.parquet(get_input_path(str(tmp_path), "scraped_records"))
    stream_df = stream_input(spark, str(tmp_path), "scraped_records", files_per_batch=1)
    drain(ingest.ingest_records(stream_df, warehouse))
    assert collect_rows(warehouse.read(RAW), "url", "title") == [
        ("u", "stored"),
        ("v", "item"),
    ]


def run_record_ingestion(spark, input_dir, warehouse, *rows):
    input_df = make_records(spark, *rows)
    input_df.write.parquet(
        get_input_path(str(input_dir), "scraped_records"), mode="append"
    )
    drain(
        ingest.ingest_records(
            stream_input(spark, str(input_dir), "scraped_records"), warehouse
        )
    )


def test_micro_batch_appends_rows_and_reads_only_url_index(
    spark, sample_dir, tmp_path, monkeypatch
):
    warehouse = create_seeded_warehouse(spark, sample_dir, RAW, CLEAN)
    initial_ids = collect_rows(warehouse.read(RAW), "id")
    run_record_ingestion(spark, tmp_path, warehouse, {"record_id": 9, "url": "new"})
    assert collect_rows(warehouse.read(RAW), "id")[:-1] == initial_ids

    tables_read = []
    original_read_history = Transaction.read_history

    def spy_read_history(txn, table):
        tables_read.append(table.name)
        return original_read_history(txn, table)

    with monkeypatch.context() as patch:
        patch.setattr(Transaction, "read_history", spy_read_history)
        run_record_ingestion(
            spark,
            tmp_path,
            warehouse,
            {"record_id": 1, "url": "new", "title": "earlier"},
        )
    assert tables_read == ["url_index"]
    assert collect_rows(warehouse.read(RAW), "id")[:-1] == initial_ids
    assert collect_rows(warehouse.read(CLEAN).where("url = 'new'"), "title") == [
        ("earlier",)
    ]
    plan = get_physical_plan(warehouse.read(RAW).where("price > 1200"))
    assert "GreaterThan(price,1200" in plan and "Aggregate" not in plan


def test_stream_detects_external_writes_between_batches(spark, warehouse, tmp_path):
    run_record_ingestion(spark, tmp_path, warehouse, {"url": "first"})
    with warehouse.change() as txn:
        txn.append(CLEAN, products(spark, {"id": 2**50, "url": "restored"}))
    run_record_ingestion(
        spark, tmp_path, warehouse, {"url": "first"}, {"url": "restored"}
    )
    assert collect_rows(warehouse.read(RAW).where(f"id > {2**50}"), "url") == [
        ("restored",)
    ]
    clean_rows = collect_rows(warehouse.read(CLEAN), "url", "title")
    assert clean_rows == [("first", "item"), ("restored", "item 1")]


def test_stream_fails_to_start_when_checkpoint_is_lost(spark, warehouse, tiny_dir):
    with warehouse.change() as txn:
        txn.marks["stream:files"] = 4
    with pytest.raises(RuntimeError, match="is gone"):
        ingest.ingest_files(stream_input(spark, tiny_dir, "record_files"), warehouse)
