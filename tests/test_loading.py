"""Tests for loading the raw and clean tables, including deduplication and idempotency."""

from datetime import date
from itertools import islice

import pytest

from shelfmill.plans import loading, resuming
from shelfmill.plans.tables import (
    CLEAN,
    FILE_LEDGER,
    LANDED,
    LOAD_LOG,
    QUARANTINE,
    RAW,
    REJECTED,
)
from shelfmill.queries.loading import store_raw_records
from shelfmill.queries.loading_sql import NEW_RAW_RECORDS
from shelfmill.schemas import DATE, LONG, RECORD_FILE_SCHEMA
from shelfmill.sources.inputs import read_input
from shelfmill.sources.warehouse import Warehouse
from tests.support import (
    NAN,
    assert_matches_sql,
    make_timestamp,
    products,
    make_records,
    collect_rows,
    read_table_rows,
)


def run(warehouse, step, *args):
    with warehouse.change() as txn:
        return step(txn, *args)


def append_products(warehouse, table, *rows):
    with warehouse.change() as txn:
        txn.append(table, products(warehouse.spark, *rows))


def test_new_raw_rows_match_sql_and_get_increasing_ids(spark, data_dir, either_way):
    appended_df = store_raw_records(spark, data_dir)
    assert_matches_sql(appended_df.drop("id"), NEW_RAW_RECORDS, data_dir)
    ids = [new_id for _, new_id in collect_rows(appended_df, "record_id", "id")]
    assert ids == sorted(set(ids))
    assert ids[0] > max(row["id"] for row in read_table_rows(data_dir, "products_raw"))


def test_store_raw_creates_missing_table_and_is_idempotent(spark, warehouse):
    records_df = make_records(
        spark, *[{"url": None}] * 2, {"url": "u", "title": None}, {"url": "u"}
    )
    assert run(warehouse, loading.store_raw, records_df).count == 2
    assert run(warehouse, loading.store_raw, records_df).count == 0
    assert collect_rows(warehouse.read(RAW), "url", "title") == [
        (None, "item"),
        ("u", None),
    ]


def test_store_raw_allows_missing_optional_columns(spark, warehouse):
    minimal_df = make_records(spark, {}).select("record_id", "url", "title", "price")
    stored_row = run(warehouse, loading.store_raw, minimal_df).rows.first()
    assert (stored_row.price, stored_row.rating) == (
        10.0,
        None,
    ) and stored_row.scraped_at is not None


def test_process_raw_reports_counts_and_is_idempotent(warehouse):
    raw_rows = [
        {"url": "new", **row}
        for row in ({"price": NAN}, {"source": "A"}, {}, {"url": "old"})
    ]
    append_products(warehouse, RAW, *raw_rows)
    append_products(warehouse, CLEAN, {"id": 0, "url": "old", "price": 1.0})
    first, second = [run(warehouse, loading.process_raw) for _ in range(2)]
    assert (first.read, first.cleaned, first.count, second.count) == (4, 2, 1, 0)
    stored_rows = collect_rows(
        warehouse.read(CLEAN), "id", "source", "price", "review_count"
    )
    assert stored_rows == [(0, None, 1.0, None), (2, "a", 10.0, 0)]


def test_invalid_price_is_rejected_once_without_fallback_to_later_duplicate(
    spark, warehouse
):
    append_products(warehouse, CLEAN, {"url": "old"})
    offers = [("old", "?"), ("bad", "?"), ("bad", "10"), ("new", "10")]
    rows = [{"url": url, "price": price} for url, price in offers]
    outcomes = [
        run(warehouse, loading.store_clean, make_records(spark, *rows))
        for _ in range(2)
    ]
    assert [
        dict(collect_rows(outcome_df, "url", "outcome")) for outcome_df in outcomes
    ] == [
        {"old": "already_stored", "bad": "rejected", "new": "inserted"},
        {"old": "already_stored", "bad": "rejected", "new": "already_stored"},
    ]
    assert collect_rows(warehouse.read(CLEAN), "url", "review_count") == [
        ("new", 0),
        ("old", None),
    ]
    assert collect_rows(warehouse.read(REJECTED), "price", "reason") == [
        ("?", "price is not a number")
    ]


def test_price_upsert_preserves_ids_and_titles_and_is_idempotent(spark, warehouse):
    scraped_at_by_url = {
        "stale": make_timestamp(2),
        "undated": None,
        "current": make_timestamp(3),
        "unseen": make_timestamp(1),
    }
    append_products(
        warehouse,
        CLEAN,
        *[{"url": url, "scraped_at": time} for url, time in scraped_at_by_url.items()]
    )
    urls = ["stale", "undated", "current", "new"]
    updates_df = make_records(
        spark, *[{"url": url, "price": price} for price in "12" for url in urls]
    )
    merged_df = run(warehouse, loading.refresh_prices, updates_df)
    assert [
        row[1:]
        for row in collect_rows(merged_df, "id", "url", "action", "title", "price")
    ] == [
        ("stale", "updated", "item 1", 2.0),
        ("undated", "updated", "item 2", 2.0),
        ("current", "kept", "item 3", 10.0),
        ("unseen", "kept", "item 4", 10.0),
        ("new", "inserted", "item", 2.0),
    ]
    first_snapshot = collect_rows(warehouse.read(CLEAN))
    assert [row[0] for row in first_snapshot[:4]] == [1, 2, 3, 4] and first_snapshot[4][
        0
    ] > 4
    run(warehouse, loading.refresh_prices, updates_df)
    assert collect_rows(warehouse.read(CLEAN)) == first_snapshot


def test_price_upsert_preserves_row_lineage(spark, warehouse):
    raw_result = run(
        warehouse,
        loading.store_raw,
        make_records(spark, {"record_id": 7, "url": "old"}),
    )
    run(warehouse, loading.clean_new_rows, raw_result.rows)
    updates_df = make_records(
        spark, {"url": "old", "scraped_at": make_timestamp(9)}, {"url": "new"}
    )
    run(warehouse, loading.refresh_prices, updates_df)
    lineage_df = warehouse.read(CLEAN.plus(record_id=LONG))
    assert collect_rows(lineage_df, "url", "record_id") == [("new", 2), ("old", 7)]


def test_import_preserves_lowest_id_row_per_url_and_is_idempotent(spark, warehouse):
    exported_df = products(
        spark, {"id": 9, "url": "u"}, {"url": "u", "source": "A "}, {"url": None}
    )
    assert [
        run(warehouse, loading.import_clean, exported_df).count for _ in range(2)
    ] == [1, 0]
    assert collect_rows(warehouse.read(CLEAN), "id", "source", "review_count") == [
        (2, "A ", None)
    ]


def test_backfill_matches_incremental_loads(spark, warehouse, tiny_dir, tmp_path):
    records_df = read_input(spark, tiny_dir, "scraped_records")
    incremental_warehouse = Warehouse(spark, str(tmp_path / "in turn"))
    run(warehouse, loading.backfill, records_df)
    for end_date in (date(2025, 2, 10), date(2025, 3, 1), date.max):
        run(
            incremental_warehouse,
            loading.backfill,
            records_df.where(records_df.run_date <= end_date),
        )
    assert run(incremental_warehouse, loading.backfill, records_df).isEmpty()
    for table in (LOAD_LOG, RAW.plus(run_date=DATE), CLEAN.plus(run_date=DATE)):
        assert collect_rows(
            incremental_warehouse.read(table).drop("id")
        ) == collect_rows(warehouse.read(table).drop("id"))
        assert warehouse.read(table).where("run_date IS NULL").isEmpty()


@pytest.mark.parametrize("steps_before_stop", [1, 2, 3])
def test_resumed_load_matches_uninterrupted_load(spark, warehouse, steps_before_stop):
    records_df = make_records(spark, {}, {"price": "?"}, {"url": "u1"})
    initial_steps = list(
        islice(resuming.load_in_steps(warehouse, records_df), steps_before_stop)
    )
    raw_is_done = steps_before_stop > 1
    assert warehouse.read(RAW).count() == (2 if raw_is_done else 0)
    assert warehouse.read(CLEAN).isEmpty()

    resumed_steps = list(
        resuming.load_in_steps(Warehouse(spark, warehouse.folder.uri), records_df)
    )
    assert {step.run_id for step in resumed_steps} == {initial_steps[0].run_id}
    assert {step.stage for step in resumed_steps} == (
        {"clean"} if raw_is_done else {"raw", "clean"}
    )
    assert collect_rows(warehouse.read(RAW), "url") == [("u1",), ("u2",)]
    assert collect_rows(warehouse.read(CLEAN), "url") == [("u1",)]


def test_load_after_completed_run_starts_new_run(spark, warehouse):
    run_ids = {
        resuming.load(warehouse, make_records(spark, {"url": url})) for url in "ab"
    }
    assert len(run_ids) == len(set(collect_rows(warehouse.read(CLEAN), "id"))) == 2


def test_land_files_quarantines_rejected_files_and_is_idempotent(spark, warehouse):
    files = [
        (1, "good.json", make_timestamp(3), "[{}, {}]"),
        (2, "cut.json", make_timestamp(3), "[{},"),
    ]
    for _ in range(2):
        run(
            warehouse,
            loading.land_files,
            spark.createDataFrame(files, RECORD_FILE_SCHEMA),
        )
    assert collect_rows(warehouse.read(QUARANTINE)) == [(*files[1], "broken_array")]
    assert warehouse.read(LANDED).count() == warehouse.read(FILE_LEDGER).count() == 2
