"""Streaming ingestion of records, pages and files into the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from shelfmill.operators.cleaning import is_complete, normalize
from shelfmill.operators.extraction import CARD_ORDER, extract_products
from shelfmill.plans.loading import DELIVERY_ORDER, land_files
from shelfmill.plans.tables import CLEAN, FILE_LEDGER, LANDED, QUARANTINE, RAW
from shelfmill.schemas import INT, LONG
from shelfmill.sources.warehouse import (
    Transaction,
    Table,
    Warehouse,
    get_tombstone_table,
)
from shelfmill.streaming.sink import build_warehouse_writer, compact_recent_folders
from shelfmill.streaming.url_index import URL_INDEX, UrlIndex

# The raw and clean tables, extended with lineage columns for streamed rows.
RAW_FROM_RECORDS = RAW.plus(record_id=LONG)
CLEAN_FROM_RECORDS = CLEAN.plus(record_id=LONG)
RAW_FROM_PAGES = RAW.plus(page_id=LONG, card_no=INT)


def ingest_records(records_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Keep the first record per URL in the raw table and, if it is complete, in the clean table."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        df = batch_df.drop("run_date")
        _upsert_first_per_url(
            txn, df, DELIVERY_ORDER, RAW_FROM_RECORDS, CLEAN_FROM_RECORDS
        )

    return build_warehouse_writer(records_df, warehouse, "records", write_batch)


def ingest_pages(
    pages_df: DataFrame,
    shops_df: DataFrame,
    selector_rules_df: DataFrame,
    warehouse: Warehouse,
) -> DataStreamWriter:
    """Extract products from incoming pages and keep the first card per URL in the raw table."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        cards_df = extract_products(batch_df, shops_df, selector_rules_df)
        _upsert_first_per_url(txn, cards_df, CARD_ORDER, RAW_FROM_PAGES)

    return build_warehouse_writer(pages_df, warehouse, "pages", write_batch)


def ingest_files(files_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Land records from incoming files, quarantine rejected ones and update the file ledger."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        land_files(txn, batch_df)
        compact_recent_folders(txn, LANDED, QUARANTINE, FILE_LEDGER)

    return build_warehouse_writer(files_df, warehouse, "files", write_batch)


def _upsert_first_per_url(
    txn: Transaction,
    df: DataFrame,
    order_cols: Sequence[str],
    raw_table: Table,
    clean_table: Table | None = None,
) -> None:
    """Upsert the first row per URL by ``order_cols``, keeping the existing row on a tie.

    An existing row that sorts later is soft-deleted by id from both tables, so the result is
    independent of arrival order and no other row is touched. Nothing expires, and rows that other
    jobs wrote without the ordering columns sort first.
    """
    index = UrlIndex(txn)
    accepted_df, has_superseded = index.admit(df, order_cols)
    txn.append(raw_table, accepted_df)
    if clean_table is not None:
        txn.append(
            clean_table,
            normalize(accepted_df.where(is_complete() & ~col("only_clean"))),
        )
    if has_superseded:
        tombstones_df = accepted_df.select(col("displaced_id").alias("id")).dropna()
        for table in (RAW, CLEAN):
            txn.append(get_tombstone_table(table), tombstones_df)
    compact_recent_folders(txn, RAW, CLEAN, URL_INDEX)
    index.mark_as_current()
