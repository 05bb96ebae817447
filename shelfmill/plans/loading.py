"""Load the raw and clean tables.

Each step writes within a :class:`Transaction`, so the caller decides which steps commit together.
All steps are idempotent: rows that are already stored are never inserted again.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    max_by,
    struct,
    when,
)

from shelfmill.functions.numbers import to_number
from shelfmill.functions.times import utc_midnight
from shelfmill.operators.cleaning import (
    complete_rows,
    is_complete,
    normalize,
    with_numbers,
)
from shelfmill.operators.grouping import KEY_HASH, key_hash, pick_per_key, union_all
from shelfmill.operators.history import TIME_ORDER, get_price_observations
from shelfmill.operators.joins import (
    deduplicate_and_exclude_stored,
    deduplicate_and_join_stored,
    join_lookup,
)
from shelfmill.operators.ordering import with_ids
from shelfmill.plans.running import run_concurrently
from shelfmill.plans.tables import (
    CLEAN,
    FILE_LEDGER,
    LANDED,
    LOAD_LOG,
    QUARANTINE,
    RAW,
    REJECTED,
)
from shelfmill.schemas import RECORD_FIELDS, TEXT
from shelfmill.sources.record_files import (
    extract_accepted_records,
    build_file_ledger,
    parse_files,
    get_rejected_files,
)
from shelfmill.sources.warehouse import Transaction, Table
from shelfmill.sources.workspace import checkpoint, observe_metrics

log = logging.getLogger(__name__)

DELIVERY_ORDER = ("record_id",)
FILE_ORDER = ("file_id", "record_no")


@dataclass(frozen=True)
class Appended:
    """The result of an append: the rows as stored, and the row count."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class ProcessResult(Appended):
    """The result of a clean table append, with counts of raw rows ``read`` and ``cleaned``."""

    read: int
    cleaned: int


def with_lineage_columns(
    table: Table, df: DataFrame, lineage_columns: Sequence[str]
) -> Table:
    """Extend the table schema with lineage columns, using their data types from ``df``."""
    return table.plus(**{name: df.schema[name].dataType for name in lineage_columns})


def with_load_time(records: DataFrame) -> DataFrame:
    """Fill null ``scraped_at`` values with midnight UTC on the record's ``run_date``."""
    load_time = utc_midnight(col("run_date"))
    return records.withColumn("scraped_at", coalesce("scraped_at", load_time))


def with_new_ids(
    txn: Transaction, df: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Assign ids above the maximum across raw and clean, since clean rows keep their raw id."""
    max_id = None
    if txn.paths(RAW) or txn.paths(CLEAN):
        existing = union_all(txn.read_history(RAW), txn.read_history(CLEAN))
        max_id = existing.agg(F.max("id")).first()[0]
    return with_ids(df, order_by, above=max_id or 0)


def append_and_count(txn: Transaction, table: Table, df: DataFrame) -> Appended:
    """Append rows to a table and return them with their count."""
    stored = txn.append(table, df)
    appended = Appended(stored, stored.count())
    log.info("Appended %d rows to %s", appended.count, table.name)
    return appended


def store_raw(
    txn: Transaction,
    records: DataFrame,
    order_by: Sequence[str] = DELIVERY_ORDER,
    ids_in_order: bool = False,
) -> Appended:
    """Append the first record for each URL not yet in the raw table, treating null as one URL.

    Numeric fields are parsed; other values are unchanged. The ``order_by`` columns are stored as
    lineage, tracing each row to its delivery, file or page. New ids are greater than all existing
    ids; ``ids_in_order`` also assigns them in ``order_by`` order, at the cost of a sort.
    """
    if "scraped_at" not in records.columns:
        records = records.withColumn("scraped_at", current_timestamp())
    table = with_lineage_columns(RAW, records, order_by)
    existing = txn.read(RAW)
    projected = records.select(
        *[name for name in records.columns if name in table.schema.names]
    )
    new_rows = with_numbers(
        deduplicate_and_exclude_stored(projected, existing, "url", order_by)
    )
    missing_columns = {
        name: lit(None) for name in RECORD_FIELDS if name not in records.columns
    }
    rows_with_ids = with_new_ids(
        txn, new_rows.withColumns(missing_columns), order_by if ids_in_order else ()
    )
    return append_and_count(txn, table, rows_with_ids)


def clean_new_rows(txn: Transaction, raw_rows: DataFrame) -> Appended:
    """Normalize the complete rows from :func:`store_raw` and append new URLs to the clean table.

    The input is already unique by URL, so unlike :func:`process_raw` this skips deduplication.
    """
    lineage_columns = [
        name for name in raw_rows.columns if name not in CLEAN.schema.names
    ]
    new_rows = normalize(complete_rows(raw_rows)).join(
        txn.read(CLEAN), "url", "left_anti"
    )
    return append_and_count(
        txn, with_lineage_columns(CLEAN, raw_rows, lineage_columns), new_rows
    )


def process_raw(txn: Transaction) -> ProcessResult:
    """Clean the entire raw table and append products whose URL is not yet in the clean table."""
    raw = with_numbers(txn.read(RAW))
    is_stored = lit(True).alias("is_stored")
    deduplicated = deduplicate_and_join_stored(
        raw.where(is_complete()), txn.read(CLEAN), "url", ["id"], is_stored
    )
    deduplicated, get_metrics = observe_metrics(deduplicated, cleaned=F.count("*"))
    new_rows = normalize(deduplicated.where(col("is_stored").isNull()))
    appended, read_count = run_concurrently(
        raw.sparkSession, lambda: append_and_count(txn, CLEAN, new_rows), raw.count
    )
    cleaned_count = get_metrics()["cleaned"] or 0
    log.info("Read %d raw rows, of which cleaning kept %d", read_count, cleaned_count)
    return ProcessResult(appended.rows, appended.count, read_count, cleaned_count)


def import_clean(txn: Transaction, products: DataFrame) -> Appended:
    """Restore exported products, appending the row with the lowest id for each new URL unchanged.

    Rows with a null URL are dropped. Ids are preserved, so the table must not already use them
    for other URLs.
    """
    new_rows = deduplicate_and_exclude_stored(
        products.dropna(subset="url"), txn.read(CLEAN), "url", ["id"]
    )
    return append_and_count(txn, CLEAN, new_rows)


def store_clean(txn: Transaction, records: DataFrame) -> DataFrame:
    """Clean and load records directly into the clean table, without failing on invalid prices.

    Returns the first complete record for each URL, as received, with its ``outcome``:
    ``already_stored``, ``rejected`` (non-numeric price, written to ``products_rejected``) or
    ``inserted``.
    """
    stored_outcome = lit("already_stored").alias("outcome")
    deduplicated = deduplicate_and_join_stored(
        complete_rows(records), txn.read(CLEAN), "url", DELIVERY_ORDER, stored_outcome
    )
    new_outcome = when(to_number(col("price")).isNull(), "rejected").otherwise(
        "inserted"
    )
    classified = checkpoint(
        deduplicated.withColumn("outcome", coalesce("outcome", new_outcome))
    )

    inserted = normalize(with_load_time(classified.where(col("outcome") == "inserted")))
    inserted = with_new_ids(txn, inserted)
    rejected = (
        classified.where(col("outcome") == "rejected")
        .join(txn.read(REJECTED), "record_id", "left_anti")
        .withColumn("reason", lit("price is not a number"))
    )
    run_concurrently(
        records.sparkSession,
        lambda: append_and_count(txn, CLEAN, inserted),
        lambda: append_and_count(txn, REJECTED, rejected),
    )
    return classified


def refresh_prices(txn: Transaction, records: DataFrame) -> DataFrame:
    """Upsert the latest price observation for each listing into the clean table.

    Returns the merged table with each row's ``action``. New URLs are inserted. An existing row's
    price and timestamp are updated only if the observation is newer or the stored timestamp is
    null. Existing rows always keep their lineage columns.
    """
    observations = get_price_observations(records.where(col("title").isNotNull()))
    latest = normalize(pick_per_key(observations, ["url"], TIME_ORDER, max_by))
    insert_columns = (*RECORD_FIELDS, *DELIVERY_ORDER)
    updates = latest.select(
        KEY_HASH, "url", struct(*insert_columns, "scraped_at").alias("seen")
    )
    table = txn.with_all_columns(
        with_lineage_columns(CLEAN, records, DELIVERY_ORDER).plus(action=TEXT)
    )
    joined = (
        txn.read(table)
        .select("*", key_hash("url"))
        .join(updates, [KEY_HASH, "url"], "full")
    )

    incoming = col("seen")
    stored_scraped_at = col("scraped_at")
    is_new = col("stored_id").isNull()
    is_newer = incoming.isNotNull() & (
        stored_scraped_at.isNull() | (incoming["scraped_at"] > stored_scraped_at)
    )
    update_conditions = dict.fromkeys(insert_columns, is_new) | {
        "price": is_newer,
        "scraped_at": is_newer,
    }
    merged = with_new_ids(txn, joined.withColumnRenamed("id", "stored_id")).withColumns(
        {
            **{
                c: when(condition, incoming[c]).otherwise(col(c))
                for c, condition in update_conditions.items()
            },
            "id": coalesce("stored_id", "id"),
            "action": when(is_new, "inserted")
            .when(is_newer, "updated")
            .otherwise("kept"),
        }
    )
    return txn.replace(table, merged)


def backfill(txn: Transaction, records: DataFrame) -> DataFrame:
    """Backfill multiple collection runs in one pass and return the new load log entries.

    Keeping the first record per URL by ``run_date`` and ``record_id`` produces the same tables as
    loading the runs sequentially. Runs already in the load log are complete and are skipped.
    """
    order_by = ["run_date", *DELIVERY_ORDER]
    initial_clean_count = txn.read(CLEAN).count()
    completed_runs = txn.read(LOAD_LOG).select("run_date")
    pending = join_lookup(records, completed_runs, ["run_date"], "left_anti")
    raw = store_raw(txn, with_load_time(pending), order_by).rows
    clean = clean_new_rows(txn, raw).rows

    metric_inputs = {
        "received": pending.select(*order_by).distinct(),
        "raw_added": raw,
        "clean_added": clean,
    }
    indicators = [
        df.select("run_date", lit(1).alias(name)) for name, df in metric_inputs.items()
    ]
    run_counts = (
        union_all(*indicators)
        .groupBy("run_date")
        .agg(*[F.count(c).alias(c) for c in metric_inputs])
    )
    # There is one row per day here, so the running total needs no partitioning.
    running_total = F.sum("clean_added").over(Window.orderBy("run_date"))
    log_entries = run_counts.withColumns(
        {
            "skipped": col("received") - col("raw_added"),
            "clean_total": running_total + initial_clean_count,
        }
    )
    return txn.append(LOAD_LOG, log_entries)


def land_files(txn: Transaction, files: DataFrame) -> DataFrame:
    """Ingest record files, quarantine rejected files and record every file in the ledger.

    Returns the records as stored. Files already in the ledger are skipped.
    """
    ledger = txn.read(FILE_LEDGER)
    if txn.paths(FILE_LEDGER):
        # File ids increase in arrival order, so a range filter prunes most of the ledger scan.
        id_range = files.agg(F.min("file_id"), F.max("file_id")).first()
        ledger = ledger.where(col("file_id").between(*id_range))
    new_files = files.join(ledger, ["file_id", "file_name"], "left_anti")
    parsed = checkpoint(parse_files(new_files))
    records, _, _ = run_concurrently(
        files.sparkSession,
        lambda: txn.append(LANDED, extract_accepted_records(parsed)),
        lambda: append_and_count(txn, QUARANTINE, get_rejected_files(parsed)),
        lambda: txn.append(FILE_LEDGER, build_file_ledger(parsed)),
    )
    return records
