"""Queries that load records into copies of the warehouse tables and return the load results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmill.functions.numbers import to_number
from shelfmill.operators.audit import control_totals
from shelfmill.operators.grouping import union_labelled
from shelfmill.plans import loading, resuming
from shelfmill.plans.tables import CLEAN, RAW
from shelfmill.queries.scratch import create_empty_warehouse, create_seeded_warehouse
from shelfmill.schemas import PRODUCT_SCHEMA
from shelfmill.sources.inputs import read_input


def load_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from valid JSON files and quarantine the corrupt files."""
    with create_empty_warehouse(spark).change() as txn:
        records = loading.land_files(txn, read_input(spark, data_dir, "record_files"))
    return records.drop("scraped_at")


def store_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append scraped records with new URLs to the raw table and return the inserted rows."""
    records = loading.with_load_time(read_input(spark, data_dir, "scraped_records"))
    with create_seeded_warehouse(spark, data_dir, RAW).change() as txn:
        append_result = loading.store_raw(txn, records, ids_in_order=True)
    return append_result.rows.select("record_id", *PRODUCT_SCHEMA.names)


def process_raw_to_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw table's rows and return the products inserted into the clean table."""
    with create_seeded_warehouse(spark, data_dir, RAW, CLEAN).change() as txn:
        return loading.process_raw(txn).rows


def store_clean_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned records into the clean table and return each record's load outcome."""
    with create_seeded_warehouse(spark, data_dir, CLEAN).change() as txn:
        outcomes = loading.store_clean(
            txn, read_input(spark, data_dir, "scraped_records")
        )
    price = col("price")
    return outcomes.select(
        "record_id",
        "url",
        price.alias("price_text"),
        to_number(price).alias("price"),
        "outcome",
    )


def refresh_stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each listing's latest observation into the clean table and return the merged table."""
    with create_seeded_warehouse(spark, data_dir, CLEAN).change() as txn:
        merged = loading.refresh_prices(
            txn, read_input(spark, data_dir, "scraped_records")
        )
    return merged.select("url", "action", "title", "price", "scraped_at")


def backfill_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all scrape runs into empty tables and return the load log."""
    with create_empty_warehouse(spark).change() as txn:
        return loading.backfill(txn, read_input(spark, data_dir, "scraped_records"))


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from two load interruptions and return control totals for both tables.

    The load is interrupted after the raw stage commits, then again after the clean rows are
    written but before they are committed.
    """
    records = read_input(spark, data_dir, "scraped_records")
    warehouse = create_seeded_warehouse(spark, data_dir, RAW, CLEAN)
    for failure_point in (("raw", True), ("clean", False)):
        for progress in resuming.load_in_steps(warehouse, records):
            if (progress.stage, progress.committed) == failure_point:
                break
    resuming.load(warehouse, records)
    totals = {
        table.name: control_totals(warehouse.read(table)) for table in (RAW, CLEAN)
    }
    return union_labelled("table_name", totals)
