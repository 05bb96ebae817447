"""Streaming queries that process all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.plans.tables import FILE_LEDGER
from shelfmill.queries.jobs import INGESTED_COLUMNS
from shelfmill.queries.scratch import create_empty_warehouse
from shelfmill.schemas import RECORD_FIELDS
from shelfmill.sources.inputs import read_inputs, stream_input
from shelfmill.streaming import ingest, monitors
from shelfmill.streaming.sink import drain


def stream_ingest_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of scraped records and return the clean table."""
    warehouse = create_empty_warehouse(spark)
    drain(
        ingest.ingest_records(
            stream_input(spark, data_dir, "scraped_records"), warehouse
        )
    )
    clean_df = warehouse.read(ingest.CLEAN_FROM_RECORDS)
    return clean_df.select("record_id", *RECORD_FIELDS, "scraped_at")


def stream_pages_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of listing pages and return the raw table."""
    warehouse = create_empty_warehouse(spark)
    pages_df = stream_input(spark, data_dir, "listing_pages")
    shops_df, selector_rules_df = read_inputs(
        spark, data_dir, "shops", "selector_rules"
    )
    drain(ingest.ingest_pages(pages_df, shops_df, selector_rules_df, warehouse))
    return warehouse.read(ingest.RAW_FROM_PAGES).select(*INGESTED_COLUMNS)


def stream_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of record files and return each one's acceptance status and record counts."""
    warehouse = create_empty_warehouse(spark)
    drain(ingest.ingest_files(stream_input(spark, data_dir, "record_files"), warehouse))
    return warehouse.read(FILE_LEDGER)


def _run_monitor(
    spark: SparkSession, data_dir: str, monitor: monitors.Monitor
) -> DataFrame:
    warehouse = create_empty_warehouse(spark)
    drain(monitor.writer(stream_input(spark, data_dir, monitor.input_table), warehouse))
    return monitor.read(warehouse)


def stream_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean prices and review counts by category and shop, including late records."""
    return _run_monitor(spark, data_dir, monitors.DAILY_TRENDS)


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of missing values, negative prices and late records per shop."""
    return _run_monitor(spark, data_dir, monitors.QUALITY_COUNTERS)


def stream_blocked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of page fetches that were blocked, by shop and hour."""
    return _run_monitor(spark, data_dir, monitors.BLOCKED_PAGES)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's latest, minimum and maximum price, regardless of arrival order."""
    return _run_monitor(spark, data_dir, monitors.LATEST_PRICES)
