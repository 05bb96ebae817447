"""Queries that run a job end to end and return its main stored or exported result."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators.comparison import compare_sources
from shelfmill.operators.extraction import CARD_ORDER
from shelfmill.plans import analysis, runs
from shelfmill.plans.dashboard import write_dashboard
from shelfmill.plans.loading import DELIVERY_ORDER, FILE_ORDER, with_load_time
from shelfmill.plans.runs import PAGE_INPUTS
from shelfmill.plans.tables import RAW
from shelfmill.queries.scratch import create_seeded_warehouse
from shelfmill.schemas import GROUP_FIELDS, PRODUCT_SCHEMA, RECORD_FIELDS
from shelfmill.sources.exports import read_product_json, write_files
from shelfmill.sources.inputs import create_literal_df, read_input, read_inputs
from shelfmill.sources.workspace import new_temp_path

log = logging.getLogger(__name__)

INGESTED_COLUMNS = (
    *CARD_ORDER,
    "source",
    "category",
    "title",
    "price",
    "url",
    "scraped_at",
)


def scrape_pages_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape all shops' pages to raw JSON and return the saved records."""
    records = runs.scrape(
        *read_inputs(spark, data_dir, *PAGE_INPUTS), new_temp_path(spark, "scrape")
    )
    return records.drop("scraped_at")


def ingest_pages_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append product cards with new URLs to the raw table and return the inserted rows."""
    warehouse = create_seeded_warehouse(spark, data_dir, RAW)
    append_result = runs.ingest(*read_inputs(spark, data_dir, *PAGE_INPUTS), warehouse)
    return append_result.rows.select(*INGESTED_COLUMNS)


def process_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process record files, store and export the analysis, and return the clean products."""
    files = read_input(spark, data_dir, "record_files")
    result = runs.process_files(files, new_temp_path(spark, "process"))
    return result.products.select(*FILE_ORDER, *RECORD_FIELDS)


def analyze_and_store_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and export the per-shop and overall reports, and return the stored statistics."""
    out_dir = new_temp_path(spark, "analysis")
    with runs.open_warehouse(spark, out_dir).change() as txn:
        analysis.analyze_and_store(
            txn, read_input(spark, data_dir, "products"), out_dir
        )
    return analysis.read_stored_statistics(txn).drop("run_id")


def analyze_clean_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the products as JSON, analyze the exported file and return all report metrics."""
    out_dir = new_temp_path(spark, "analysis")
    clean_path = f"{out_dir}/products_clean.json"
    write_files(read_input(spark, data_dir, "products"), clean_path, "json")
    report = analysis.analyze(read_product_json(spark, clean_path), out_dir)
    return report.figures.drop("scope")


def full_run_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store, clean, analyze and export the scraped records, and return the shop comparison."""
    records = with_load_time(read_input(spark, data_dir, "scraped_records"))
    return runs.process(
        records, DELIVERY_ORDER, new_temp_path(spark, "run")
    ).analysis.comparison


def full_run_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape, process and analyze the pages, and return the price comparison across shops."""
    inputs = read_inputs(spark, data_dir, *PAGE_INPUTS)
    try:
        result = runs.run_all(*inputs, new_temp_path(spark, "run"))
    except runs.NothingToAnalyze as exc:
        log.error("The run stopped: %s", exc)
        return compare_sources(create_literal_df(spark, PRODUCT_SCHEMA), ["price"])
    price_columns = [
        f"{statistic}_price" for statistic in ("avg", "median", "min", "max")
    ]
    return result.analysis.comparison.select(*GROUP_FIELDS, *price_columns, "count")


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard tables for the clean products and return the dashboard metrics."""
    products = read_input(spark, data_dir, "products")
    return write_dashboard(products, new_temp_path(spark, "report")).figures()
