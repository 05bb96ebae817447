"""Data quality and profiling queries for the scraped records and warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators import quality
from shelfmill.operators.audit import coverage
from shelfmill.operators.cleaning import clean
from shelfmill.operators.distributions import price_drift
from shelfmill.operators.grouping import union_labelled
from shelfmill.operators.statistics import describe
from shelfmill.schemas import REQUIRED_FIELDS
from shelfmill.sources.inputs import read_input, read_inputs


def apply_to_raw_and_clean(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform the raw and clean tables and union the results, labelled by ``table_name``."""
    table_names = ("products_raw", "products")
    results = map(transform, read_inputs(spark, data_dir, *table_names))
    return union_labelled("table_name", dict(zip(table_names, results)))


def quality_report_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight quality metrics for the raw table before cleaning."""
    return quality.quality_report(read_input(spark, data_dir, "products_raw"))


def quality_report_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight quality metrics for the scraped records after cleaning."""
    records = read_input(spark, data_dir, "scraped_records")
    return quality.quality_after_cleaning(records, ["record_id"])


def quality_report_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight quality metrics for each product table after cleaning."""
    return apply_to_raw_and_clean(spark, data_dir, quality.quality_after_cleaning)


def quality_by_run_and_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight quality metrics per scrape run and shop to show when quality degraded."""
    return quality.quality_per_delivery(read_input(spark, data_dir, "scraped_records"))


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which shops and categories had no valid records in each run, and since when."""
    return coverage(*read_inputs(spark, data_dir, "scraped_records", "shop_categories"))


def null_and_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column and distinct categories and shops in the raw and clean tables."""
    return apply_to_raw_and_clean(spark, data_dir, quality.profile_columns)


def describe_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric columns of the raw and clean tables, including sentinel values."""
    return apply_to_raw_and_clean(spark, data_dir, describe)


def business_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products, reviews and reviewed products in the raw and clean tables."""
    return apply_to_raw_and_clean(spark, data_dir, quality.business_totals)


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table's text columns: completeness, cardinality and most frequent values."""
    return quality.profile_text(read_input(spark, data_dir, "products_raw"))


def price_drift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between scraped and stored prices per category."""
    products, records = read_inputs(spark, data_dir, "products", "scraped_records")
    projected_records = records.select("record_id", "category", *REQUIRED_FIELDS)
    return price_drift(products, clean(projected_records, ["record_id"]))
