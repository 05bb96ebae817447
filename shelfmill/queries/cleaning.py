"""Queries that clean scraped records and audit the cleaning results."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators import audit
from shelfmill.operators.cleaning import (
    clean,
    fill_categories,
    lacks_category,
    with_lowercase_keys,
)
from shelfmill.sources.inputs import read_input, read_inputs


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first complete record per URL, with numbers parsed and keys lowercased."""
    return clean(
        read_input(spark, data_dir, "scraped_records").drop("run_date"), ["record_id"]
    )


def fill_category_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing categories by matching record URLs against the configured category paths."""
    records, shop_categories = read_inputs(
        spark, data_dir, "scraped_records", "shop_categories"
    )
    filled = fill_categories(
        with_lowercase_keys(records.where(lacks_category())), shop_categories
    )
    return filled.select("record_id", "source", "category").distinct()


def unparsable_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that numeric parsing would silently null out, so scrapers can be fixed."""
    return audit.unparsable_values(read_input(spark, data_dir, "scraped_records"))


def cleaning_losses_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning retains and drops per shop, broken down by drop reason."""
    return audit.cleaning_outcome_counts(read_input(spark, data_dir, "scraped_records"))


def repeated_url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate URLs and the variation lost by keeping only the first record of each."""
    return audit.duplicate_urls(read_input(spark, data_dir, "scraped_records"))


def url_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report URL variants of the same listing that exact-match deduplication misses."""
    return audit.url_variants(read_input(spark, data_dir, "scraped_records"))


def reconcile_raw_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the clean table against the raw table by URL."""
    return audit.reconcile(*read_inputs(spark, data_dir, "products_raw", "products"))
