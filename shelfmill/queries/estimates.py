"""Approximate queries that accept a small, bounded error to aggregate in a single pass."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators import sketches
from shelfmill.operators.cleaning import with_lowercase_keys
from shelfmill.sources.inputs import read_input


def approx_group_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each field overall, per category and per shop."""
    return sketches.estimate_quantiles(read_input(spark, data_dir, "products"))


def approx_price_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product a price group and an outlier flag using approximate quartiles."""
    products = read_input(spark, data_dir, "products")
    return sketches.with_estimated_price_groups(products.select("id", "price"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URL, title and image counts overall, per shop and per run."""
    records = with_lowercase_keys(read_input(spark, data_dir, "scraped_records"))
    return sketches.estimate_distinct(
        records.withColumnRenamed("run_date", "run"),
        by=["source", "run"],
        columns={"urls": "url", "titles": "title", "images": "img_url"},
    )


def approx_frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent listing and image URLs, such as promotions and placeholders."""
    records = read_input(spark, data_dir, "scraped_records")
    return sketches.estimate_frequent_values(records, ["url", "img_url"])
