"""Queries that summarize the clean products table and compare shops."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators import comparison
from shelfmill.operators.rankings import top_rated
from shelfmill.operators.statistics import summarize_wide, group_statistics, summarize
from shelfmill.operators.trends import group_trends
from shelfmill.sources.inputs import read_input


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price, rating and review count across all products, ignoring sentinel values."""
    return summarize(read_input(spark, data_dir, "products"))


def statistics_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price, rating and review count per category and per shop."""
    return group_statistics(read_input(spark, data_dir, "products"))


def get_flat_grouped_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics in wide format, with one row per category and one per shop."""
    return summarize_wide(read_input(spark, data_dir, "products"))


def get_category_source_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price and mean review count by category and shop."""
    return group_trends(read_input(spark, data_dir, "products"))


def get_shared_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories sold by multiple shops, with the shops that sell each one."""
    return comparison.shared_categories(read_input(spark, data_dir, "products"))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shops by price, rating and review count within each shared category."""
    return comparison.compare_sources(read_input(spark, data_dir, "products"))


def compare_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 21 rows of the shop comparison for the seven largest shared categories."""
    return comparison.preview_comparison(compare_sources(spark, data_dir))


def get_cheapest_source_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest shop and best competing price for each title listed by multiple shops."""
    return comparison.cheapest_offers(read_input(spark, data_dir, "products"))


def get_shop_price_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's price level relative to competitors that list the same titles."""
    return comparison.relative_price_levels(read_input(spark, data_dir, "products"))


def get_top_rated_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category, ranked by rating adjusted for review count."""
    products_df = read_input(spark, data_dir, "products")
    return top_rated(products_df.drop("url", "img_url", "scraped_at"))
