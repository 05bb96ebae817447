"""Price history and trend queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators import history, trends
from shelfmill.sources.inputs import read_input


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average prices and review counts per day, category and shop, with a 7-day rolling mean."""
    return trends.daily_trends(read_input(spark, data_dir, "scraped_records"))


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's week-over-week price index from listings present in both weeks."""
    return trends.weekly_price_index(read_input(spark, data_dir, "scraped_records"))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price changes between consecutive observations of each listing."""
    return history.detect_price_changes(read_input(spark, data_dir, "scraped_records"))


def price_glitch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely price errors: observations that deviate sharply from the listing's median."""
    return history.detect_price_anomalies(
        read_input(spark, data_dir, "scraped_records")
    )


def price_cut_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cuts in each listing's daily price and flag those below the prior 30-day low."""
    return history.detect_price_cuts(read_input(spark, data_dir, "scraped_records"))


def weekly_range_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, relisted and removed listings per shop and week."""
    return history.compute_assortment_changes(
        read_input(spark, data_dir, "scraped_records")
    )
