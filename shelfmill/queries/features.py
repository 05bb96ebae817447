"""Queries that derive product features from the price distribution."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators import features
from shelfmill.operators.cleaning import with_lowercase_keys
from shelfmill.operators.tiers import cluster_price_tiers
from shelfmill.sources.inputs import read_input


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine price features for each product, relative to the whole catalogue."""
    products = read_input(spark, data_dir, "products")
    return features.with_price_features(products.select("id", "price"))


def price_features_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine price features for each raw row, relative to its shop."""
    raw = read_input(spark, data_dir, "products_raw").where("source IS NOT NULL")
    prices = with_lowercase_keys(raw.select("id", "source", "price"))
    return features.with_price_features(prices, by=["source"])


def category_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that are price outliers within their category."""
    products = read_input(spark, data_dir, "products")
    return features.price_outliers(products.select("id", "category", "source", "price"))


def price_group_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of products in each catalogue-wide price group per category and shop."""
    return features.price_group_mix(read_input(spark, data_dir, "products"))


def price_tiers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to four price clusters per category, which equal-frequency bins would split."""
    return cluster_price_tiers(read_input(spark, data_dir, "products"))
