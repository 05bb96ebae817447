"""Queries that match products across shops and train models on the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators.learning import CategoryModel, PriceModel
from shelfmill.operators.matching import group_connected_products, match_similar_titles
from shelfmill.sources.inputs import read_input, read_inputs


def same_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's connected component (by shared title or image) and its lowest price."""
    return group_connected_products(read_input(spark, data_dir, "products")).drop(
        "source", "price"
    )


def match_reworded_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listings of the same product across shops by title token similarity."""
    return match_similar_titles(read_input(spark, data_dir, "products"))


def learn_category_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each raw row's category with a model trained on clean product titles."""
    products, raw = read_inputs(spark, data_dir, "products", "products_raw")
    return (
        CategoryModel.fit(products)
        .predict(raw)
        .select("id", "predicted_category", "confidence")
    )


def misfiled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely miscategorized raw rows, each with the category predicted from its title."""
    products, raw = read_inputs(spark, data_dir, "products", "products_raw")
    return CategoryModel.fit(products).misfiled(
        raw.select("id", "source", "category", "title")
    )


def learn_expected_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on clean products, predict each raw row's price and flag large deviations."""
    products, raw = read_inputs(spark, data_dir, "products", "products_raw")
    predictions = PriceModel.fit(products).predict(raw)
    return predictions.select("id", "price", "expected_price", "suspicious")
