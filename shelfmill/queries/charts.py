"""Queries that prepare data for charts."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators import distributions
from shelfmill.operators.cleaning import with_finite_numbers
from shelfmill.operators.trends import pivot_trend_by_shop
from shelfmill.schemas import GROUP_FIELDS, NUMERIC_FIELDS
from shelfmill.sources.inputs import read_input

# Shops plotted in the trend charts, in legend order.
CHARTED_SHOPS = (
    "zorvemart",
    "bidwhorl",
    "voltgrotto",
    "rigquarry",
    "kelbrivo",
    "swapnettle",
    "chipferret",
    "lumtrellis",
)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in each of 40 price bins."""
    return distributions.histogram(read_input(spark, data_dir, "products"))


def price_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the price density curve at 200 points, to overlay on the histogram."""
    return distributions.density_curve(read_input(spark, data_dir, "products"))


def box_plot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each shared category, shop and field."""
    return distributions.box_plots(read_input(spark, data_dir, "products"))


def strip_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 50 products per shop in the seven largest shared categories."""
    products = read_input(spark, data_dir, "products").select(
        "id", *GROUP_FIELDS, *NUMERIC_FIELDS
    )
    return with_finite_numbers(distributions.strip_sample(products))


def price_trend_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean prices to one row per category and one column per shop."""
    return pivot_trend_by_shop(read_input(spark, data_dir, "products"), CHARTED_SHOPS)


def review_trend_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean review counts to one row per category and one column per shop."""
    return pivot_trend_by_shop(
        read_input(spark, data_dir, "products"), CHARTED_SHOPS, "review_count"
    )
