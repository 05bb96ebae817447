"""Queries that compare price and rating parsers on saved product cards and normalize the cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from shelfmill.functions import prices, ratings
from shelfmill.operators.extraction import normalize_cards
from shelfmill.sources.inputs import read_input, read_inputs


def _read_cards_with_values(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_input(spark, data_dir, "card_texts").dropna(how="all", subset=columns)


def parse_price_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each price with three parsers that handle ranges and surrounding words differently."""
    price_text = col("price_text")
    return _read_cards_with_values(spark, data_dir, "price_text").select(
        "card_id",
        prices.parse_money_price(price_text).alias("money_price"),
        prices.parse_first_number_price(price_text).alias("first_number_price"),
        prices.parse_first_token_price(price_text).alias("first_token_price"),
    )


def parse_split_and_candidate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prices from separate whole and fractional parts, and from lists of candidate strings."""
    whole = get("price_pieces", 0)
    fraction = get("price_pieces", 1)
    cards = _read_cards_with_values(
        spark, data_dir, "price_pieces", "price_candidates"
    ).select(
        "card_id",
        prices.parse_split_price(whole, fraction).alias("split_price"),
        prices.first_currency_candidate(col("price_candidates")).alias("candidate"),
    )
    return cards.withColumn(
        "candidate_price", prices.parse_money_price(col("candidate"))
    )


def parse_ratings_and_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ratings from text and CSS classes, and review counts both strictly and leniently."""
    return _read_cards_with_values(
        spark, data_dir, "rating_text", "rating_class", "review_text"
    ).select(
        "card_id",
        ratings.parse_text_rating(col("rating_text")).alias("text_rating"),
        ratings.parse_class_rating(col("rating_class")).alias("class_rating"),
        ratings.parse_parenthesized_review_count(col("review_text")).alias(
            "bracket_reviews"
        ),
        ratings.parse_review_count_lenient(col("review_text")).alias("lenient_reviews"),
    )


def normalize_card_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize card text from all shops into product records, using each shop's layout."""
    return normalize_cards(*read_inputs(spark, data_dir, "card_texts", "shops"))
