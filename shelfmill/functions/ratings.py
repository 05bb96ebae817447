"""Parsers for shop rating and review count formats."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, regexp_extract, when

from shelfmill.functions.numbers import to_integer, to_number
from shelfmill.functions.text import trim_space, remove_commas


def parse_text_rating(text: Column) -> Column:
    """Parse the leading number from text such as "4.5 of 5 stars"."""
    return to_number(regexp_extract(text, r"(?U)^\s*([0-9.]+)", 1))


def parse_class_rating(class_attr: Column) -> Column:
    """Parse an integer star rating from a class attribute such as "item-rating rating-4"."""
    return to_integer(regexp_extract(class_attr, "rating-([0-9]+)", 1))


def parse_parenthesized_review_count(text: Column) -> Column:
    """Parse the first count in parentheses, as in "votes (1,234) so far"."""
    return to_integer(remove_commas(regexp_extract(text, r"\(([0-9,]+)\)", 1)))


def parse_review_count_lenient(text: Column) -> Column:
    """Parse a count with optional parentheses. Invalid text returns 0; null stays null."""
    count_text = btrim(remove_commas(trim_space(text)), lit("()"))
    return when(text.isNotNull(), coalesce(to_integer(count_text), lit(0)))
