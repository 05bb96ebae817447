"""Parsers for shop price formats. Currency and locale are ignored throughout."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    transform,
    translate,
    when,
)

from shelfmill.functions.numbers import to_number
from shelfmill.functions.text import trim_space, trim_to_null, remove_commas

# Price prefix: a currency symbol, an optional space and a digit.
CURRENCY_START = r"^[$€£]\s?[0-9]"


def parse_money_price(text: Column) -> Column:
    """Parse all digits and dots as one number. A range such as "$1.50 to $2.50" returns null."""
    return to_number(regexp_replace(text, "[^0-9.]+", ""))


def parse_first_number_price(text: Column) -> Column:
    """Parse the first number, ignoring any surrounding text."""
    return to_number(remove_commas(regexp_extract(text, "[0-9,.]+", 0)))


def parse_first_token_price(text: Column) -> Column:
    """Parse the first token, ignoring commas and dollar signs. A range returns its lower bound."""
    return to_number(regexp_extract(translate(text, ",$", ""), r"(?U)\S+", 0))


def _format_split_price(whole: Column, fraction: Column) -> Column:
    cents = ltrim(coalesce(trim_to_null(fraction), lit("00")), lit("."))
    return concat(remove_commas(trim_to_null(whole)), lit("."), cents)


def parse_split_price(whole: Column, fraction: Column) -> Column:
    """Parse a price split into whole and fractional parts, such as "1,079" and ".99".

    Apart from separators, both parts must contain only digits. A missing fraction defaults to 00;
    a missing whole part returns null.
    """
    return to_number(
        regexp_extract(_format_split_price(whole, fraction), r"\A[0-9]+\.[0-9]+\z", 0)
    )


def parse_split_price_lenient(whole: Column, fraction: Column) -> Column:
    """Like :func:`parse_split_price`, but accept any two parts that form a valid number."""
    return to_number(remove_commas(_format_split_price(whole, fraction)))


def concat_price_parts(whole: Column, fraction: Column) -> Column:
    """Return "whole.fraction", omitting a null fraction, or null if the whole part is null."""
    return when(whole.isNotNull(), concat_ws(".", whole, fraction))


def first_currency_candidate(candidates: Column) -> Column:
    """Return the first trimmed candidate that matches :data:`CURRENCY_START`."""
    trimmed = transform(candidates, trim_space)
    return get(F.filter(trimmed, lambda text: text.rlike(f"(?U){CURRENCY_START}")), 0)
