"""Selector rules and field parsing for the four page layouts, A to D.

``BUILT_IN_RULES`` make the layouts usable without a selector_rules table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from shelfmill.functions.markup import Rule
from shelfmill.functions.numbers import NOT_SHOWN
from shelfmill.functions.prices import (
    CURRENCY_START,
    parse_first_number_price,
    concat_price_parts,
    parse_money_price,
    parse_split_price,
)
from shelfmill.functions.ratings import (
    parse_parenthesized_review_count,
    parse_class_rating,
    parse_review_count_lenient,
    parse_text_rating,
)


@dataclass(frozen=True)
class Layout:
    """Per-layout settings for validating cards and normalizing their fields."""

    required: tuple[str, ...] = ()
    heading_text: str | None = None
    relative_links: bool = False
    shows_ratings: bool = True

    def is_listing(self) -> Column:
        """Return whether a parsed card is a product rather than a heading or an empty tile."""
        conditions = [col(name).isNotNull() for name in self.required]
        if "title" in self.required:
            conditions.append(col("title") != "")
        if self.heading_text:
            conditions.append(~col("title").contains(self.heading_text))
        return reduce(and_, conditions, lit(True))


LAYOUTS = {
    "A": Layout(relative_links=True),
    "B": Layout(required=("title",), heading_text="results for", shows_ratings=False),
    "C": Layout(required=("title", "price"), relative_links=True, shows_ratings=False),
    "D": Layout(required=("title", "url")),
}


def _first_value_rules(
    field: str, *selectors: str, **how: str | bool | None
) -> list[Rule]:
    """Build rules that select the first matching element that has a value."""
    return [Rule(field, selector, **how) for selector in selectors]


def _first_element_rules(field: str, *selectors: str, **how: str | None) -> list[Rule]:
    """Build rules that select the first matching element, even if it has no value."""
    return _first_value_rules(field, *selectors, first_only=True, **how)


# Selectors for each layout, in priority order. Layout A keeps most values in an inner block of
# the card; its price and rating are read from that block first, falling back to the whole card.
_INNER_BLOCK_SELECTOR = "div.sg-col-inner"
_STAR_RATING_SELECTORS = (
    "i.a-icon-star-mini span.a-icon-alt",
    "i.a-icon-star span.a-icon-alt",
    ".a-icon-alt",
)
_SCORE_SELECTOR = "span.a-size-small.a-color-base"
_TITLE_LINK_SELECTORS = ("a.item-title", ".item-title", "h3 a", ".product-title")
_PRICE_TEXT_PATTERN = f"(?s)({CURRENCY_START}.*)"
_LEADING_NUMBER_PATTERN = "^([0-9.]+)"

BUILT_IN_RULES = {
    "A": [
        *_first_value_rules("card", "div[data-component-type='s-search-result']"),
        *_first_element_rules("title", "h2 span", within=_INNER_BLOCK_SELECTOR),
        *_first_element_rules(
            "url", "h2 a", attr_name="href", within=_INNER_BLOCK_SELECTOR
        ),
        *_first_element_rules("url", "a[href*='/dp/']", attr_name="href"),
        *_first_element_rules(
            "img_url", "img.s-image", attr_name="src", within=_INNER_BLOCK_SELECTOR
        ),
        *_first_value_rules(
            "price",
            ".a-offscreen",
            value_regex=_PRICE_TEXT_PATTERN,
            within=_INNER_BLOCK_SELECTOR,
        ),
        *_first_element_rules("whole", ".a-price-whole", within=_INNER_BLOCK_SELECTOR),
        *_first_element_rules(
            "fraction", ".a-price-fraction", within=_INNER_BLOCK_SELECTOR
        ),
        *_first_value_rules(
            "outer_price", ".a-offscreen", value_regex=_PRICE_TEXT_PATTERN
        ),
        *_first_element_rules("outer_whole", ".a-price-whole"),
        *_first_element_rules("outer_fraction", ".a-price-fraction"),
        *_first_element_rules(
            "rating",
            *_STAR_RATING_SELECTORS,
            value_regex=_LEADING_NUMBER_PATTERN,
            within=_INNER_BLOCK_SELECTOR,
        ),
        *_first_element_rules(
            "score",
            _SCORE_SELECTOR,
            value_regex=_LEADING_NUMBER_PATTERN,
            within=_INNER_BLOCK_SELECTOR,
        ),
        *_first_element_rules(
            "outer_rating", *_STAR_RATING_SELECTORS, value_regex=_LEADING_NUMBER_PATTERN
        ),
        *_first_element_rules(
            "outer_score", _SCORE_SELECTOR, value_regex=_LEADING_NUMBER_PATTERN
        ),
        *_first_element_rules(
            "reviews",
            "div[data-cy='reviews-block'] span.a-size-small.puis-normal-weight-text",
            "span.a-size-base.s-underline-text",
            within=_INNER_BLOCK_SELECTOR,
        ),
    ],
    "B": [
        *_first_value_rules("card", "li.s-item"),
        *_first_element_rules("title", ".s-item__title"),
        *_first_element_rules("url", "a.s-item__link", attr_name="href"),
        *_first_element_rules("img_url", ".s-item__image-img", attr_name="src"),
        *_first_element_rules("price", ".s-item__price"),
    ],
    "C": [
        *_first_value_rules("card", "li.product_wrapper"),
        *_first_element_rules("title", ".h2 a"),
        *_first_element_rules("url", ".h2 a", attr_name="href"),
        *_first_element_rules("img_url", ".image2 img", attr_name="src"),
        *_first_element_rules(
            "price",
            ".price_wrapper .price span[itemprop='price']",
            ".price_wrapper .price",
        ),
    ],
    "D": [
        *_first_value_rules(
            "card",
            "div.item-cell",
            ".item-container",
            "[data-testid='product-item']",
            ".product-item",
        ),
        *_first_value_rules("title", *_TITLE_LINK_SELECTORS),
        *_first_value_rules("url", *_TITLE_LINK_SELECTORS, attr_name="href"),
        *_first_value_rules("img_url", "a.item-img img", attr_name="src"),
        *_first_value_rules("img_url", "a.item-img img", attr_name="data-src"),
        *_first_value_rules("img_url", "img", attr_name="src"),
        *_first_value_rules(
            "whole",
            "li.price-current strong",
            ".price-current strong",
            ".price .price-main",
        ),
        *_first_value_rules(
            "fraction",
            "li.price-current sup",
            ".price-current sup",
            ".price .price-decimal",
        ),
        *_first_value_rules("rating", "a.item-rating", attr_name="class"),
        *_first_value_rules("reviews", "span.item-rating-num"),
    ],
}


def with_outer_fallbacks(cards: DataFrame) -> DataFrame:
    """Coalesce layout A price and rating text, preferring the inner block to the whole card."""
    return cards.withColumns(
        {
            "price": coalesce(price_text(), price_text("outer_")),
            "rating": coalesce("rating", "score", "outer_rating", "outer_score"),
        }
    )


def price_text(prefix: str = "") -> Column:
    """Return a card's price text, falling back to its concatenated whole and fraction parts."""
    price_from_parts = concat_price_parts(
        col(f"{prefix}whole"), col(f"{prefix}fraction")
    )
    return coalesce(f"{prefix}price", price_from_parts)


def parse_card_fields(
    cards: DataFrame,
    split_price_parser: Callable[[Column, Column], Column] = parse_split_price,
) -> DataFrame:
    """Parse the price, whole, fraction, rating and reviews text using each layout's format."""
    layout = col("layout")
    rating = col("rating")
    reviews = col("reviews")
    return cards.withColumns(
        {
            "price": when(layout == "B", parse_money_price(col("price")))
            .when(layout == "C", parse_first_number_price(col("price")))
            .when(layout == "D", split_price_parser(col("whole"), col("fraction")))
            .otherwise(parse_money_price(price_text())),
            "rating": when(layout == "D", parse_class_rating(rating)).otherwise(
                parse_text_rating(rating)
            ),
            "review_count": when(
                layout == "D", parse_parenthesized_review_count(reviews)
            ).otherwise(parse_review_count_lenient(reviews)),
        }
    )


def cards_to_listings(cards: DataFrame) -> DataFrame:
    """Resolve relative URLs, set ``NOT_SHOWN`` sentinels and drop cards that aren't listings."""

    def layout_matches(predicate: Callable[[Layout], bool]) -> Column:
        return col("layout").isin(
            [name for name, layout in LAYOUTS.items() if predicate(layout)]
        )

    has_relative_links = layout_matches(lambda layout: layout.relative_links)
    omits_ratings = layout_matches(lambda layout: not layout.shows_ratings)
    normalized = cards.withColumns(
        {
            "url": when(has_relative_links, concat("base_url", "url")).otherwise(
                col("url")
            ),
            "rating": when(omits_ratings, NOT_SHOWN).otherwise(col("rating")),
            "review_count": when(omits_ratings, NOT_SHOWN).otherwise(
                col("review_count")
            ),
        }
    )
    conditions = [
        (col("layout") != name) | layout.is_listing()
        for name, layout in LAYOUTS.items()
    ]
    return normalized.where(reduce(and_, conditions))
