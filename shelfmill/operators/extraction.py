"""Extract product records from fetched category pages or saved product card text."""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    get,
    inline,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmill.functions import markup
from shelfmill.functions.markup import PageParser, Rule
from shelfmill.functions.numbers import to_number
from shelfmill.functions.prices import (
    first_currency_candidate,
    parse_split_price_lenient,
    parse_money_price,
)
from shelfmill.functions.ratings import parse_review_count_lenient
from shelfmill.functions.text import trim_to_null
from shelfmill.operators import layouts
from shelfmill.schemas import INT, LONG, RECORD_FIELDS, TEXT, build_schema
from shelfmill.session import limit_arrow_batches
from shelfmill.sources.inputs import (
    broadcast_configuration,
    collect_configuration_rows,
    repartition_if_few_files,
)

# Pickle the page parser by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)

CARD_FIELDS = (
    "title",
    "url",
    "img_url",
    "price",
    "whole",
    "fraction",
    "rating",
    "reviews",
)
CARD_ORDER = ("page_id", "card_no")

# Keep batches small: as Python objects, pages and their cards take several times their raw size.
_HTML_BATCH_BYTES = 2**20

RulesByLayout = Mapping[str, list[Rule]]


def load_rules(
    selector_rules: DataFrame, fields: Collection[str] | None = None
) -> RulesByLayout:
    """Load the selector rules per layout in rule_no order, optionally limited to ``fields``."""
    rules = defaultdict(list)
    for row in sorted(
        collect_configuration_rows(selector_rules), key=lambda row: row.rule_no
    ):
        if fields is None or row.field_name in fields:
            rule = Rule(row.field_name, row.selector, row.attr_name, row.value_regex)
            rules[row.layout].append(rule._replace(rule_no=row.rule_no))
    return dict(rules)


def with_shop(df: DataFrame, shops: DataFrame) -> DataFrame:
    """Join the shop settings on ``source``, dropping rows without an exact match."""
    return df.join(broadcast_configuration(shops), "source")


def fetched_pages(pages: DataFrame, shops: DataFrame) -> DataFrame:
    """Return the successfully fetched pages of configured shops, joined to the shop settings."""
    return with_shop(
        pages.where((col("status") == 200) & col("html").isNotNull()), shops
    )


def scan_pages(
    pages: DataFrame, rules: RulesByLayout, fields: Sequence[str] = ()
) -> DataFrame:
    """Parse each page with the rules for its ``layout``, replacing ``html`` with the results.

    Adds ``cards``, each with its card_no and the text of ``fields``; the ``next`` link; and
    ``rules``, the rule_no of each selected rule, repeated each time it was selected. Parsing runs
    on the executors and accepts any bytes, so corrupt input loses only the affected values.
    Tasks parse a few pages at a time, so memory scales with the largest page, not the page count.
    """
    for layout_rules in rules.values():
        PageParser(
            layout_rules
        )  # Validate selectors and patterns before any task starts.
    card_schema = build_schema(card_no=INT, **dict.fromkeys(fields, TEXT))
    parsed_schema = build_schema(
        cards=ArrayType(card_schema), next=TEXT, rules=ArrayType(LONG)
    )
    arrow_schema = to_arrow_schema(parsed_schema)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = slice_bytes = 0
            for stop, size in enumerate(pc.binary_length(batch["html"]).to_pylist(), 1):
                slice_bytes += size or 0
                if slice_bytes >= _HTML_BATCH_BYTES or stop == len(batch):
                    yield batch.slice(start, stop - start)
                    start, slice_bytes = stop, 0

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsers = {
            layout: PageParser(layout_rules) for layout, layout_rules in rules.items()
        }
        empty_result = PageParser([])("")

        def parse_page(layout: str, content: bytes | None) -> dict:
            if content is None or layout not in parsers:
                return empty_result
            return parsers[layout](content.decode(errors="replace"))

        for batch in split_batches(batches):
            results = map(
                parse_page, batch["layout"].to_pylist(), batch["html"].to_pylist()
            )
            parsed = pa.RecordBatch.from_pylist(list(results), arrow_schema)
            passthrough = batch.drop_columns(["html"])
            names = passthrough.schema.names + parsed.schema.names
            yield pa.RecordBatch.from_arrays(
                passthrough.columns + parsed.columns, names
            )

    limit_arrow_batches(pages.sparkSession)
    pages = repartition_if_few_files(pages)
    schema = StructType([*pages.drop("html").schema, *parsed_schema])
    return pages.withColumn("html", col("html").cast("binary")).mapInArrow(
        parse_batches, schema
    )


def _card_texts(pages: DataFrame, shops: DataFrame, rules: RulesByLayout) -> DataFrame:
    """Return one row per card in the fetched pages, with a text column per field."""
    rule_fields = [
        rule.field_name for layout_rules in rules.values() for rule in layout_rules
    ]
    fields = [
        name for name in dict.fromkeys([*CARD_FIELDS, *rule_fields]) if name != "card"
    ]
    page_cols = ["page_id", "source", "category", "scraped_at", "layout", "base_url"]
    valid_pages = fetched_pages(pages, shops).withColumnRenamed(
        "fetched_at", "scraped_at"
    )
    parsed_pages = scan_pages(valid_pages.select(*page_cols, "html"), rules, fields)
    return parsed_pages.select(*page_cols, inline("cards"))


def _as_records(cards: DataFrame) -> DataFrame:
    return layouts.cards_to_listings(cards).select(
        *CARD_ORDER, *RECORD_FIELDS, "scraped_at"
    )


def extract_products(
    pages: DataFrame, shops: DataFrame, selector_rules: DataFrame
) -> DataFrame:
    """Extract one record per listing from the pages of all shops, using the configured rules.

    The rules' regexes capture only the numeric part of each value, so the same parsing works for
    every layout, including those defined only in the configuration.
    """
    cards = _card_texts(
        pages, shops, load_rules(selector_rules, ("card", *CARD_FIELDS))
    )
    numeric_cols = {
        "price": parse_money_price(layouts.price_text()),
        "rating": to_number(col("rating")),
        "review_count": parse_review_count_lenient(col("reviews")),
    }
    return _as_records(cards.withColumns(numeric_cols))


def extract_layout(pages: DataFrame, shops: DataFrame, layout: str) -> DataFrame:
    """Extract one record per listing for the shops with ``layout``, using its built-in rules."""
    if layout not in layouts.BUILT_IN_RULES:
        raise ValueError(f"There are no built-in rules for layout {layout!r}")
    layout_shops = shops.where(col("layout") == layout)
    cards = _card_texts(pages, layout_shops, {layout: layouts.BUILT_IN_RULES[layout]})
    if layout == "A":
        cards = layouts.with_outer_fallbacks(cards)
    return _as_records(layouts.parse_card_fields(cards))


def normalize_cards(card_texts: DataFrame, shops: DataFrame) -> DataFrame:
    """Parse saved card text into one record per listing, treating blank strings as null."""
    layout = col("layout")
    whole = trim_to_null(get("price_pieces", 0))
    joined_price = when(
        whole.isNotNull(), array_join(transform("price_pieces", trim_to_null), ".")
    )
    candidate = coalesce(
        first_currency_candidate(col("price_candidates")), joined_price
    )
    rating = when(layout == "D", col("rating_class")).otherwise(col("rating_text"))
    cards = with_shop(card_texts, shops).withColumns(
        {
            "title": trim_to_null(col("title_text")),
            "url": trim_to_null(col("href")),
            "price": when(layout == "A", candidate).otherwise(col("price_text")),
            "whole": whole,
            "fraction": get("price_pieces", 1),
            "rating": rating,
            "reviews": trim_to_null(col("review_text")),
        }
    )
    listings = layouts.cards_to_listings(
        layouts.parse_card_fields(cards, parse_split_price_lenient)
    )
    return listings.select(
        "card_id", "source", "title", "price", "rating", "review_count", "url"
    )
