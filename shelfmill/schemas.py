"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


NUMERIC_FIELDS = ("price", "rating", "review_count")
TEXT_FIELDS = ("source", "category", "title", "url", "img_url")
GROUP_FIELDS = ("category", "source")
REQUIRED_FIELDS = ("title", "price", "url")
RECORD_FIELDS = (
    "source",
    "category",
    "title",
    "price",
    "rating",
    "review_count",
    "url",
    "img_url",
)

# One row per stored listing. The raw and clean tables share this schema.
PRODUCT_SCHEMA = build_schema(
    id=LONG,
    source=TEXT,
    category=TEXT,
    title=TEXT,
    price=DOUBLE,
    rating=DOUBLE,
    review_count=LONG,
    url=TEXT,
    img_url=TEXT,
    scraped_at=TIMESTAMP,
)

# One row per observation of a listing in a scrape run. Numeric fields are unparsed strings.
SCRAPED_RECORD_SCHEMA = build_schema(
    record_id=LONG,
    run_date=DATE,
    source=TEXT,
    category=TEXT,
    title=TEXT,
    price=TEXT,
    rating=TEXT,
    review_count=TEXT,
    url=TEXT,
    img_url=TEXT,
    scraped_at=TIMESTAMP,
)

# One row per saved file. The body is expected to be a JSON array of records.
RECORD_FILE_SCHEMA = build_schema(
    file_id=LONG, file_name=TEXT, written_at=TIMESTAMP, body=TEXT
)

# One row per attempt to fetch a category page.
LISTING_PAGE_SCHEMA = build_schema(
    page_id=LONG,
    crawl_id=LONG,
    source=TEXT,
    category=TEXT,
    url=TEXT,
    status=INT,
    fetched_at=TIMESTAMP,
    html=TEXT,
)

# One row per product card, holding its unparsed text fields without the source page.
CARD_TEXT_SCHEMA = build_schema(
    card_id=LONG,
    source=TEXT,
    title_text=TEXT,
    href=TEXT,
    price_text=TEXT,
    price_candidates=ArrayType(TEXT),
    price_pieces=ArrayType(TEXT),
    rating_text=TEXT,
    rating_class=TEXT,
    review_text=TEXT,
)

SHOP_SCHEMA = build_schema(
    source=TEXT, layout=TEXT, base_url=TEXT, max_pages=INT, max_retries=INT
)

SHOP_CATEGORY_SCHEMA = build_schema(
    entry_no=LONG, source=TEXT, category=TEXT, url_path=TEXT
)

SELECTOR_RULE_SCHEMA = build_schema(
    rule_no=LONG,
    layout=TEXT,
    field_name=TEXT,
    selector=TEXT,
    attr_name=TEXT,
    value_regex=TEXT,
)

FILTER_REQUEST_SCHEMA = build_schema(
    request_no=LONG, use_clean=BOOLEAN, field_name=TEXT, op=TEXT, operand=TEXT
)

INPUT_SCHEMAS = {
    "products": PRODUCT_SCHEMA,
    "products_raw": PRODUCT_SCHEMA,
    "scraped_records": SCRAPED_RECORD_SCHEMA,
    "record_files": RECORD_FILE_SCHEMA,
    "listing_pages": LISTING_PAGE_SCHEMA,
    "card_texts": CARD_TEXT_SCHEMA,
    "shops": SHOP_SCHEMA,
    "shop_categories": SHOP_CATEGORY_SCHEMA,
    "selector_rules": SELECTOR_RULE_SCHEMA,
    "filter_requests": FILTER_REQUEST_SCHEMA,
}
