"""Queries on fetched pages: layout-specific extraction and crawl health monitoring."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators import crawl
from shelfmill.operators.extraction import extract_layout
from shelfmill.sources.inputs import read_input, read_inputs


def _extract(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    records = extract_layout(
        *read_inputs(spark, data_dir, "listing_pages", "shops"), layout
    )
    return records.drop("source", "category", "scraped_at")


def extract_layout_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all search result cards, with fallbacks for link, price, rating and reviews."""
    return _extract(spark, data_dir, "A")


def extract_layout_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listings from marketplace pages, skipping heading-only cards."""
    return _extract(spark, data_dir, "B")


def extract_layout_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract priced listings from catalogue pages, resolving links to absolute URLs."""
    return _extract(spark, data_dir, "C")


def extract_layout_d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listings for shops with multiple page templates, trying each template in order."""
    return _extract(spark, data_dir, "D")


def detect_blocked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches blocked by a CAPTCHA or traffic check."""
    return crawl.blocked_pages(read_input(spark, data_dir, "listing_pages"))


def crawl_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blocked, failed, empty and successful fetches per shop and day."""
    inputs = read_inputs(spark, data_dir, "listing_pages", "shops", "selector_rules")
    return crawl.crawl_health(*inputs)


def selector_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count selector rule usage per shop to reveal unused rules and reliance on fallbacks."""
    inputs = read_inputs(spark, data_dir, "listing_pages", "shops", "selector_rules")
    return crawl.rule_usage(*inputs)


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages with no successful fetch in a crawl and flag those eligible for retry."""
    return crawl.unfetched_pages(
        *read_inputs(spark, data_dir, "listing_pages", "shops")
    )


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the pagination of each category crawl and report its stop reason."""
    table_names = ("listing_pages", "shops", "shop_categories", "selector_rules")
    return crawl.trace_category_pagination(*read_inputs(spark, data_dir, *table_names))
