"""Definitions of the warehouse tables maintained by the jobs."""

from pyspark.sql.types import ArrayType

from shelfmill.operators.statistics import STATISTICS
from shelfmill.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    PRODUCT_SCHEMA,
    RECORD_FILE_SCHEMA,
    SCRAPED_RECORD_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from shelfmill.sources.warehouse import Table

_LISTING_COLUMN_TYPES = {
    column.name: column.dataType for column in PRODUCT_SCHEMA if column.name != "id"
}
_FIELD_STATISTICS_TYPE = ArrayType(
    build_schema(field=TEXT, n=LONG, **dict.fromkeys(STATISTICS[1:], DOUBLE))
)

# The first record collected for each URL, even if incomplete.
RAW = Table("products_raw", PRODUCT_SCHEMA)
# Cleaned products: title, price and url are never null, and url is unique.
CLEAN = Table("products", PRODUCT_SCHEMA)
# Records rejected while loading the clean table, stored as received.
REJECTED = Table("products_rejected", SCRAPED_RECORD_SCHEMA).plus(reason=TEXT)

# The output of the scrape job, as JSON Lines.
SCRAPED = Table(
    "scraped_products",
    build_schema(page_id=LONG, card_no=INT, **_LISTING_COLUMN_TYPES),
    "json",
)

# File ingestion tables: landed records, quarantined files, and a ledger with one row per file.
LANDED = Table(
    "landed_records", build_schema(file_id=LONG, record_no=INT, **_LISTING_COLUMN_TYPES)
)
QUARANTINE = Table("quarantined_files", RECORD_FILE_SCHEMA).plus(reason=TEXT)
FILE_LEDGER = Table(
    "file_ledger",
    build_schema(
        file_id=LONG, file_name=TEXT, accepted=BOOLEAN, records=LONG, complete=LONG
    ),
)

# One row per collection run loaded by a backfill.
LOAD_LOG = Table(
    "load_log",
    build_schema(
        run_date=DATE,
        received=LONG,
        raw_added=LONG,
        skipped=LONG,
        clean_added=LONG,
        clean_total=LONG,
    ),
)

# Analysis tables. Summaries are keyed by (run_id, scope); group and trend rows reference that key.
SUMMARIES = Table(
    "analysis_summary",
    build_schema(
        run_id=TEXT,
        analysis_time=TIMESTAMP,
        scope=TEXT,
        products=LONG,
        statistics=_FIELD_STATISTICS_TYPE,
        summary_json=TEXT,
    ),
)
# A shop named "all" collides with the overall scope, so its statistics are stored in
# namesake_statistics on that scope's group rows.
GROUP_STATS = Table(
    "analysis_group_stats",
    build_schema(run_id=TEXT, scope=TEXT, group_type=TEXT, group_value=TEXT),
).plus(statistics=_FIELD_STATISTICS_TYPE, namesake_statistics=_FIELD_STATISTICS_TYPE)
TREND_ROWS = Table(
    "analysis_trends",
    build_schema(run_id=TEXT, scope=TEXT, trend_type=TEXT, trend_json=TEXT),
)
ANALYSIS_TABLES = (SUMMARIES, GROUP_STATS, TREND_ROWS)
