"""End-to-end jobs: scrape, ingest, process, and the full pipeline."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators.extraction import CARD_ORDER, extract_products
from shelfmill.plans.analysis import Analysis, analyze, analyze_and_store
from shelfmill.plans.loading import (
    FILE_ORDER,
    Appended,
    clean_new_rows,
    land_files,
    store_raw,
)
from shelfmill.plans.tables import (
    ANALYSIS_TABLES,
    CLEAN,
    FILE_LEDGER,
    LANDED,
    QUARANTINE,
    RAW,
    SCRAPED,
)
from shelfmill.schemas import PRODUCT_SCHEMA
from shelfmill.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Input tables for the jobs that read listing pages, in argument order.
PAGE_INPUTS = ("listing_pages", "shops", "selector_rules")


class NothingToAnalyze(RuntimeError):
    """Raised when a run finds no products. The stored tables are left unchanged."""


@dataclass(frozen=True)
class RunResult:
    """The stored output of a run: clean ``products`` with lineage columns, and their analysis."""

    products: DataFrame
    analysis: Analysis


def open_warehouse(spark: SparkSession, out_dir: str) -> Warehouse:
    """Open the warehouse at ``out_dir``/tables. Exports are written to sibling directories."""
    return Warehouse(spark, f"{out_dir}/tables")


def scrape(
    pages: DataFrame, shops: DataFrame, selector_rules: DataFrame, out_dir: str
) -> DataFrame:
    """Extract records for all shops and save them as raw JSON, overwriting the previous output.

    Returns the records as saved.
    """
    with open_warehouse(pages.sparkSession, out_dir).change() as txn:
        saved = txn.replace(SCRAPED, extract_products(pages, shops, selector_rules))
    log.info("The scraped records are in %s", *txn.paths(SCRAPED))
    return saved


def ingest(
    pages: DataFrame, shops: DataFrame, selector_rules: DataFrame, warehouse: Warehouse
) -> Appended:
    """Extract records for all shops and append those with new URLs to the raw table."""
    with warehouse.change() as txn:
        return store_raw(
            txn, extract_products(pages, shops, selector_rules), CARD_ORDER
        )


def process(
    records: DataFrame, order_by: Sequence[str], out_dir: str, allow_empty: bool = True
) -> RunResult:
    """Rebuild the raw, clean and analysis tables from ``records`` and export the results.

    Readers see the previous tables until the run commits. If ``allow_empty`` is false, a run with
    no products raises :class:`NothingToAnalyze` instead of truncating the tables.
    """
    with open_warehouse(records.sparkSession, out_dir).change() as txn:
        return _rebuild(txn, records, order_by, out_dir, allow_empty)


def process_files(
    files: DataFrame, out_dir: str, allow_empty: bool = True
) -> RunResult:
    """Process record files as in :func:`process`, quarantining malformed files."""
    with open_warehouse(files.sparkSession, out_dir).change() as txn:
        txn.clear(LANDED, QUARANTINE, FILE_LEDGER)
        return _rebuild(txn, land_files(txn, files), FILE_ORDER, out_dir, allow_empty)


def process_scraped(spark: SparkSession, out_dir: str) -> RunResult:
    """Run :func:`process` on the saved output of :func:`scrape`, which must not be empty."""
    records = open_warehouse(spark, out_dir).read(SCRAPED)
    return process(records, CARD_ORDER, out_dir, allow_empty=False)


def run_all(
    pages: DataFrame, shops: DataFrame, selector_rules: DataFrame, out_dir: str
) -> RunResult:
    """Scrape, process and analyze. Raises :class:`NothingToAnalyze` if no product is found."""
    scrape(pages, shops, selector_rules, out_dir)
    result = process_scraped(pages.sparkSession, out_dir)
    analyze(
        result.products.select(*PRODUCT_SCHEMA.names), out_dir, result.analysis.report
    )
    return result


def _rebuild(
    txn: Transaction,
    records: DataFrame,
    order_by: Sequence[str],
    out_dir: str,
    allow_empty: bool,
) -> RunResult:
    txn.clear(RAW, CLEAN, *ANALYSIS_TABLES)
    raw = store_raw(txn, records, order_by)
    if raw.count == 0 and not allow_empty:
        raise NothingToAnalyze(
            "The input gave no records; check the pages, shops and rules"
        )
    clean = clean_new_rows(txn, raw.rows)
    if clean.count == 0 and not allow_empty:
        raise NothingToAnalyze(
            f"None of the {raw.count} records has a title, a price and a url"
        )
    return RunResult(clean.rows, analyze_and_store(txn, txn.read(CLEAN), out_dir))
