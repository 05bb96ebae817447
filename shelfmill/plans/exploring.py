"""Filter products and export the matching rows to files."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from shelfmill.operators.browsing import preview
from shelfmill.operators.filters import where, filter_by_values
from shelfmill.sources.exports import export, read_files

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class Export:
    """The rows read back from an export, and the row count."""

    rows: DataFrame
    count: int


def export_matching(
    products: DataFrame,
    path: str,
    file_type: str = "csv",
    filters: Mapping[str, object] | None = None,
) -> Export:
    """Export products as CSV or JSON, applying optional equality filters."""
    matches = filter_by_values(products, filters or {})
    count = export(matches, path, file_type)
    return Export(
        read_files(products.sparkSession, matches.schema, file_type, path), count
    )


def filter_and_export(
    products: DataFrame,
    column: str,
    op: str,
    operand: str,
    path: str,
    file_type: str = "csv",
) -> tuple[list[Row], Export]:
    """Apply one typed filter, log a preview and export all matches.

    Returns the preview rows and the export. An invalid filter raises before anything is written.
    """
    matches = where(products, (column, op, operand))
    preview_rows = preview(matches, PREVIEW_ROWS).collect()
    for row in preview_rows:
        log.info("Product %d: %r for %s at %s", row.id, row.title, row.price, row.url)
    return preview_rows, export_matching(matches, path, file_type)
