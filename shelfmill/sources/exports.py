"""CSV and JSON exports that round-trip exactly.

Each export is a directory of part files, so any number of rows can be written in parallel.
Existing paths are never overwritten.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType, VariantType

from shelfmill.functions.numbers import finite_or_null
from shelfmill.functions.times import parse_json_timestamp
from shelfmill.schemas import PRODUCT_SCHEMA, build_schema
from shelfmill.sources.workspace import observe_metrics

log = logging.getLogger(__name__)

EXPORT_TYPES = ("csv", "json")

_ISO_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Quotes are escaped by doubling (RFC 4180), so backslashes are treated literally.
_CSV_OPTIONS = {
    **_ISO_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS,
    "json": {**_ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "parquet": {},
}
_READ_OPTIONS = {
    # Nulls are written as empty fields and empty strings as "". The reader only distinguishes
    # them if nullValue is a sentinel that never appears in the data.
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    },
    "json": {"timeZone": "UTC", "mode": "FAILFAST"},
    "parquet": {},
}


def write_files(rows: DataFrame, path: str, file_type: str) -> None:
    """Write rows to a new directory of Parquet, CSV or JSON Lines files.

    CSV and JSON have no valid representation of NaN or infinity, so those values become null.
    """
    if file_type in EXPORT_TYPES:
        float_columns = [
            name for name, data_type in rows.dtypes if data_type in ("float", "double")
        ]
        rows = rows.withColumns(
            {name: finite_or_null(col(name)) for name in float_columns}
        )
    rows.write.options(**_WRITE_OPTIONS[file_type]).save(
        path, file_type, mode="errorifexists"
    )


def read_files(
    spark: SparkSession, schema: StructType, file_type: str, *paths: str
) -> DataFrame:
    """Read directories written by :func:`write_files`."""
    return spark.read.options(**_READ_OPTIONS[file_type]).load(
        list(paths), file_type, schema
    )


def read_product_json(spark: SparkSession, path: str) -> DataFrame:
    """Read exported products from JSON Lines or from files that each contain one JSON array.

    The format is detected from the first file. Timestamps may be ISO 8601 strings (UTC if no
    offset is given) or epoch milliseconds.
    """
    # Read only up to the first brace to avoid loading an entire single-line file.
    prefix_row = spark.read.text(path, lineSep="{").first()
    is_array = prefix_row is not None and "[" in prefix_row.value
    column_types = {field.name: field.dataType for field in PRODUCT_SCHEMA}
    # Use a variant: reading a JSON number as a string makes Spark re-read the file for every row.
    schema = build_schema(**column_types | {"scraped_at": VariantType()})
    products_df = spark.read.options(**_READ_OPTIONS["json"]).json(
        path, schema, multiLine=is_array
    )
    return products_df.withColumn("scraped_at", parse_json_timestamp(col("scraped_at")))


def export(rows: DataFrame, path: str, file_type: str = "csv") -> int:
    """Export rows as ``csv`` or ``json`` and return the row count."""
    if file_type not in EXPORT_TYPES:
        raise ValueError(
            f"Cannot export as {file_type!r}; choose from {', '.join(EXPORT_TYPES)}"
        )
    observed_df, get_metrics = observe_metrics(rows, rows_written=count("*"))
    write_files(observed_df, path, file_type)
    row_count = get_metrics()["rows_written"] or 0
    log.info("%s now holds %d rows", path, row_count)
    return row_count
