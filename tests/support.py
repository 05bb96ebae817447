"""Test helpers for building small DataFrames and comparing rows."""

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmill.schemas import (
    LISTING_PAGE_SCHEMA,
    PRODUCT_SCHEMA,
    SCRAPED_RECORD_SCHEMA,
    SHOP_SCHEMA,
)
from shelfmill.sources.inputs import get_input_path, create_literal_df

NAN, INF = math.nan, math.inf


def make_timestamp(day: int, hour: int = 0, microsecond: int = 0) -> datetime:
    """Return a UTC timestamp in March 2025. March 3 is a Monday."""
    return datetime(2025, 3, day, hour, microsecond=microsecond, tzinfo=timezone.utc)


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from mappings, filling omitted columns with null."""
    return create_literal_df(
        spark, schema, [tuple(map(row.get, schema.names)) for row in rows]
    )


def products(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a products DataFrame with IDs from 1. Each row overrides valid defaults."""
    filled = [
        {"id": n, "title": f"item {n}", "price": 10.0, "url": f"u{n}", **row}
        for n, row in enumerate(rows, 1)
    ]
    return make_df(spark, PRODUCT_SCHEMA, filled)


def make_records(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build scraped records with IDs from 1. Each row overrides valid defaults."""
    defaults = {
        "run_date": date(2025, 3, 3),
        "title": "item",
        "price": "10",
        "scraped_at": make_timestamp(3),
    }
    filled = [
        {"record_id": n, "url": f"u{n}", **defaults, **row}
        for n, row in enumerate(rows, 1)
    ]
    return make_df(spark, SCRAPED_RECORD_SCHEMA, filled)


def make_pages(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build listing pages with IDs from 1, defaulting to a successful fetch from shop "a"."""
    defaults = {
        "crawl_id": 1,
        "source": "a",
        "status": 200,
        "fetched_at": make_timestamp(3),
        "html": "",
    }
    filled = [
        {"page_id": n, "url": f"p{n}", **defaults, **row}
        for n, row in enumerate(rows, 1)
    ]
    return make_df(spark, LISTING_PAGE_SCHEMA, filled)


def make_shops(spark: SparkSession, max_pages: int = 5) -> DataFrame:
    """Build shops "a" to "d", one per layout."""
    rows = [
        (name, name.upper(), f"https://{name}.example", max_pages, 3) for name in "abcd"
    ]
    return create_literal_df(spark, SHOP_SCHEMA, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as dictionaries without using Spark."""
    return pq.read_table(get_input_path(data_dir, table_name)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as a sorted list of dictionaries."""
    return [dict(zip(df.columns, row)) for row in collect_rows(df)]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps in UTC."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [(value is not None, 0 if value is None else value) for value in row]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert rows are equal as multisets, tolerating float error from summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in data_dir and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), _to_sorted_rows(expected))
