"""Streaming metrics that are maintained incrementally in warehouse tables.

Each monitor applies a batch operator to a stream. None sets a watermark, because late data must
always be counted. State keyed by url or record_id grows with the input, so it is stored on disk in
RocksDB, regardless of the session configuration.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfmill.operators.crawl import blocked_share_by_hour
from shelfmill.operators.history import get_latest_prices
from shelfmill.operators.quality import quality_counters
from shelfmill.operators.trends import aggregate_daily_observations
from shelfmill.schemas import INPUT_SCHEMAS
from shelfmill.sources.inputs import create_literal_df
from shelfmill.sources.warehouse import Table, Warehouse
from shelfmill.streaming.sink import build_upsert_writer


@dataclass(frozen=True)
class Monitor:
    """An aggregation of an input table, materialized as table ``name`` with one row per ``key``."""

    name: str
    input_table: str
    aggregate: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]

    def writer(self, stream_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
        """Build a writer that updates the table from the input stream."""
        table = self._table(warehouse.spark)
        return build_upsert_writer(
            self.aggregate(stream_df), warehouse, table, self.key
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the metrics as of the latest committed micro-batch."""
        return warehouse.read(self._table(warehouse.spark))

    def _table(self, spark: SparkSession) -> Table:
        empty_df = create_literal_df(spark, INPUT_SCHEMAS[self.input_table])
        return Table(self.name, self.aggregate(empty_df).schema.toNullable())


DAILY_TRENDS = Monitor(
    "daily_trends",
    "scraped_records",
    aggregate_daily_observations,
    ("day", "category", "source"),
)
QUALITY_COUNTERS = Monitor(
    "quality_counters", "scraped_records", quality_counters, ("source",)
)
LATEST_PRICES = Monitor("latest_prices", "scraped_records", get_latest_prices, ("url",))
BLOCKED_PAGES = Monitor(
    "blocked_pages", "listing_pages", blocked_share_by_hour, ("source", "hour_start")
)

MONITORS = {
    m.name: m for m in (DAILY_TRENDS, QUALITY_COUNTERS, LATEST_PRICES, BLOCKED_PAGES)
}
