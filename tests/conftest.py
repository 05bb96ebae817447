"""Shared fixtures for the Spark session and test data directories."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfmill import limits
from shelfmill.schemas import INPUT_SCHEMAS
from shelfmill.session import build_session, temporary_conf
from shelfmill.sources.inputs import get_input_path
from shelfmill.sources.warehouse import Warehouse
from tests.support import INF, NAN

# The non-nullable columns of each data table.
NON_NULL_COLUMNS = {
    "scraped_records": {"record_id", "run_date"},
    "products_raw": {"id"},
    "products": {"id", "title", "price", "url"},
    "record_files": {"file_id", "file_name", "written_at"},
    "listing_pages": {"page_id", "crawl_id", "url", "fetched_at"},
    "card_texts": {"card_id"},
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(sample_dir, tmp_path_factory):
    """Copy the sample tables, injecting nulls, duplicates, URL skew, NaN and a shop named "all"."""
    output_dir = str(tmp_path_factory.mktemp("messy"))
    rng = random.Random(7)
    for name in INPUT_SCHEMAS:
        table = pq.read_table(get_input_path(sample_dir, name))
        if name in NON_NULL_COLUMNS:
            rows = [_corrupt_row(name, row) for row in table.to_pylist()]
            if name == "scraped_records":
                rows += rng.sample(rows, 300) + [rows[5]] * 300
            rng.shuffle(rows)
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, get_input_path(output_dir, name))
    return output_dir


def _corrupt_row(table_name: str, row: dict) -> dict:
    """Randomly corrupt a row, seeding on its contents so that duplicates stay identical."""
    rng = random.Random(repr(row))
    if table_name in ("scraped_records", "products_raw") and rng.random() < 0.3:
        row["url"] = "https://hot.example/offer"
    if table_name in ("products", "products_raw") and rng.random() < 0.04:
        row.update(
            source="all", price=rng.choice([NAN, INF, -INF, 0.0, -0.0, 7.0]), rating=NAN
        )
    nullable_cols = [name for name in row if name not in NON_NULL_COLUMNS[table_name]]
    return row | {name: None for name in nullable_cols if rng.random() < 0.04}


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr("shelfmill.operators.joins.HOT_KEYS", 2)
    conf = {
        limits.MAX_BROADCAST_BYTES_CONF: "0",
        limits.MAX_KEY_ROWS_CONF: "5",
        limits.MAX_GROUP_VALUES_CONF: "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_conf(spark, conf):
        yield


@pytest.fixture(params=["small", "large"])
def either_way(request):
    """Run a test twice: with the default thresholds and with the large-input code paths forced."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"))
