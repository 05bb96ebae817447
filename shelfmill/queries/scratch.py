"""Temporary warehouses for queries that write tables."""

from pyspark.sql import SparkSession

from shelfmill.sources.inputs import get_input_path
from shelfmill.sources.warehouse import Table, Warehouse
from shelfmill.sources.workspace import new_temp_path


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared temporary directory."""
    return Warehouse(spark, new_temp_path(spark, "tables"))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse seeded with writable copies of the given tables from ``data_dir``."""
    warehouse = create_empty_warehouse(spark)
    with warehouse.change() as transaction:
        for table in tables:
            transaction.adopt(table, get_input_path(data_dir, table.name))
    return warehouse
