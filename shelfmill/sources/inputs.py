"""Readers for input tables, each stored as NAME.parquet (a single file or a directory)."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmill.schemas import INPUT_SCHEMAS

MAX_CONFIGURATION_ROWS = 100_000

_REPARTITION_FILE_THRESHOLD = 32


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream, oldest first, without skipping files by age."""
    # The file source rejects a plain path to a single file but accepts a glob that matches it.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", data_dir)
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(get_input_path(escaped_dir, f"{{{table_name}}}"))
    )


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the DataFrame has only a few input files.

    Use this when the downstream work is much more expensive than the shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 0 < len(df.inputFiles()) <= min(parallelism, _REPARTITION_FILE_THRESHOLD)
        else df
    )


def collect_configuration_rows(config_df: DataFrame) -> list[Row]:
    """Collect a small configuration table, such as rules or filter requests, to the driver."""
    rows = config_df.limit(MAX_CONFIGURATION_ROWS + 1).collect()
    if len(rows) > MAX_CONFIGURATION_ROWS:
        raise ValueError(
            f"A configuration table may have at most {MAX_CONFIGURATION_ROWS} rows"
        )
    return rows


def broadcast_configuration(config_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a configuration table unless it exceeds the row limit."""
    return (
        broadcast(config_df)
        if config_df.offset(MAX_CONFIGURATION_ROWS).isEmpty()
        else config_df
    )


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, so the optimizer knows its size."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
