"""Staging tables for intermediate results in the shared folder."""

import uuid

from pyspark.sql import DataFrame

from shelfmill.session import temporary_conf
from shelfmill.sources.workspace import get_shared_folder

_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Checkpoint ``df`` to compressed Parquet, so it is computed once and survives executor loss.

    Spark cleans up upstream shuffle files as soon as the table is written, so a multi-step job
    only needs disk space for its largest shuffle. Pass a scratch ``folder`` for tables that no
    final result reads from.
    """
    spark = df.sparkSession
    path = f"{folder or get_shared_folder(spark)}/stage-{uuid.uuid4().hex}"
    with temporary_conf(spark, _RELEASE_SHUFFLES):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
