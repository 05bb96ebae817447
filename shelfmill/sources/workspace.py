"""The shared folder for checkpoints and for the output of jobs with no explicit output path."""

import tempfile
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfmill.sources.folders import HadoopFolder

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. On a cluster the setting is
    required: a folder on one machine is invisible to the others and lost with it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_CONF_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfmill-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a temporary folder inside the shared one, for tables read only within the block."""
    return HadoopFolder(spark, get_shared_folder(spark)).scratch()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed DataFrame and a function that fetches its metrics once it is written.

    The metrics need no extra pass over the data. For empty input, they may all be None.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in metrics.items()]
    )

    def get_metrics() -> dict[str, Any]:
        # The optimizer prunes branches that it knows are empty, along with their observations.
        has_metrics = observation._jo.getRow().size() > 0
        return dict(observation.get) if has_metrics else dict.fromkeys(metrics)

    return observed_df, get_metrics


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return a :func:`checkpoint` of the DataFrame and its metrics from :func:`observe_metrics`."""
    observed_df, get_metrics = observe_metrics(rows, **metrics)
    return checkpoint(observed_df), get_metrics()


def checkpoint_iteration(rows: DataFrame, folder: str) -> DataFrame:
    """Materialize the DataFrame as Parquet, in place of :func:`checkpoint` in iterative self-joins.

    A checkpoint inherits its plan's size estimate, which each self-join squares, until the planner
    spends minutes computing it. A round trip through ``folder`` resets it to the actual size.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
