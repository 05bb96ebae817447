"""SparkSession setup with recommended defaults. The jobs also work with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # By default, sketch and first-row aggregates fall back to sort-based aggregation at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Delete unreferenced checkpoints so long-running jobs don't fill the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("shelfmill").config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def limit_arrow_batches(
    spark: SparkSession, max_bytes: int = ARROW_BATCH_BYTES
) -> None:
    """Limit Arrow batches to about ``max_bytes``, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONF_KEY, str(max_bytes))


@contextmanager
def temporary_conf(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Apply Spark configuration overrides and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
