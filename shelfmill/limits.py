"""Size thresholds at which operators switch strategy. They affect performance, never results."""

from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES_CONF = "spark.shelfmill.maxBroadcastBytes"
MAX_KEY_ROWS_CONF = "spark.shelfmill.maxKeyRows"
MAX_GROUP_VALUES_CONF = "spark.shelfmill.maxGroupValues"
VOTES_PER_TASK_CONF = "spark.shelfmill.votesPerTask"


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size of a lookup table to broadcast.

    Defaults to Spark's ``autoBroadcastJoinThreshold``.
    """
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_CONF, None)
        or spark._jconf.autoBroadcastJoinThreshold()
    )


def max_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is hot and is not shuffled to a single task."""
    return int(spark.conf.get(MAX_KEY_ROWS_CONF, "50000"))


def max_group_values(spark: SparkSession) -> int:
    """Return the maximum number of distinct (value, count) pairs a task may hold for one group."""
    return int(spark.conf.get(MAX_GROUP_VALUES_CONF, "500000"))


def votes_per_task(spark: SparkSession) -> int:
    """Return the target number of (title word, category) votes aggregated per task."""
    return int(spark.conf.get(VOTES_PER_TASK_CONF, "1500000"))
