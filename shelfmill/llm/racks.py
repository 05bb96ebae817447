"""Route each document in a mix directly to the task that packs its blocks.

A document's offset is known only to the mix plan, but its bucket can be derived from its key, and
buckets are contiguous. Adjacent buckets are grouped into ranges ("racks"), and each range's task
packs the blocks that start in it. The last block extends into the next range, so that range's
first documents are replicated to the task as well.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from shelfmill.llm.documents import DOC_KEY
from shelfmill.operators.joins import Lookup

# Approximate size limits for a bucket range. A single large bucket or block can exceed them.
_WORDS_PER_PARTITION = 100_000
_RACK_ROWS = 250


def document_bucket(num_buckets: int, seed: int) -> Column:
    """Hash a document's key to a bucket. Within a bucket, documents are ordered by key."""
    return pmod(xxhash64(lit(seed), *DOC_KEY), lit(num_buckets))


class SpanPartitioner:
    """Co-partitions spans and documents by ``task``, so joins and groupings on it need no shuffle.

    Two statistics are computed per source: ``reach``, the maximum number of buckets a block extends
    past its first, and ``last_place``, the largest ``place`` of a document in a block that started
    in an earlier bucket.
    """

    def __init__(self, sources: Lookup, spans: DataFrame, num_buckets: int, seed: int):
        self._shelf = document_bucket(num_buckets, seed)
        first_bucket = F.min(self._shelf).over(Window.partitionBy("source_no", "block"))
        self._spans = spans.withColumn("first_shelf", first_bucket)
        bucket_distance = self._shelf - col("first_shelf")
        stats = self._spans.groupBy("source_no").agg(
            F.max(bucket_distance).alias("reach"),
            F.max(when(bucket_distance > 0, col("place"))).alias("last_place"),
            count("*").alias("spans"),
        )
        num_ranges = greatest(
            col("source_size") / _WORDS_PER_PARTITION, col("documents") / _RACK_ROWS
        )
        # Each range spans at least `reach` buckets, so a document is needed in at most two ranges.
        range_width = greatest(ceil(num_buckets / num_ranges), "reach").alias("width")
        sources_with_stats = sources.entries.join(stats, "source_no")
        entries = sources_with_stats.select(
            "source", "documents", *stats.columns, range_width
        )
        self._by_name = Lookup(entries, ["source"], counted="documents")
        self._by_number = Lookup(self._by_name.entries, ["source_no"], counted="spans")

        [total_ranges] = self._by_name.entries.agg(
            F.sum(ceil(num_buckets / col("width")))
        ).first()
        # Each task sorts its text twice (as documents, then as pieces), so double the partitions.
        shuffle_partitions = int(
            spans.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._tasks = min(2 * shuffle_partitions, total_ranges or 1)

    def spans(self) -> DataFrame:
        """Return the spans, partitioned by the ``task`` that packs each span's block."""
        task = self._task_of(col("first_shelf"))
        return self._dealt(self._by_number.join(self._spans), task)

    def documents(self, df: DataFrame) -> DataFrame:
        """Add ``source_no`` and route rows by key and source to each task that may need them."""
        lookback = when(col("place") <= col("last_place"), col("reach")).otherwise(0)
        earliest_bucket = greatest(self._shelf - lookback, lit(0))
        tasks = array_distinct(
            array(self._task_of(earliest_bucket), self._task_of(self._shelf))
        )
        return self._dealt(self._by_name.join(df), explode(tasks))

    def _dealt(self, df: DataFrame, task: Column) -> DataFrame:
        return df.withColumn("task", task).repartitionById(self._tasks, "task")

    def _task_of(self, bucket: Column) -> Column:
        """Map a bucket to its task, assigning ranges round-robin to spread a hot source evenly."""
        range_index = floor(bucket / col("width"))
        return pmod(F.hash("source_no") + range_index, lit(self._tasks)).cast("int")
