"""A streaming sink that writes micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfmill.session import temporary_conf
from shelfmill.sources.folders import HadoopFolder
from shelfmill.sources.warehouse import (
    Transaction,
    Table,
    Warehouse,
    get_tombstone_table,
)

# Compaction interval for aggregate tables, which accumulate superseded rows with each upsert.
BATCHES_PER_COMPACTION = 100
# Maximum number of folders that a stream leaves in a table it appends to.
MAX_FOLDERS = 24

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class _RocksDBStreamWriter(DataStreamWriter):
    """A writer that keeps query state off-heap in RocksDB, leaving the session config unchanged."""

    def __init__(self, stream_df: DataFrame):
        super().__init__(stream_df)
        self._session = stream_df.sparkSession

    def start(self, *args, **kwargs) -> StreamingQuery:
        """Start the query, which takes its own copy of the temporary config."""
        with temporary_conf(self._session, _ROCKSDB_STATE_STORE_CONF):
            return super().start(*args, **kwargs)


def build_warehouse_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``write_batch``.

    Set a trigger and start the writer, or run it with :func:`drain`.

    The batch id is committed atomically with the batch's rows. Spark may replay the last batch
    after a restart, and the id shows whether it was already committed.
    """
    marker_key = f"stream:{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = warehouse.change()
        if batch_id <= txn.marks.get(marker_key, -1):
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        write_batch(txn, batch_df)
        txn.marks[marker_key] = batch_id
        txn.commit()

    checkpoint_dir = f"_streams/{name}"
    if marker_key in warehouse.change().marks and not warehouse.folder.has(
        checkpoint_dir
    ):
        raise RuntimeError(
            f"{checkpoint_dir} is gone, so new batches would be taken for old ones"
        )
    writer = _RocksDBStreamWriter(stream_df).foreachBatch(commit_batch)
    return writer.option(
        "checkpointLocation", f"{warehouse.folder.uri}/{checkpoint_dir}"
    )


def build_upsert_writer(
    aggregate_df: DataFrame, warehouse: Warehouse, table: Table, key_cols: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that syncs a table with a streaming aggregate, upserting only changed rows."""

    def upsert_batch(txn: Transaction, updates_df: DataFrame) -> None:
        txn.upsert(table, updates_df, key_cols)
        if len(txn.paths(table)) > BATCHES_PER_COMPACTION:
            txn.compact(table)

    return build_warehouse_writer(
        aggregate_df, warehouse, table.name, upsert_batch
    ).outputMode("update")


def compact_recent_folders(txn: Transaction, *tables: Table) -> None:
    """Compact the newest folders of append-only tables to stay within :data:`MAX_FOLDERS`.

    Compaction starts at the first folder that is no larger than all later folders combined. A row
    is thus rewritten only when its folder roughly doubles, keeping write amplification logarithmic.
    """
    for table in (*tables, *map(get_tombstone_table, tables)):
        paths = txn.paths(table)
        if len(paths) > MAX_FOLDERS:
            sizes = [HadoopFolder(txn.warehouse.spark, path).size() for path in paths]
            candidate_starts = [
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            ]
            txn.compact(table, keep=min([*candidate_starts, MAX_FOLDERS - 1]))


def drain(writer: DataStreamWriter) -> None:
    """Process all input that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
