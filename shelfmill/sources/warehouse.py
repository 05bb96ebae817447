"""Warehouse tables with atomic, multi-table transactions.

A plain Spark append exposes its files to readers one by one and cannot span tables. Here every
write goes to a new folder, which becomes part of its table only when a versioned commit file
references it. One commit covers any number of tables, along with job progress markers.

Data files are never modified or deleted, so readers see a consistent snapshot while a job writes,
and a failed job leaves only unreferenced folders.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from copy import deepcopy
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import DataType, StructType

from shelfmill.schemas import LONG, build_schema
from shelfmill.sources.exports import read_files, write_files
from shelfmill.sources.folders import HadoopFolder
from shelfmill.sources.inputs import create_literal_df


class ConcurrentWriteError(RuntimeError):
    """Another job committed a conflicting change first. This transaction was not committed."""


@dataclass(frozen=True)
class Table:
    """The name, schema and file format of a warehouse table."""

    name: str
    schema: StructType
    file_type: str = "parquet"

    def plus(self, **columns: DataType) -> Table:
        """Return a copy with extra columns, which are null in rows written without them."""
        return replace(
            self, schema=StructType([*self.schema, *build_schema(**columns)])
        )


def get_tombstone_table(table: Table) -> Table:
    """Return the tombstone table for ``table``. Appending an id to it soft-deletes that row."""
    return Table(f"{table.name}_withdrawn", build_schema(id=LONG))


class Warehouse:
    """A collection of tables stored under one root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopFolder(spark, path)
        self._known_version = 0

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit. A table that was never written is empty."""
        return self.change().read(table)

    def change(self) -> Transaction:
        """Begin a transaction from the latest commit. As a context manager, commits on success."""
        # Commit versions are contiguous, so an exponential search finds the latest one.
        version, step = self._known_version, 1
        while step:
            if self.folder.has(_get_commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        state = (
            json.loads(self.folder.read_text(_get_commit_path(version)))
            if version
            else {}
        )
        return Transaction(self, version + 1, **state)

    def unlisted_folders(self) -> list[str]:
        """List folders orphaned by overwrites and aborted writes, for a retention job to delete.

        In-progress writes also look orphaned, so call this only when no job is running.
        """
        parts = self.change().parts
        existing = {
            f"{table}/{name}" for table in parts for name in self.folder.names_in(table)
        }
        return [
            f"{self.folder.uri}/{part}"
            for part in sorted(existing.difference(*parts.values()))
        ]


@dataclass
class Transaction:
    """A set of warehouse writes that commit atomically, with read-your-writes semantics.

    ``parts`` lists each table's data folders, ``keys`` holds the key columns of upserted tables,
    and ``marks`` holds arbitrary job metadata that is committed with the data.
    """

    warehouse: Warehouse
    version: int
    parts: dict[str, list[str]] = field(default_factory=dict)
    keys: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._before = deepcopy(self._state())
        self._used_tables: set[str] = set()

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is None:
            self.commit()

    def commit(self) -> None:
        """Commit all writes and markers atomically, using optimistic concurrency control.

        If other jobs have committed in the meantime, retry on top of their commits. Raises
        :class:`ConcurrentWriteError` if they changed a table that this transaction read or wrote,
        or a marker that it set.
        """
        attempt = self
        while True:
            try:
                state_json = json.dumps(attempt._state(), indent=1)
                return self.warehouse.folder.publish_text(
                    _get_commit_path(attempt.version), state_json
                )
            except FileExistsError:
                attempt = self._applied_to(self.warehouse.change())

    def read(self, table: Table) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        df, key_cols = self.read_history(table), self.keys.get(table.name)
        if key_cols and len(self.paths(table)) > 1:
            df = self.read_history(_with_version_column(table)).fillna({"_version": 0})
            latest_values = [
                max_by(name, "_version").alias(name)
                for name in df.drop(*key_cols).columns
            ]
            df = df.groupBy(*key_cols).agg(*latest_values)
        if self.paths(get_tombstone_table(table)):
            df = df.join(
                self.read_history(get_tombstone_table(table)), "id", "left_anti"
            )
        return df.select(*table.schema.names)

    def read_history(self, table: Table) -> DataFrame:
        """Read all rows, including superseded and soft-deleted ones, without a shuffle."""
        return self._read_paths(table, self.paths(table))

    def with_all_columns(self, table: Table) -> Table:
        """Return a Parquet table's definition, extended with the merged schema of its files."""
        if not self.paths(table):
            return table
        merged_df = self.warehouse.spark.read.parquet(
            *self.paths(table), mergeSchema=True
        )
        extra_fields = merged_df.drop("_version", *table.schema.names).schema
        return table.plus(**{column.name: column.dataType for column in extra_fields})

    def paths(self, table: Table) -> list[str]:
        """Return the URIs of the table's data folders."""
        self._used_tables.add(table.name)
        return [self._uri(part) for part in self.parts.get(table.name, [])]

    def clear(self, *tables: Table) -> None:
        """Truncate the tables, creating any that don't exist."""
        for table in tables:
            self._used_tables.add(table.name)
            self.parts[table.name] = []
            self.parts.get(get_tombstone_table(table).name, []).clear()
            self.keys.pop(table.name, None)

    def adopt(self, table: Table, path: str) -> None:
        """Make the table a writable shallow clone of existing files, which stay unmodified."""
        self.clear(table)
        self.parts[table.name].append(HadoopFolder(self.warehouse.spark, path).uri)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, creating the table if needed, and return them as stored."""
        return self._write(table, df)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with the given rows and return them as stored."""
        self.clear(table)
        return self.append(table, df)

    def upsert(self, table: Table, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Upsert rows by key and return them as stored.

        Uses merge-on-read: only the given rows are written, and readers select the latest row per
        key. A transaction must not write the same key twice.
        """
        self.keys[table.name] = list(key_cols)
        return self._write(table, df)

    def compact(self, table: Table, keep: int = 0) -> None:
        """Compact a Parquet table's folders into one, skipping the first ``keep``.

        A nonzero ``keep`` is only valid for tables without upserts.
        """
        paths = self.paths(table)
        if len(paths) > keep + 1:
            full_table = self.with_all_columns(table)
            if keep:
                del self.parts[table.name][keep:]
                self.append(full_table, self._read_paths(full_table, paths[keep:]))
            else:
                self.replace(full_table, self.read(full_table))

    def _state(self) -> dict[str, dict]:
        return {"parts": self.parts, "keys": self.keys, "marks": self.marks}

    def _applied_to(self, latest: Transaction) -> Transaction:
        """Rebase this transaction's changes onto ``latest``, raising on conflict."""
        for section, base in self._before.items():
            ours, theirs = self._state()[section], latest._state()[section]
            changed = {name for name in ours | base if ours.get(name) != base.get(name)}
            for name in changed | (self._used_tables if section == "parts" else set()):
                if theirs.pop(name, None) != base.get(name):
                    raise ConcurrentWriteError(f"Another job has changed {name}")
                if name in ours:
                    theirs[name] = ours[name]
        return latest

    def _write(self, table: Table, df: DataFrame) -> DataFrame:
        schema = table.schema
        if table.name in self.keys:
            schema = _with_version_column(table).schema
            df = df.withColumn("_version", lit(self.version))
        part = f"{table.name}/{self.version:08d}-{uuid.uuid4().hex}"
        columns = [col(column.name).cast(column.dataType) for column in schema]
        write_files(df.select(*columns), self._uri(part), table.file_type)
        self.parts.setdefault(table.name, []).append(part)
        return self._read_paths(table, [self._uri(part)])

    def _uri(self, part: str) -> str:
        is_external = ":/" in part
        return part if is_external else f"{self.warehouse.folder.uri}/{part}"

    def _read_paths(self, table: Table, paths: list[str]) -> DataFrame:
        spark = self.warehouse.spark
        if not paths:
            return create_literal_df(spark, table.schema)
        return read_files(spark, table.schema, table.file_type, *paths)


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"


def _with_version_column(table: Table) -> Table:
    return table.plus(_version=LONG)
