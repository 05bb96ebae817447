"""A URL index that lets ingest streams deduplicate without scanning the product tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64

from shelfmill.operators.cleaning import with_numbers
from shelfmill.operators.grouping import first_per_key, union_all
from shelfmill.operators.joins import Lookup
from shelfmill.operators.ordering import with_ids
from shelfmill.plans.tables import CLEAN, RAW
from shelfmill.schemas import BOOLEAN, INT, LONG, build_schema
from shelfmill.sources.warehouse import Transaction, Table
from shelfmill.sources.workspace import checkpoint, checkpoint_with_metrics

_LINEAGE_COLUMNS = {"record_id": LONG, "page_id": LONG, "card_no": INT}
# Each URL, including null, is identified by a 128-bit hash.
_HASH_COLUMNS = ("url_high", "url_low")
_INDEX_MARKER = "url_index"

# One entry per raw row, plus one flagged only_clean for each clean row with no matching raw row.
URL_INDEX = Table(
    "url_index",
    build_schema(
        **dict.fromkeys(_HASH_COLUMNS, LONG),
        id=LONG,
        only_clean=BOOLEAN,
        **_LINEAGE_COLUMNS
    ),
)


class UrlIndex:
    """An index of stored URLs and the highest id, rebuilt if another job has written products."""

    def __init__(self, txn: Transaction):
        self._change = txn
        marker = txn.marks.get(_INDEX_MARKER, {})
        self._highest_id = marker.get("highest_id", 0)
        if marker.get("folders") != self._latest_folders():
            self._rebuild()

    def admit(self, df: DataFrame, order_cols: Sequence[str]) -> tuple[DataFrame, bool]:
        """Index the first row per URL under a new id, if it sorts before that URL's existing rows.

        Returns the accepted rows and whether any of them supersedes an existing row. Each has a
        ``displaced_id``, the id of the row it supersedes, and an ``only_clean`` flag, set if its
        URL has a clean row with no matching raw row.
        """
        deduped_df = first_per_key(df, ["url"], order_cols).select(
            "*", *_build_url_hashes()
        )
        index_df = self._change.read(URL_INDEX)
        if self._change.paths(URL_INDEX):
            # A batch is far smaller than the index, so filter the scan by its keys before shuffling.
            deduped_df = checkpoint(deduped_df)
            batch_keys = Lookup(deduped_df.select(*_HASH_COLUMNS), _HASH_COLUMNS)
            if batch_keys.is_small:
                index_df = batch_keys.join(index_df, "left_semi")

        sort_key = struct(*order_cols)
        existing = col("held")
        existing_df = index_df.groupBy(*_HASH_COLUMNS).agg(
            F.min(when(~col("only_clean"), struct(sort_key.alias("at"), "id"))).alias(
                "held"
            ),
            F.max("only_clean").alias("only_clean"),
        )
        joined_df = deduped_df.join(existing_df, list(_HASH_COLUMNS), "left").fillna(
            {"only_clean": False}
        )
        upserts_df = with_numbers(
            joined_df.where(existing.isNull() | (sort_key < existing["at"]))
        )
        accepted_df, metrics = checkpoint_with_metrics(
            with_ids(
                upserts_df.withColumn("displaced_id", existing["id"]),
                above=self._highest_id,
            ),
            highest_id=F.max("id"),
            displaced=count("displaced_id"),
        )
        self._highest_id = metrics["highest_id"] or self._highest_id
        missing_cols = {
            name: lit(None) for name in _LINEAGE_COLUMNS if name not in order_cols
        }
        self._change.append(
            URL_INDEX,
            accepted_df.withColumns(missing_cols | {"only_clean": lit(False)}),
        )
        return accepted_df, bool(metrics["displaced"])

    def mark_as_current(self) -> None:
        """Record that the index is in sync with the raw and clean tables in this transaction."""
        marker = {"folders": self._latest_folders(), "highest_id": self._highest_id}
        self._change.marks[_INDEX_MARKER] = marker

    def _latest_folders(self) -> list[str]:
        """Return each product table's last folder. Every write adds one, so it acts as a version."""
        return [
            folder
            for table in (RAW, CLEAN)
            for folder in self._change.paths(table)[-1:]
        ]

    def _rebuild(self) -> None:
        self._change.clear(URL_INDEX)
        if self._latest_folders():
            raw_df = self._change.read(RAW.plus(**_LINEAGE_COLUMNS)).withColumn(
                "only_clean", lit(False)
            )
            clean_only_df = self._change.read(CLEAN).join(raw_df, "id", "left_anti")
            combined_df = union_all(
                raw_df, clean_only_df.withColumn("only_clean", lit(True))
            )
            index_df = self._change.append(
                URL_INDEX, combined_df.select("*", *_build_url_hashes())
            )
            self._highest_id = max(
                self._highest_id, index_df.agg(F.max("id")).first()[0] or 0
            )


def _build_url_hashes() -> list[Column]:
    return [xxhash64(lit(name), "url").alias(name) for name in _HASH_COLUMNS]
