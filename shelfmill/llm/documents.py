"""Shared helpers for document tokenization, keys and ordering."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Composite key that identifies and orders documents. A null ID is treated as the largest ID. A
# text hash breaks ties between rows with the same ID; rows equal in both are the same document.
DOC_KEY = ("place", "variant")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def key_columns() -> list[Column]:
    """Return the two non-null columns that make up :data:`DOC_KEY`."""
    sort_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [sort_id.alias("place"), F.hash("text").alias("variant")]


def wrap_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack each document into a ``row`` struct to avoid column name collisions in joins."""
    return docs.select(struct("*").alias("row"), *extra_cols)


def unwrap_rows(wrapped_df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Reverse :func:`wrap_rows` and add ``columns``, replacing any with the same name."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return wrapped_df.select(row.alias("row")).select("row.*")
