"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from shelfmill.llm.documents import WORD, unwrap_rows, wrap_rows
from shelfmill.llm.jaccard import drop_near_duplicates
from shelfmill.llm.lines import remove_repeated_chunks
from shelfmill.llm.queries import (
    byte_pair_codec,
    read_documents,
    toxicity_chain,
    training_mix,
)
from shelfmill.llm.staging import materialize
from shelfmill.llm.toxicity import drop_toxic
from shelfmill.sources.workspace import scratch_folder


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labels in ``sf_dir``.

    Documents with null or empty text are kept.
    """
    return drop_toxic(docs, toxicity_chain(spark, sf_dir), ["toxic"])


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and drop documents left without words as a result.

    Documents with no lines removed are always kept, even if empty.
    """
    deduped_df = remove_repeated_chunks(wrap_rows(docs, col("doc_id"), col("text")))
    filtered_df = deduped_df.where(
        (col("removed_lines") == 0) | col("text").rlike(WORD)
    )
    return _recompute_n_chars(unwrap_rows(filtered_df, {"text": col("text")}))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest ID per group.

    Documents without words are kept.
    """
    return drop_near_duplicates(docs)


def mix_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document once per epoch that samples words from it.

    Documents without words are never included.
    """
    return _recompute_n_chars(training_mix(docs).documents())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning doc_id, source, ids and n_tokens.

    Null or empty text produces no token IDs.
    """
    encoded_df = byte_pair_codec(spark).with_ids(docs)
    return encoded_df.select(
        "doc_id", "source", "ids", size("ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("jaccard_dedup", deduplicate_documents),
    ("source_mixing", mix_corpus),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, final_stage = [stage for _, stage in STAGES]
    with scratch_folder(spark) as scratch_dir:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
