"""Queries that run each operator with production settings on the full tables in a data directory.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. When an
operator's output is as large as the corpus, its query returns sizes and checksums instead, which
can be used to compare runs.
"""

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    zeroifnull,
)

from shelfmill.llm.batches import as_list, to_numpy_arrays, list_array
from shelfmill.llm.bpe import BytePairCodec, Vocabulary
from shelfmill.llm.embeddings import near_duplicate_vectors
from shelfmill.llm.jaccard import near_duplicate_groups
from shelfmill.llm.language import fit_languages, identify_languages
from shelfmill.llm.lines import remove_repeated_chunks
from shelfmill.llm.mixing import MixPlan, cycling_weights, mix_sources
from shelfmill.llm.substrings import remove_repeated_substrings
from shelfmill.llm.text_encoder import TextEncoder
from shelfmill.llm.token_store import read_token_store, write_token_store
from shelfmill.llm.toxicity import THRESHOLD, ClassifierChain, fit_chain, with_toxicity
from shelfmill.llm.vocabularies import tokenizer_file
from shelfmill.sources.inputs import get_input_path
from shelfmill.sources.workspace import new_temp_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(get_input_path(data_dir, "documents"))


def toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the labels table that predicts ``junk``, then ``toxic``."""
    labels = spark.read.parquet(get_input_path(data_dir, "labels"))
    categories = labels.select("doc_id", (1 - col("quality")).alias("junk"), "toxic")
    return fit_chain(read_documents(spark, data_dir), categories, ["junk", "toxic"])


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, cycling source weights 3, 1, 2, with at most two epochs."""
    return mix_sources(docs, cycling_weights([3, 1, 2]), share=1.5, max_epochs=2)


def byte_pair_codec(spark: SparkSession) -> BytePairCodec:
    """Load the codec for the 50,000-token byte-level BPE vocabulary in TOKENIZER_DIR."""
    return BytePairCodec(spark, Vocabulary.from_file(tokenizer_file(RANK_FILE)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, with a third ``held_out`` for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions = identify_languages(docs, fit_languages(docs.where(~col("held_out"))))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "spans")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = byte_pair_codec(spark)
    vocabulary = codec.vocabulary

    def compute_digests(values: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(value).hexdigest() for value in as_list(values)]
        )

    # Spark chains this UDF with the encoder in one worker, so the ids never pass through the JVM.
    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def audit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_strings = pa.array([b"%d" % token for token in range(vocabulary.value.size)])
        for ids in batches:
            counts = ids.value_lengths().to_numpy().astype(np.int64)
            serialized_ids = pc.binary_join(
                list_array(counts, id_strings.take(ids.flatten())), b" "
            )
            columns = [
                counts,
                compute_digests(serialized_ids),
                compute_digests(vocabulary.value.decode(ids)),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
            )

    audit_col = audit(codec.encode(col("text"))).alias("audit")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", audit_col)
        .select("doc_id", "audit.*")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; return per-document counts and the result's SHA-256."""
    size = zeroifnull(octet_length("text")).cast("long")
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count at cosine similarity >= 0.9, its group and ``kept`` flag."""
    return near_duplicate_vectors(
        spark.read.parquet(get_input_path(data_dir, "embeddings"))
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, and read back each document's offset, size and CRC-32."""

    @arrow_udf("n_tokens long, ids_crc32 long")
    def audit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            checksums = [
                zlib.crc32(token_ids.astype("<u4"))
                for token_ids in to_numpy_arrays(ids)
            ]
            columns = [
                ids.value_lengths().cast(pa.int64()),
                pa.array(checksums, pa.int64()),
            ]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "ids_crc32"])

    path = new_temp_path(spark, "tokens")
    encoder = TextEncoder(tokenizer_file(TOKENIZER_FILE), END_ID)
    write_token_store(read_documents(spark, data_dir), path, encoder)
    stored = read_token_store(spark, path).select(
        "doc_id", "start", audit("ids").alias("audit")
    )
    return stored.select("doc_id", "start", "audit.*")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with duplicate line chunks removed, and the number of lines removed."""
    return remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and its probability for each category in the chain."""
    return with_toxicity(
        read_documents(spark, data_dir), toxicity_chain(spark, data_dir)
    ).select(
        "doc_id",
        (col("toxicity.toxic") >= THRESHOLD).alias("is_toxic"),
        col("toxicity.toxic").alias("toxic_score"),
        col("toxicity.junk").alias("junk_score"),
    )


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and its group at Jaccard similarity >= 0.75."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the mix, with its source's size and target."""
    return training_mix(read_documents(spark, data_dir)).usage()
