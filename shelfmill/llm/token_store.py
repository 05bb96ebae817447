"""On-disk token id storage, compressed per document with a shared zstandard dictionary.

The dictionary keeps compression ratios high for short documents, and the index lets any document
be read with one seek. A store is a folder on any file system that PyArrow supports:

``shards/*.bin``
    the dictionary's SHA-256, then one zstandard frame of little-endian token ids per document
``dictionary.zstd``
    the compression dictionary
``index/``
    Parquet, one row per document: shard, frame offset and length, and token offset in the shard
``manifest.json``
    the id type, the dictionary and tokenizer hashes, and the ordered shards; written last

Each task attempt writes a uniquely named shard, which becomes visible only once Spark commits the
index rows that reference it. Retried, speculative and lost tasks therefore can't corrupt a store.
"""

import hashlib
import io
import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, left, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmill.llm.batches import (
    SLICE_BYTES,
    list_array,
    lengths_to_offsets,
    slice_batch,
    slice_text_batches,
)
from shelfmill.llm.documents import DOC_KEY, key_columns
from shelfmill.llm.shipping import broadcast_model, prepare_tasks
from shelfmill.llm.text_encoder import TextEncoder
from shelfmill.operators.joins import join_lookup
from shelfmill.sources.folders import HadoopFolder

_MANIFEST = "manifest.json"
_DICTIONARY = "dictionary.zstd"
_NUMERIC_INDEX_COLUMNS = ("doc_id", "offset", "length", "start_in_shard", "n_tokens")
_INDEX_SCHEMA = pa.schema(
    [("shard", pa.string()), *[(name, pa.int64()) for name in _NUMERIC_INDEX_COLUMNS]]
)
# A dictionary helps most at the start of a frame, so train it on document prefixes.
_SAMPLE_CHARACTERS = 8192


@dataclass(frozen=True)
class _ShardConfig:
    """Settings that tasks use to read and write shards."""

    uri: str
    dictionary: bytes
    id_type: str

    @property
    def header(self) -> bytes:
        return hashlib.sha256(self.dictionary).digest()

    def write_shard(
        self, batches: Iterator[pa.RecordBatch], encoder: TextEncoder, level: int
    ) -> Iterator[pa.RecordBatch]:
        """Write a partition's documents to a new shard and yield their index rows."""
        first_batch = next(batches, None)
        if first_batch is None:
            return
        compression_dict = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True, write_dict_id=False
        )
        shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        tokens_written = 0
        with _open_output_stream(self.uri, f"shards/{shard}") as file:
            file.write(self.header)
            for batch in slice_text_batches(chain([first_batch], batches)):
                encoded_docs = encoder.serialize(batch["text"])
                frames = list(map(compressor.compress, encoded_docs))
                lengths = np.array(list(map(len, frames)))
                n_tokens = (
                    np.array(list(map(len, encoded_docs)))
                    // np.dtype(self.id_type).itemsize
                )
                index_columns = {
                    "shard": [shard] * len(frames),
                    "doc_id": batch["doc_id"],
                    "offset": file.tell() + lengths_to_offsets(lengths)[:-1],
                    "length": lengths,
                    "start_in_shard": tokens_written
                    + lengths_to_offsets(n_tokens)[:-1],
                    "n_tokens": n_tokens,
                }
                file.write(b"".join(frames))
                tokens_written += n_tokens.sum()
                yield pa.record_batch(index_columns, _INDEX_SCHEMA)

    def read_frames(self, locations: pa.StructArray) -> pa.ListArray:
        """Read the token ids from the frame at each ``(shard, offset, length)`` location."""
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        encoded_docs = []
        for shard, entries in groupby(locations.to_pylist(), itemgetter("shard")):
            with _open_buffered_reader(self.uri, f"shards/{shard}") as file:
                if file.read(len(self.header)) != self.header:
                    raise ValueError(
                        f"The shard {shard} was written with another dictionary"
                    )
                for entry in entries:
                    file.seek(entry["offset"])
                    encoded_docs.append(
                        decompressor.decompress(file.read(entry["length"]))
                    )
        ids = np.frombuffer(b"".join(encoded_docs), self.id_type)
        return list_array(
            [len(doc) // ids.itemsize for doc in encoded_docs], ids.astype(np.int32)
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    dictionary_bytes: int = 110 * 1024,
    sample_documents: int = 2000,
    level: int = 3,
) -> None:
    """Tokenize the documents and write their token ids to a new store, ordered by ``doc_id``.

    The dictionary is trained on up to ``sample_documents`` documents; the sample affects only
    file size. Null or empty text is stored as just the end id. Null ``doc_id`` values sort last,
    rows with duplicate ids are all stored, and other columns are ignored. Empty input produces
    an empty store.
    """
    spark = docs.sparkSession
    folder = HadoopFolder(spark, path)
    if folder.names_in("."):
        raise FileExistsError(f"{folder.uri} is not empty")
    dictionary = _train_dictionary(
        docs, encoder, dictionary_bytes, sample_documents, level
    )
    with _open_output_stream(folder.uri, _DICTIONARY) as file:
        file.write(dictionary)

    shard_config = _ShardConfig(folder.uri, dictionary, encoder.id_type)
    broadcast_encoder = broadcast_model(spark, encoder)
    keyed_docs = docs.select(col("doc_id").cast("long"), "text", *key_columns())
    sorted_docs = keyed_docs.repartitionByRange(*DOC_KEY).sortWithinPartitions(*DOC_KEY)
    sorted_docs.mapInArrow(
        lambda batches: shard_config.write_shard(
            iter(batches), broadcast_encoder.value, level
        ),
        from_arrow_schema(_INDEX_SCHEMA),
    ).write.parquet(f"{folder.uri}/index")

    shard_tokens = _read_index(spark, folder).groupBy("shard").sum("n_tokens").collect()
    manifest = {
        "id_type": encoder.id_type,
        "end_id": encoder.end_id,
        "tokenizer_sha256": encoder.sha256,
        "dictionary_sha256": shard_config.header.hex(),
        "shard_tokens": dict(sorted(shard_tokens)),
    }
    folder.publish_text(_MANIFEST, json.dumps(manifest, indent=1))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset) and ``ids``.

    Filters on ``doc_id`` are pushed down to the index, so only matching frames are read.
    """
    prepare_tasks(spark)
    folder = HadoopFolder(spark, path)
    manifest = json.loads(folder.read_text(_MANIFEST))
    with _open_buffered_reader(folder.uri, _DICTIONARY) as file:
        shard_config = _ShardConfig(folder.uri, file.read(), manifest["id_type"])
    if shard_config.header.hex() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {folder.uri} is not the one its manifest names"
        )

    @arrow_udf("array<int>")
    def read_token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch.field("length").to_numpy()
            yield from map(
                shard_config.read_frames, slice_batch(batch, lengths, SLICE_BYTES)
            )

    shard_tokens = manifest["shard_tokens"]
    shard_offsets = pa.table(
        {
            "shard": pa.array(shard_tokens, pa.string()),
            "start": lengths_to_offsets(list(shard_tokens.values()))[:-1],
        }
    )
    return join_lookup(
        _read_index(spark, folder), spark.createDataFrame(shard_offsets), ["shard"]
    ).select(
        "doc_id",
        (col("start") + col("start_in_shard")).alias("start"),
        read_token_ids(struct("shard", "offset", "length")).alias("ids"),
    )


def _train_dictionary(
    docs: DataFrame,
    encoder: TextEncoder,
    dictionary_bytes: int,
    sample_documents: int,
    level: int,
) -> bytes:
    stride = docs.count() // sample_documents + 1
    sampled_docs = docs.where(pmod(xxhash64("doc_id"), lit(stride)) == 0)
    texts = (
        sampled_docs.select(left("text", lit(_SAMPLE_CHARACTERS)))
        .limit(sample_documents)
        .toArrow()
    )
    samples = encoder.serialize(texts.column(0).combine_chunks())
    content = b"".join(samples)
    if len(samples) < 16 or len(content) <= dictionary_bytes:
        # Not enough training data; zstandard accepts any bytes as a raw content dictionary.
        return content[-dictionary_bytes:]
    return zstandard.train_dictionary(
        dictionary_bytes, samples, k=256, d=6, level=level
    ).as_bytes()


def _read_index(spark: SparkSession, folder: HadoopFolder) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder.uri}/index"
    )


def _open_output_stream(uri: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(quote(f"{uri}/{name}", safe="/:@"))
    fs.create_dir(posixpath.dirname(path))
    return fs.open_output_stream(path, compression=None)


def _open_buffered_reader(uri: str, name: str) -> io.BufferedReader:
    """Open a file with buffering, so adjacent frames don't each need a remote storage request."""
    fs, path = FileSystem.from_uri(quote(f"{uri}/{name}", safe="/:@"))
    return io.BufferedReader(fs.open_input_file(path), 256 * 1024)
