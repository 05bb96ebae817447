"""Byte-level BPE encoding and decoding. Tasks run independently, so no shuffle is needed."""

import base64
from array import array
from collections.abc import Iterator, Mapping
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from shelfmill.llm.batches import (
    SLICE_BYTES,
    as_list,
    list_array,
    lengths_to_offsets,
    slice_batch,
    slice_text_batches,
)
from shelfmill.llm.rank_queue import merge_pairs_batch
from shelfmill.llm.shipping import broadcast_model
from shelfmill.llm.vocabularies import PieceCache

# Standard byte-level BPE pre-tokenization: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECES_PER_QUEUE = 8192

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Vocabulary:
    """BPE token ranks, which also serve as token IDs, and the pre-tokenization pattern."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for every single byte"
            )
        self.size = max(ranks.values()) + 1
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(id_to_token.get, range(self.size)), pa.binary())
        self._cache = PieceCache()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs (empty for null). Repeated words are tokenized once."""
        texts = texts.fill_null("")
        if self._pattern.pattern == SPLIT_PATTERN:
            counts, segments = _split_before_words(texts)
        else:
            counts, segments = np.ones(len(texts), int), texts
        dict_encoded = segments.dictionary_encode()
        encoded_batches = map(
            self._encode_stretches,
            slice_text_batches([dict_encoded.dictionary], SLICE_BYTES // 8),
        )
        packed_ids = pa.array(
            list(chain.from_iterable(encoded_batches)), pa.large_binary()
        )
        packed_per_text = list_array(counts, packed_ids.take(dict_encoded.indices))
        rows = as_list(pc.binary_join(packed_per_text, pa.scalar(b"", packed_ids.type)))
        return list_array(
            [len(row) // 4 for row in rows], np.frombuffer(b"".join(rows), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each ID list to bytes, or null if the list is null or has a null or unknown ID."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        )
        token_lists = list_array(ids.value_lengths().fill_null(0).to_numpy(), tokens)
        return pc.if_else(ids.is_valid(), pc.binary_join(token_lists, b""), None)

    def _encode_stretches(self, segments: pa.Array) -> list[bytes]:
        pretoken_lists = list(map(self._pattern.findall, as_list(segments)))
        packed_ids = self._cache.ids_of(
            list(chain.from_iterable(pretoken_lists)), self._encode_pieces
        )
        offsets = lengths_to_offsets(list(map(len, pretoken_lists))).tolist()
        return [b"".join(packed_ids[start:stop]) for start, stop in pairwise(offsets)]

    def _encode_pieces(self, pretokens: list[str]) -> list[bytes]:
        packed_ids = []
        for batch in batched(map(str.encode, pretokens), _PIECES_PER_QUEUE):
            ids, offsets = merge_pairs_batch(batch, self._ranks, self.size)
            data = ids.tobytes()
            spans = pairwise((offsets * ids.itemsize).tolist())
            for token_id, (start, stop) in zip(map(self._ranks.get, batch), spans):
                # A pre-token in the vocabulary maps to one ID, even if merges cannot produce it.
                packed_ids.append(
                    data[start:stop]
                    if token_id is None
                    else array("i", [token_id]).tobytes()
                )
        return packed_ids


def _split_before_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts into segments, returning the count per text and the flattened segments.

    With :data:`SPLIT_PATTERN`, a space followed by non-whitespace always starts a pre-token, and
    the preceding text is pre-tokenized as if it ended there. Texts are split only at such spaces.
    """
    encoded = as_list(texts.cast(pa.large_binary()))
    data = b"".join(encoded)
    text_offsets = lengths_to_offsets(list(map(len, encoded)))
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(byte_values[:-1] == ord(" "))
    is_boundary[space_offsets] = ~_MAY_START_SPACE[byte_values[space_offsets + 1]]
    # Don't split at a text's last byte: the lookahead byte belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int64, copy=False)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
    )
    return np.diff(np.searchsorted(boundaries, text_offsets)), segments


class BytePairCodec:
    """Encode and decode columns using a broadcast :class:`Vocabulary`."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self.vocabulary = broadcast_model(spark, vocabulary)

    def with_ids(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``ids`` column with the token IDs of ``text``."""
        return docs.withColumn("ids", self.encode(col("text")))

    def encode(self, text: Column) -> Column:
        """Encode text as token IDs without special tokens. Null or empty text returns ``[]``."""
        vocabulary = self.vocabulary

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(vocabulary.value.encode, slice_text_batches(batches))

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to UTF-8 bytes, or null if ``ids`` is null or contains an unknown ID."""
        vocabulary = self.vocabulary

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                row_sizes = 4 * batch.value_lengths().fill_null(0).to_numpy().astype(
                    np.int64
                )
                yield from map(
                    vocabulary.value.decode, slice_batch(batch, row_sizes, SLICE_BYTES)
                )

        return decode(ids)
