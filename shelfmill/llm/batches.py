"""Helpers for processing Arrow batches within Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 * 2**20


def slice_batch[Batch: (pa.Array, pa.RecordBatch)](
    batch: Batch, row_sizes: np.ndarray, target_size: int
) -> Iterator[Batch]:
    """Split a batch on row boundaries into slices of approximately ``target_size``."""
    for start, stop in pairwise(
        [*run_starts(lengths_to_offsets(row_sizes)[:-1] // target_size), len(batch)]
    ):
        yield batch.slice(start, stop - start)


def slice_text_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch], target_bytes: int = SLICE_BYTES
) -> Iterator[Batch]:
    """Slice string arrays, or batches with a ``text`` column, to about ``target_bytes`` of text.

    Task memory then scales with the longest document, regardless of Spark's batch size.
    """
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        yield from slice_batch(
            batch, pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
        )


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def list_array(
    lengths: Iterable[int] | np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a ListArray from list lengths and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each numeric list to a NumPy array. Null lists become empty arrays."""
    values = lists.flatten().to_numpy()
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return [values[start:stop] for start, stop in pairwise(offsets)]


def as_list(strings: pa.Array) -> list:
    """Convert to a Python list of strings or bytes, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = as_list(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, so each distinct word is processed once."""

    spellings: pa.Array
    indices: np.ndarray  # index into spellings for each word, flattened across texts
    counts: np.ndarray  # word count per text


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null text produces no words."""
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(texts.fill_null(""))
    )
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    # After trimming, empty tokens only come from texts with no words.
    counts = (
        token_lists.value_lengths().to_numpy()
        * is_word[token_lists.offsets.to_numpy()[:-1]]
    )
    return Words(encoded.dictionary, encoded.indices.to_numpy()[is_word], counts)
