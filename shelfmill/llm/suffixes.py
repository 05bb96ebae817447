"""NumPy routines for substring deduplication: anchor selection and suffix sorting."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfmill.llm.batches import run_starts

GRAM_BYTES = 8

_BLOCK = 2**17
_POSITION_BITS = np.uint64(2**24 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Runs of consecutive windows with the same anchor."""

    rows: np.ndarray
    starts: np.ndarray  # byte offset of the first window within its row
    windows: np.ndarray
    anchors: np.ndarray


def anchored_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[Segments]:
    """Group each row's ``length``-byte windows into segments. ``offsets`` delimits the rows.

    A window's anchor is its minimizer: the smallest hash among its substrings of about a third of
    its length. It depends only on the window's content, so identical windows share an anchor.
    """
    for block_start in range(0, len(data) - length + 1, _BLOCK):
        hashes = (
            _grams(data[block_start : block_start + _BLOCK + length - 1], "<u8")
            * _HASH_MULTIPLIER
        )
        width = GRAM_BYTES
        while 6 * width <= length:
            hashes ^= hashes >> 29
            hashes = (
                hashes[:-width] * _HASH_MULTIPLIER + hashes[width:]
            ) * _HASH_MULTIPLIER
            width = 2 * width

        minimizers = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
        n_covered, n_candidates = 1, length - width + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered = n_covered + step

        # Also split segments after each row's last window and at the start of the next row.
        row_bounds = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [block_start, block_start + _BLOCK + length]
                    )
                )
            ]
            - block_start
        )
        splits = np.concatenate(
            [run_starts(minimizers), row_bounds, row_bounds - length + 1]
        )
        splits = np.unique(splits[(splits >= 0) & (splits < len(minimizers))])
        row_indices = np.searchsorted(offsets, block_start + splits, "right") - 1
        fits_in_row = block_start + splits + length <= offsets[row_indices + 1]
        anchors = hashes[minimizers[splits] & _POSITION_BITS].view(np.int64)
        columns = (
            row_indices,
            block_start + splits - offsets[row_indices],
            np.diff(splits, append=len(minimizers)),
            anchors,
        )
        yield Segments(*[column[fits_in_row] for column in columns])


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Two suffixes share a pointer if and only if their first ``depth`` bytes match, with the data
    zero-padded at the end. Uses bucket-pointer refinement (Schuermann and Stoye, 2007). Suffixes
    are first bucketed by their leading q-gram. Buckets with multiple suffixes are then sorted and
    split by the pointer at ``suffix + offset``. Each round uses the previous round's pointers, so
    the offset doubles, and singleton buckets are skipped.
    """
    keys = _grams(np.append(data, np.zeros(GRAM_BYTES, np.uint8)), ">u8")
    pointers = np.empty(len(keys), np.int64)
    slots = np.arange(len(keys))
    suffixes = np.argsort(keys)
    keys, sorted_depth = keys[suffixes], GRAM_BYTES
    while True:
        bucket_starts = run_starts(keys)
        sizes = np.diff(bucket_starts, append=len(keys))
        pointers[suffixes] = np.repeat(slots[bucket_starts], sizes)
        if sorted_depth >= depth:
            return pointers[:-1]
        offset = min(sorted_depth, depth - sorted_depth)
        is_tied = np.repeat(sizes > 1, sizes)
        suffixes = suffixes[is_tied]
        slots = slots[is_tied]
        keys = pointers[suffixes] * len(pointers) + pointers.take(
            suffixes + offset, mode="clip"
        )
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        keys = keys[order]
        sorted_depth = sorted_depth + offset


def _grams(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the 8-byte q-gram at each position as a ``uint64``."""
    return np.ndarray(len(data) - GRAM_BYTES + 1, dtype, data, strides=(1,)).astype(
        np.uint64
    )
