"""Byte-pair encoding (BPE) merges in near-linear time, regardless of pre-token length."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np

from shelfmill.llm.batches import lengths_to_offsets, run_starts

_NONE = -1


class RankQueue:
    """A bucket priority queue of positions, keyed by rank and indexed by a hierarchical bitmap.

    Each level is a list of 64-bit words. A leaf bit is set while its rank's bucket is in use, and
    a parent bit while its child word is nonzero, so finding the lowest rank takes one
    find-first-set per level. Buckets are sorted lazily, when they are drained.
    """

    def __init__(self, size: int):
        self._buckets: defaultdict[int, list[int]] = defaultdict(list)
        self._interrupted: dict[int, list[int]] = {}
        self._levels: list[list[int]] = []
        self._serving = -1
        while not self._levels or size > 1:
            size = (size + 63) // 64
            self._levels.append([0] * size)

    def push(self, rank: int, position: int) -> None:
        """Add an entry. Safe to call while the queue is being drained."""
        bucket = self._buckets[rank]
        if not bucket:
            self._mark(rank)
        bucket.append(position)

    def extend(self, rank: int, positions: list[int]) -> None:
        """Add multiple entries with the same rank. See :meth:`push`."""
        self._mark(rank)
        self._buckets[rank] += positions

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield the lowest ``(rank, position)`` until the queue is empty."""
        while self._levels[-1][0]:
            rank = 0
            for level in reversed(self._levels):
                word = level[rank]
                rank = rank * 64 + (word & -word).bit_length() - 1
            bucket, self._serving = self._interrupted.pop(rank, []), rank
            if rank in self._buckets:
                bucket += self._buckets.pop(rank)
                bucket.sort(reverse=True)
            while bucket and self._serving == rank:
                yield rank, bucket.pop()
            if bucket:
                self._interrupted[rank] = bucket
            elif rank not in self._buckets:
                self._unmark(rank)

    def _mark(self, rank: int) -> None:
        if rank <= self._serving:
            self._serving = -1
        for level in self._levels:
            rank, bit = divmod(rank, 64)
            level[rank] |= 1 << bit

    def _unmark(self, rank: int) -> None:
        for level in self._levels:
            rank, bit = divmod(rank, 64)
            level[rank] &= ~(1 << bit)
            if level[rank]:
                return


def merge_pairs(
    pieces: Sequence[bytes], ranks: Mapping[bytes, int], vocab_size: int
) -> list[list[int]]:
    """Return each piece's token ids by repeatedly merging its lowest-ranked pair, leftmost first.

    ``vocab_size`` must be greater than every rank.
    """
    ids, offsets = merge_pairs_batch(pieces, ranks, vocab_size)
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def merge_pairs_batch(
    pieces: Sequence[bytes], ranks: Mapping[bytes, int], vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the result of :func:`merge_pairs` as a flat array of token ids and piece offsets.

    All pieces share one linked list of tokens and one queue, so a single search for a rank serves
    the whole batch. The queue uses lazy deletion: entries invalidated by a merge are left in
    place and skipped when popped.
    """
    data, get_rank = b"".join(pieces), ranks.get
    byte_values = np.frombuffer(data, np.uint8)
    offsets = lengths_to_offsets(list(map(len, pieces)))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True

    # Group identical byte pairs so that each group is looked up and enqueued once.
    queue = RankQueue(vocab_size)
    initial_ranks = np.full(len(data), _NONE, np.int32)
    pair_starts = np.flatnonzero(~is_start[1:])
    pairs = (
        byte_values[pair_starts].astype(np.uint16) << 8 | byte_values[pair_starts + 1]
    )
    order = np.argsort(pairs, kind="stable")
    for start, stop in pairwise([*run_starts(pairs[order]).tolist(), len(order)]):
        positions = pair_starts[order[start:stop]]
        rank = get_rank(data[positions[0] : positions[0] + 2])
        if rank is not None:
            initial_ranks[positions] = rank
            queue.extend(rank, positions.tolist())

    # Indexed by token start position: its id, its neighbours, and its merge rank with the next one.
    tokens = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)[
        byte_values
    ]
    ids = memoryview(tokens)
    pair_ranks = memoryview(initial_ranks)
    next_pos = memoryview(np.arange(1, len(data) + 1, dtype=np.int32))
    prev_pos = memoryview(np.arange(-1, len(data), dtype=np.int32))
    is_piece_start = is_start.tobytes()
    push = queue.push
    for rank, left in queue.drain():
        if pair_ranks[left] != rank:
            continue
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        prev_pos[end], ids[left] = left, rank
        ids[right] = pair_ranks[right] = _NONE
        rank = (
            _NONE
            if is_piece_start[end]
            else get_rank(data[left : next_pos[end]], _NONE)
        )
        pair_ranks[left] = rank
        if rank != _NONE:
            push(rank, left)
        if not is_piece_start[left]:
            prev_start = prev_pos[left]
            rank = pair_ranks[prev_start] = get_rank(data[prev_start:end], _NONE)
            if rank != _NONE:
                push(rank, prev_start)
    token_starts = np.flatnonzero(tokens != _NONE)
    return tokens[token_starts], np.searchsorted(token_starts, offsets)
