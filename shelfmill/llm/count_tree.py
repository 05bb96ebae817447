"""An R-tree over token count vectors for set similarity search.

Tokens are hashed into buckets, and each set is represented by its token count per bucket. The
overlap of two sets is at most the sum of the element-wise minima of their vectors. The same sum
against a bounding box's upper corner bounds the overlap with every set in the box, so entire
subtrees can be pruned.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FANOUT = 32


class _Node(NamedTuple):
    members: np.ndarray
    corners: (
        np.ndarray
    )  # Upper corner of each child's bounding box; member vectors in a leaf
    smallest: np.ndarray  # Minimum set size per child
    children: list["_Node"]


class CountTree:
    """Count vectors for ``sets`` of token hashes, with an R-tree over those in ``indexed_ids``."""

    def __init__(
        self, sets: Sequence[np.ndarray], indexed_ids: np.ndarray, threshold: Fraction
    ):
        self._sets, self._threshold = sets, threshold
        self._sizes = np.array([len(tokens) for tokens in sets])
        # With two buckets per token, the bound for unrelated sets is about a third of their size.
        num_buckets = 2 * int(self._sizes.mean()) + 16
        counts = [
            np.bincount(tokens % num_buckets, minlength=num_buckets) for tokens in sets
        ]
        self._points = np.array(counts, np.int32)
        self._root = self._load(indexed_ids)

    def similar(
        self, probe: int, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[int]:
        """Yield IDs of indexed sets whose Jaccard similarity to set ``probe`` meets the threshold.

        ``predicate`` filters candidates lazily, so its result may change after each match.
        """
        point = self._points[probe]
        size = self._sizes[probe]
        stack = [self._root]
        while stack:
            node = stack.pop()
            if not predicate(node.members).any():
                continue
            bounds = np.minimum(node.corners, point).sum(axis=1)
            candidates = np.flatnonzero(self._suffices(bounds, size + node.smallest))
            if node.children:
                stack += [node.children[child] for child in candidates]
                continue
            for member in node.members[candidates]:
                if predicate(member) and self._is_similar(probe, member):
                    yield member

    def _is_similar(self, left: int, right: int) -> bool:
        intersection = np.intersect1d(
            self._sets[left], self._sets[right], assume_unique=True
        )
        return self._suffices(len(intersection), self._sizes[left] + self._sizes[right])

    def _suffices(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray:
        union = total_size - overlap
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )

    def _load(self, members: np.ndarray) -> _Node:
        """Bulk-load top-down: sort by the highest-variance dimension and split evenly."""
        points = self._points[members]
        if len(members) <= _FANOUT:
            return _Node(members, points, self._sizes[members], [])
        order = np.lexsort(
            [self._sizes[members], points[:, points.var(axis=0).argmax()]]
        )
        partitions = np.array_split(
            members[order], min(_FANOUT, -(-len(members) // _FANOUT))
        )
        children = [self._load(partition) for partition in partitions]
        corners = np.array([child.corners.max(axis=0) for child in children])
        min_sizes = np.array([child.smallest.min() for child in children])
        return _Node(members, corners, min_sizes, children)
