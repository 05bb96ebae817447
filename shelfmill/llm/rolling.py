"""Rolling hashes over arrays, as column expressions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    concat,
    element_at,
    flatten,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    transform,
    when,
)

# Appending to an array copies it, so hashes are computed in short, independent chunks.
_RUN = 16


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row rather than per array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def indices(start: Column, stop: Column, step: int = 1) -> Column:
    """Return ``range(start, stop, step)`` as an array, which is empty unless ``start < stop``."""
    return when(start < stop, sequence(start, stop - 1, lit(step))).otherwise(array())


def rolling_hashes(items: Column, k: int) -> Column:
    """Hash the window of ``k`` items ending at each position in an array of 64-bit hashes.

    The first ``k - 1`` windows are partial. Uses a cyclic polynomial hash (Buzhash): each step
    rotates the hash, then XORs the new item in and the oldest item out.
    """
    if not 0 < k < 64:
        raise ValueError("A rolling hash covers between 1 and 63 items")

    def hash_windows(padded: Column) -> Column:
        def append_next_hash(hashes: Column, i: Column) -> Column:
            rotated = _rotate(element_at(hashes, -1), 1)
            return array_append(
                hashes, _xor(rotated, padded[i], _rotate(padded[i - k], k))
            )

        def hash_chunk(start: Column) -> Column:
            initial_hash = _xor(
                *[_rotate(padded[start - lag], lag) for lag in range(k)]
            )
            remaining_indices = indices(start + 1, least(start + _RUN, size(padded)))
            return aggregate(remaining_indices, array(initial_hash), append_next_hash)

        return flatten(transform(indices(lit(k), size(padded), _RUN), hash_chunk))

    return bind_once(concat(array_repeat(lit(0).cast("long"), k), items), hash_windows)


def _rotate(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, -bits % 64))


def _xor(*values: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseXOR(right), values)
