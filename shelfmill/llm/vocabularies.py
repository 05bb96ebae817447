"""Tokenizer file lookup and token id caching for repeated pieces of text."""

import os
from collections.abc import Callable, Sequence

_MAX_CACHED_PIECE_LENGTH = 40


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class PieceCache:
    """Cache of packed token ids for short pieces of text. It affects speed, never results."""

    def __init__(self, capacity: int = 600_000):
        self._known: dict[str, bytes] = {}
        self._capacity = capacity

    def ids_of(
        self, pieces: Sequence[str], encode: Callable[[list[str]], list[bytes]]
    ) -> list[bytes]:
        """Return each piece's token ids, calling ``encode`` on the deduplicated cache misses."""
        cache = self._known
        misses = list(set(pieces).difference(cache))
        cache.update(zip(misses, encode(misses), strict=True))
        token_ids = list(map(cache.__getitem__, pieces))
        for piece in misses:
            if len(piece) > _MAX_CACHED_PIECE_LENGTH:
                del cache[piece]
        if len(cache) > self._capacity:
            # Frequent pieces tend to be cached early, so evict the newest entries first.
            for _ in range(len(cache) - self._capacity * 3 // 4):
                cache.popitem()
        return token_ids
