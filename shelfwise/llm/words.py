"""Words and word windows of texts as arrays of 64-bit codes, for use inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, which is what ``bytes.split`` cuts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordCodes(dict):
    """Remembers the codes of recent words, up to a bound."""

    LIMIT = 300_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        code = self[word] = xxh3_64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Codes spread evenly over all 64 bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def windows(codes: np.ndarray, width: int) -> np.ndarray:
    """One code for each run of ``width`` consecutive words."""
    count = len(codes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = codes[:count].copy()
    for i in range(1, width):
        total *= MULTIPLIER
        total += codes[i : i + count]
    return mixed(total)


def texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]
