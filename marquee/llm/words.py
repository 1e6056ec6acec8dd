"""Words of a text, as byte strings and as 64-bit hashes.

A word is a run of bytes other than the ASCII white space characters
``\\x20`` and ``\\x09-\\x0D``, which is exactly what ``bytes.split`` cuts at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The same words, for Spark's regular expression functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xBF58476D1CE4E5B9)


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, which Python tasks split without decoding."""
    return F.col(column).cast("binary")


class WordHashes(dict):
    """Hash of each word, remembered for the words seen last.

    The table is emptied when it holds ``limit`` words, so a worker's memory
    stays bounded however large the vocabulary is.
    """

    def __init__(self, limit: int = 250_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One well-mixed 64-bit hash per run of ``width`` consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, width):
        out *= _MIX
        out += words[k:k + n]
    out ^= out >> np.uint64(32)
    out *= _STEP
    out ^= out >> np.uint64(29)
    return out


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a run of ``width`` from ``starts``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + width, n), -1)
    return np.cumsum(edge[:n]) > 0


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, a slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            yield from zip(*(c.to_pylist() for c in part.columns))
