"""Vectorised hashing of text spans inside Arrow batches.

A block of texts is held as one byte array with the texts' offsets.  Sums of
``value * BASE**position`` make the hash of any span a subtraction, and a final
mix spreads it over 64 bits.  Equal spans hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BLOCK_BYTES = 1 << 20


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into row ranges of about ``BLOCK_BYTES`` of text each (one text at least).

    Yields the rows, their bytes end to end, and the offsets of the texts in
    them.  A null text counts as empty.
    """
    for batch in batches:
        column = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
        size = np.asarray(pc.binary_length(column)).astype(np.int64)
        total = np.concatenate([[0], np.cumsum(size)])
        begin = 0
        while begin < len(size):
            end = max(begin + 1, int(np.searchsorted(total, total[begin] + BLOCK_BYTES, "right")) - 1)
            part = column[begin:end]
            offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
            values = part.buffers()[2]
            data = np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]] if values else np.empty(0, np.uint8)
            yield batch.slice(begin, end - begin), data, offsets - offsets[0]
            begin = end


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def up(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return up(BASE), up(pow(BASE, -1, 1 << 64))


class SpanHasher:
    """Hashes of spans of one sequence of numbers."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(10, int(len(values)).bit_length())
        self.power, self.inverse = _powers(size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self.power[: len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of each span of ``length`` values."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    count, span, out = len(values) - width + 1, 1, values
    if count <= 0:
        return values[:0]
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[:count], out[width - span : width - span + count])


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` hashes, the place of its smallest one (the leftmost of equals).

    Only the upper half of a hash counts, so that equal windows agree wherever they stand.
    """
    low = np.uint64((1 << 32) - 1)
    place = np.arange(len(hashes), dtype=np.uint64)
    return (sliding_min((hashes & ~low) | place, width) & low).astype(np.int64)


def word_spans(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of word bytes that stays within one text, and the runs before each text."""
    size = len(is_word)
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    before = np.zeros(size, bool)
    before[1:] = is_word[:-1]
    start = np.flatnonzero(is_word & (~before | edge[:-1]))
    after = np.zeros(size, bool)
    after[:-1] = is_word[1:]
    end = np.flatnonzero(is_word & (~after | edge[1:])) + 1
    return start, end, np.searchsorted(start, offsets)
