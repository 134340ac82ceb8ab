"""Words and windows of whole texts as numpy arrays, for operators that read texts in Arrow batches.

Spark partitions the rows and hands them over as Arrow batches; these helpers look at the
texts' UTF-8 bytes in place, a few hundred texts at a time, so memory depends on the longest
single text and not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C13
_CHUNK_BYTES = 1 << 20


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Bytes between words: ASCII white space, or everything ASCII that is neither digit nor letter.
WHITE_SPACE = _byte_set((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = _byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_SAME_CASE = mix(np.arange(1, 257, dtype=np.uint64) * U64(_BASE))
_LOWER_CASE = _SAME_CASE.copy()
_LOWER_CASE[ord("A") : ord("Z") + 1] = _SAME_CASE[ord("a") : ord("z") + 1]


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


class Spans:
    """Hashes of any stretch of ``values``; equal stretches have equal hashes wherever they stand."""

    def __init__(self, values: np.ndarray) -> None:
        size = max(1 << 16, 1 << int(len(values)).bit_length())
        power, self._inverse = _powers(size)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * power[: len(values)], out=self._sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        length = (ends - starts).astype(np.uint64)
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + length * U64(0xD6E8FEB86659FD93))

    def windows(self, length: int) -> np.ndarray:
        """Hashes of the windows of ``length`` values, by start."""
        count = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:count]) * self._inverse[:count] + U64(length))


class Chunk(NamedTuple):
    """Some rows of a batch: their first row, the texts' bytes end to end, and each text's bounds."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray


def text_chunks(column: pa.Array, limit: int = _CHUNK_BYTES) -> Iterator[Chunk]:
    """Runs of rows with about ``limit`` bytes of text; a null text counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        yield Chunk(row, data[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row])
        row = last


class Words(NamedTuple):
    """Byte bounds of the words of a chunk, and the number of the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(chunk: Chunk, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are no separators; no word crosses from one text to the next."""
    size = len(chunk.data)
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = ~separators[chunk.data]
    cut = np.zeros(size + 1, dtype=bool)
    cut[chunk.bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(starts, ends, np.searchsorted(starts, chunk.bounds))


def byte_values(chunk: Chunk, lower: bool = False) -> np.ndarray:
    """One 64-bit value per byte; with ``lower``, A-Z count as a-z."""
    return (_LOWER_CASE if lower else _SAME_CASE)[chunk.data]


def word_values(chunk: Chunk, words: Words, lower: bool = False) -> np.ndarray:
    """One 64-bit value per word, equal for equal words."""
    return Spans(byte_values(chunk, lower)).hash(words.starts, words.ends)


def sliding(values: np.ndarray, width: int, best: np.ufunc, filler: int) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of every run of ``width`` values, by start."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, filler, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:count], ahead[width - 1 : width - 1 + count])
