"""Vectorised words of whole texts: boundaries, hashes and n-gram hashes from the bytes of an Arrow column.

Everything here runs inside Spark tasks, on blocks of about 256 KB of text, whose arrays of a
few megabytes keep a worker small. A text is never cut: one longer than a block is a block of
its own. Hashes are 64 bits wide and depend on the words alone, so they agree between tasks,
tables and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}

#: Byte tables: which bytes of UTF-8 text belong to words, and what each byte counts as.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME = np.arange(256, dtype=np.uint8)
_code = np.arange(256)
ALPHANUMERIC = ((_code >= 48) & (_code <= 57)) | ((_code >= 97) & (_code <= 122)) | (_code >= 128)
NOT_SPACE = ~((_code == 32) | ((_code >= 9) & (_code <= 13)))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits of the input."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each values[start:end]; equal spans have equal hashes wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """The words of consecutive texts: row i holds words bounds[i] to bounds[i + 1]."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word, counted from this block's first."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the n words from each word on, and whether they all lie in one text."""
        count = len(self.hashes)
        if count < n:
            return np.zeros(count, np.uint64), np.zeros(count, bool)
        at = np.arange(count - n + 1)
        hashes, whole = np.zeros(count, np.uint64), np.zeros(count, bool)
        hashes[: len(at)] = _span_hashes(self.hashes, at, at + n)
        whole[: len(at)] = at + n <= np.repeat(self.bounds[1:], np.diff(self.bounds))[: len(at)]
        return hashes, whole


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, byte offsets of the rows, bytes) for runs of rows of about ``limit`` bytes; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, offsets[row: end + 1] - offsets[row], data[offsets[row]: offsets[end]]
        row = end


def word_blocks(column: pa.Array, members: np.ndarray = ALPHANUMERIC, fold: np.ndarray = LOWER,
                limit: int = BLOCK_BYTES) -> Iterator[Words]:
    """Yield the words of an Arrow text column: runs of bytes that are in ``members`` after ``fold``."""
    for row, offsets, data in text_blocks(column, limit):
        folded = fold[data]
        inside = members[folded]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes = _span_hashes(folded.astype(np.uint64) + np.uint64(1), starts, ends)
        yield Words(row, data, starts, ends, hashes, np.searchsorted(starts, offsets))


def spread(flags_at: np.ndarray, length: int, count: int) -> np.ndarray:
    """Mark each of ``count`` words that lies in one of the ``length``-word windows starting at ``flags_at``."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, flags_at, 1)
    np.add.at(change, np.minimum(flags_at + length, count), -1)
    return np.cumsum(change[:-1]) > 0


def winnow(hashes: np.ndarray, whole: np.ndarray, span: int) -> np.ndarray:
    """Positions of the k-grams that are smallest among some ``span`` consecutive ones."""
    h = np.where(whole, hashes, np.uint64(2**64 - 1))
    if len(h) < span:
        return np.flatnonzero(whole)
    least = np.lib.stride_tricks.sliding_window_view(h, span).min(axis=1)
    most = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    return np.flatnonzero(whole & (h == np.lib.stride_tricks.sliding_window_view(most, span).max(axis=1)))


def windows_around(at: np.ndarray, span: int) -> np.ndarray:
    """Starts of all windows that can hold what stands at ``at``: up to ``span`` - 1 words before it."""
    around = at[:, None] - np.arange(span)
    return np.unique(around[around >= 0])
