"""Array-at-a-time word hashing of text columns inside Spark tasks.

A text column arrives as one byte buffer with offsets. Words are the runs of bytes
other than space and the control characters 9 to 13. Prefix sums of a polynomial
hash give the 64-bit hash of any word, and of any run of words, without a loop over
texts, so that one pass costs a few operations a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_VALUES = np.random.RandomState(7).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64) | np.uint64(1)
_LOWER_CASE = np.arange(256, dtype=np.uint8)
_LOWER_CASE[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**i modulo 2**64 for i < n; kept for the next block."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, BLOCK_BYTES + 1)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of unsigned 64-bit values over the whole result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class RunHash:
    """Hashes of runs of a sequence of 64-bit values, equal for equal runs anywhere."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(_BASE, len(values)), out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        unshift = _power_table(_INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * unshift[start])


def byte_hash(data: np.ndarray) -> RunHash:
    """Hashes of runs of bytes."""
    return RunHash(_BYTE_VALUES[data])


@dataclass
class TextBlock:
    """Some consecutive texts: their bytes, and where each text and each word lies."""

    first_row: int
    data: np.ndarray          # the bytes of all texts, one after another
    text_offsets: np.ndarray  # n_texts + 1 byte offsets into data

    def find_words(self) -> None:
        """Set word_start, word_end (byte offsets) and text_words (n_texts + 1 word offsets)."""
        in_word = ~_SPACE[self.data]
        cut = np.zeros(len(in_word) + 1, dtype=bool)
        cut[self.text_offsets] = True
        before = np.concatenate(([True], ~in_word[:-1])) if len(in_word) else in_word
        after = np.concatenate((~in_word[1:], [True])) if len(in_word) else in_word
        self.word_start = np.flatnonzero(in_word & (before | cut[:-1]))
        self.word_end = np.flatnonzero(in_word & (after | cut[1:])) + 1
        self.text_words = np.searchsorted(self.word_start, self.text_offsets)

    def word_hashes(self) -> np.ndarray:
        return byte_hash(self.data)(self.word_start, self.word_end)


def text_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """First and last (exclusive) of consecutive texts that have about ``size`` bytes together; a longer text stands alone."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, end
        row = end


def text_blocks(column: pa.Array, lower_case: bool = False, size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about a megabyte, or another size; null counts as the empty text.

    A text is never divided: a longer one makes a block of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    for row, end in text_ranges(offsets, size):
        part = data[offsets[row]:offsets[end]]
        yield TextBlock(row, _LOWER_CASE[part] if lower_case else part, offsets[row:end + 1] - offsets[row])
