"""Words and word shingles of many texts at once, as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  The functions take the bytes of many texts
laid end to end plus the texts' offsets, the form in which Arrow holds a
string column, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Odd multipliers, so that each has an inverse modulo 2**64.
_BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers: list[np.ndarray] = []


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finishing step of SplitMix64)."""
    z = values + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def byte_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for i below ``count``."""
    if not _powers or len(_powers[0]) < count:
        size = max(count, SLICE_BYTES + 1)
        made = []
        for base in (_BYTE_BASE, pow(_BYTE_BASE, -1, 1 << 64)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            made.append(np.multiply.accumulate(factors))
        _powers[:] = made
    return _powers[0], _powers[1]


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``max_bytes``.

    Yields (index of the first text, bytes, offsets).  A longer text gets a
    slice of its own.  Null counts as the empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _edges(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = breaks[data]
    before = np.empty_like(space)
    before[0], before[1:] = True, space[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after = np.empty_like(space)
    after[-1], after[:-1] = True, space[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    return np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1


class ByteHashes:
    """Hashes of any stretches of the same bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = byte_powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts: (start per word, end per word, first word of each text).

    ``breaks`` tells for each byte value whether it parts words.  The last
    array has one more entry than there are texts, like offsets.
    """
    starts, ends = _edges(data, offsets, breaks)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the first word of each text (one more entry than there are texts)."""
    starts, ends, first = word_spans(data, offsets)
    return ByteHashes(data).of(starts, ends), first


def shingle_hashes(words: np.ndarray, first_word: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words: (text number, hash) per run, repeats included.

    A text with fewer words, but at least one, has all its words as its only run.
    """
    counts = np.diff(first_word)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - first_word[:-1][text]
    left = counts[text] - place
    keep = (left >= size) | (place == 0)
    at, left = np.flatnonzero(keep), left[keep]
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        inside = left > k
        total *= WORD_BASE
        total[inside] += words[at[inside] + k]
    return text[at], mix(total)
