"""Words of whole Arrow text columns as numpy arrays: byte spans and 64-bit hashes, without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 18  # bytes hashed at a time; what a task holds besides its rows grows with it
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Digits, letters and every byte of a non-ASCII character; upper-case ASCII counts once it is lower-cased.
ALPHANUMERIC = _byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Everything but the space and the controls from tab to carriage return.
NON_SPACE = ~_byte_class((0x20, 0x20), (0x09, 0x0D))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Words(NamedTuple):
    """Words of several texts in one buffer. Text t has the words first[t] to first[t + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that each output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Polynomial:
    """Hashes of slices of a sequence from its running sums: sum of value[i] * base**(i - start), modulo 2**64."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def slices(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n = len(values) + 1
        if n > len(self.up):
            self.up, self.down = _powers(self.base, n), _powers(self.inverse, n)
        sums = np.zeros(n, np.uint64)
        np.cumsum(values * self.up[:n - 1], out=sums[1:])
        out = (sums[ends] - sums[starts]) * self.down[starts]
        if n > 4 * _BLOCK:  # made for one very long text
            self.up = self.down = np.ones(1, np.uint64)
        return out


_BYTES, _WORDS = _Polynomial(_BASE), _Polynomial(0xD1342543DE82EF95)


def text_blocks(column: pa.Array | pa.ChunkedArray, limit: int = 2 * _BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole texts of about `limit` bytes: first row, end row, bytes, offsets.

    A null counts as an empty text. A text longer than the limit is a block of its own.
    """
    row = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = part.fill_null("") if part.null_count else part
        kind = np.int64 if pa.types.is_large_string(part.type) else np.int32
        _, offsets, data = part.buffers()
        if len(part) == 0:
            continue
        at = np.frombuffer(offsets, kind)[part.offset:part.offset + len(part) + 1].astype(np.int64)
        content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        low = 0
        while low < len(part):
            high = max(low + 1, int(np.searchsorted(at, at[low] + limit, "right")) - 1)
            yield row + low, row + high, content[at[low]:at[high]], at[low:high + 1] - at[low]
            low = high
        row += len(part)


def hash_spans(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, which must be in order."""
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + _BLOCK, "right")))
        base = starts[low]
        values = content[base:ends[high - 1]].astype(np.uint64) + np.uint64(1)
        out[low:high] = _BYTES.slices(values, starts[low:high] - base, ends[low:high] - base)
        low = high
    return mix(out)


def split_words(content: np.ndarray, offsets: np.ndarray, kind: np.ndarray, lower: bool = False) -> Words:
    """Find the maximal runs of bytes of the given class in each text, and hash them."""
    if lower:
        content = LOWER[content]
    inside = kind[content]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    edges = offsets[:-1][full]
    begins[edges] = inside[edges]
    edges = offsets[1:][full] - 1
    stops[edges] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets), hash_spans(content, starts, ends))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` consecutive words within a text, and the index of each run's first word."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = np.repeat(words.first[1:], np.diff(words.first))  # end of the text that holds the word
    at = np.flatnonzero(np.arange(n) + size <= last)
    return mix(_WORDS.slices(words.hashes, at, at + size)), at


def covered(n: int, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Which of n words lie in one of the runs that begin at `starts`."""
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return np.cumsum(steps[:-1]) > 0
