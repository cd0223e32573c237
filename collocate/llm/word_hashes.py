"""Vectorised word and word-window hashes over Arrow string columns.

Words are maximal runs of bytes outside the ASCII white space 0x09-0x0D and
0x20, so no word is built as a Python object: a whole slice of documents is
hashed with a few numpy passes over its UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_WINDOW_MULTIPLIER = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


@dataclass
class HashedWords:
    """Word hashes of consecutive documents.

    ``bounds[i]:bounds[i + 1]`` are the words of document ``first + i``;
    ``ends - starts`` is a word's length in bytes and ``offsets`` are the byte
    bounds of the documents in ``data``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def documents(self) -> np.ndarray:
        """The document (counted from ``first``) of every word."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


@lru_cache(maxsize=4)
def byte_codes(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit code per byte; upper-case ASCII shares the code of
    its lower-case letter when ``fold_case``."""
    codes = np.random.Generator(np.random.PCG64(20090715)).integers(
        1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, int(n).bit_length())
        have = np.full(size, base & _MASK, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray,
                 base: int = _WINDOW_MULTIPLIER) -> np.ndarray:
    """One hash per range ``values[start:stop]``, the same wherever it lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    inverse = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((sums[stops] - sums[starts]) * inverse[starts])


def short_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every window of ``size`` consecutive words (few words)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    factors = powers(_WINDOW_MULTIPLIER, size)
    total = hashes[:n] * factors[0]
    for j in range(1, size):
        total += hashes[j:j + n] * factors[j]
    return mix(total)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, byte offsets, bytes) of consecutive rows of a string column,
    about ``slice_bytes`` each; one longer text makes a slice of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]]
        row = end


def hashed_words(column: pa.Array, fold_case: bool = False,
                 slice_bytes: int = SLICE_BYTES) -> Iterator[HashedWords]:
    """Hash every word of a string column, a slice of documents at a time.

    Null texts count as empty.  ``fold_case`` treats A-Z as a-z.
    """
    codes = byte_codes(fold_case)
    for row, offsets, data in text_slices(column, slice_bytes):
        if not len(data):
            empty = np.empty(0, np.int64)
            yield HashedWords(row, np.zeros(len(offsets), np.int64), np.empty(0, np.uint64),
                              empty, empty, offsets, data)
            continue
        word = ~_SPACE[data]
        # a word starts after white space or where a document starts
        fresh = np.ones(len(data) + 1, bool)
        fresh[1:-1] = ~word[:-1]
        fresh[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(word & fresh[:-1])
        last = np.ones(len(data), bool)
        last[:-1] = ~word[1:]
        last[offsets[(offsets > 0)] - 1] = True
        ends = np.flatnonzero(word & last) + 1
        hashes = range_hashes(codes[data], starts, ends, _MULTIPLIER)
        yield HashedWords(row, np.searchsorted(starts, offsets), hashes, starts, ends,
                          offsets, data)


def grouped_words(column: pa.Array, fold_case: bool = False, group_bytes: int = 1 << 23
                  ) -> Iterator[HashedWords]:
    """As :func:`hashed_words`, but for even groups of at least ``group_bytes``
    where the column has as many.  Bytes are hashed a slice at a time and then
    dropped, so only ``first``, ``bounds`` and ``hashes`` are set."""
    size = column.nbytes
    target = size // max(size // group_bytes, 1)
    held, seen = [], 0
    none = np.empty(0, np.int64)

    def merged() -> HashedWords:
        counts = np.concatenate([np.diff(w.bounds) for w in held])
        return HashedWords(held[0].first, np.concatenate([[0], np.cumsum(counts)]),
                           np.concatenate([w.hashes for w in held]), none, none, none, none)

    for words in hashed_words(column, fold_case):
        seen += len(words.data)
        words.starts = words.ends = words.data = none
        held.append(words)
        if seen >= target:
            yield merged()
            held, seen = [], 0
    if held:
        yield merged()
