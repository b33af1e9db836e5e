"""Whole-column text scans for Arrow tasks: words, sentences and fingerprints.

Each function works on the bytes of many texts at once, so a task spends its
time in NumPy instead of in a loop over words.  Texts are cut into slices of a
bounded number of bytes to keep memory flat; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: A-Z to a-z; every other byte stays.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Space, and tab to carriage return: what separates words.
BLANK = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: What separates words when punctuation is not part of them.
NOT_ALPHANUMERIC = (_BYTES < 128) & ~np.isin(_BYTES, [*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) of consecutive texts; null counts as empty.

    ``offsets`` has one entry more than there are rows and starts at 0.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, where, what = column.buffers()
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(what, np.uint8) if what is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64."""
    if base not in _POWERS or len(_POWERS[base]) < size:
        table = np.full(max(size, 2 * SLICE_BYTES), base, np.uint64)
        table[0] = 1
        _POWERS[base] = np.multiply.accumulate(table)
    return _POWERS[base][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Fingerprints:
    """Fingerprints of any stretch of ``data`` in constant time each."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SYMBOLS[data] * powers(_BASE, len(data)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * powers(_INVERSE, len(self.sums))[starts])


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of non-separators; no word spans two texts."""
    n = len(data)
    inside = ~separators[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    return np.flatnonzero(inside & (~before | cut[:-1])), np.flatnonzero(inside & (~after | cut[1:])) + 1


def text_of(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The index of the text that holds each byte position."""
    return np.searchsorted(offsets, positions, "right") - 1


def shingles(hashes: np.ndarray, firsts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words.

    ``firsts`` holds the index of each text's first word, and the number of
    words last.  A text with fewer words gives one shingle of all its words,
    one without words gives none.  Returns the shingles and each text's bounds
    in them.
    """
    counts = np.diff(firsts)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    at = np.arange(bounds[-1]) + np.repeat(firsts[:-1] - bounds[:-1], per_text)
    length = np.repeat(np.minimum(counts, size), per_text)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    out = length.astype(np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(k < length, padded[at + k], np.uint64(0))
    return mix(out), bounds
