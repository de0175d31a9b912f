"""Vectorised hashing of words and word shingles over Arrow string columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  Both rules work on UTF-8 bytes,
so whole Arrow buffers are hashed without creating Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_IN_WORD = ~(((_BYTES >= 9) & (_BYTES <= 13)) | (_BYTES == 32))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; each seed gives another one-to-one mapping."""
    x = x ^ np.uint64(seed * 0xD1342543DE82EF95 & (1 << 64) - 1)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(29)
    return x


_BYTE_CODES = mix(np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1))
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2^64."""
    size = 1 << max(16, int(n - 1).bit_length())
    if size not in _POWERS:
        ones = np.ones(size, np.uint64)
        up, down = ones * _BASE, ones * _BASE_INVERSE
        up[0] = down[0] = 1
        _POWERS.clear()
        _POWERS[size] = np.cumprod(up), np.cumprod(down)
    up, down = _POWERS[size]
    return up[:n], down[:n]


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: (first row, bytes, offsets of the rows).

    A null text has no bytes.  A text longer than ``SLICE_BYTES`` is a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        to = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        to = min(max(to, row + 1), len(column))
        yield row, data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row]
        row = to


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the row each word is in."""
    inside = np.concatenate(([False], _IN_WORD[data], [False]))
    edges = inside[1:] != inside[:-1]
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # a text ends in a word and the next starts with one
    edges[joined] = False
    bounds = np.flatnonzero(edges)
    starts = np.sort(np.concatenate((bounds[inside[bounds + 1]], joined)))
    ends = np.sort(np.concatenate((bounds[~inside[bounds + 1]], joined)))
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same for A-Z and a-z."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words (one to five) within a row, and its row.

    A row of fewer words has one shingle, its whole sequence; a row without words
    has none.  A run has the same hash whatever the ``size`` it was found with.
    """
    n = len(words)
    if not n:
        return words, rows
    padded_words = np.concatenate((words, np.zeros(SHINGLE_WORDS, np.uint64)))
    padded_rows = np.concatenate((rows, np.full(SHINGLE_WORDS, -1)))
    out = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        if k < size:
            same = padded_rows[k:k + n] == rows
            out += np.where(same, padded_words[k:k + n], np.uint64(0)) * np.uint64(2 * k + 1)
        out = mix(out, k + 1)
    first = np.concatenate(([True], rows[1:] != rows[:-1]))
    keep = same | first
    return out[keep], rows[keep]


def distinct_in_rows(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each row in ascending order, with their rows."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[keep], rows[keep]


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice: first row, number of rows, distinct shingle hashes and their rows in the slice."""
    for first, data, offsets in slices(column):
        starts, ends, rows = word_bounds(data, offsets)
        hashes, rows = shingle_hashes(word_hashes(data, starts, ends), rows)
        yield first, len(offsets) - 1, *distinct_in_rows(hashes, rows)
