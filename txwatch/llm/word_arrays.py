"""Words, word windows and lines of whole texts as NumPy arrays of 64-bit hashes.

A batch of texts arrives from Spark as one Arrow buffer of UTF-8 bytes. The
functions here split and hash that buffer with array operations, so no Python
object is made per word. Equal words have equal hashes in every task and on
every run; two different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # texts are hashed in groups of about this many bytes

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64


def _letters() -> np.ndarray:
    """A random-looking 64-bit number for every byte value."""
    return mix(np.arange(1, 257, dtype=np.uint64) * _U(0xD1342543DE82EF95))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit (splitmix64's finaliser)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_LETTERS = _letters()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that belong to words when white space separates them.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that belong to words made of letters and digits; all bytes beyond ASCII count as letters.
LETTERS_DIGITS = np.zeros(256, dtype=bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Bytes of a line.
NOT_NEWLINE = np.ones(256, dtype=bool)
NOT_NEWLINE[0x0A] = False

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, CHUNK_BYTES + (CHUNK_BYTES >> 2))
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= 4 * CHUNK_BYTES:
            _powers[base] = table
    return table[:n]


@dataclass
class Tokens:
    """Tokens of several texts in order: ``hashes``, byte ``starts`` and ``ends``; text ``i`` has
    tokens ``bounds[i]`` to ``bounds[i + 1]`` and begins at byte ``offsets[i]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of a text column of about ``limit`` bytes, each with its first row."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, column.slice(at, to - at)
        at = to


def tokens(texts: pa.Array, inside: np.ndarray = NOT_SPACE, lower: bool = True) -> Tokens:
    """Maximal runs of bytes in ``inside``, hashed after lower-casing A-Z; null texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    offsets = offsets - first
    if lower:
        data = _LOWER[data]
    word = inside[data]
    begins, finishes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    finishes[:-1] &= ~word[1:]
    edges = offsets[:-1][(offsets[:-1] < len(data)) & (offsets[:-1] < offsets[1:])]
    begins[edges] = word[edges]  # a word never runs from one text into the next
    edges = edges[edges > 0] - 1
    finishes[edges] = word[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = range_hashes(prefix_sums(data), starts, ends)
    return Tokens(hashes, starts, ends, np.searchsorted(starts, offsets), offsets, data)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """What ``range_hashes`` needs to hash any range of these bytes."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[data] * _power_table(_BASE, len(data)), out=total[1:])
    return total


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for the bytes of each range; equal bytes have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``count`` numbers each."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


def changes(ordered: np.ndarray) -> np.ndarray:
    """Where a new value begins in a sorted array."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted; much faster than ``np.unique`` for the many small sets here."""
    ordered = np.sort(values)
    return ordered[changes(ordered)]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive tokens of one text; a shorter text that is
    not empty is one window."""
    n = len(hashes)
    if not n:
        return hashes
    width = min(size, n)
    out = np.full(n - width + 1, width, dtype=np.uint64)
    for i in range(width):
        out = out * _U(_BASE) + hashes[i : n - width + 1 + i]
    return mix(out)
