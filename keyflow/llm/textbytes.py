"""Vectorised word and shingle hashing over the bytes of Arrow text columns.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; since those are ASCII, cutting UTF-8
bytes gives the same words as cutting characters.  Everything works on slices
of half a megabyte, so memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_SEED = 20_240_301
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEXT_WORD = np.uint64(0xD1342543DE82EF95)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(spaces: bool) -> np.ndarray:
    values = np.random.default_rng(_SEED).integers(0, 2**64, 256, dtype=np.uint64)
    if not spaces:
        values[IS_SPACE] = 0
    return values


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for 2**bits positions."""
    size = 1 << bits
    up, down = np.full(size, _BASE), np.full(size, np.uint64(pow(int(_BASE), -1, 2**64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(20, int(size).bit_length()))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields the first row's number, the bytes of the rows and their offsets
    (one more than rows).  A null text is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each row the number of its first word (one more than rows); ``between`` marks the bytes outside words."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    space = between[data]
    before = cut[:-1].copy()
    before[1:] |= space[:-1]
    after = cut[1:].copy()
    after[:-1] |= space[1:]
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, spaces: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next, without white space unless ``spaces``.

    Each byte is mixed with its place in the word before they are added up.  A
    sum of byte values times powers would be cheaper, but some long words of a
    regular pattern have the same one.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    begin = starts[0]
    place = np.arange(begin, len(data)) - np.repeat(starts, np.diff(np.r_[starts, len(data)]))
    mixed = mix(_byte_values(spaces)[data[begin:]] + place.astype(np.uint64) * _BASE)
    if not spaces:
        mixed[IS_SPACE[data[begin:]]] = 0
    return mix(np.add.reduceat(mixed, starts - begin))


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's sorted distinct hashes of ``width`` successive words, A-Z lower-cased.

    A row with fewer words has its whole word sequence as one shingle; a row
    without words has none.
    """
    for row, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, _, first = word_bounds(data, offsets)
        words = word_hashes(data, starts)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs = runs * _NEXT_WORD + words[k : k + len(runs)]
        runs = mix(runs)
        for i in range(len(offsets) - 1):
            a, b = first[i], first[i + 1]
            if b - a >= width:
                hashes = np.unique(runs[a : b - width + 1])
            elif b > a:
                hashes = np.array([b - a], np.uint64)
                for k in range(a, b):
                    hashes = mix(hashes * _NEXT_WORD + words[k : k + 1])
            else:
                hashes = np.zeros(0, np.uint64)
            yield row + i, hashes


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any string of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(True)[data] * powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the strings from each start to each end."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def repeats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether it occurs more than once, and whether this is its first occurrence."""
    order = np.argsort(values, kind="stable")
    new = np.ones(len(values), bool)
    new[1:] = values[order][1:] != values[order][:-1]
    first, repeated = np.empty_like(new), np.empty_like(new)
    first[order] = new
    repeated[order] = ~(new & np.r_[new[1:], True])
    return repeated, first
