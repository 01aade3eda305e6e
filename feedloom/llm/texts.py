"""Whole batches of texts as numpy arrays: their bytes, words and hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that separates words: space and \t \n \v \f \r, as ``bytes.split()`` has it.
GAPS = np.zeros(256, bool)
GAPS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: ASCII capitals as small letters, all other bytes as they are.
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32

#: Bytes hashed at once; bounds the memory of the temporary arrays.
STEP = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking value for each byte; white space adds nothing to a word's hash.
VALUES = np.where(GAPS, np.uint64(0), mixed(np.arange(1, 257, dtype=np.uint64)))
BASE = np.uint64(0x9E3779B97F4A7C15)


def powers(n: int) -> np.ndarray:
    """BASE**0 .. BASE**(n-1), modulo 2**64."""
    out = np.full(n, BASE)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def blocks(column: pa.Array, size: int = 4 * STEP) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of about ``size`` bytes: first and last row, bytes, offsets.

    A text is never cut, so a run holds one text at least, however long.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word of the texts that ``offsets`` cuts out of ``data``.

    Returns the hashes in order and, for each text, where its words begin in them
    (one more entry closes the last text).  ``fold`` takes A-Z as a-z.
    """
    gap = GAPS[data]
    begins = ~gap
    begins[1:] &= gap[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = ~gap[heads]
    begins = np.flatnonzero(begins)
    out = np.empty(len(begins), np.uint64)
    at = 0
    while at < len(begins):
        to = max(at + 1, int(np.searchsorted(begins, begins[at] + STEP)))
        low, high = begins[at], begins[to] if to < len(begins) else len(data)
        own = begins[at:to] - low
        place = np.arange(high - low) - np.repeat(own, np.diff(np.append(own, high - low)))
        letters = SMALL[data[low:high]] if fold else data[low:high]
        out[at:to] = np.add.reduceat(VALUES[letters] * powers(int(place.max()) + 1)[place], own)
        at = to
    return mixed(out), np.searchsorted(begins, offsets)


def windows(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``n`` words that lies in one text; returns hashes and their texts' bounds."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], counts)
    out = np.zeros(len(first), np.uint64)
    for k in range(n):
        out = out * BASE + hashes[first + k]
    return mixed(out), ends


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values of each text; ``bounds`` as returned by the functions above."""
    total = np.concatenate([np.zeros(1, np.float64 if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
