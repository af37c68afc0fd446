"""Text columns as byte buffers: words and word shingles hashed with array operations.

An Arrow string column is one contiguous byte buffer plus offsets.  These
helpers find and hash the words of many documents at once on that buffer, so
tasks never loop over words in Python.  A word is a maximal run of bytes other
than space, tab, line feed, vertical tab, form feed and carriage return, with
A-Z lower-cased; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at a time: bounds the temporary arrays (about 40 bytes per text byte).
CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# bytes that are no part of a word made of letters (bytes above 127 belong to other alphabets)
NO_LETTER = np.ones(256, dtype=bool)
NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_BYTE_CODE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.cumprod(steps)
    return have[:n]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n + 1 offsets of its values; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:][:len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data, offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer value gets a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def running_hash(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` hashes any span of ``codes``."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=total[1:])
    return total


def span_hash(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end): equal for equal content at any position."""
    back = _powers(_INVERSE, len(total))
    return mix64((total[ends] - total[starts]) * back[starts])


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODE[data]


def words(data: np.ndarray, bounds: np.ndarray,
          gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, their start and end bytes, and each document's first word index.

    ``bounds`` are offsets into ``data`` starting at 0; the last result has
    one entry more than there are documents.  ``gaps`` marks the bytes between words.
    """
    data = LOWER[data]
    solid = ~gaps[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[heads] = solid[heads]
    tails = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    last[tails] = solid[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = span_hash(running_hash(byte_codes(data)), starts, ends)
    return hashes, starts, ends, np.searchsorted(starts, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Each document's sorted distinct ``size``-word shingle hashes.

    A document with fewer words has its whole word sequence as one shingle;
    one without words has none.
    """
    hashes, _, _, at = words(data, bounds)
    total = running_hash(hashes)
    counts = np.diff(at)
    if len(hashes) >= size:
        starts = np.arange(len(hashes) - size + 1)
        full = span_hash(total, starts, starts + size)
    out = []
    for i, n in enumerate(counts):
        if n >= size:
            out.append(np.unique(full[at[i]:at[i + 1] - size + 1]))
        elif n:
            whole = span_hash(total, at[i:i + 1], at[i + 1:i + 2])
            out.append(mix64(whole + np.uint64(n)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out


def column_shingles(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """:func:`shingle_sets` of an Arrow string column, one document after another."""
    data, offsets = byte_column(column)
    for first, last in chunks(offsets):
        part = offsets[first:last + 1]
        yield from shingle_sets(data[part[0]:part[-1]], part - part[0], size)
