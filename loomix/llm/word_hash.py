"""Hashes of words and word runs, computed for many texts at once with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  UTF-8 never uses those bytes inside a character,
so texts are read as bytes.  Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
TEXT_BYTES = 8 << 20  # text handled at a time, so that memory doesn't depend on the size of a batch
_HASH_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[list(SPACES)] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def runs(words: np.ndarray, k: int) -> np.ndarray:
    """One hash for every k consecutive values."""
    n = max(0, len(words) - k + 1)
    total = np.zeros(n, np.uint64)
    for j, weight in enumerate(powers(_BASE, k)):
        total += words[j:j + n] * weight
    return mix(total + np.uint64(k))


def slide(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 bounds of the texts in them; null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and for each text the number of words before it (n + 1 values)."""
    space = _IS_SPACE[data]
    start = ~space
    start[1:] &= space[:-1]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    start[firsts] = ~space[firsts]
    at = np.flatnonzero(start)
    return at, np.searchsorted(at, bounds)


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the number of words before it (n + 1 values).

    ``lower`` reads A-Z as a-z.
    """
    data, bounds = text_buffers(texts)
    if lower:
        data = _LOWER[data]
    at, before = word_starts(data, bounds)
    out = np.zeros(len(at), np.uint64)
    ends = np.append(at[1:], len(data))
    i = 0
    while i < len(at):
        j = max(i + 1, int(np.searchsorted(ends, at[i] + _HASH_BYTES, "right")))
        value = _BYTE_VALUE[data[at[i]:ends[j - 1]]]
        up = powers(_BASE, len(value)) if len(value) > _HASH_BYTES else _UP[:len(value)]
        down = powers(_BASE_INVERSE, len(value)) if len(value) > _HASH_BYTES else _DOWN[:len(value)]
        first = at[i:j] - at[i]
        out[i:j] = np.add.reduceat(value * up, first) * down[first]
        i = j
    return mix(out), before


_UP, _DOWN = powers(_BASE, _HASH_BYTES), powers(_BASE_INVERSE, _HASH_BYTES)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text (or one row)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        i = 0
        while i < batch.num_rows:
            before = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(i, j - i)
            i = j


def longs(values: np.ndarray) -> pa.Array:
    """Hashes as signed 64-bit numbers, the type that Spark has."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
