"""Word and n-gram hashes of Arrow text columns, computed on whole buffers.

An Arrow string column is one buffer of UTF-8 bytes and one of offsets. The
functions here find words and hash them with a handful of numpy passes over that
buffer, so a task handles tens of megabytes of text a second without a Python
loop over words. Texts are read whole; null counts as empty.

A word's hash is the polynomial ``sum(T[byte] * P**i)`` modulo 2**64 (``T`` a
fixed table of random numbers, ``P`` odd), passed through a finalising mix. Two
different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 1 << 18

# Space, tab, line feed, vertical tab, form feed and carriage return part words.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them may be used alone."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """P**i and P**-i for i below ``length``, modulo 2**64."""
    inverse = pow(BASE, -1, 1 << 64)
    out = []
    for base in (BASE, inverse):
        a = np.full(length, base, dtype=np.uint64)
        a[0] = 1
        out.append(np.cumprod(a, dtype=np.uint64))
    return out[0], out[1]


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(16, int(length).bit_length()))


@lru_cache(maxsize=1)
def lower_ascii() -> np.ndarray:
    """Byte table that lower-cases A-Z and leaves every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


@lru_cache(maxsize=1)
def word_classes() -> np.ndarray:
    """Class 0 for the bytes that part words, 1 for all others."""
    table = np.ones(256, dtype=np.uint8)
    table[list(SPACES)] = 0
    return table


@dataclass
class TextSlice:
    """Some consecutive texts: their bytes and where each begins."""
    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of a string column in pieces of about ``max_bytes`` (a longer
    text is a piece of its own), so that work arrays stay small."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(n, max(end, start + 1))
        yield TextSlice(start, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start])
        start = end


def token_bounds(part: TextSlice, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes of one class, without class 0: their starts and ends in the
    slice, and for each text the number of the first of its runs (one more at the
    end). No run crosses from one text into the next."""
    kind = classes[part.data]
    edge = np.empty(len(kind) + 1, dtype=bool)
    edge[0] = edge[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[part.offsets] = True
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    real = kind[starts] != 0 if len(kind) else np.empty(0, bool)
    starts, ends = starts[real[:len(starts)]], ends[real[:len(ends)]]
    return starts, ends, np.searchsorted(starts, part.offsets)


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``span_hashes`` needs of the bytes: running sums and powers, with which
    the hash of bytes i to j is ``mix((sums[j] - sums[i]) * down[i])``."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * up[:len(data)], out=sums[1:])
    return sums, down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes."""
    sums, down = prefix_sums(data)
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(part: TextSlice, lower: bool = False,
                classes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text in order, and where each text's words
    begin (one more at the end)."""
    if lower:
        part = TextSlice(part.first, lower_ascii()[part.data], part.offsets)
    starts, ends, first = token_bounds(part, word_classes() if classes is None else classes)
    return span_hashes(part.data, starts, ends), first


def chain(hashes: np.ndarray, n: int) -> np.ndarray:
    """Order-sensitive hashes of every ``n`` consecutive words: element i covers
    words i to i + n - 1. The caller leaves out those that cross two texts."""
    if len(hashes) < n:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(BASE) + hashes[k:k + len(out)])
    return out


def grams_per_text(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For word boundaries ``first``: the start of every n-gram that stays in its
    text, and the number of n-grams in each text."""
    counts = np.maximum(np.diff(first) - n + 1, 0)
    shift = np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return np.arange(counts.sum()) + shift, counts
