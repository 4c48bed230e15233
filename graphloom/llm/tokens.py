"""Word and window hashes of whole Arrow text columns, computed with numpy on the UTF-8 bytes.

A word's hash is a polynomial in its bytes modulo 2**64, followed by a bit
mixer; a window's hash is a polynomial in its words' hashes. Two different
windows collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Text bytes hashed at once. Temporary arrays take about 40 times as much memory.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD6E8FEB86659FD93


def byte_class(members) -> np.ndarray:
    """Lookup table over the 256 byte values: True for the bytes that belong to words."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = byte_class(set(range(256)) - {0x20, *range(0x09, 0x0E)})
#: Lower-case letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = byte_class({*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)})
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _spans(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for every span."""
    size = 1 << max(20, int(len(values)).bit_length())
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, size)[: len(values)], out=total[1:])
    return (total[ends] - total[starts]) * _powers(pow(base, -1, 1 << 64), size)[starts]


def byte_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of every span."""
    spans = _spans(data.astype(np.uint64) + np.uint64(1), _BASE, starts, ends)
    return mix(spans + (ends - starts).astype(np.uint64))


class Words:
    """The words of a run of texts: hash, text number, and byte span in `data`."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, members: np.ndarray, lower: bool):
        self.n_texts = len(offsets) - 1
        self.data = _LOWER[data] if lower else data
        inside = members[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: self.bounds[t] and self.bounds[t + 1] enclose the words of text t
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return byte_spans(self.data, self.starts, self.ends)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive word hashes, also those that cross a text's end."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(n)
    return mix(_spans(hashes, _WINDOW_BASE, starts, starts + width) + np.uint64(width))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, the place of each value among them, and their counts."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    places = np.empty(len(values), dtype=np.int64)
    places[order] = np.cumsum(new) - 1
    return ordered[new], places, np.diff(np.append(np.flatnonzero(new), len(values)))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of about `size` bytes: first row, bytes and offsets of each run.

    A null text counts as empty. A text longer than `size` forms a run of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
