"""Texts of an Arrow array as one run of bytes, so that numpy handles many at once.

Arrow keeps the UTF-8 bytes of a string column end to end. The helpers here
cut such a column into slices of bounded size (a longer text is a slice of
its own), and find and hash its words without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 14

#: Odd multiplier of the polynomial hashes, and its inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Digits, letters (as lower case) and all bytes of non-ASCII characters; 0 ends a word.
WORD_BYTES = np.zeros(256, np.uint8)
WORD_BYTES[128:] = np.arange(128, 256)
WORD_BYTES[48:58] = np.arange(48, 58)
WORD_BYTES[97:123] = WORD_BYTES[65:91] = np.arange(97, 123)

_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Word hashes of a slice; row i has those from first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of consecutive rows; a null counts as an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), row + SLICE_ROWS, len(texts))
        yield data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0 ... base**(count - 1), modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        size = max(count, SLICE_BYTES + 1)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if size <= SLICE_BYTES + 1:
            _powers[int(base)] = known
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hashes of the lower-cased words of a slice, in order."""
    letters = WORD_BYTES[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters != 0
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] |= inside[1:-1][edges]
    ends[edges - 1] |= inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters * powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of so many consecutive words."""
    count = max(len(words) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for k in range(size):
        hashes = hashes * BASE + words[k:k + count]
    return mix(hashes)
