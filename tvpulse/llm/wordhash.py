"""Words and word shingles of whole Arrow text columns, hashed with numpy.

A word is a run of bytes other than space and the control characters 9 to 13.
UTF-8 never uses those bytes inside a longer character, so cutting the bytes
cuts the text. Every function works on one slice of a column at a time, which
keeps memory bounded by the slice and not by the column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 4 << 20
LONG_WORD = 48

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every output bit depends on all."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: Keeps the first 0 to 8 bytes of a little-endian 64-bit value.
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)


@dataclass
class Words:
    """Words of consecutive texts: byte ranges, hashes and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # len(texts) + 1 positions into starts

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``slice_bytes``; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(bounds, bounds[row] + slice_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, raw[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find the words of consecutive texts; ``lower`` folds A-Z to a-z."""
    if lower:
        data = _LOWER[data]
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none, none, np.zeros(len(offsets), dtype=np.int64))
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def merged(a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Sorted distinct positions up to ``limit`` that are in ``a`` or ``b``."""
    held = np.zeros(limit + 1, dtype=bool)
    held[a] = True
    held[b] = True
    return np.flatnonzero(held)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; equal bytes give equal hashes everywhere."""
    sizes = ends - starts
    out = sizes.astype(np.uint64) * _ODD
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[: len(data)] = data
    eights = np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), shape=(len(data) + 1,), strides=(1,))
    live, at, left = slice(None), starts, sizes
    for _ in range(LONG_WORD // 8):
        out[live] = mix((out[live] ^ (eights[at] & _MASKS[np.minimum(left, 8)])) * _ODD)
        more = np.flatnonzero(left > 8)
        if not len(more):
            return out
        live = more if isinstance(live, slice) else live[more]
        at, left = at[more] + 8, left[more] - 8
    for i in live:
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
    return out


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the first run of each text.

    A text with fewer words has one run, its whole sequence; one without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(begin[-1]) - begin[text] + first[text]
    length = np.minimum(counts, width)[text]
    out = length.astype(np.uint64)
    for k in range(width):
        live = slice(None) if k == 0 else length > k
        out[live] = mix(out[live] * _ODD + words[at[live] + k])
    return out, begin


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, for long runs: each step joins two shorter runs."""
    if len(words) < width:
        return words[:0]
    out, have = words, 1
    while have < width:
        step = min(have, width - have)
        out = mix(out[:-step] * _ODD + out[step:])
        have += step
    return out
