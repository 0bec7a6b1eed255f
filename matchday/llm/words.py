"""Words of many texts at once, as 64-bit hashes, and fixed-size sets of such hashes.

Texts come as UTF-8 bytes.  A word is a run of bytes that are not gaps; equal
words have equal hashes everywhere, so hashes from different tasks can be joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
BLOCK_BYTES = 1 << 20
MIN_BITS, MAX_BITS = 15, 28  # a set takes 4 KB to 32 MB
BUCKET_BITS = 1 << 15  # what one value of bitmap_construct_agg covers

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_VALUES = np.random.default_rng(42).integers(1, 1 << 63, 256, np.uint64)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values lie in the given inclusive ranges."""
    found = np.zeros(256, bool)
    for first, last in ranges:
        found[first : last + 1] = True
    return found


def _powers(base: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)]))


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES), _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every bit depending on all others."""
    with np.errstate(over="ignore"):
        hashes = (hashes ^ hashes >> np.uint64(32)) * _MIX
        return (hashes ^ hashes >> np.uint64(29)) * _MIX


def followed_by(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of sequences, each one word longer than before."""
    with np.errstate(over="ignore"):
        return mixed(hashes * np.uint64(_BASE) + following)


@dataclass
class Words:
    """The words of consecutive texts: hash, first byte, byte past the end, and number of the text."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray


def word_edges(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes and bytes past the end of all words of the texts ``data[bounds[i]:bounds[i + 1]]``."""
    inside = ~gaps[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.concatenate([[False], inside[:-1]])))
    return starts, np.flatnonzero(inside & (first[1:] | ~np.concatenate([inside[1:], [False]]))) + 1


def count_words(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """The number of words of each text."""
    return np.diff(np.searchsorted(word_edges(data, bounds, gaps)[0], bounds))


def find_words(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray, lower: bool) -> Words:
    """All words of the texts ``data[bounds[i]:bounds[i + 1]]``; ``lower`` takes A-Z as a-z."""
    starts, ends = word_edges(data, bounds, gaps)
    values = _LOWER_VALUES if lower else _VALUES
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    with np.errstate(over="ignore"):
        while done < len(starts):  # prefix sums over a bounded block of bytes
            upto = max(done + 1, int(np.searchsorted(ends, starts[done] + BLOCK_BYTES, side="right")))
            origin, size = starts[done], int(ends[upto - 1] - starts[done])
            up, down = (_UP, _DOWN) if size <= BLOCK_BYTES else (_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(values[data[origin : origin + size]] * up[:size])])
            a, b = starts[done:upto] - origin, ends[done:upto] - origin
            hashes[done:upto] = (sums[b] - sums[a]) * down[a]
            done = upto
    return Words(data, mixed(hashes), starts, ends, np.searchsorted(bounds, starts, side="right") - 1)


def _column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_binary(texts.type) else np.int32)
    bounds = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of batches whose binary ``column`` holds a few MB, with its bytes and the bounds of its values (null: empty)."""
    for batch in batches:
        data, bounds = _column_bytes(batch.column(column))
        start = 0
        while start < len(batch):
            past = max(start + 1, int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(start, past - start), data[bounds[start] : bounds[past]], bounds[start : past + 1] - bounds[start]
            start = past


@dataclass
class HashSet:
    """A fixed-size set of hashes: never misses a member, rarely takes another hash for one."""

    bits: np.ndarray
    width: int

    def __contains__(self, key: int) -> bool:
        return bool(self.holds(np.array([key], np.uint64))[0])

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - self.width)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


def hash_set(keys: DataFrame, column: str) -> HashSet:
    """The set of the values of a bigint column, at most 32 MB whatever their number.

    Spark builds the bitmap; only its parts come to the driver.  Up to a million
    keys, one other hash in 256 is taken for a member, beyond that more and more.
    So the set may only be used to skip work, never to decide.
    """
    width = min(MAX_BITS, max(MIN_BITS, (256 * keys.count()).bit_length()))
    place: Column = F.shiftrightunsigned(column, 64 - width) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((1 << width) // 8, np.uint8)
    for part in parts.toLocalIterator():
        start = (part["bucket"] - 1) * BUCKET_BITS // 8
        bits[start : start + BUCKET_BITS // 8] = np.frombuffer(part["bits"], np.uint8)
    return HashSet(bits, width)
