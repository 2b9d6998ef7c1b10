"""Vectorised word hashes for whole Arrow columns of text.

Words are found on the UTF-8 bytes, so a separator set is a set of ASCII
bytes and every non-ASCII character belongs to a word.  A-Z counts as a-z.
Equal words have equal 64-bit hashes; different words collide with a
probability of about 2^-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 20          # bytes hashed at once; a longer word is still hashed whole
BATCH_BYTES = 8 << 20      # texts handled at once, unless one text alone is longer
OBJECT_BYTES = 1 << 20     # the same for steps that make Python objects of each text, which take many times its room

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags from inclusive ranges of byte values."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low:high + 1] = True
    return flags


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2^64, up to ``length``."""
    if len(_powers[0]) < length:
        for i, base in enumerate((_MULTIPLIER, _INVERSE)):
            table = np.full(length, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def slices(batch: pa.RecordBatch, column: str, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0)
    group = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def word_hashes(texts: pa.Array, is_separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the first word's index of each text.

    The second array has one entry more than there are texts; text ``i`` has
    the words ``first[i]:first[i + 1]``.  A null text has no words.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    begins = np.zeros(len(data) + 1, bool)      # a text begins here
    begins[offsets] = True
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = at + SEGMENT
        while end < len(data) and not is_separator[data[end]] and not begins[end]:
            end += 1
        part = data[at:end]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~is_separator[part]
        edge = np.ones(len(part) + 1, bool)
        edge[:len(part)] = begins[at:at + len(part)]
        first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        last = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        powers, inverse = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * powers[:len(part)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * inverse[first]))
        starts.append(first + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by the run's first word."""
    count = max(len(words) - size + 1, 0)
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(_MULTIPLIER) + words[i:i + count])
    return out
