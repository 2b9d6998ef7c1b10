"""Near-duplicate documents by MinHash signatures.

A document is the set of its distinct word shingles.  200 minimum hashes of it,
taken in fives, give 40 keys: at a Jaccard similarity of 0.8 two documents share
none of them with a probability of 1e-7.

Documents under one key are mostly alike, but in large groups of altered copies
many pairs are just not similar enough.  There the last bits of 1,024 minimum
hashes are compared first.  They differ in half of the places in which the
hashes do, so they rule out nearly all pairs of a similarity below 0.7, and one of
0.8 with a probability below 3e-7.  All other pairs are confirmed on their full
shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import linked_groups
from pricelens.llm.words import OBJECT_BYTES, mix, separators, shingle_hashes, slices, word_hashes
from pricelens.session import store_working_copy

WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
KEYS, KEY_VALUES, BITS = 40, 5, 1024
SHINGLES_AT_ONCE = 256
_SEEDS = np.random.default_rng(11).integers(1, 1 << 32, (BITS, 1), dtype=np.uint32) | np.uint32(1)
_KEY_FACTORS = np.random.default_rng(12).integers(1, 1 << 63, KEYS * KEY_VALUES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, first = word_hashes(texts, WHITE_SPACE)
    shingles = shingle_hashes(words, size)
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= size:
            yield np.unique(shingles[start:end - size + 1])
        else:
            yield shingle_hashes(words[start:end], end - start) if end > start else words[:0]


def _least_hashes(shingles: np.ndarray, count: int) -> np.ndarray:
    """The minimum of each of ``count`` hash functions over a set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = np.full(count, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(values), SHINGLES_AT_ONCE):
        np.minimum(least, (values[None, at:at + SHINGLES_AT_ONCE] * _SEEDS[:count]).min(axis=1), out=least)
    return mix(least.astype(np.uint64))


def _keys(shingles: np.ndarray) -> np.ndarray:
    """One hash for each run of KEY_VALUES minimum hashes."""
    least = _least_hashes(shingles, KEYS * KEY_VALUES) * _KEY_FACTORS
    return mix(least.reshape(KEYS, KEY_VALUES).sum(axis=1)).view(np.int64)


def _bits(shingles: np.ndarray) -> np.ndarray:
    """The last bits of BITS minimum hashes, packed into 64-bit integers."""
    return np.packbits((_least_hashes(shingles, BITS) & np.uint64(1)).astype(bool)).view(np.int64)


def _can_be_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether the bits of two sets allow the similarity."""
    differing = (1 - percent / 100) / 2
    most = math.floor(BITS * differing + 5.45 * math.sqrt(BITS * differing * (1 - differing)))
    counts = [F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(BITS // 64)]
    return sum(counts[1:], counts[0]) <= most


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_hash, keys) of each row with a doc_id and text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", OBJECT_BYTES):
                counts, hashes, keys = [], [], []
                for shingles in shingle_sets(part.column("text"), size):
                    counts.append(len(shingles))
                    hashes.append(b"".join(f(shingles).tobytes() for f in (np.sum, np.bitwise_xor.reduce)))
                    keys.append(_keys(shingles) if len(shingles) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hashes, pa.binary()),
                     pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_hash", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_hash binary, keys array<long>")


def _full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(id, shingles) of the documents whose ids a table lists; the shingle hashes are one binary value."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", OBJECT_BYTES):
                found = [s.tobytes() for s in shingle_sets(part.column("text"), size)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.binary())], ["id", "shingles"])

    return (docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi")
            .mapInArrow(rows, "id long, shingles binary"))


def _set_bits(sets: DataFrame) -> DataFrame:
    """(id, traits): the bits of each full set that is not empty."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [_bits(np.frombuffer(x.as_buffer(), np.uint64)) for x in batch.column("shingles")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits, pa.list_(pa.int64()))], ["id", "traits"])

    return sets.filter(F.length("shingles") > 0).mapInArrow(rows, "id long, traits array<long>")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = store_working_copy(pairs, "near-pairs")
    needed = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    full = store_working_copy(_full_sets(docs, needed, size), "shingle-sets")
    return (pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(full.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .mapInArrow(similar, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share ``percent`` or more of their word shingles.

    Words are runs without white space; A-Z counts as a-z.  A text with fewer
    than ``size`` words is one shingle; a null or empty one, or one without
    words, links with nothing.  ``docs`` needs doc_id and text; other columns
    are ignored.  doc_id should be unique: rows that repeat one count as
    copies of a single document, and rows without one are returned alone.

    Returns (doc_id, n_shingles, component_id, kept), one row for each row of
    ``docs``: the size of the set, the smallest doc_id reachable over links
    and whether that is the document itself.

    Equal sets are linked first and compared once.
    """
    rows = store_working_copy(signatures(docs, size), "signatures")
    known = rows.filter("n_shingles > 0 and doc_id is not null")
    sets = store_working_copy(
        known.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("id"), F.min("keys").alias("keys")), "distinct-sets")
    groups = linked_groups(
        sets.select("id", F.col("n_shingles").cast("int").alias("size"), F.explode("keys").alias("key")),
        lambda pairs: _confirmed(pairs, docs, size, percent), percent,
        traits=lambda ids: _set_bits(_full_sets(docs, ids, size)), can_link=lambda a, b: _can_be_similar(a, b, percent))
    classes = (sets.join(groups, "id", "left")
               .select("set_hash", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    joined = rows.drop("keys").join(classes, ["set_hash", "n_shingles"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
