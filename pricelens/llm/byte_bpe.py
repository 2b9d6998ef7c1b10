"""Byte-level BPE encoding and decoding, with long texts encoded in parallel.

A long text is cut into chunks that overlap.  Each chunk is split into
pre-tokens by itself, so its first ones may be wrong.  How the split goes on
depends only on the text that follows, though: from the first position in the
overlap where both neighbours begin a pre-token, they agree.  The text is cut
there, and the pieces are encoded independently.  It is never cut after white
space: how a run of white space is split depends on whether a word follows.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.words import OBJECT_BYTES, slices

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 2_048
LOOKAHEAD = 3               # characters after which a pre-token's end is certain
LONG_SPACE = regex.compile(r"\s{2000}")


class Codec:
    """Encodes and decodes with a rank file's vocabulary."""

    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        make = lambda pattern: tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.split = regex.compile(PATTERN)
        self.texts, self.single = make(PATTERN), make(r"[\s\S]+")

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if len(text) > 2000 and LONG_SPACE.search(text):
            # The library's own splitter overflows on very long white space.
            found = [self.single.encode_to_numpy(part, disallowed_special=()) for part in self.split.findall(text)]
            return np.concatenate(found).astype("<u4").tobytes()
        return self.texts.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return self.texts.decode_bytes(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=1)
def _codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def _ranks(df: DataFrame, path: str) -> Broadcast:
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _encode_column(ranks: Broadcast, column: str) -> Callable:
    """A task that replaces the text column by the ids of each text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for part in slices(batch, column, OBJECT_BYTES):
                ids = [codec.encode(text or "") for text in part.column(column).to_pylist()]
                rest = [name for name in part.schema.names if name != column]
                yield pa.RecordBatch.from_arrays([*map(part.column, rest), pa.array(ids, pa.binary())], [*rest, "ids"])
    return rows


def _chunks(chunk: int, overlap: int) -> Callable:
    """A task that cuts texts into chunks and finds the pre-tokens in their overlaps."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                out = [{"key": key, "start": at, "length": len(text), "chunk": text[at:at + chunk + overlap]}
                       for at in range(0, len(text), chunk)]
                for i in range(0, len(out), 64):
                    yield pa.RecordBatch.from_pylist(out[i:i + 64], pa.schema(
                        [("key", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("chunk", pa.string())]))
    return rows


def _boundaries(chunk: int, overlap: int) -> Callable:
    """A task that adds where pre-tokens begin in a chunk's first and last overlap, but not after white space."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(PATTERN)
        for batch in batches:
            heads, tails = [], []
            for row in batch.to_pylist():
                text, start = row["chunk"], row["start"]
                certain = len(text) - (LOOKAHEAD if start + len(text) < row["length"] else 0)
                begins = [m.start() for m in split.finditer(text) if m.start() <= certain and not text[max(m.start() - 1, 0):m.start()].isspace()]
                heads.append([start + at for at in begins if at <= overlap])
                tails.append([start + at for at in begins if at >= chunk])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
                [*batch.schema.names, "head", "tail"])
    return rows


def _encode_long(texts: DataFrame, ranks: Broadcast, chunk: int, overlap: int) -> DataFrame:
    """(key, ids) of each (key, text), encoded piece by piece."""
    shape = "key string, start long, length long, chunk string"
    marked = (texts.mapInArrow(_chunks(chunk, overlap), shape).repartition("key", "start")
              .mapInArrow(_boundaries(chunk, overlap), shape + ", head array<long>, tail array<long>"))
    order = Window.partitionBy("key").orderBy("start")
    cut = F.array_min(F.array_intersect("tail", F.lead("head").over(order)))
    pieces = (marked.withColumn("end", F.when(F.col("start") + chunk >= F.col("length"), F.col("length")).otherwise(cut))
              .withColumn("begin", F.when(F.col("start") == 0, F.lit(0)).otherwise(F.lag("end").over(order)))
              .select("key", "start", "begin", "end", "chunk"))
    piece = F.expr("substring(chunk, int(begin - start) + 1, int(end - begin))")
    encoded = (pieces.select("key", "start", (F.col("begin").isNull() | F.col("end").isNull()).alias("uncut"),
                             piece.alias("piece"))
               .mapInArrow(_encode_column(ranks, "piece"), "key string, start long, uncut boolean, ids binary"))
    joined = encoded.groupBy("key").agg(F.max("uncut").alias("uncut"), F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("parts"))
    whole = (texts.join(joined.filter("uncut").select("key"), "key", "left_semi").select("key", "text")
             .mapInArrow(_encode_column(ranks, "text"), "key string, ids binary"))
    return (joined.filter("not uncut")
            .select("key", F.expr("aggregate(parts.ids, X'', (all, part) -> concat(all, part))").alias("ids"))
            .union(whole))


def encode(docs: DataFrame, rank_file: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every whole text, as little-endian unsigned 32-bit integers.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns
    (doc_id, ids), one row for each row; a null or empty text has no ids.
    Special tokens do not exist: their names are ordinary text.

    Texts longer than ``chunk`` characters are encoded in parallel pieces,
    equal ones once.  A text in which some overlap holds no common pre-token
    boundary, such as one endless word or white space, is encoded whole.
    """
    ranks = _ranks(docs, rank_file)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.char_length("text") > chunk, F.lit(False))
    short = docs.filter(~is_long).mapInArrow(_encode_column(ranks, "text"), "doc_id long, ids binary")
    long = docs.filter(is_long).withColumn("key", F.sha2("text", 256))
    done = _encode_long(long.select("key", "text").dropDuplicates(["key"]), ranks, chunk, overlap)
    return short.union(long.select("doc_id", "key").join(done, "key").select("doc_id", "ids"))


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for.

    Bytes, not text: the ids of part of a text may end inside a character.
    """
    ranks = _ranks(encoded, rank_file)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for part in slices(batch, "ids", OBJECT_BYTES):
                found = [codec.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(found, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(rows, "doc_id long, ids binary, decoded binary")
