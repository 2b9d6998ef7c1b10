"""Token ids in files of independently compressed frames, with random access.

A file is a sequence of zstandard frames, each holding the ids of some whole
documents as little-endian unsigned 32-bit integers, and then a seek table in
the layout of the public zstd seekable format: a skippable frame that lists
the compressed size, the raw size and a checksum (the low 32 bits of XXH64) of
every frame.  A plain zstd tool can decompress the file; a reader that wants
one document reads the table and one frame.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm.words import slices
from pricelens.session import store_working_copy

FRAME_BYTES = 1 << 20           # raw bytes after which a frame is closed
CACHED_WORDS = 1_000_000        # about 150 MB in each Python worker
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80                # flag of the seek table: entries hold checksums

INDEX = "file string, row long, doc_id long, frame int, at long, n_tokens long"

# What the byte-level pre-tokeniser takes as white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
LONG_SPACE = f"[{SPACE}] [{SPACE}]"


class WordTokenizer:
    """Encodes texts by way of their distinct words.

    A byte-level pre-tokeniser never joins what a space separates, so a text's
    ids are those of its pieces, each a word with the space before it.  Each
    distinct piece is encoded once.  Texts that hold an added token, such as an
    end-of-text mark, are encoded whole, since only the tokenizer finds those.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")        # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers; those of all new pieces come from one call."""
        new = [piece for piece in dict.fromkeys(pieces) if piece not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = list(dict.fromkeys(pieces))
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[piece] = struct.pack(f"<{len(found.ids)}I", *found.ids)
        return [self.known[piece] for piece in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids begin, with the end as last entry."""
        texts = texts.fill_null("")
        pieces = pc.split_pattern(texts, " ")
        offsets, flat = pieces.offsets.to_numpy(), pieces.flatten()
        first = np.zeros(len(flat), bool)                  # pieces without a space before them
        first[offsets[:-1] - offsets[0]] = True
        # Longer white space is divided differently: those texts are cut exactly.
        odd = np.flatnonzero(pc.match_substring_regex(texts, LONG_SPACE).to_numpy(zero_copy_only=False))
        words = flat.dictionary_encode()
        codes = words.indices.to_numpy() * 2 + first
        used, codes = np.unique(codes, return_inverse=True)
        names = words.dictionary.to_pylist()
        table = self._ids([names[c // 2] if c % 2 else " " + names[c // 2] for c in used.tolist()])
        sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
        starts = np.cumsum(sizes) - sizes
        values = np.frombuffer(b"".join(table), "<u4")
        many = sizes[codes]
        ends = np.cumsum(many)
        ids = values[np.repeat(starts[codes] - (ends - many), many) + np.arange(many.sum())]
        bounds = np.concatenate([[0], ends])[offsets - offsets[0]]
        marked = np.zeros(len(texts), bool)
        for content in self.added:
            marked |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
        if len(odd) or marked.any():
            rows = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            for i in odd.tolist():
                rows[i] = np.frombuffer(b"".join(self._ids(PIECES.findall(texts[i].as_py()))), "<u4")
            for i in np.flatnonzero(marked).tolist():
                rows[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4")
            ids, bounds = np.concatenate(rows), np.cumsum([0, *map(len, rows)])
        return ids, bounds


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


class FrameWriter:
    """Writes frames and their seek table; the file appears under its name when complete."""

    def __init__(self, uri: str) -> None:
        self.files, self.path = pa.fs.FileSystem.from_uri(uri)
        task = TaskContext.get()
        self.draft = f"{self.path}.{task.taskAttemptId() if task else os.getpid()}.part"
        self.out = self.files.open_output_stream(self.draft)
        self.entries: list[tuple[int, int, int]] = []
        self.compressor = zstandard.ZstdCompressor(level=1)

    def add(self, raw: bytes) -> None:
        packed = self.compressor.compress(raw)
        self.out.write(packed)
        self.entries.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))

    def close(self) -> None:
        table = b"".join(struct.pack("<III", *entry) for entry in self.entries)
        table += struct.pack("<IBI", len(self.entries), CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        self.files.move(self.draft, self.path)


class FrameReader:
    """Reads single frames of a file and checks their checksums."""

    def __init__(self, uri: str) -> None:
        files, path = pa.fs.FileSystem.from_uri(uri)
        self.file = files.open_input_file(path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        self.entries = list(struct.iter_unpack("<III", self.file.read_at(12 * count, size - 9 - 12 * count)))
        self.starts = np.cumsum([0, *(entry[0] for entry in self.entries)]).tolist()

    def frame(self, i: int) -> bytes:
        packed, size, checksum = self.entries[i]
        raw = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, self.starts[i]), max_output_size=size)
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} is damaged")
        return raw


def _write(folder: str, definition: Broadcast, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():06d}.zst"
        encode, writer, open_ids, held, row = _tokenizer(definition.value).encode, None, [], 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                writer = writer or FrameWriter(f"{folder}/{name}")
                ids, bounds = encode(part.column("text"))
                frames, places, counts = [], [], []
                for start, end in zip(bounds[:-1], bounds[1:]):
                    frames.append(len(writer.entries))
                    places.append(held // 4)
                    counts.append(end - start + 1)
                    open_ids += [ids[start:end].tobytes(), struct.pack("<I", end_id)]
                    held += 4 * int(counts[-1])
                    if held >= FRAME_BYTES:
                        writer.add(b"".join(open_ids))
                        open_ids, held = [], 0
                n = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * n), pa.array(range(row, row + n), pa.int64()), part.column("doc_id"),
                     pa.array(frames, pa.int32()), pa.array(places, pa.int64()), pa.array(counts, pa.int64())],
                    ["file", "row", "doc_id", "frame", "at", "n_tokens"])
                row += n
        if writer:
            if held:
                writer.add(b"".join(open_ids))
            writer.close()
    return rows


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Encode every text and write the ids to files in ascending order of doc_id.

    ``docs`` needs doc_id and text; other columns are ignored.  A null text is
    empty; rows without doc_id come first and rows that share one stand
    together.  ``end_id`` is appended to each document.  ``folder`` is a URI
    that all executors can write to and pyarrow can open.

    Returns the index, one row for each document: file name, row within the
    file, doc_id, frame, position of its first id in the frame and number of
    ids.  An empty table gives an empty index and no files.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return store_working_copy(ordered.mapInArrow(_write(folder, definition, end_id), INDEX), "token-index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document of the index, from the files.

    ``start`` counts the ids of all documents before it, over all files in
    order; ``ids`` holds little-endian unsigned 32-bit integers.  Only the
    frames of documents that are in ``index`` are decompressed.
    """
    sizes = index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    files = sizes.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = place = reader = None
        ahead = 0
        for batch in batches:
            for part in [batch.slice(i, 500) for i in range(0, batch.num_rows, 500)]:
                starts, found = [], []
                for row in part.to_pylist():
                    if row["file"] != name:
                        name, place, ahead = row["file"], None, row["before"]
                        reader = FrameReader(f"{folder}/{name}")
                    if row["frame"] != place:
                        place, raw = row["frame"], reader.frame(row["frame"])
                    starts.append(ahead)
                    ahead += row["n_tokens"]
                    found.append(raw[4 * row["at"]:4 * (row["at"] + row["n_tokens"])])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(starts, pa.int64()), part.column("n_tokens"),
                     pa.array(found, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return (index.join(F.broadcast(files), "file").repartition("file").sortWithinPartitions("file", "row")
            .mapInArrow(rows, "doc_id long, start long, n_tokens long, ids binary"))
