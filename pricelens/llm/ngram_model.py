"""Scoring of texts with an n-gram model in compact, memory-mapped levels.

The model is a tree.  The first level holds all words; each deeper level holds
the words that follow the sequences of the level before.  A level is coded as
Elias and Fano did: the high parts, written in unary, are monotone pointers from
each context to its successors; the low parts are the sorted numbers of the
successors.  A word is found by a search among the successors of its context.

Counts of a sequence are smoothed with the level below it, as in a hierarchical
Dirichlet model, p(w | h) = (c(h, w) + s * p(w | shorter h)) / (c(h) + s), and
stored in steps of a 4096th of a power of ten.

Levels are built and stored in segments by many tasks, and a task that scores
texts maps one segment at a time, so memory does not grow with the model.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import separators, slices, word_hashes
from pricelens.session import fresh_folder, store_working_copy

SPACE = separators((0x20, 0x20), (0x09, 0x0D))
END = np.uint64(0x5DEECE66D1234567)     # stands for the end of a text, and for what precedes its first word
STEPS = 4096                            # steps of a stored probability for each power of ten
SEGMENT_BYTES = 32 << 20                # text that adds to one segment of a level
HOT = 1 << 20                           # contexts that occur more often are dealt over all segments
STRENGTH = 300.0                        # weight s of the shorter context, in occurrences
PROBABILITIES = 10.0 ** (np.arange(1 << 16) / -STEPS)       # by their stored number


def _open(uri: str) -> pa.Buffer:
    """The bytes of a file, mapped into memory where the file system allows it."""
    files, path = fs.FileSystem.from_uri(uri)
    if files.type_name == "local":
        files = fs.LocalFileSystem(use_mmap=True)
    with files.open_input_file(path) as file:
        return file.read_buffer()


def _store(uri: str, arrays: list[np.ndarray]) -> None:
    """Write arrays one after the other, each from a place that is a multiple of eight."""
    files, path = fs.FileSystem.from_uri(uri)
    with files.open_output_stream(path) as out:
        for array in arrays:
            out.write(array.tobytes())
            out.write(bytes(-array.nbytes % 8))


def _load(buffer: pa.Buffer, parts: list[tuple[str, int]]) -> list[np.ndarray]:
    found, at = [], 0
    for kind, count in parts:
        found.append(np.frombuffer(buffer, kind, count, at))
        at += -(-found[-1].nbytes // 8) * 8
    return found


def _pack(values: np.ndarray) -> bytes:
    """Compress whole numbers; their high bytes, mostly zero, are kept together."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sums of their counts (1 each by default)."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.diff(np.r_[first, len(keys)]) if counts is None else np.add.reduceat(counts, first)


def _runs(segments: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """One row (segment, keys, counts) for each segment, with the packed counts of its keys."""
    order = np.argsort(segments, kind="stable")
    cuts = np.flatnonzero(np.diff(segments[order])) + 1
    rows = []
    for part in np.split(order, cuts) if len(order) else []:
        distinct, counts = _counted(keys[part])
        rows.append((int(segments[part[0]]), _pack(np.diff(distinct, prepend=distinct.dtype.type(0))), _pack(counts)))
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in
                                       enumerate((pa.int64(), pa.binary(), pa.binary()))], ["segment", "keys", "counts"])


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.cumsum(_unpack(run), dtype=np.uint64) for run in table.column("keys").to_pylist()]
    return _counted(np.concatenate(keys), np.concatenate([_unpack(run).astype(np.int64) for run in table.column("counts").to_pylist()]))


def _quantised(probabilities: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-STEPS * np.log10(probabilities)), 0, 65535).astype("<u2")


def _select(bits: np.ndarray, before: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The place of the set bit that ``rank`` others precede; ``before`` counts those before each 64 bits."""
    word = np.searchsorted(before, rank, side="right") - 1
    left, open_bits = rank - before[word], bits[word]
    place = word * 64
    for width in (32, 16, 8, 4, 2, 1):
        low = open_bits & np.uint64((1 << width) - 1)
        count = np.bitwise_count(low)
        beyond = left >= count
        left = left - count * beyond
        place += width * beyond
        open_bits = np.where(beyond, open_bits >> np.uint64(width), low)
    return place


class Successors:
    """The coded successors of the contexts 0, 1, 2 and so on, with their probabilities."""

    def __init__(self, buffer: pa.Buffer) -> None:
        size, contexts, self.width = np.frombuffer(buffer, "<i8", 3).tolist()
        blocks = -(-(size + contexts) // 64)
        _, self.bits, self.before, low, self.shares, self.rest = _load(buffer, [
            ("<i8", 3), ("<u8", blocks), ("<i8", blocks), ("u1", size * self.width + 8), ("<u2", size), ("<u2", contexts)])
        # Each number takes as few whole bytes as all of them need, so they are read at odd places.
        self.low = np.ndarray(size, "<u8", low, 0, self.width)

    @staticmethod
    def encode(contexts: np.ndarray, words: np.ndarray, shares: np.ndarray, rest: np.ndarray, n_words: int) -> list[np.ndarray]:
        """Arrays for a file, from successors sorted by context and word."""
        width = -(-max(1, (n_words - 1).bit_length()) // 8)
        ends = np.cumsum(np.bincount(contexts, minlength=len(rest))) + np.arange(len(rest))
        marks = np.zeros(-(-(len(words) + len(rest)) // 64) * 64, np.uint8)
        marks[ends] = 1
        before = np.cumsum(marks.reshape(-1, 64).sum(axis=1, dtype=np.int64))
        low = words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        return [np.array([len(words), len(rest), width], "<i8"), np.packbits(marks, bitorder="little").view("<u8"),
                np.r_[0, before[:-1]].astype("<i8"), np.append(low.ravel(), np.zeros(8, np.uint8)), _quantised(shares), _quantised(rest)]

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The place of each word among all successors, -1 if it never follows its context."""
        end = _select(self.bits, self.before, contexts) - contexts
        low = np.where(contexts > 0, _select(self.bits, self.before, np.maximum(contexts - 1, 0)) - contexts + 1, 0)
        high, mask = end.copy(), np.uint64((1 << 8 * self.width) - 1)
        words = words.astype(np.uint64)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            less = (self.low[middle] & mask) < words[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
            open_ = open_[low[open_] < high[open_]]
        here = np.flatnonzero(low < end)
        here = here[(self.low[low[here]] & mask) == words[here]]
        found = np.full(len(words), -1)
        found[here] = low[here]
        return found


@dataclass
class Level:
    """Where the segments of a level are.  Contexts are dealt by number, hot ones by their successors."""

    n_contexts: int
    n_words: int
    segments: int
    hot: np.ndarray
    hot_counts: np.ndarray
    files: dict[int, str] = field(default_factory=dict)
    starts: np.ndarray | None = None        # successors in all earlier segments

    def first(self, segment):
        return -(-segment * self.n_contexts // self.segments)

    def places(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The segment of each context and word, and the number of the context there."""
        segment = contexts * self.segments // max(self.n_contexts, 1)
        local = contexts - self.first(segment)
        if len(self.hot):
            rank = np.minimum(np.searchsorted(self.hot, contexts), len(self.hot) - 1)
            hot = np.flatnonzero(self.hot[rank] == contexts)
            segment[hot] = words[hot] * self.segments // self.n_words
            local[hot] = self.first(segment[hot] + 1) - self.first(segment[hot]) + rank[hot]
        return segment, local

    def look_up(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each context and word: its place in the level or -1, its share, and the weight of shorter contexts."""
        place, share, rest = np.full(len(words), -1), np.zeros(len(words)), np.ones(len(words))
        # An unknown word follows nothing, but its context still has a weight; any segment holds that.
        segment, local = self.places(contexts, np.maximum(words, 0))
        order = np.argsort(segment * (self.first(1) + len(self.hot) + 1) + local)        # neighbours are read together
        for part in np.split(order, np.flatnonzero(np.diff(segment[order])) + 1) if len(order) else []:
            name = self.files.get(int(segment[part[0]]))
            if name:
                level = Successors(_open(name))
                found = level.find(local[part], np.where(words[part] < 0, self.n_words, words[part]))
                rest[part] = PROBABILITIES[level.rest[local[part]]]
                known = found >= 0
                share[part[known]] = PROBABILITIES[level.shares[found[known]]]
                place[part[known]] = found[known] + self.starts[segment[part[0]]]
        return place, share, rest


@dataclass
class Model:
    """The words of the training texts and the levels above them."""

    segments: int
    n_tokens: int
    n_words: int
    files: dict[int, str]
    starts: np.ndarray
    levels: list[Level]
    end: int = 0

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1 if unknown) and count of each word."""
        distinct, inverse = np.unique(hashes, return_inverse=True)
        numbers, counts = np.full(len(distinct), -1), np.zeros(len(distinct), np.int64)
        cuts = np.searchsorted(_word_segment(distinct, self.segments), np.arange(self.segments + 1))
        for segment, name in self.files.items():
            part = slice(cuts[segment], cuts[segment + 1])
            if part.start < part.stop:
                buffer = _open(name)
                known, stored = np.frombuffer(buffer, "<u8").reshape(2, -1)
                at = np.minimum(np.searchsorted(known, distinct[part]), len(known) - 1)
                same = known[at] == distinct[part]
                numbers[part] = np.where(same, at + self.starts[segment], -1)
                counts[part] = np.where(same, stored[at].astype(np.int64), 0)
        return numbers[inverse], counts[inverse]

    def contexts(self, texts: pa.Array) -> Iterator[tuple]:
        """Per level: its contexts' numbers (-1: none), the words, and where each text begins among them."""
        hashes, first = _tokens(texts)
        numbers, counts = self.words(hashes)
        yield numbers, counts, first
        starts = np.zeros(len(numbers), bool)
        starts[first[:-1]] = True
        before = np.where(starts, self.end, np.roll(numbers, 1))
        for level in self.levels:
            known = np.flatnonzero(before >= 0)
            place, share, rest = level.look_up(before[known], numbers[known])
            yield known, share, rest
            reached = np.full(len(numbers), -1)
            reached[known] = place
            before = np.where(starts, -1, np.roll(reached, 1))
        yield before, numbers


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text followed by its end, and where each text begins."""
    words, first = word_hashes(texts, SPACE)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def _word_segment(hashes: np.ndarray, segments: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def _stored_segments(runs: DataFrame, write) -> list:
    """Write each segment in a task of its own; return (segment, name, size, tokens, hot, hot_counts) rows."""
    shape = "segment long, name string, size long, tokens long, hot array<long>, hot_counts array<long>"

    def group(table: pa.Table) -> pa.Table:
        segment = table.column("segment")[0].as_py()
        name, counts, hot = write(segment, *_merged(table))
        return pa.table({"segment": [segment], "name": [name], "size": [len(counts)], "tokens": [int(counts.sum())],
                         "hot": pa.array([hot], pa.list_(pa.int64())), "hot_counts": pa.array([counts[hot]], pa.list_(pa.int64()))})

    return store_working_copy(runs.groupBy("segment").applyInArrow(group, shape), "model-segments").orderBy("segment").collect()


def _summary(rows: list, segments: int) -> tuple[dict[int, str], np.ndarray, np.ndarray, np.ndarray]:
    """Files by segment, the successors before each segment, and hot entries with their counts."""
    sizes = np.zeros(segments, np.int64)
    for row in rows:
        sizes[row["segment"]] = row["size"]
    starts = np.cumsum(sizes) - sizes
    hot = [np.array(row["hot"], np.int64) + starts[row["segment"]] for row in rows]
    counts = [np.array(row["hot_counts"], np.int64) for row in rows]
    none = [np.zeros(0, np.int64)]
    return {row["segment"]: row["name"] for row in rows}, starts, np.concatenate(hot + none), np.concatenate(counts + none)


def train(docs: DataFrame, order: int = 3, strength: float = STRENGTH, segment_bytes: int = SEGMENT_BYTES, hot: int = HOT) -> Model:
    """Count the words of all texts and what follows each sequence of up to ``order`` - 1 of them.

    ``docs`` needs text; null counts as empty.  Words are divided by white space
    and A-Z equals a-z.  Each text ends with a token of its own.  The files lie
    under the session's storage root.
    """
    texts = docs.select("text")
    folder = fresh_folder(docs.sparkSession, "ngram-model")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = -(-size // segment_bytes) or 1
    shape = "segment long, keys binary, counts binary"

    def word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, _ = _tokens(part.column("text"))
                yield _runs(_word_segment(hashes, segments), hashes)

    def write_words(segment: int, hashes: np.ndarray, counts: np.ndarray) -> tuple:
        name = f"{folder}/words-{segment}-{uuid.uuid4().hex}"
        _store(name, [hashes.astype("<u8"), counts.astype("<u8")])
        return name, counts, np.flatnonzero(counts > hot)

    rows = _stored_segments(texts.mapInArrow(word_runs, shape), write_words)
    files, starts, hot_contexts, hot_counts = _summary(rows, segments)
    n_words = sum(row["size"] for row in rows)
    model = Model(segments, sum(row["tokens"] for row in rows), n_words, files, starts, [])
    model.end = int(model.words(np.array([END]))[0][0])
    n_contexts = n_words
    for depth in range(2, order + 1):
        level = Level(n_contexts, n_words, segments, hot_contexts, hot_counts)

        def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    *_, (contexts, words) = model.contexts(part.column("text"))
                    known = contexts >= 0
                    segment, local = level.places(contexts[known], words[known])
                    yield _runs(segment, (local * n_words + words[known]).astype(np.uint64))

        def write(segment: int, keys: np.ndarray, counts: np.ndarray) -> tuple:
            contexts, words = np.divmod(keys.astype(np.int64), n_words)
            own = int(level.first(segment + 1) - level.first(segment))
            totals = np.bincount(contexts, counts, own + len(level.hot))
            totals[own:] = level.hot_counts
            name = f"{folder}/level-{depth}-{segment}-{uuid.uuid4().hex}"
            _store(name, Successors.encode(contexts, words, counts / (totals[contexts] + strength), strength / (totals + strength), n_words))
            return name, counts, np.flatnonzero(counts > hot)

        rows = _stored_segments(texts.mapInArrow(runs, shape), write)
        level.files, level.starts, hot_contexts, hot_counts = _summary(rows, segments)
        n_contexts = sum(row["size"] for row in rows)
        model.levels.append(level)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The log10 probability of every text under the model.

    ``docs`` needs doc_id and text; other columns are ignored.  A null text
    counts as empty and consists of its end alone.  Repeated rows are scored
    each.  Returns doc_id, n_tokens, n_known (tokens that occur in the training
    texts), base_score (words on their own, each counted once more than it
    occurs) and score.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = model.contexts(part.column("text"))
                _, counts, first = next(found)
                chance = (counts + 1) / (model.n_tokens + model.n_words + 1)
                base = np.log10(chance)
                for _ in model.levels:
                    known, share, rest = next(found)
                    chance[known] = share + rest * chance[known]
                total = lambda values: pa.array(np.add.reduceat(values, first[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first)), total((counts > 0).astype(np.int64)), total(base), total(np.log10(chance))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
