"""Find benchmark passages in documents by a prefix-filtered join of word shingles.

A passage to find is a window of consecutive item words.  Its tokens are
shingles of up to three words.  A document that holds a window holds all of
its tokens, so it is enough to look for one of them: the token that is rarest
in the whole corpus.  Where that token occurs in a document, its offset within
the window fixes where the window would begin; it must begin and end inside
the document, and then all of its words are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import separators, shingle_hashes, slices, word_hashes
from pricelens.session import store_working_copy

NOT_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
TOKEN_WORDS = 3
WINDOWS_AT_ONCE = 1_000_000     # about 50 MB in each task

FOUND = "doc_id long, n_words long, n_hit long, hit_words binary, item_ids array<long>"


def _windows(items: DataFrame, size: int) -> DataFrame:
    """(item_id, length, window, tokens): every window of every item, once."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = word_hashes(batch.column("text"), NOT_ALPHANUMERIC)
            out = []
            for item, start, end in zip(batch.column("item_id").to_pylist(), first[:-1], first[1:]):
                length = min(size, end - start)
                if length == 0:
                    continue
                windows = shingle_hashes(words[start:end], length).view(np.int64)
                tokens = shingle_hashes(words[start:end], min(TOKEN_WORDS, length)).view(np.int64)
                wide = length - min(TOKEN_WORDS, length) + 1
                out += [{"item_id": item, "length": length, "window": w, "tokens": tokens[i:i + wide]}
                        for i, w in enumerate(windows.tolist())]
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [("item_id", pa.int64()), ("length", pa.int32()), ("window", pa.int64()),
                 ("tokens", pa.list_(pa.int64()))]))

    return (items.select(F.col("item_id").cast("long"), "text")
            .mapInArrow(rows, "item_id long, length int, window long, tokens array<long>").distinct())


def _token_counts(docs: DataFrame, tokens: Broadcast) -> DataFrame:
    """(token, n): how often each of the sorted tokens occurs in all documents."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = tokens.value
        counts = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words, _ = word_hashes(part.column("text"), NOT_ALPHANUMERIC)
                for length in range(1, TOKEN_WORDS + 1):
                    _, found = _look_up(shingle_hashes(words, length), wanted)
                    counts += np.bincount(found, minlength=len(wanted))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(wanted[seen].view(np.int64)), pa.array(counts[seen])], ["token", "n"])

    return docs.select("text").mapInArrow(rows, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _look_up(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``values`` that occur in the sorted ``wanted``, and where there.

    A table of the leading bits rules out most values before the binary search.
    """
    shift = np.uint64(64 - 20)
    present = np.zeros(1 << 20, bool)
    present[wanted >> shift] = True
    at = np.flatnonzero(present[values >> shift])
    place = np.searchsorted(wanted, values[at])
    place[place == len(wanted)] = 0
    hit = wanted[place] == values[at] if len(wanted) else np.zeros(0, bool)
    return at[hit], place[hit]


def _find(index: Broadcast, size: int, keep_text: bool) -> Callable:
    """A task that adds what the windows of one index block hit to each document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _add_hits(part, index.value, size, keep_text)
    return rows


def _add_hits(part: pa.RecordBatch, index: dict[str, np.ndarray], size: int, keep_text: bool) -> pa.RecordBatch:
    words, first = word_hashes(part.column("text"), NOT_ALPHANUMERIC)
    hits = np.zeros(len(words) + 1, np.int64)        # +1 where a window begins, -1 after its end
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for length in np.unique(index["length"]).tolist():
        these = np.flatnonzero(index["length"] == length)
        prefix = index["token"][these]
        at, place = _look_up(shingle_hashes(words, min(TOKEN_WORDS, length)), np.unique(prefix))
        # A token can be the rarest one of several windows: take each of them.
        values = np.unique(prefix)[place]
        low, high = np.searchsorted(prefix, values), np.searchsorted(prefix, values, "right")
        many = high - low
        window = these[np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
        begin = np.repeat(at, many) - index["offset"][window]
        doc = np.searchsorted(first, np.repeat(at, many), "right") - 1
        inside = (begin >= first[doc]) & (begin + length <= first[doc + 1])
        begin, window, doc = begin[inside], window[inside], doc[inside]
        same = np.ones(len(begin), bool)
        if len(begin):
            spans = words[begin[:, None] + np.arange(length)]
            same = shingle_hashes(spans.ravel(), length)[::length] == index["window"][window]
        np.add.at(hits, begin[same], 1)
        np.add.at(hits, begin[same] + length, -1)
        listed = same & index["has_id"][window]
        found.append((doc[listed], index["item_id"][window[listed]]))
    covered = np.cumsum(hits[:-1]) > 0
    found.append((np.zeros(0, np.int64),) * 2)          # without items nothing is found
    docs, items = map(np.concatenate, zip(*found))
    order = np.argsort(docs, kind="stable")
    docs, items = docs[order], items[order]
    bounds = np.searchsorted(docs, np.arange(part.num_rows + 1))
    masks, counts, lists = [], [], []
    for i, (mask, old) in enumerate(zip(part.column("hit_words").to_pylist(), part.column("item_ids").to_pylist())):
        bits = np.packbits(covered[first[i]:first[i + 1]])
        if mask:
            bits |= np.frombuffer(mask, np.uint8)
        masks.append(bits.tobytes())
        counts.append(int(np.bitwise_count(bits).sum()))
        new = np.unique(items[bounds[i]:bounds[i + 1]]).tolist()
        lists.append(sorted({*old, *new}) if old else new)
    columns = {"doc_id": part.column("doc_id"), "n_words": pa.array(np.diff(first)), "n_hit": pa.array(counts, pa.int64()),
               "hit_words": pa.array(masks, pa.binary()), "item_ids": pa.array(lists, pa.list_(pa.int64()))}
    if keep_text:
        columns["text"] = part.column("text")
    return pa.RecordBatch.from_pydict(columns)


def find_leaks(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Mark the words of each document that repeat ``size`` words of a benchmark item.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored.  Words are runs of letters, digits and non-ASCII characters;
    A-Z counts as a-z.  An item of fewer than ``size`` words must occur whole;
    one without words is never found.  Repeated items count once; an item
    without an id marks words but is not listed.  Without items nothing is hit.

    Returns one row for each row of ``docs``: (doc_id, n_words, n_hit,
    hit_words, item_ids), the number of words, of marked words, a bit for each
    word, most significant first, and the sorted ids of the items found.  A
    null or empty text has no words.

    Items are held in memory in blocks of at most WINDOWS_AT_ONCE windows, and
    the documents pass each block in turn, so neither table is ever shuffled
    or held whole, however large it is.
    """
    spark = docs.sparkSession
    windows = store_working_copy(_windows(items, size), "benchmark-windows")
    blocks = max(1, -(-windows.count() // WINDOWS_AT_ONCE))
    found = docs.select(F.col("doc_id").cast("long"), "text", F.lit(None).cast("binary").alias("hit_words"),
                        F.lit(None).cast("array<long>").alias("item_ids"))
    for block in range(blocks):
        part = windows.filter(F.pmod("window", F.lit(blocks)) == block)
        table = part.toArrow()
        tokens = np.unique(table.column("tokens").combine_chunks().flatten().to_numpy().view(np.uint64))
        counts = _token_counts(docs, spark.sparkContext.broadcast(tokens)).toArrow()
        index = spark.sparkContext.broadcast(_rarest_tokens(table, tokens, counts))
        last = block == blocks - 1
        found = found.mapInArrow(_find(index, size, not last), FOUND if last else FOUND + ", text string")
    return found


def _rarest_tokens(windows: pa.Table, tokens: np.ndarray, counts: pa.Table) -> dict[str, np.ndarray]:
    """The windows ordered by their rarest token, with its offset in the window."""
    seen = np.zeros(len(tokens), np.int64)
    seen[np.searchsorted(tokens, counts.column("token").to_numpy().view(np.uint64))] = counts.column("n").to_numpy()
    lists = windows.column("tokens").combine_chunks()
    flat = lists.flatten().to_numpy().view(np.uint64)
    starts = lists.offsets.to_numpy()
    rarity = seen[np.searchsorted(tokens, flat)]
    owner = np.repeat(np.arange(len(lists)), np.diff(starts))
    order = np.lexsort((flat, rarity, owner))
    rarest = order[starts[:-1] - starts[0]]
    index = {"token": flat[rarest], "offset": rarest - (starts[:-1] - starts[0]),
             "length": windows.column("length").to_numpy(), "window": windows.column("window").to_numpy().view(np.uint64),
             "item_id": windows.column("item_id").fill_null(0).to_numpy(), "has_id": windows.column("item_id").is_valid().to_numpy()}
    order = np.argsort(index["token"], kind="stable")
    return {name: values[order] for name, values in index.items()}
