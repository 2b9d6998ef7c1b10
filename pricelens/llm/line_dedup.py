"""Remove repeated lines across documents: shared rare word pairs propose, edit similarity confirms.

A line is compared in normalised form: lower case, and a single space for each
run of characters that are neither letters nor digits.  Lines are repeats if
few of their words have to be inserted, deleted or replaced to turn one into
the other, and if they share half of their different words: else lines that
repeat the same few common words would count as alike.

Such lines are found without loss.  An edit changes at most two of a line's
pairs of neighbouring words, so the number of edits bounds how many pairs two
similar lines do not share.  If all pairs are put in one fixed order, the first
pair that both lines have comes at most that many places from the start of
each.  So only these first pairs of each line are looked up.  The order begins
with rare words, which few other lines have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.components import linked_groups
from pricelens.llm.words import separators, shingle_hashes, slices, word_hashes
from pricelens.operators.joins import broadcast_if_small
from pricelens.session import store_working_copy

# Runs of characters within a line that are neither letters nor digits, except single spaces.
NOT_WORDS = r"[^\p{L}\p{N} \n][^\p{L}\p{N}\n]*| [^\p{L}\p{N}\n]+"
SPACE = separators((0x20, 0x20))
# Letters of scripts that put no spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD_CHARS, UNSPACED_WORD_CHARS = 8, 2      # a line with so many characters for each word asked for is no short one
FEW_EDITS = 16
COUNT_BITS = 16                     # words are counted in 2^16 buckets


def _is_long(line: str, least_words: int) -> Column:
    """Whether a line has enough words, or as many characters as so many long words have."""
    return (F.col(line).rlike(r"^(?:[^ ]+ ){%d}[^ ]" % (least_words - 1))
            | (F.char_length(line) >= WORD_CHARS * least_words)
            | F.col(line).rlike(f"^(?:[^{UNSPACED}]*[{UNSPACED}]){{{UNSPACED_WORD_CHARS * least_words}}}"))


def _lines(docs: DataFrame, least_words: int) -> DataFrame:
    """(doc_id, line_no, id, line): each normalised line that is long enough; ``id`` is its 64-bit hash.

    Texts are normalised before they are split, so that the filter on lines does not repeat that work.
    """
    text = F.regexp_replace(F.lower("text"), NOT_WORDS, " ")
    lines = docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    lines = lines.withColumn("line", F.trim("line"))
    lines = lines.filter(_is_long("line", least_words) if least_words > 1 else F.col("line") != "")
    return lines.select("doc_id", "line_no", F.xxhash64("line").alias("id"), "line")


def _commonness(lines: DataFrame) -> np.ndarray:
    """How common the words of each bucket are in all lines, as the logarithm of their count."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, "line"):
                words, _ = word_hashes(part.column("line"), SPACE)
                counts += np.bincount((words >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])

    found = (lines.select("line").mapInArrow(rows, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    levels = np.zeros(1 << COUNT_BITS, np.uint64)
    levels[found.column("bucket").to_numpy()] = np.log2(1 + found.column("n").to_numpy()).astype(np.uint64)
    return levels


def _keys(lines: DataFrame, percent: int) -> DataFrame:
    """(id, key, size): the first word pairs of each different line, enough for similar lines to share one, and its words.

    Below 70 percent two short lines may share no pair; then single words are taken.
    """
    size = 2 if percent >= 70 else 1
    common = lines.sparkSession.sparkContext.broadcast(_commonness(lines))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = common.value
        for batch in batches:
            for part in slices(batch, "line"):
                words, first = word_hashes(part.column("line"), SPACE)
                n_words = np.diff(first)
                line = np.repeat(np.arange(len(n_words)), n_words)
                level = levels[(words >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
                grams = shingle_hashes(words, size)
                level = np.minimum(sum(level[i:i + len(grams)] for i in range(size)), np.uint64(63))
                inside = line[:len(grams)] == line[size - 1:size - 1 + len(grams)]
                line, place = line[:len(grams)][inside], ((level << np.uint64(58)) | (grams >> np.uint64(6)))[inside]
                order = np.lexsort((place, line))
                line, place, at = line[order], place[order], np.arange(len(order))
                new_line = np.diff(line, prepend=-1) != 0
                new_gram = new_line | np.concatenate([[True], place[1:] != place[:-1]])[:len(place)]
                begin = lambda new: np.maximum.accumulate(np.where(new, at, 0))
                keep = at - begin(new_line) <= (size * (100 - percent) * n_words // 100)[line]
                # A second occurrence in a line only matches a second one.
                keys = place + (at - begin(new_gram)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(line[keep])), pa.array(keys[keep].view(np.int64)),
                     pa.array(n_words[line[keep]], pa.int32())], ["id", "key", "size"])

    return lines.select("id", "line").dropDuplicates(["id"]).mapInArrow(rows, "id long, key long, size int")


def _word_symbols(line: str) -> Column:
    """The line with one character for each word, so that an edit distance counts words.

    There are 51,200 such characters, all outside the surrogate range.
    """
    return F.expr(f"""decode(unhex(array_join(transform(split({line}, ' '),
        word -> hex(4096 + pmod(xxhash64(word), 51200))), '')), 'UTF-16BE')""")


def _similar(a: str, b: str, percent: int) -> Column:
    """Whether the edits between two strings are at most the rest of ``percent`` of the longer one.

    The work grows with the number of edits looked for, so fewer are tried first
    where more are allowed.
    """
    allowed = f"int(floor(greatest(char_length({a}), char_length({b})) * {100 - percent} / 100))"
    within = lambda edits: F.expr(f"levenshtein({a}, {b}, {edits}) >= 0")
    return ((F.abs(F.char_length(a) - F.char_length(b)) <= F.expr(allowed))
            & (within(f"least({FEW_EDITS}, {allowed})") | (F.expr(f"{allowed} > {FEW_EDITS}") & within(allowed))))


def _share_words(a: str, b: str) -> Column:
    """Whether two strings share at least half of the different characters of the one that has more."""
    return F.expr(f"""2 * size(array_intersect(split({a}, ''), split({b}, '')))
        >= greatest(size(array_distinct(split({a}, ''))), size(array_distinct(split({b}, ''))))""")


def repeated_lines(docs: DataFrame, percent: int = 80, least_words: int = 5) -> DataFrame:
    """(doc_id, line_no): every occurrence of a repeated line but the one that is kept.

    Lines are similar if at least ``percent`` of the longer one's words need no
    edit and half of their different words are shared.  Of each group of equal or similar lines, the one in the smallest
    doc_id stays, and there the first.  Lines with fewer than ``least_words`` words
    are never repeats, since such lines recur in unrelated texts, unless they
    have many characters: some scripts put no spaces between words.
    """
    lines = store_working_copy(_lines(docs.filter("doc_id is not null"), least_words), "lines")
    # Most keys belong to one line only.  They are dropped in the shuffle that counts them, before anything is stored.
    lines_of_key = F.count("*").over(Window.partitionBy("key"))
    keys = store_working_copy(_keys(lines, percent).withColumn("n", lines_of_key).filter("n > 1").select("id", "key", "size"), "shared-line-keys")

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = store_working_copy(pairs, "line-pairs")
        needed = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        texts = store_working_copy(
            lines.select("id", "line").join(needed, "id", "left_semi").dropDuplicates(["id"])
            .select("id", _word_symbols("line").alias("words")), "line-words")
        return (pairs.join(texts.select(F.col("id").alias("a"), F.col("words").alias("words_a")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("words").alias("words_b")), "b")
                .filter(_similar("words_a", "words_b", percent) & _share_words("words_a", "words_b")).select("a", "b"))

    groups = linked_groups(keys, confirm, percent)
    grouped = (lines.select("doc_id", "line_no", "id").join(groups, "id", "left")
               .select("doc_id", "line_no", F.coalesce("component", "id").alias("line_group")))
    first = grouped.groupBy("line_group").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"))
    return (grouped.join(first.filter("n > 1"), "line_group")
            .filter(F.struct("doc_id", "line_no") != F.col("first")).select("doc_id", "line_no"))


def remove_repeated_lines(docs: DataFrame, percent: int = 80, least_words: int = 5) -> DataFrame:
    """``docs`` with each text cut down to the lines that no earlier document has.

    ``docs`` needs doc_id and text; other columns stay as they are.  Returns
    one row for each row.  doc_id should be unique: in rows that share one,
    lines with the same number count as one line.  A row without doc_id keeps
    its text; a null text stays null.  A text whose lines all repeat becomes
    empty.
    """
    removed = (repeated_lines(docs, percent, least_words).groupBy(F.col("doc_id").alias("repeating_doc_id"))
               .agg(F.collect_set("line_no").alias("repeated_line_numbers")))
    removed = store_working_copy(removed, "repeated-lines")
    numbers = removed["repeated_line_numbers"]
    kept = F.filter(F.split(docs["text"], "\n"), lambda line, i: ~F.array_contains(numbers, i))
    text = F.when(numbers.isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    return (docs.join(broadcast_if_small(removed), docs["doc_id"] == removed["repeating_doc_id"], "left")
            .select(*[text.alias(name) if name == "text" else docs[name] for name in docs.columns]))
