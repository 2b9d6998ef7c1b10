"""Language identification with averaged subword embeddings and a softmax.

The subwords are the letter trigrams of a text, white space around words
included, hashed into 2^16 buckets.  A trigram's embedding says how much more
frequent it is in each language than on average; the mean over a text's
trigrams gives one logit a language.  The embeddings come from the trigrams of
all labelled texts, counted in one pass, so their order and number do not matter.

The best language's probability says little about a text in none of the known
languages.  Such a text is recognised by its many trigrams that training rarely saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import slices
from pricelens.session import store_working_copy

BUCKET_BITS = 16
UNDETERMINED = "und"
TEXT_BYTES = 1 << 20        # texts handled at once: trigrams take many times the room of their text
HELD = 5                    # one text in so many sets the temperature and the limits
FAMILIAR = 5                # times that training must have seen a trigram in a language
LEAST_SHARE = 5e-6          # share of a language's trigrams below which one is unfamiliar and says little
TEMPERATURES = np.geomspace(0.05, 8, 41).tolist()
QUANTILE = 0.01             # share of the calibration texts that does not count for the limits
LEAST_STRANGE = 0.1         # share of unfamiliar trigrams that is always accepted
_LETTER = regex.compile(r"\p{L}")
# Bytes as features see them: A-Z as a-z, other ASCII characters that are no letters as spaces.
_BYTES = np.array([b | 0x20 if chr(b).isascii() and chr(b).isalpha() else b if b > 127 else 0x20
                   for b in range(256)], np.uint32)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the trigram at each byte, whether it holds a letter, and where texts begin.

    Every text has a trigram for each of its bytes and one for its end.
    """
    parts = [text.encode() for text in texts]
    data = np.frombuffer(b" " + b"  ".join(parts) + b"  ", np.uint8)
    data = _BYTES[data]
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    starts = np.cumsum([0, *(len(part) + 2 for part in parts)])[:-1]
    blank = codes == 0x202020
    return ((codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.uint16), ~blank, starts


@dataclass(frozen=True)
class LanguageModel:
    """Trained embeddings, the temperature of the scores and the limits of what is accepted."""

    languages: tuple[str, ...]
    embeddings: np.ndarray      # bucket x language
    temperature: float = 1.0
    least_score: float = 0.0
    familiar: np.ndarray | None = None      # for each bucket, whether training saw it often
    most_strange: float = 1.0               # accepted share of other trigrams

    def logits(self, texts: list[str]) -> np.ndarray:
        buckets, used, starts = _trigrams(texts)
        buckets = np.where(used, buckets, 0)
        count = np.maximum(np.add.reduceat(used, starts, dtype=np.int64), 1)
        blank = np.add.reduceat(~used, starts, dtype=np.int64)
        mean = np.empty((len(texts), self.embeddings.shape[1]))
        for d, column in enumerate(np.ascontiguousarray(self.embeddings.T)):
            mean[:, d] = (np.add.reduceat(column[buckets], starts, dtype=np.float64) - blank * column[0]) / count
        return mean

    def scores(self, texts: list[str]) -> np.ndarray:
        return _softmax(self.logits(texts) / self.temperature)

    def strange(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of unfamiliar trigrams and of all trigrams of each text."""
        buckets, used, starts = _trigrams(texts)
        return (np.add.reduceat(used & ~self.familiar[buckets], starts, dtype=np.int64),
                np.add.reduceat(used, starts, dtype=np.int64))

    def is_strange(self, texts: list[str]) -> np.ndarray:
        """Whether a text has more unfamiliar trigrams than accepted; short texts may have more by chance."""
        if self.familiar is None:
            return np.zeros(len(texts), bool)
        unknown, count = self.strange(texts)
        expected = self.most_strange * count
        return unknown > expected + 2 * np.sqrt(expected)


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def _trigram_counts(labelled: DataFrame) -> dict[tuple[str, bool], np.ndarray]:
    """How often the trigrams of each bucket occur, for each language and value of ``held``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, bool], np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                texts: dict[tuple[str, bool], list[str]] = {}
                for text, *kind in zip(*(part.column(name).to_pylist() for name in ("text", "lang", "held"))):
                    texts.setdefault(tuple(kind), []).append(text)
                for kind, group in texts.items():
                    buckets, used, _ = _trigrams(group)
                    found = np.bincount(buckets[used], minlength=1 << BUCKET_BITS)
                    counts[kind] = counts[kind] + found if kind in counts else found
        for (lang, held), found in counts.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(seen)), pa.repeat(held, len(seen)),
                                              pa.array(seen), pa.array(found[seen])], ["lang", "held", "bucket", "n"])

    found = (labelled.mapInArrow(rows, "lang string, held boolean, bucket long, n long")
             .groupBy("lang", "held", "bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = {}
    for kind in found.select(["lang", "held"]).group_by(["lang", "held"]).aggregate([]).to_pylist():
        part = found.filter((pc.field("lang") == kind["lang"]) & (pc.field("held") == kind["held"]))
        counts[kind["lang"], kind["held"]] = np.zeros(1 << BUCKET_BITS, np.int64)
        counts[kind["lang"], kind["held"]][part.column("bucket").to_numpy()] = part.column("n").to_numpy()
    return counts


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model to the columns text and lang of all rows of ``labelled``.

    Rows without text or lang are ignored.  Four fifths of the texts, chosen by
    a hash, give the embeddings.  The rest sets the temperature, so that scores
    are probabilities, and two limits from the rightly recognised texts, of
    which the worst hundredth does not count: half of their lowest score is the
    least accepted one, and three times their largest share of unfamiliar
    trigrams, but at least a tenth, is the most accepted one.  A language of
    which the hash leaves no text to learn from is learned from the rest.
    Without any letter trigram the model knows no language.
    """
    labelled = (labelled.filter("text is not null and lang is not null")
                .select("text", "lang", (F.pmod(F.xxhash64("text"), F.lit(HELD)) == 0).alias("held")))
    counts = _trigram_counts(labelled)
    languages = tuple(sorted({lang for lang, _ in counts}))
    if not languages:
        return LanguageModel(languages, np.zeros((1 << BUCKET_BITS, 0), np.float32))
    seen = np.stack([counts.get((lang, False), counts.get((lang, True))) for lang in languages], axis=1)
    share = seen / seen.sum(axis=0)
    weights = np.log(share + LEAST_SHARE)
    model = LanguageModel(languages, (weights - weights.mean(axis=1, keepdims=True)).astype(np.float32),
                          familiar=((seen >= FAMILIAR) & (share >= LEAST_SHARE)).any(axis=1))
    return _calibrated(model, labelled.filter("held") if any(held for _, held in counts) else labelled)


def _calibrated(model: LanguageModel, labelled: DataFrame) -> LanguageModel:
    """The model with the temperature and the limits that suit the texts of ``labelled``."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {lang: i for i, lang in enumerate(shared.value.languages)}
        for batch in batches:
            for part in slices(batch.filter(pc.is_in(batch.column("lang"), pa.array(place, pa.string()))), "text", TEXT_BYTES):
                texts = part.column("text").to_pylist()
                logits = shared.value.logits(texts)
                targets = [place[lang] for lang in part.column("lang").to_pylist()]
                lead = logits - logits[np.arange(len(texts)), targets][:, None]
                unknown, count = shared.value.strange(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(place), lead.ravel()),
                     pa.array(lead.max(axis=1)), pa.array(unknown / np.maximum(count, 1))], ["lead", "top", "strange"])

    # For each text, how far the logits lie above that of its own language.
    found = store_working_copy(labelled.select("text", "lang").mapInArrow(
        rows, "lead array<double>, top double, strange double"), "language-calibration")
    odds = "aggregate(lead, 0D, (sum, x) -> sum + exp((x - top) / temperature))"
    best = (found.withColumn("temperature", F.explode(F.lit(TEMPERATURES))).groupBy("temperature")
            .agg(F.avg(F.expr(f"top / temperature + ln({odds})")).alias("loss")).orderBy("loss", "temperature").first())
    right = found.filter("top = 0").withColumn("temperature", F.lit(best.temperature if best else 1.0))
    score, strange = right.agg(F.percentile_approx(F.expr(f"1 / {odds}"), QUANTILE),
                               F.percentile_approx("strange", 1 - QUANTILE)).first()
    if score is None:
        return replace(model, temperature=best.temperature if best else 1.0, familiar=None)
    return replace(model, temperature=best.temperature, least_score=score / 2, most_strange=max(LEAST_STRANGE, 3 * strange))


def _predictions(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and whether it is rejected, for each text."""
    known = np.array([bool(model.languages and _LETTER.search(text)) for text in texts], bool)
    scores = model.scores(texts) if known.any() else np.zeros((len(texts), 1))
    best = scores.argmax(axis=1)
    score = np.where(known, np.clip(scores.max(axis=1), 0, 1), 0.0)
    names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
    return names, score, ~known | (score < model.least_score) | model.is_strange(texts)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for each row of ``docs``, from its whole text.

    ``docs`` needs doc_id and text; other columns are ignored.  A null text, or
    one without letters, is "und" with a score of 0 and rejected.  Others get
    the most likely language, and are rejected where its probability is below
    the model's least accepted score or too many trigrams are unfamiliar.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                names, score, rejected = _predictions(shared.value, [t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                    ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_recognised(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``identify`` does not reject."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                _, _, rejected = _predictions(shared.value, [t or "" for t in part.column("text").to_pylist()])
                yield part.filter(pa.array(~rejected))

    return docs.mapInArrow(rows, docs.schema)
