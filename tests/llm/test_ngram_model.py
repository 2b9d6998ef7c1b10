"""The n-gram model against probabilities from plain counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricelens.llm import ngram_model


def brute_force(training: list[str | None], text: str | None, order: int, strength: float) -> tuple[float, float]:
    split = lambda t: [*(t or "").lower().split(), "</>"]
    grams, contexts, words = Counter(), Counter(), Counter()
    for t in training:
        tokens = ["</>", *split(t)]
        words.update(tokens[1:])
        for at in range(1, len(tokens)):
            for length in range(1, min(order, at + 1)):
                grams[tuple(tokens[at - length:at + 1])] += 1
                contexts[tuple(tokens[at - length:at])] += 1
    tokens, base, score = ["</>", *split(text)], 0.0, 0.0
    for at in range(1, len(tokens)):
        chance = (words[tokens[at]] + 1) / (words.total() + len(words) + 1)
        base += math.log10(chance)
        for length in range(1, min(order, at + 1)):
            context = tuple(tokens[at - length:at])
            if contexts[context]:
                chance = (grams[(*context, tokens[at])] + strength * chance) / (contexts[context] + strength)
        score += math.log10(chance)
    return base, score


@pytest.mark.parametrize("order, settings", [(3, {}), (4, {"segment_bytes": 700, "hot": 12}), (1, {})])
def test_scores_match_plain_counts(spark, order, settings):
    choose = random.Random(6)
    texts = [" ".join(choose.choice("a b c d É f g Hh i j".split()) for _ in range(choose.randrange(30))) for _ in range(120)] + [None, "", " \n", "a b c " * 40]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, score int")
    model = ngram_model.train(docs.where("doc_id % 3 > 0"), order, strength=2.0, **settings)
    training = [text for i, text in enumerate(texts) if i % 3]
    new = spark.createDataFrame([(500, "a new word b a b", 0), (501, None, 0), (502, "new", 0)], docs.schema)
    rows = ngram_model.score(docs.union(new), model).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        text = texts[row.doc_id] if row.doc_id < 500 else {500: "a new word b a b", 501: None, 502: "new"}[row.doc_id]
        base, score = brute_force(training, text, order, 2.0)
        assert math.isclose(row.base_score, base, rel_tol=1e-12) and abs(row.score - score) <= 2e-4 * row.n_tokens * order
        assert row.n_known == row.n_tokens - (2 if row.doc_id == 500 else row.doc_id == 502)
    assert ngram_model.score(docs.limit(0), model).count() == 0


def test_a_model_without_texts_knows_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = ngram_model.score(docs, ngram_model.train(docs.limit(0))).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0.0)


def test_successors_are_found_where_they_were_coded():
    random_ = np.random.default_rng(3)
    pairs = np.unique(np.column_stack([random_.integers(0, 50, 3000) ** 2 // 40, random_.integers(0, 70_000, 3000)]), axis=0)
    contexts, words = pairs.T
    shares = random_.uniform(0.001, 1, len(pairs))
    arrays = ngram_model.Successors.encode(contexts, words, shares, np.ones(90), 70_000)
    coded = ngram_model.Successors(pa.py_buffer(b"".join(a.tobytes() + bytes(-a.nbytes % 8) for a in arrays)))
    assert coded.find(contexts, words).tolist() == list(range(len(pairs)))
    assert np.allclose(10.0 ** (coded.shares / -ngram_model.STEPS), shares, rtol=3e-4)
    known = set(map(tuple, pairs.tolist()))
    other = np.column_stack([random_.integers(0, 90, 2000), random_.integers(0, 70_000, 2000)])
    assert [(place >= 0) for place in coded.find(*other.T)] == [tuple(pair) in known for pair in other.tolist()]
