"""Document operators against brute-force versions, on small rows that include odd ones."""

import hashlib
import os
import re
import string
import sys
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelens.llm import (byte_bpe, decontamination, embedding_duplicates, language, line_dedup, near_duplicates,
                           personal_data, secrets, token_files, web_pages)
from pricelens.llm.components import components
from pricelens.llm.words import word_hashes

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BASE = " ".join(f"word{i}" for i in range(60))
# Invented texts: copies, a near copy, an unrelated one, short, empty and missing ones, a repeated row.
TEXTS = [(1, BASE), (2, BASE.upper()), (3, BASE.replace("word30", "other")), (4, " ".join(f"term{i}" for i in range(60))),
         (5, "two words"), (6, "two words"), (7, ""), (8, None), (9, " \n "), (10, "é" * 3000), (4, " ".join(f"term{i}" for i in range(60))),
         (None, "no id")]


@pytest.fixture
def docs(spark):
    """The texts with further columns whose names the operators use themselves."""
    rows = [(i, text, "x", 0, "y") for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, id int, kept string")


@pytest.fixture
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_near_duplicates_match_a_comparison_of_all_pairs(docs):
    sets = {}
    for i, text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        own = sets[row.doc_id]
        alike = [i for i, other in sets.items() if i is not None and own and 100 * len(own & other) >= 80 * len(own | other)]
        assert row.n_shingles == len(own)
        assert row.component_id == (row.doc_id if row.doc_id is None else min([row.doc_id, *alike]))
        assert row.kept == (row.component_id == row.doc_id)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_decontamination_marks_the_words_of_each_window(spark, docs):
    items = [(1, " ".join(f"word{i}" for i in range(20, 35))), (2, "Two, words!"), (3, ""), (None, None), (1, "no match here")]
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {row.doc_id: (row.n_words, row.n_hit, row.item_ids) for row in found}
    assert len(found) == len(TEXTS)
    assert got[1] == got[2] == (60, 15, [1]) and got[5] == (2, 2, [2])
    assert got[3] == (60, 10, [1])      # ten words before the changed one
    assert got[4] == (60, 0, []) and got[8] == (0, 0, [])


def test_tokens_survive_encoding_in_overlapping_chunks(docs, tokenizers):
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as file:
        codec = byte_bpe.Codec(file.read())
    encoded = byte_bpe.encode(docs, ranks, chunk=100, overlap=30)
    rows = byte_bpe.decode(encoded, ranks).collect()
    assert sorted(bytes(row.decoded) for row in rows) == sorted((text or "").encode() for _, text in TEXTS)
    assert sorted(bytes(row.ids) for row in rows) == sorted(codec.encode(text or "") for _, text in TEXTS)


def test_token_files_return_each_document(docs, tokenizers, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    index = token_files.write_token_files(docs, f"file://{scratch}", path)
    rows = token_files.read_token_files(index, f"file://{scratch}").orderBy("start").collect()
    plain = Tokenizer.from_file(path)
    order = sorted(TEXTS, key=lambda row: (row[0] is not None, row[0] or 0))
    assert [row.doc_id for row in rows] == [i for i, _ in order]
    start = 0
    for row, (_, text) in zip(rows, order):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_a_damaged_frame_is_noticed(scratch):
    uri = f"file://{scratch}/one.zst"
    writer = token_files.FrameWriter(uri)
    writer.add(b"first" * 100)
    writer.add(b"second" * 100)
    writer.close()
    assert token_files.FrameReader(uri).frame(1) == b"second" * 100
    reader = token_files.FrameReader(uri)
    reader.entries[0] = (*reader.entries[0][:2], 0)
    with pytest.raises(ValueError):
        reader.frame(0)


def test_personal_data_has_places_in_code_points(spark):
    # Invented addresses and numbers; the card number is a well-known test number.
    text = "é mail a.b@example.org, card 4111 1111 1111 1111 0 or 4111-1111-1111-11, ip 10.0.0.256 10.0.0.25, +49 (30) 123-45678"
    rows = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string"))
    spans = {row.doc_id: row.spans for row in rows.collect()}
    assert [(s.kind, text[s.start:s.end]) for s in spans[1]] == [
        ("email", "a.b@example.org"), ("ip", "10.0.0.25"), ("phone", "+49 (30) 123-45678")]
    assert spans[2] == spans[3] == []
    assert personal_data.luhn("4111111111111111") and personal_data.mod97("GB82WEST12345698765432")


def test_secrets_match_a_scan_of_every_text(spark):
    # Invented credentials.
    texts = ["é password = 'abc/def1' token:xy", "api_key=" + "Z" * 9, "AKIA" + "B" * 16, "f" * 30 + " " + "0" * 20, None, "",
             "secret=" + "q" * 8 + " " + "passwd: 1234567 " * 300]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = [(m.start(), order, m.end(), rule.kind) for order, rule in enumerate(secrets.RULES)
                    for m in re.finditer(rule.pattern, texts[row.doc_id] or "") if len(m[rule.group]) >= rule.least]
        assert [(s.start, s.end, s.kind) for s in row.spans] == [(a, b, kind) for a, _, b, kind in sorted(expected)]
    assert secrets.trigram_query(r"[0-9a-f]{24,}") == []


def test_similar_lines_stay_once_and_short_ones_everywhere(spark):
    line = " ".join(f"token{i}" for i in range(40))
    rows = [(1, f"{line}\nshort line"), (2, f"own words in this very line\n{line.upper()}!\nshort line"), (3, None), (None, line), (4, line)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, removed string")
    found = {row.doc_id: row.text for row in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == {1: rows[0][1], 2: "own words in this very line\nshort line", 3: None, None: line, 4: ""}


def test_language_model_recognises_held_out_texts(spark):
    random = np.random.default_rng(3)
    words = {"aa": ["kolo", "mira", "tenu", "sola"], "bb": ["wrix", "qent", "zuff", "plyg"]}
    rows = [(i, " ".join(random.choice(words[lang], 30)), lang) for i in range(120) for lang in words]
    docs = spark.createDataFrame(rows + [(900, "12 !", None), (901, None, "aa"), (902, "", None)], "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 80"))
    found = language.identify(docs.where("doc_id >= 80"), model).join(docs.where("doc_id >= 80").distinct(), "doc_id").collect()
    clear = language.identify(docs.where("doc_id >= 80"), model).where("doc_id < 900")
    assert clear.where("rejected").count() == 0 and clear.groupBy("lang_pred").count().count() == 2
    assert {(r.lang_pred, r.score, r.rejected) for r in found if r.doc_id >= 900} == {("und", 0.0, True)}


def test_embedding_links_match_all_cosines(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 16))
    vectors = [(centres[i % 12] + 0.25 * random.normal(size=16)).tolist() for i in range(150)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, None, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    found = embedding_duplicates.near_duplicate_vectors(
        spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    unit = np.array(vectors[:152])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(152)
    for _ in range(152):
        label = np.array([min(label[i], *label[linked[i]]) if linked[i].any() else label[i] for i in range(152)])
    assert [row.n_links for row in found] == [*linked.sum(axis=1).tolist(), 0, 0, 0, 0, 0]
    assert [row.component_id for row in found] == [*label.tolist(), *range(152, 157)]


def test_pages_lose_menus_and_templates_only(spark):
    article = "<article><h1>Title {0}</h1><p>Text&amp;more {0}<br>same  block<p>Same everywhere<div>Join our\n list</div></article>"
    page = "<html><head><title>t</title><script>'</p>'</script></head><body><nav><li>Menu</nav>" + article + "<footer>f</footer>"
    rows = [(i, "https://Site.example/a", page.format(i)) for i in range(8)] + [(90, None, None), (91, "https://b.example", ""), (92, "x", "<p>a<p>b")]
    found = {row.page_id: row.text for row in web_pages.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nText&more 3 same block\nSame everywhere"
    assert (found[90], found[91], found[92]) == ("", "", "a\nb")


def test_unrelated_lines_of_common_words_stay(spark):
    """Lines that share only their most frequent words are no repeats; one changed word in forty is."""
    common = "the of and in to"
    lines = [" ".join(f"{common} {name}{i}" for i in range(12)) for name in "abcdefgh"]
    base = [f"token{i}" for i in range(40)]
    changed = [base[:i] + ["other"] + base[i + 1:] for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(lines + [" ".join(base)] + [" ".join(c) for c in changed])), "doc_id long, text string")
    repeats = {row.doc_id for row in line_dedup.repeated_lines(docs).collect()}
    assert not repeats & set(range(len(lines))) and len(repeats) > 10


def test_words_are_counted_in_every_line(spark):
    """Each of 40 lines has a word of its own and the word that all share."""
    lines = spark.createDataFrame([(i, f"shared own{i}") for i in range(40)], "id long, line string")
    levels = line_dedup._commonness(lines)
    words, _ = word_hashes(pa.array([" ".join(["shared", *[f"own{i}" for i in range(40)]])]), line_dedup.SPACE)
    found = levels[(words >> np.uint64(64 - line_dedup.COUNT_BITS)).astype(np.int64)]
    assert found[0] == 5 and found[1:].min() >= 1


def test_every_line_with_few_changed_words_is_found(spark):
    """Up to a fifth of the words replaced, left out or added, in lines of 5 to 60 words."""
    random = np.random.default_rng(8)
    texts = []
    for n in [5, 6, 9, 10, 14, 20, 33, 50, 60] * 8:
        words = [f"w{i}" for i in random.integers(0, 3000, n)]
        changed = list(words)
        for at in sorted(random.choice(n, n // 5, replace=False).tolist(), reverse=True):
            changed[at:at + 1] = [["new"], [], ["new", changed[at]]][random.integers(3)]
        if len(changed) >= 5 and n // 5 <= max(n, len(changed)) // 5:
            texts += [" ".join(words), " ".join(changed)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row.doc_id for row in line_dedup.repeated_lines(docs).collect()} == set(range(1, len(texts), 2))


def test_long_lines_without_spaces_are_repeats_and_short_ones_stay(spark):
    """Invented Chinese lines: a sentence and a short label."""
    line, label = "本网站的所有文章未经许可不得转载或用于商业用途", "联系我们"
    docs = spark.createDataFrame([(1, f"{line}\n{label}"), (2, f"{label}\n{line}。")], "doc_id long, text string")
    assert [tuple(row) for row in line_dedup.repeated_lines(docs).collect()] == [(2, 1)]


def test_a_cut_near_a_blank_line_changes_no_token(spark, tokenizers):
    """The second chunk begins right after a blank line, with a word."""
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as file:
        codec = byte_bpe.Codec(file.read())
    text = "ab " * 32 + "ab\n\n" + "cd " * 60
    assert text[98:101] == "\n\nc"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert bytes(byte_bpe.encode(docs, ranks, chunk=100, overlap=30).first().ids) == codec.encode(text)


def test_added_tokens_are_found_within_texts(tokenizers):
    """Invented texts, one of which holds the end-of-text mark."""
    import pyarrow as pa
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    texts, plain = ["one text", "a<|endoftext|> b  c", None, "last"], Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        ids, bounds = token_files.WordTokenizer(file.read()).encode(pa.array(texts))
    found = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    assert found == [plain.encode(text or "", add_special_tokens=False).ids for text in texts] and 50256 in found[1]


def test_texts_in_an_unlabelled_language_are_rejected(spark):
    """Invented languages: two that the model learns and one that it never saw."""
    random = np.random.default_rng(4)
    words = {"aa": ["kolo", "mira", "tenu", "sola"], "bb": ["wrix", "qent", "zuff", "plyg"], "cc": ["hadab", "jivec", "nopum", "gerif"]}
    rows = [(i, " ".join(random.choice(words[lang], 30)), lang) for i in range(120) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 80 and lang <> 'cc'"))
    kept = language.keep_recognised(docs.where("doc_id >= 80"), model)
    assert {row.lang: row["count"] for row in kept.groupBy("lang").count().collect()} == {"aa": 40, "bb": 40}


def test_all_texts_teach_the_language_model(spark):
    """Each of 600 texts of an invented language has a word of its own, which the model must know afterwards."""
    letters = "bcdfghjklmnpqrstvwxz"
    own = [f"{letters[i % 20]}{letters[i // 20 % 20]}{letters[i // 400]}" for i in range(600)]
    rows = [(" ".join([word] * 40), "aa") for word in own] + [(f"oua{i} eio uoa", "bb") for i in range(600)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    taught = [word for word in own if not model.strange([" ".join([word] * 40)])[0][0]]
    assert len(taught) > 0.7 * len(own)


def test_pairs_with_distant_signatures_are_compared(spark):
    """Four of five words are shared, but by chance 16 of the 32 signature values differ."""
    words = " ".join(f"{letter}4630" for letter in "abcd")
    docs = spark.createDataFrame([(1, words), (2, f"{words} e4630")], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, size=1).collect()
    assert {(row.doc_id, row.component_id) for row in found} == {(1, 1), (2, 1)}


def test_documents_that_share_half_their_text_are_not_paired(spark, monkeypatch):
    """All 120 documents share a passage, which is too little to be alike; only a copy with one more word is."""
    passage = " ".join(f"shared{i}" for i in range(60))
    texts = [f"{passage} " + " ".join(f"own{i}x{k}" for k in range(50)) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate([*texts, f"{texts[7]} more"])), "doc_id long, text string")
    counts, confirmed = [], near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed",
                        lambda pairs, *rest: counts.append(pairs.count()) or confirmed(pairs, *rest))
    groups = {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(docs).collect()}
    assert groups == {i: 7 if i == 120 else i for i in range(121)}
    assert sum(counts) < 5 * len(groups)


def test_templates_of_a_section_are_found_on_large_hosts(spark):
    """On 400 pages, a box on 30 of them is a template and a list that 8 pages quote is not."""
    box, quote = "<div>Our offers</div>", "<ul><li>Quoted list</ul>"
    rows = [(i, "https://site.example/a", f"<article><p>Text {i}</p>{box if i < 30 else quote if i < 38 else ''}</article>")
            for i in range(400)]
    found = {row.page_id: row.text for row in web_pages.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (found[3], found[33], found[99]) == ("Text 3", "Text 33\nQuoted list", "Text 99")


def test_links_count_in_either_direction(spark):
    """Column names of the result may serve as names of the links, whichever id comes first."""
    links = spark.createDataFrame([(1, 2), (3, 2), (5, 5), (None, 1), (8, 9)], "id long, component long")
    assert {tuple(row) for row in components(links).collect()} == {(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)}


def test_long_columns_are_encoded_in_small_parts(tokenizers):
    """Token ids of few texts are held at once, and a known word takes little room."""
    with open(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = SimpleNamespace(value=file.read())
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(40)), "text": ["some words " * 10_000] * 40})
    parts = list(byte_bpe._encode_column(ranks, "text")(iter([batch])))
    assert sum(part.num_rows for part in parts) == 40 and max(part.num_rows for part in parts) <= 10
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as file:
        words = token_files.WordTokenizer(file.read())
    words.encode(pa.array(["a few plain words"]))
    assert len(words.known) == 4 and max(map(sys.getsizeof, words.known.values())) < 64
