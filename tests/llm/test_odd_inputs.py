"""Inputs at the edges: empty tables, missing ids, extreme texts and unusual markup, all made up here."""

import os
import random
import re

import pytest

from pricelens.llm import (byte_bpe, decontamination, embedding_duplicates, language, line_dedup, near_duplicates, personal_data,
                           secrets, token_files, web_pages)


def test_empty_tables_give_empty_results(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert secrets.find_secrets(docs).count() == personal_data.find_personal_data(docs).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == line_dedup.remove_repeated_lines(docs).count() == 0
    assert decontamination.find_leaks(docs, spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0
    assert embedding_duplicates.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert web_pages.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert language.identify(docs, language.train(spark.createDataFrame([(1, "a b", "x"), (2, "c d", "y")], docs.schema))).count() == 0


def test_empty_tables_have_no_tokens(spark, scratch):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    docs, ranks = spark.createDataFrame([], "doc_id long, text string"), os.path.join(folder, "byte_bpe_50k.tiktoken")
    assert byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).count() == 0
    index = token_files.write_token_files(docs, f"file://{scratch}", os.path.join(folder, "byte_bpe_50k.json"))
    assert token_files.read_token_files(index, f"file://{scratch}").count() == 0


def test_very_long_upper_case_texts_are_scanned(spark):
    text = "-----BEGIN " + "WORD " * 50_000 + "PRIVATE KEY-----"
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert [(s.kind, s.start, s.end) for s in found] == [("private_key", 0, len(text))]


def test_benchmarks_without_items_or_ids(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "Two three"), (1 << 60, "one"), (3, None)], "item_id long, text string")
    assert {(r.doc_id, r.n_words, r.n_hit) for r in decontamination.find_leaks(docs, items.limit(0)).collect()} == {(1, 3, 0), (2, 0, 0)}
    assert {(r.doc_id, r.n_hit, *r.item_ids) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 3, 1 << 60), (2, 0)}


def test_leaks_match_a_search_for_every_window(spark):
    choose = random.Random(9)
    text = lambda n: " ".join(choose.choice(["a", "B", "é", "x-y", "7"]) for _ in range(n))
    docs, items = {i: text(choose.randrange(60)) for i in range(80)}, {i: text(choose.randrange(12)) for i in range(60)}
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower())
    found = decontamination.find_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                                       spark.createDataFrame(list(items.items()), "item_id long, text string"), size=6)
    for row in found.collect():
        own, hit, ids = words(docs[row.doc_id]), set(), set()
        for item, passage in items.items():
            parts = words(passage)
            size = min(6, len(parts))
            windows = [parts[i:i + size] for i in range(len(parts) - size + 1)] if parts else []
            for at in range(len(own) - size + 1):
                if own[at:at + size] in windows:
                    hit |= set(range(at, at + size))
                    ids.add(item)
        assert (row.n_words, row.n_hit, row.item_ids) == (len(own), len(hit), sorted(ids))


@pytest.mark.parametrize("page, text", [
    ("<div class='content no-sidebar'><p>Text</div>", "Text"),
    ("<article class='post comments-open'><p>Text</article>", "Text"),
    ("<article><p data-id='share'>One<p id=share-buttons>Two<h2 id='social-security'>Three</h2><h3 class=notice>Four</h3></article>",
     "One\nThree\nFour"),
    ("<article><p class=lead title=sidebar>Text</p></article>", "Text"),
    ("<form><div>Menu</div><main><p>Text</main></form>", "Text"),
    ("<header><h1>Site name</h1></header><p>Text", "Text"),
    ("<article><header><h1>Title</h1></header><p>Text</article>", "Title\nText"),
    ("<article><p>Text</article><div id='comments'><article>Reader</article></div><aside><article>Other</article></aside>", "Text"),
    ("<div class='site-sidebar'>a</div><div class='cookieNotice'>b</div><div class='related-posts'>c</div><p>Text", "Text"),
    ("<noscript><article>Hidden</article></noscript><p>Text", "Text")])
def test_articles_stay_whole(page, text):
    assert "\n".join(web_pages.parse(page)[0]) == text
