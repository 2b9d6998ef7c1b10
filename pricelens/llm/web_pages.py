"""Main text of web pages: site templates are found by counting element subtrees per host."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import slices
from pricelens.session import store_working_copy

MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>?|<[!?][^>]*>?", re.S)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body br dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split()) - {"br"}
# Never part of an article, whatever they hold.
NOT_TEXT = frozenset("""aside button dialog footer form head iframe menu nav noscript object script select style svg
    template textarea title""".split())
RAW = frozenset(("script", "style", "textarea", "title"))
# What hides its content even from a page's first article: a browser shows none of it as text.
NEVER_SHOWN = frozenset("head iframe noscript object select svg template".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'<>]+)))?""")
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Words that name a menu, notice, advert or reader comments at the end of a class, id or role,
# or at its beginning when a word for a holder of such parts ends it.
NOT_ARTICLE = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer login menu modal navbar navigation newsletter notice popup promo promotion related replies share
    sharing sidebar social sponsor sponsored sponsors subscribe""".split())
HOLDERS = frozenset("area articles bar block box buttons container content form icons items links list panel posts section signup slot stories thread widget wrap wrapper".split())
NEGATIONS = frozenset("has hide no not with without".split())
MAIN = frozenset(("article", "main"))
# Elements that can be a site's template; paragraphs and headings are content wherever they recur.
CONTAINERS = frozenset("details div dl fieldset figure header ol section table ul".split())

PARSED = ("page_id long, url string, host string, page_hash long, blocks array<string>, "
          "containers array<struct<hash:long,first:int,last:int>>")


def _is_named_aside(attributes: str) -> bool:
    """Whether a class, id or role says that an element is no part of the article.

    Names count as a whole: 'site-sidebar' does, 'no-sidebar' and 'comments-open' do not.
    """
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            for value in "".join(values).split():
                parts = [part.lower() for part in NAME_PART.findall(value)]
                if parts and not NEGATIONS.intersection(parts) and (
                        parts[-1] in NOT_ARTICLE or parts[0] in NOT_ARTICLE and parts[-1] in HOLDERS):
                    return True
    return False


def parse(page: str) -> tuple[list[str], list[dict]]:
    """The text blocks of a page and its containers, each with a hash of its subtree.

    Blocks are those of article or main elements if these hold text, else those
    of the whole page.  A container covers the blocks first to last.  The first
    article or main is shown whatever surrounds it, such as a form around the
    page; later ones may be reader comments or links to other articles.
    """
    blocks: list[tuple[str, bool]] = []
    containers: list[dict] = []
    open_tags: list[tuple[str, int, bool, int, xxhash.xxh64]] = []    # tag, change of hidden, main, first block, hash
    words: list[str] = []
    hidden = main = 0
    main_seen = False

    def close_block() -> None:
        if words:
            text = " ".join(html.unescape("".join(words)).split())
            words.clear()
            if text:
                blocks.append((text, main > 0))
                if open_tags:
                    open_tags[-1][4].update(text.encode("utf-8", "replace"))

    def close_tag() -> None:
        nonlocal hidden, main
        tag, was_hidden, was_main, first, digest = open_tags.pop()
        hidden -= was_hidden
        main -= was_main
        if tag in CONTAINERS and not hidden and len(blocks) > first:
            containers.append({"hash": digest.intdigest() - (1 << 63), "first": first, "last": len(blocks) - 1})
        if open_tags:
            open_tags[-1][4].update(digest.digest())

    at = 0
    while match := MARKUP.search(page, at):
        if not hidden and match.start() > at:
            words.append(page[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if tag == "br":
            words.append(" ")
        if tag in RAW and not match[1]:
            end = re.compile(f"</{tag}[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag not in BLOCKS and tag not in NOT_TEXT or tag in VOID:
            continue
        close_block()
        if match[1]:
            if any(tag == opened[0] for opened in reversed(open_tags)):
                while open_tags[-1][0] != tag:
                    close_tag()
                close_tag()
            continue
        if open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0] == tag == "li"):
            close_tag()
        if tag in MAIN and not main_seen and not any(opened[0] in NEVER_SHOWN for opened in open_tags):
            hide, main_seen = -hidden, True
        else:
            hide = int(tag in NOT_TEXT or tag == "header" and not main
                       or tag not in ("html", "body") and tag not in HEADINGS and _is_named_aside(match[3]))
        hidden += hide
        main += tag in MAIN
        open_tags.append((tag, hide, tag in MAIN, len(blocks), xxhash.xxh64(tag.encode())))
    if not hidden:
        words.append(page[at:])
    close_block()
    while open_tags:
        close_tag()
    if not any(inside for _, inside in blocks):
        return [text for text, _ in blocks], containers
    place = [0]
    for _, inside in blocks:
        place.append(place[-1] + inside)
    moved = [{"hash": c["hash"], "first": place[c["first"]], "last": place[c["last"] + 1] - 1} for c in containers]
    return [text for text, inside in blocks if inside], [c for c in moved if c["first"] <= c["last"]]


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            pages = [page or "" for page in part.column("html").to_pylist()]
            parsed = [parse(page) for page in pages]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), part.column("host"),
                 pa.array([xxhash.xxh64_intdigest(page.encode("utf-8", "replace")) - (1 << 63) for page in pages], pa.int64()),
                 pa.array([blocks for blocks, _ in parsed], pa.list_(pa.string())),
                 pa.array([found for _, found in parsed],
                          pa.list_(pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])))],
                ["page_id", "url", "host", "page_hash", "blocks", "containers"])


def extract_text(pages: DataFrame, least_pages: int = 5, least_share: float = 0.1) -> DataFrame:
    """(page_id, url, text): the article of each page, one line for each block.

    ``pages`` needs page_id, url and html; other columns are ignored.  Scripts,
    styles, menus, forms, footers, adverts, notices and reader comments are
    left out by their elements and names, and so are headers outside an article.
    Then containers whose subtree recurs
    on ``least_pages`` different pages of a host, and on a share of
    ``least_share`` of them, are removed as its template.  On a large host the
    square root of its number of pages is enough, since a box of one section
    is on a small share of them.  Copies of one page count once, so a page that
    is mirrored stays whole.

    Returns one row for each row of ``pages``; a null or empty page, or one
    without an article, has the text "".  Pages without a host share none.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    parsed = store_working_copy(
        pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html").mapInArrow(_parse_pages, PARSED),
        "parsed-pages")
    # Only pages with containers matter here, each different page of a host once.
    subtrees = (parsed.filter("host <> '' and size(containers) > 0")
                .select("host", "page_hash", F.explode(F.array_distinct("containers.hash")).alias("hash")).distinct())
    sizes = parsed.select("host", "page_hash").distinct().groupBy("host").agg(F.count("*").alias("n_pages"))
    template = (subtrees.groupBy("host", "hash").agg(F.count("*").alias("n")).filter(F.col("n") >= least_pages)
                .join(sizes, "host").filter(F.col("n") >= F.least(least_share * F.col("n_pages"), F.sqrt("n_pages"))).select("host", "hash"))
    marked = (subtrees.join(template, ["host", "hash"]).groupBy("host", "page_hash")
              .agg(F.collect_set("hash").alias("template")))
    kept = F.expr("""filter(blocks, (block, i) -> template is null or not exists(containers,
        c -> array_contains(template, c.hash) and i between c.first and c.last))""")
    # A page without containers holds no template; its text needs no shuffle.
    open_pages = F.size("containers") > 0
    cleaned = (parsed.filter(open_pages).join(marked, ["host", "page_hash"], "left")
               .select("page_id", "url", F.array_join(kept, "\n").alias("text")))
    return cleaned.union(parsed.filter(~open_pages).select("page_id", "url", F.array_join("blocks", "\n")))
