"""Find credentials in text with a trigram index over the documents.

Each rule is a regular expression.  From it follow the trigrams that every
match must contain, as alternatives of sets.  The index lists the documents
that contain each of these trigrams; intersecting the lists leaves a few
candidates, and only those are searched with the expression.  A rule without
mandatory trigrams searches every text.
"""

from __future__ import annotations

import re._constants as sre
import re._parser as sre_parser
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.joins import broadcast_if_small
from pricelens.session import store_working_copy


@dataclass(frozen=True)
class Rule:
    """An expression that Java and Python read alike; ``group`` must have ``least`` characters.

    It repeats single characters only: Java needs stack space for each repeat of a group.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
MOST_ALTERNATIVES = 64      # beyond this, a part of an expression is treated as free text


def _literals(op: object, value: object) -> set[str] | None:
    """All strings that a part of an expression can match, in lower case, or None if there are many."""
    if op is sre.LITERAL:
        return {chr(value).lower()}
    if op is sre.IN and all(kind is sre.LITERAL for kind, _ in value):
        return {chr(code).lower() for _, code in value}
    if op is sre.SUBPATTERN:
        return _sequence(value[-1])
    if op is sre.BRANCH:
        options = [_sequence(branch) for branch in value[1]]
        return None if None in options else set().union(*options)
    if op is sre.MAX_REPEAT and value[:2] == (0, 1):
        option = _sequence(value[2])
        return None if option is None else option | {""}
    return None


def _sequence(parts: object) -> set[str] | None:
    texts = {""}
    for op, value in parts:
        options = _literals(op, value)
        if options is None or len(texts) * len(options) > MOST_ALTERNATIVES:
            return None
        texts = {text + option for text, option in product(texts, options)}
    return texts


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams; a text that matches contains all trigrams of one of them.

    An empty list means that the expression has no mandatory trigrams.
    """
    runs, texts = [], {""}
    for op, value in [*sre_parser.parse(pattern), (None, None)]:
        options = _literals(op, value)
        if options is None or len(texts) * len(options) > MOST_ALTERNATIVES:
            runs.append(texts)
            texts = options or {""}
        else:
            texts = {text + option for text, option in product(texts, options)}
    sets = [{frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in run}
            for run in runs if min(map(len, run)) >= 3]
    query = [frozenset()]
    for alternatives in sets:
        if len(query) * len(alternatives) <= MOST_ALTERNATIVES:
            query = [old | new for old, new in product(query, alternatives)]
    # An alternative that needs all that another one needs, and more, adds nothing.
    return sorted((q for q in set(query) if q and not any(other < q for other in query)), key=sorted)


def candidates(docs: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(doc_id, kinds): the documents that can hold a match, by the trigram index."""
    trigrams = sorted({t for query in queries.values() for alternative in query for t in alternative})
    # As a lambda's variable, the text in lower case is made once and not for every trigram.
    present = F.transform(F.array(F.lower("text")), lambda text: F.array_compact(
        F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams])))
    postings = docs.select("doc_id", F.explode(F.flatten(present)).alias("trigram"))
    found = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
    kinds = []
    for kind, query in queries.items():
        for alternative in query:
            needed = F.array(*map(F.lit, sorted(alternative)))
            kinds.append(F.when(F.size(F.array_intersect("trigrams", needed)) == len(alternative), F.lit(kind)))
    return (found.select("doc_id", F.array_distinct(F.array_compact(F.array(*kinds))).alias("kinds"))
            .filter("size(kinds) > 0"))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def _spans(rule: Rule, order: int) -> Column:
    """All matches in ``text`` from left to right, with their places in code points.

    The texts between matches and the matches alternate, so a place is the sum
    of all lengths before it.  Sums are taken over blocks of 256, which keeps
    texts with very many matches fast.
    """
    lengths = lambda texts: F.transform(texts, lambda x: F.char_length(x).cast("long"))
    found = lambda group: F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(group))
    measured = F.struct(lengths(F.split("text", rule.pattern, -1)).alias("gaps"), lengths(found(0)).alias("sizes"),
                        lengths(found(rule.group)).alias("tested"))

    def summed(m: Column) -> Column:
        steps = F.slice(F.zip_with(m.gaps, m.sizes, lambda gap, size: gap + size), F.lit(1), F.size(m.sizes))
        blocks = F.transform(F.sequence(F.lit(0), (F.size(m.sizes) / 256).cast("int")),
                             lambda b: _total(F.slice(steps, b * 256 + 1, F.lit(256))))
        return F.struct(m.gaps, m.sizes, m.tested, steps.alias("steps"), blocks.alias("blocks"))

    def placed(m: Column) -> Column:
        def span(size: Column, i: Column) -> Column:
            block = (i / 256).cast("int")
            start = (_total(F.slice(m.blocks, F.lit(1), block)) + m.gaps[i]
                     + _total(F.slice(m.steps, block * 256 + 1, i % 256)))
            return F.struct(start.alias("start"), (start + size).alias("end"), (m.tested[i] >= rule.least).alias("valid"))
        return F.transform(m.sizes, span)

    # Binding each step to a lambda's variable has it computed once for a text.
    steps = F.transform(F.transform(F.array(measured), summed), placed)
    return F.transform(F.filter(F.flatten(steps), lambda x: x.valid), lambda x: F.struct(
        x.start.alias("start"), F.lit(order).alias("order"), x.end.alias("end"), F.lit(rule.kind).alias("kind")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans): the credentials in each whole text.

    A span has its start and end in code points, end exclusive, and its kind;
    spans are ordered by start and then by the order of the rules.  Matches of
    one rule never overlap.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row
    for each row; a null or empty text has no spans.  Rows that share a doc_id,
    or have none, are candidates together and are searched one by one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    found = store_working_copy(candidates(docs, indexed), "secret-candidates").withColumnRenamed("doc_id", "candidate")
    joined = docs.join(broadcast_if_small(found), F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    none = F.array().cast("array<struct<start:long,order:int,end:long,kind:string>>")
    spans = [F.when(F.array_contains("kinds", rule.kind) if rule.kind in indexed else F.col("text").rlike(rule.pattern),
                    _spans(rule, order)).otherwise(none) for order, rule in enumerate(rules)]
    return joined.select("doc_id", F.transform(F.array_sort(F.concat(*spans)), lambda x: F.struct(
        x.kind.alias("kind"), x.start.alias("start"), x.end.alias("end"))).alias("spans"))
