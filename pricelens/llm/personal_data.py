"""Find personal data: patterns propose spans, checksums confirm them, context scores them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import slices

# In the order in which spans that begin together are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
SSN = re.compile(r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b")

# What a pattern alone, or with its checksum, is worth, and words nearby that raise it.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8, "ssn": 0.3}
CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I), "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|master|credit|debit|pay", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax", re.I), "iban": re.compile(r"iban|account|bank", re.I),
    "ssn": re.compile(r"ssn|social|security|tax", re.I),
}
CONTEXT_CHARS, CONTEXT_SCORE, LEAST_SCORE = 40, 0.2, 0.5

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number without spaces has the right check digits."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    low = 0
    for match in DOMAIN.finditer(text):
        before = text[low:match.start()]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        if local:
            yield match.start() - local, match.end()
        low = match.end() if local else match.start() + 1


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that match their pattern and pass its checks; others are dropped whole."""
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for match in IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in match.groups())):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield "card", *match.span()
    if "+" in text:
        for match in PHONE.finditer(text):
            if 10 <= sum(map(match[0].count, "0123456789")) <= 15:
                yield "phone", *match.span()
    for match in IBAN.finditer(text):
        if mod97(match[0].replace(" ", "")):
            yield "iban", *match.span()
    for match in SSN.finditer(text):
        yield "ssn", *match.span()


def find_spans(text: str) -> list[dict]:
    """Scored spans in code points, by start and then by kind."""
    found = []
    for kind, start, end in _proposals(text):
        near = text[max(0, start - CONTEXT_CHARS):start] + "\n" + text[end:end + CONTEXT_CHARS]
        score = min(1.0, SCORES[kind] + CONTEXT_SCORE * bool(CONTEXT[kind].search(near)))
        if score >= LEAST_SCORE:
            found.append({"kind": kind, "start": start, "end": end, "score": round(score, 2)})
    return sorted(found, key=lambda span: (span["start"], KINDS.index(span["kind"])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the personal data in each whole text.

    A span has its kind, start and end in code points, end exclusive, and a
    score from 0.5 to 1.  E-mail and IP addresses, payment cards that pass the
    Luhn check, international phone numbers and account numbers that pass
    their mod-97 check count by themselves; social security numbers only near
    a word that names them.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row
    for each row; a null or empty text has no spans.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                spans = [find_spans(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, SPANS)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, spans array<struct<kind:string,start:long,end:long,score:double>>")
