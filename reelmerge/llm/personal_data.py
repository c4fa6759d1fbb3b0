"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust a score.

Kinds: ``email``, ``ip``, ``card`` (Luhn), ``phone`` (international), and besides them ``iban`` (mod 97), ``local_phone``
(only near words that speak of calling) and ``secret`` (a long token assigned to a word such as *password*).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmerge.llm.worker_memory import returning_memory

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone", "secret")
SPAN_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DIGIT = re.compile(r"[0-9]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9+.)-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.-])")
SECRET = re.compile(r"(?i)(?<![a-z])(?:token|secret|password|passwd|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
                    r"([A-Za-z0-9+/_-]{16,})")

# Words that make a kind likelier when they stand within CONTEXT characters before or after a span.
CONTEXT = 40
CONTEXT_WORDS = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|host|server|address|login)\b"),
    "card": re.compile(r"(?i)\b(?:card|credit|visa|payment|cvv)\b"),
    "phone": re.compile(r"(?i)\b(?:tel|phone|call|mobile|fax)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|bank|account|transfer)\b"),
    "local_phone": re.compile(r"(?i)\b(?:tel|phone|call|mobile|fax)\b"),
    "secret": re.compile(r"(?i)\b(?:key|login|credential|auth)\b"),
}
# Score of a confirmed pattern without and with such a word; spans of the kinds beyond the base ones need THRESHOLD.
SCORES = {"email": (0.9, 1.0), "ip": (0.6, 0.8), "card": (0.7, 0.95), "phone": (0.7, 0.95), "iban": (0.9, 1.0),
          "local_phone": (0.3, 0.7), "secret": (0.8, 0.95)}
THRESHOLD = 0.5


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    score: float


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from their ``@``: looking for the local part first would scan long words again and again."""
    done = 0
    for match in DOMAIN.finditer(text):
        at, width = match.start(), 64
        while True:
            low = max(done, at - width)
            rest = text[low:at].rstrip(LOCAL_PART)
            if rest or low == done:
                break
            width *= 4
        start = low + len(rest)
        if start < at:
            done = match.end()
            yield start, done


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose form and checksum are right."""
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        yield from (("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15)
    yield from (("iban", *m.span()) for m in IBAN.finditer(text) if passes_mod_97(m[0]))
    yield from (("local_phone", *m.span()) for m in LOCAL_PHONE.finditer(text))
    yield from (("secret", *m.span(1)) for m in SECRET.finditer(text))


def find_spans(text: str) -> list[Span]:
    """Personal data of a text in order of start, then kind; positions are code points, the end exclusive."""
    found = []
    for kind, start, end in _proposed(text):
        near = CONTEXT_WORDS[kind].search(text[max(0, start - CONTEXT):start] + "\n" + text[end:end + CONTEXT])
        score = SCORES[kind][bool(near)]
        if kind in BASE_KINDS or score >= THRESHOLD:
            found.append(Span(start, end, kind, score))
    return sorted(found, key=lambda span: (span.start, KINDS.index(span.kind), span.end))


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for span in spans:
        if span.start >= done:
            out += [text[done:span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def personal_data(documents: DataFrame) -> DataFrame:
    """Find personal data in every whole text: ``doc_id, spans``, one row per row of ``documents``.

    A null text has no spans.
    """

    def find(batches):
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("score", pa.float64())]))
        for batch in batches:
            spans = [[{"kind": s.kind, "start": s.start, "end": s.end, "score": s.score} for s in find_spans(text)]
                     for text in _texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(returning_memory(find), f"doc_id long, spans {SPAN_TYPE}")


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    return (value.as_py() or "" for value in batch.column("text"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced by the name of its kind; null texts stay null."""

    def replace(batches):
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):  # few texts in memory
            texts = [None if value.as_py() is None else mask(value.as_py(), find_spans(value.as_py()))
                     for value in batch.column("text")]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return documents.mapInArrow(returning_memory(replace), documents.schema)


def span_report(found: DataFrame) -> DataFrame:
    """Counts and positions per document: counts of the base kinds, a digest of their spans, and all spans as text.

    Spans read ``kind:start:end``, joined by commas.
    """
    named = "concat(s.kind, ':', s.start, ':', s.end)"
    base = "s.kind in ({})".format(", ".join(f"'{kind}'" for kind in BASE_KINDS))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    listed = F.expr(f"array_join(transform(filter(spans, s -> {base}), s -> {named}), ',')")
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"),
                        F.expr(f"array_join(transform(spans, s -> {named}), ',')").alias("spans"))
