"""Personal data: base kinds against plain patterns, checksums, context and masking (all data is made up)."""

import random
import re

import pytest

from reelmerge.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else (2 * int(d)) % 10 + (2 * int(d)) // 10
                    for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def plain_spans(text):
    return sorted((m.start(), m.end(), kind) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text)
                  if _holds(kind, m[0]))


def test_base_kinds_equal_plain_patterns():
    rng = random.Random(3)
    pieces = ["a", "b.", "@", "@x.y", "1", "22", "333", ".", " ", "-", "+", "(", ")", "é", "4111 1111 1111 1111", "0",
              "+1 (555) 010-9999", "10.0.0.255", "256", "%", "\n", "79927398713000"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(30)))
        got = sorted(span[:3] for span in pd.find_spans(text) if span.kind in pd.BASE_KINDS)
        assert got == plain_spans(text), text


@pytest.mark.parametrize("text, kind", [
    ("pay to GB82 WEST 1234 5698 7654 32 now", "iban"),
    ("call me: 555-010-9999", "local_phone"),
    ('token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', "secret"),
])
def test_added_kinds(text, kind):
    assert kind in [span.kind for span in pd.find_spans(text)]


def test_checksum_and_context_refuse():
    assert pd.find_spans("pay to GB83 WEST 1234 5698 7654 32 now") == []
    assert pd.find_spans("part 555-010-9999") == []


def test_long_texts_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "+(" * 100_000, "@" * 100_000 + "x.y", "a@b" * 50_000):
        pd.find_spans(text)


def test_masking_and_odd_rows(spark):
    text = "Mail é.b@mail.example.com or +1 (555) 010-9999!"
    rows = [(1, text, "en", 5), (1, None, None, None), (None, "", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, start int")
    masked = {r["start"]: r["text"] for r in pd.mask_personal_data(docs).collect()}
    assert masked == {5: "Mail é<EMAIL> or <PHONE>!", None: None, 0: ""}
    report = pd.span_report(pd.personal_data(docs)).orderBy("n_email", "doc_id").collect()
    assert [r["spans"] for r in report] == ["", "", "email:6:25,phone:29:46"]
    assert [r["n_phone"] for r in report] == [0, 0, 1]
    assert pd.personal_data(docs.limit(0)).count() == 0
