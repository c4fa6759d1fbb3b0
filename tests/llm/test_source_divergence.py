"""Source divergence against a plain count over all terms (texts are made up for the tests)."""

import random
import re
from collections import Counter, defaultdict

from reelmerge.llm import source_divergence as sd


def brute_force(rows, min_docs):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang, source].update(terms)
        docs[lang].update(set(terms))
    found = []
    for lang in docs:
        kept = {t for t, n in docs[lang].items() if n >= min_docs}
        own = {source: counts for (other, source), counts in groups.items() if other == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = shares(sum(own.values(), Counter()))
        p = {source: shares(counts) for source, counts in own.items()}
        for source in own:
            pairs = [(-sum((p[source][t] - q[t]) ** 2 // (p[source][t] + q[t]) for t in kept), other.encode(), other)
                     for other, q in p.items() if other != source]
            terms = [(-((p[source][t] - whole[t]) ** 2 // (p[source][t] + whole[t])), t.encode(), t)
                     for t in kept if own[source][t] and p[source][t] > whole[t]]
            found += [(lang, source, "pair", item, -value, i) for i, (value, _, item) in enumerate(sorted(pairs), 1)]
            found += [(lang, source, "term", item, -value, i) for i, (value, _, item) in enumerate(sorted(terms)[:10], 1)]
    return sorted(found)


def test_equals_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(sd, "CHUNK_TERMS", 70)
    rng = random.Random(2)
    terms = [f"{a}{b}" for a in "abcdefghijklmnopqrst" for b in ("x", "É", "ß", "Yy", "日", "𐍈", "￮")]
    rows = []
    for i in range(900):
        lang = rng.choice(["de", "en", None])
        usual = terms[i % 5 * 20:] if lang == "en" else terms[:60]
        text = rng.choice([" ", "1", "\n", "-"]).join(rng.choices(usual, k=rng.randrange(60)))
        rows.append((lang, rng.choice(["a", "b", "B", "é", None]), text))
    rows += [("en", "silent", None), ("en", "silent", "12 34"), ("xx", "one", "word"), ("xx", "two", None), ("yy", "one", "")]
    rows += rows[:40]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, term int")
    got = sd.source_divergence(frame.repartition(6))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)
    assert sd.source_divergence(frame.limit(0)).count() == 0
