"""Benchmark matches against a brute-force search (texts are made up for the tests)."""

import random
import re

from reelmerge.llm import decontamination as dc


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    found, hit, names = _words(text), set(), set()
    for name, item in items:
        own = _words(item)
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for i in range(len(found) - size + 1):
                if found[i:i + size] == own[k:k + size]:
                    hit.update(range(i, i + size))
                    names.add(name)
    return len(found), len(hit), sorted(str(n) for n in names if n is not None)


def _case(seed):
    rng = random.Random(seed)
    vocabulary = [f"{c}{i}" for i in range(4) for c in "aéЖ"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 3, 8, 13, 14, 40])))) for i in range(25)]
    items = [x for x in items if len(x[1].split()) != 1][:20] + [(70, "Rare-Word"), (None, "only here " * 9), (71, None)]
    docs = []
    for i in range(60):
        parts = []
        for _ in range(rng.randrange(5)):
            item = rng.choice(items)[1] or ""
            cut = item.split()[rng.randrange(3):]
            parts += rng.choices(vocabulary, k=rng.randrange(60)) + [x.upper() if x.isascii() else x for x in cut]
        docs.append((i, rng.choice([" ", ", "]).join(parts), i))
    return docs + [(5, None, 1), (5, "", 2), (None, "Rare word", 3), (900, "of x " * 40_000, 4)], items


def test_equals_brute_force(spark):
    docs, items = _case(2)
    frame = spark.createDataFrame(docs, "doc_id long, text string, benchmark_hits int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = dc.contamination(frame, benchmark).collect()
    key = lambda r: (str(r[0]), *map(str, r[1:]))
    ids = [(r["doc_id"], r["n_words"], r["n_hit"], sorted({m["item_id"] for m in r["matches"]} - {None})) for r in got]
    assert sorted(ids, key=key) == sorted(((d[0], *brute_force(d[1], items, 13)) for d in docs), key=key)
    split, names = dc.mark_matches(frame, benchmark, block_bytes=200)  # several blocks give the same hits
    assert sorted(x for x, in split.select(names[1]).collect()) == sorted(r["n_hit"] for r in got)
    kept = dc.decontaminate(frame, benchmark)
    assert kept.columns == frame.columns and kept.count() == sum(not r["contaminated"] for r in got)


def test_longest_match_and_empty_tables(spark):
    item = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"start here {item[:60]} and on")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(4, item)], "item_id long, text string")
    whole = item[:60].split()
    length = sum(a == b for a, b in zip(whole, item.split()))
    assert [tuple(m) for m in dc.contamination(docs, benchmark).first()["matches"]] == [("4", 2, length)]
    assert not dc.contamination(docs, benchmark.limit(0)).first()["contaminated"]
    assert dc.contamination(docs.limit(0), benchmark).count() == 0
