"""Periodic runs against a search of every period (texts are made up for the tests)."""

import random
import re

import numpy as np

from reelmerge.llm import periodic_runs as pr


def brute_force(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _texts(rng):
    texts = ["a " * 200, "a b " * 90 + "a", "A a " * 20, "x", "", " \n", "a " * 23, "a " * 24]
    thue = [0]
    while len(thue) < 5000:
        thue += [1 - x for x in thue]
    texts.append(" ".join(map(str, thue)))  # has no run of three periods
    for _ in range(120):
        words = []
        for _ in range(rng.randrange(1, 5)):
            part = [rng.choice("abcdefgh"[:rng.randrange(1, 9)]) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 40, 90]))]
            words += part * rng.randrange(1, 8) + part[:rng.randrange(len(part))]
            words += [f"w{rng.randrange(99)}" for _ in range(rng.randrange(20))]
        texts.append("\t".join(words))
    return texts


def test_equals_brute_force(spark):
    texts = _texts(random.Random(4))
    rows = [(i, text, "n") for i, text in enumerate(texts)] + [(900, None, "n"), (None, "b " * 30, "n"), (900, None, "n")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    collapsed = pr.collapse_periodic_runs(frame)
    got = {r["doc_id"]: r for r in collapsed.collect()}
    some = 0
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force(words) if len(words) < 4000 else []
        assert [tuple(run) for run in got[doc_id]["runs"]] == runs, (doc_id, text)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got[doc_id]["text"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        some += len(runs)
    assert some > 100 and collapsed.count() == len(rows)
    report = {r["doc_id"]: r for r in pr.run_report(collapsed).collect()}
    assert tuple(report[0])[1:6] == (1, 0, 200, 1, 200_000) and report[900]["start"] is None
    assert pr.collapse_periodic_runs(frame.limit(0)).count() == 0


def test_long_periods_and_transforms():
    rng = np.random.default_rng(3)
    part = rng.integers(0, 2**63, 40_000, dtype=np.uint64)
    words = np.concatenate((part[:500], part, part, part, part[:77]))
    start, end, period = pr.find_runs(words, np.array([0, len(words)]))
    assert (start.tolist(), end.tolist(), period.tolist()) == ([500], [120_577], [40_000])
    for size in (16, 128, 8192):
        rows = rng.integers(0, pr.PRIME, (3, size)).astype(float)
        back = pr.transform(pr.transform(rows), inverse=True)
        assert (back == rows * size % pr.PRIME).all()
