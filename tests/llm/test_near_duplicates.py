"""Near-duplicate groups against brute force over all pairs (texts are made up for the tests)."""

import random
import re

from reelmerge.llm import near_duplicates as nd
from reelmerge.llm.near_duplicates import keep_one_per_group, near_duplicate_groups

SCHEMA = "doc_id long, text string, component_id string, a int"


def _sets(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return set()
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))}


def brute_force(rows, size, percent):
    sets = [_sets(r[1], size) for r in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i, r in enumerate(rows):
        groups.setdefault(root(i), []).append(r[0])
    return sorted((r[0], len(sets[i]), min(groups[root(i)])) for i, r in enumerate(rows))


def _near_copies(seed, bases, copies):
    rng = random.Random(seed)
    rows, phrase = [], [f"common{i}" for i in range(12)]
    for _ in range(bases):
        length = rng.choice([3, 7, 9, 12, 30, 60, 150, 400])
        base = [f"w{rng.randrange(3000)}" for _ in range(length)] + phrase * rng.randrange(2)
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(0, 1 + length // 25)):
                text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows) * 7 % 100003, " ".join(text), "other", 1))
    return rows


def test_equals_brute_force(spark):
    rows = _near_copies(5, 45, 9)
    rows += [(90001, None, "x", 1), (90002, "", "x", 1), (90003, " \n\t", "x", 1), (90004, rows[0][1].upper(), "x", 1),
             (90005, "one two", "x", 1), (90006, "One\ntwo", "x", 1), (90007, "é à " * 3000, "x", 1)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), 4, 85).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 4, 85)


def test_group_of_near_copies_around_a_hub(spark):
    rng = random.Random(1)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(300):
        text = list(base)
        for k in rng.sample(range(120), rng.randrange(6)):
            text[k] = f"x{i}-{k}"
        rows.append((i + 5, " ".join(text), "", 0))
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 4, 85).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 4, 85)


def test_large_blocks_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SETS", 20)
    small, large = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
    close_pairs = nd._close_pairs
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(400):
        text = list(base)
        for k in rng.sample(range(60), rng.choice([0, 1, 2, 3, 5])):
            text[k] = f"x{i}-{k}"
        rows.append((i + 5, " ".join(text), "", 0))

    def counted(sketches, sizes, percent):
        (large if len(sizes) > 80 else small).add(1)
        return close_pairs(sketches, sizes, percent)

    monkeypatch.setattr(nd, "_close_pairs", counted)
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 4, 85).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 4, 85)
    assert small.value > 0 and large.value == 0


def test_odd_rows_and_one_kept_per_group(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(None, long, "x", 1), (3, long, "y", 1), (3, long, "y", 1), (9, long + " end", "z", 2), (4, None, "n", 3)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)  # the row without an id comes first in the one task
    got = near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, None), (3, 3), (3, 3), (9, 3), (4, 4)], key=str)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 3, 4]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
