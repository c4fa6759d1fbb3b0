"""Near-duplicate vectors against brute force over all pairs."""

import numpy as np

from reelmerge.llm import embeddings as em

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def brute_force(rows, threshold):
    usable = [i for i, (v, e, l, _) in enumerate(rows) if None not in (v, e, l) and e and None not in e
              and np.isfinite(e).all() and np.any(np.array(e) != 0)]
    parent, links = list(range(len(rows))), [0] * len(rows)
    unit = {i: np.array(rows[i][1], np.float32).astype(float) / np.linalg.norm(np.array(rows[i][1], np.float32)) for i in usable}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in usable:
        for j in usable:
            if i < j and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= threshold:
                links[i] += 1
                links[j] += 1
                parent[root(j)] = root(i)
    groups = {}
    for i, row in enumerate(rows):
        groups.setdefault(root(i), []).append(row[0])
    return sorted(((r[0], links[i], min(groups[root(i)], key=lambda x: (x is None, x))) for i, r in enumerate(rows)), key=str)


def _rows(count, copies, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        centre = rng.normal(size=16)
        for _ in range(rng.integers(1, copies)):
            vector = centre + rng.normal(size=16) * rng.choice([0, 0.1, 0.3])
            rows.append((len(rows) * 3 + 1, vector.astype(np.float32).tolist(), int(i % 3), "x"))
    return rows


def test_equals_brute_force(spark, monkeypatch):
    rows = _rows(250, 6)
    rows += [(9001, None, 1, "x"), (9002, [], 1, "x"), (9003, [0.0] * 16, 1, "x"), (9004, [float("nan")] * 16, 1, "x"),
             (9005, rows[0][1], None, "x"), (9006, rows[0][1][:8], 0, "x"), (9007, [None] * 16, 1, "x"), rows[4],
             (9008, [float("inf")] * 16, 1, "x"), (None, rows[0][1], 0, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(em, "BLOCK", 60)  # several blocks per cell
    got = em.near_duplicate_vectors(docs, margin=2.0, cell_rows=60).drop("kept").collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, 0.93)
    found = em.near_duplicate_vectors(docs, cell_rows=60).agg({"n_links": "sum"}).first()[0]
    assert found >= 0.95 * sum(r["n_links"] for r in got)
    assert em.near_duplicate_vectors(docs.limit(0)).count() == 0


def test_pair_that_meets_only_in_a_cell_nearest_to_neither(spark, monkeypatch):
    def at(*degrees):
        return np.stack([np.cos(np.radians(degrees)), np.sin(np.radians(degrees))], axis=1)

    monkeypatch.setattr(em, "_centroids", lambda *_: {"1:2": at(-20, 0, 20)})
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(at(-10.6, 10.6, 60, 61))]
    got = em.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).drop("kept").collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 0.93) == [(0, 1, 0), (1, 1, 0), (2, 1, 2), (3, 1, 2)]
