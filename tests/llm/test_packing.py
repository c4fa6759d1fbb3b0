"""Packing: every token in one place, no gaps, few sequences; and against the tokenizer's own ids."""

import random
import zlib
from collections import defaultdict

import numpy as np

from reelmerge.llm import packing, tokens


def test_packs_every_piece_without_gaps(spark, monkeypatch):
    definition = tokens.tokenizer_file("word_bpe_49k.json")
    rng = random.Random(4)
    rows = [(i // 2, " ".join(rng.choices(["made", "up", "words", "Wörter!", "x1"], k=rng.randrange(70))), "x")
            for i in range(900)] + [(5, None, "y"), (None, "", "y"), (7, "long one " * 500, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    monkeypatch.setattr(packing, "SHARD_PIECES", 200)
    got = packing.pack_documents(docs, definition, capacity=128, keep_ids=True).collect()

    tokenizer, want = tokens.load_tokenizer(definition), []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want += [(doc_id, k, s, ids[s:s + 128]) for k, s in enumerate(range(0, len(ids), 128))]
    assert sorted(map(str, want)) == sorted(str((r["doc_id"], r["piece"], r["start"], r["token_ids"])) for r in got)
    assert all(r["ids_crc32"] == zlib.crc32(np.array(r["token_ids"], "<u4")) for r in got)

    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        assert sum(n for _, n in places) <= 128
    assert len(sequences) <= 1.02 * -(-sum(r["length"] for r in got) // 128) + 1


def test_crossover_keeps_items_once_and_improves():
    rng = np.random.default_rng(1)
    lengths = rng.integers(20, 70, 300).tolist()
    start = packing._start_population(lengths, 100, rng)
    child = packing.cross(start[0], start[-1], rng)
    assert sorted(i for items in child.bins for i in items) == list(range(300))
    assert all(100 - sum(lengths[i] for i in b) == f >= 0 for b, f in zip(child.bins, child.free))
    assert packing.evolve(start, rng).fitness() >= max(p.fitness() for p in start)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, tokens.tokenizer_file("word_bpe_49k.json")).count() == 0


def test_crossover_beats_best_fit():
    """Sixty parts that fill twenty sequences exactly; best fit alone needs twenty-two for them."""
    rng = np.random.default_rng(0)
    lengths = []
    for _ in range(20):
        a, b = rng.integers(26, 45, 2).tolist()
        lengths += [a, b, 100 - a - b]
    start = packing._start_population(lengths, 100, rng)
    best = packing.evolve(start, rng)
    assert len(best.bins) < min(len(p.bins) for p in start)
    assert sorted(i for items in best.bins for i in items) == list(range(60))
