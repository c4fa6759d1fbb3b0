"""Shards and slots (rows are made up for the tests)."""

from collections import Counter

import numpy as np

from reelmerge.llm.sharding import assign_shards, jump_hash, write_shards


def _jump(key, shards):
    """One key at a time, in whole numbers."""
    shard, target = -1, 0
    while target < shards:
        shard = target
        key = (key * 2862933555777941757 + 1) % 2**64
        target = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


def test_equals_one_key_at_a_time_and_moves_only_to_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 2**64, 20_000, dtype=np.uint64)
    before = jump_hash(keys, 24)
    assert before[:500].tolist() == [_jump(int(k), 24) for k in keys[:500]]
    after = jump_hash(keys, 25)
    moved = after != before
    assert (after[moved] == 24).all() and 0.03 < moved.mean() < 0.05
    assert max(Counter(before.tolist()).values()) < 1.2 * 20_000 / 24
    assert (jump_hash(keys, 1) == 0).all()


def test_slots_have_no_gaps(spark):
    rows = [(i, "x", 1) for i in range(900)] + [(7, "y", 2)] * 400 + [(None, "z", 3)] * 5
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, source string, _rows int").repartition(7), shards=5)
    assert found.columns == ["doc_id", "source", "_rows", "shard", "slot", "grown_shard"]
    found = found.collect()
    assert Counter((r["doc_id"], r["source"], r["_rows"]) for r in found) == Counter(rows)
    for shard in range(5):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots))) and slots
    assert len({(r["doc_id"], r["shard"]) for r in found}) == 901
    assert all(r["grown_shard"] in (r["shard"], 5) for r in found)


def test_empty_table_and_written_shards(spark):
    documents = spark.createDataFrame([(i, "text " * i) for i in range(50)] + [(None, None)], "doc_id long, text string")
    assert assign_shards(documents.limit(0).select("doc_id")).count() == 0
    placed = {r["doc_id"]: r["shard"] for r in assign_shards(documents.select("doc_id"), shards=3).collect()}
    written = spark.read.parquet(write_shards(documents, shards=3, files=2)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in written) == Counter(map(tuple, documents.collect()))
    assert all(placed[r["doc_id"]] == r["shard"] for r in written)
