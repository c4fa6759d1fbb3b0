"""Keyed merge patterns: first and last per key, insert-if-absent, upsert and set union."""

from __future__ import annotations

from reelmerge.operators.merge import insert_if_absent, insert_new, pick_per_key, set_union, upsert


def test_pick_first_and_last(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("k", 2, None), ("j", 5, "x")], "k string, o int, v string")
    first = {r["k"]: r["v"] for r in pick_per_key(df, ["k"], ["o"], values=["v"]).collect()}
    last = {r["k"]: r["v"] for r in pick_per_key(df, ["k"], ["o"], last=True, values=["v"]).collect()}
    assert first == {"k": "a", "j": "x"} and last == {"k": "c", "j": "x"}


def test_insert_keeps_stored_then_first_new(spark):
    target = spark.createDataFrame([("a", "old")], "k string, v string")
    source = spark.createDataFrame([("a", "new", 1), ("b", "b2", 2), ("b", "b1", 1)], "k string, v string, o int")
    added = {tuple(r) for r in insert_new(target, source, ["k"], ["o"]).collect()}
    assert added == {("b", "b1")}
    merged = {tuple(r) for r in insert_if_absent(target, source, ["k"], ["o"]).collect()}
    assert merged == {("a", "old"), ("b", "b1")}


def test_upsert_overwrites_with_nulls(spark):
    target = spark.createDataFrame([("a", "old"), ("c", "keep")], "k string, v string")
    source = spark.createDataFrame([("a", "x", 1), ("a", None, 2), ("b", "new", 1)], "k string, v string, o int")
    merged = {tuple(r) for r in upsert(target, source, ["k"], ["o"]).collect()}
    assert merged == {("a", None), ("b", "new"), ("c", "keep")}


def test_set_union_removes_repeats_only(spark):
    target = spark.createDataFrame([("t", "n", 1)], "t string, n string, r int")
    source = spark.createDataFrame([("t", "n", 1), ("t", "n", 2), ("t", "n", 2)], "t string, n string, r int")
    assert sorted(tuple(r) for r in set_union(target, source).collect()) == [("t", "n", 1), ("t", "n", 2)]
