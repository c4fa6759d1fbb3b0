"""Scalar column functions: null markers, lists, white space and relation codes."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelmerge.functions import null_if_marker, relation_code, split_list, strip_space, drop_trailing_cr


def _one(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_null_marker_only_exact(spark):
    assert _one(spark, ["\\N", "", " \\N", "\\n", None], null_if_marker) == [None, "", " \\N", "\\n", None]


def test_split_list_keeps_items(spark):
    got = _one(spark, ["a,,b,", "", None, "x", " a, b"], split_list)
    assert got == [["a", "", "b", ""], None, None, ["x"], [" a", " b"]]


def test_strip_space_unicode(spark):
    values = ["\u00a0nm1\u3000", "\u2003tt2 ", "a b", "\t\r\nx\x0b", "", "\u200bz"]
    # U+200B (zero width space) is not white space for str.strip and stays.
    assert _one(spark, values, strip_space) == [v.strip() for v in values]


def test_drop_one_trailing_cr(spark):
    assert _one(spark, ["a\r", "a\r\r", "a", "\r"], drop_trailing_cr) == ["a", "a\r", "a", ""]


def test_relation_code(spark):
    cases = {"1": 1, " 1 ": 1, "principal": 1, "PRINCIPAL": 1, "+2": 2, "Known_For": 2, "2": 2,
             "0": None, "3": None, "1.0": None, " principal ": None, "": None, None: None, "-1": None,
             "99999999999999999999999": None, "known for": None}
    keys = list(cases)
    assert _one(spark, keys, relation_code) == [cases[k] for k in keys]
