"""New dumps merged into stored tables give the tables of the whole history, and only net changes come out."""

from __future__ import annotations

from builders import day, feed_df

from reelmerge.plans import reports
from reelmerge.plans.catalogue import Catalogue

SINCE = "2026-11-23 00:00:00"


def test_hot_keys_are_split(spark):
    """Most rating lines are the same line: the joins that look them up are dealt over several tasks."""
    keys = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000", "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {key: spark.conf.get(key, None) for key in keys}
    lines = feed_df(spark, "ratings", [(day(3), 0, ["tt1\t5.0\t1"] * 20_000 + [f"tt{i}\t5.0\t1" for i in range(300)])])
    titles = feed_df(spark, "titles", [(day(2), 0, [f"tt{i}\tmovie\tT\tT\t0\t1990\t\\N\t90\tDrama" for i in range(300)])])
    empty = {feed: feed_df(spark, feed, []) for feed in ("names", "principals")}
    cat = Catalogue(spark, feeds={"ratings": lines.repartition(6), "titles": titles, **empty})
    try:
        for key, value in keys.items():
            spark.conf.set(key, value)
        for result, rows in ((cat.known_title_flags(), 20_300), (reports.repeated_lines(cat), 20_000)):
            assert len(result.collect()) == rows
            assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
