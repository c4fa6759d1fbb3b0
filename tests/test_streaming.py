"""Streaming loads over landed files: late files of earlier dumps, and a stop and restart."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from reelmerge.streaming import jobs
from reelmerge.streaming.sources import GrowingTable, landed_lines
from reelmerge.plans.catalogue import Catalogue

from builders import day, feed_df


def _land(feed, folder):
    feed.write.mode("append").partitionBy("file_name").parquet(folder)
    for row in feed.groupBy("file_name").agg(F.unix_micros(F.min("landed_at")).alias("us")).collect():
        directory = os.path.join(folder, f"file_name={row['file_name']}")
        for name in os.listdir(directory):
            if not name.startswith((".", "_")):
                os.utime(os.path.join(directory, name), (row["us"] / 1e6, row["us"] / 1e6))


def test_late_title_file_displaces_and_restart_resumes(spark):
    # The 2nd's file lands after the 9th's dump and holds an earlier line for tt1.
    late = "title.basics.20261102T0000.p001.tsv"
    titles = feed_df(spark, "titles", [
        (day(2), 0, ["tt2\tshort\tTwo\tTwo\t0\t\\N\t\\N\t\\N\t\\N"]),
        (day(9), 0, ["tt1\tmovie\tLater\tLater\t0\t2001\t\\N\t90\tDrama", "bad line"]),
        (day(2), 1, ["tt1\tmovie\tEarlier\tEarlier\t0\t2001\t\\N\t90\tDrama"]),
    ], landed={late: day(10)})
    root = tempfile.mkdtemp(prefix="stream-")
    incoming = os.path.join(root, "in")
    folders = jobs.StreamFolders(output=os.path.join(root, "out"), checkpoints=os.path.join(root, "cp"))

    def run():
        lines = landed_lines(spark, incoming, 1)
        jobs.await_all([jobs.start_quarantine(lines, "titles", folders),
                        jobs.start_first_line_table(lines, "titles", folders)])
        return {r["title_id"]: r["primary_title"] for r in jobs.current_table(spark, folders, "titles").collect()}

    _land(titles.filter(F.col("file_name") != late), incoming)
    assert run() == {"tt1": "Later", "tt2": "Two"}
    _land(titles.filter(F.col("file_name") == late), incoming)
    assert run() == {"tt1": "Earlier", "tt2": "Two"}
    assert run() == {"tt1": "Earlier", "tt2": "Two"}
    quarantine = jobs.quarantined(spark, folders, "titles").collect()
    assert [(r["line"], r["reason"]) for r in quarantine] == [("bad line", "short_line")]
    batch = {r["title_id"]: r["primary_title"] for r in Catalogue(spark, feeds={"titles": titles}).titles.collect()}
    assert batch == {"tt1": "Earlier", "tt2": "Two"}


def test_rating_waits_for_its_title(spark):
    # The title's file lands after the ratings of later dumps; the first rating dump is older than the title's dump.
    titles = feed_df(spark, "titles", [(day(3), 0, ["tt1\tmovie\tOne\tOne\t0\t2001\t\\N\t90\tDrama"])])
    ratings = feed_df(spark, "ratings", [(day(2, 3), 0, ["tt1\t1.0\t1"]), (day(4), 0, ["tt1\t5.0\t5", "tt1\t6.0\t6"])])
    root = tempfile.mkdtemp(prefix="stream-")
    folders = jobs.StreamFolders(output=os.path.join(root, "out"), checkpoints=os.path.join(root, "cp"))
    incoming = {feed: os.path.join(root, feed) for feed in ("titles", "ratings")}
    os.makedirs(incoming["titles"])

    def run():
        streams = {feed: landed_lines(spark, folder) for feed, folder in incoming.items()}
        jobs.await_all([jobs.start_rating_table(streams, folders)])
        return [tuple(r) for r in jobs.current_table(spark, folders, "ratings").collect()]

    _land(ratings, incoming["ratings"])
    assert run() == []
    _land(titles, incoming["titles"])
    assert run() == [("tt1", 6.0, 6)]


def test_micro_batches_write_in_proportion_to_their_rows(spark):
    files, titles = 8, 20
    feed = feed_df(spark, "titles", [
        (day(2), part, [f"tt{part}-{i}\tshort\tT\tT\t0\t\\N\t\\N\t\\N\t\\N" for i in range(titles)]) for part in range(files)])
    root = tempfile.mkdtemp(prefix="stream-")
    folders = jobs.StreamFolders(output=os.path.join(root, "out"), checkpoints=os.path.join(root, "cp"))
    _land(feed, os.path.join(root, "in"))
    jobs.await_all([jobs.start_first_line_table(landed_lines(spark, os.path.join(root, "in"), 1), "titles", folders)])
    assert jobs.current_table(spark, folders, "titles").count() == files * titles
    written = glob.glob(os.path.join(folders.table("titles"), "**", "*.parquet"), recursive=True)
    assert spark.read.parquet(*written).count() <= 3 * files * titles


def test_a_micro_batch_of_two_feeds_is_one_job(spark):
    titles = feed_df(spark, "titles", [
        (day(2), part, [f"tt{part}\tshort\tT\tT\t0\t\\N\t\\N\t\\N\t\\N"]) for part in range(20)])
    ratings = feed_df(spark, "ratings", [(day(3), 0, ["tt1\t5.0\t5", "tt19\t6.0\t6", "tt20\t7.0\t7"])])
    root = tempfile.mkdtemp(prefix="stream-")
    folders = jobs.StreamFolders(output=os.path.join(root, "out"), checkpoints=os.path.join(root, "cp"))
    streams = {}
    for name, feed in (("titles", titles), ("ratings", ratings)):
        _land(feed, os.path.join(root, name))
        streams[name] = landed_lines(spark, os.path.join(root, name))
    query = jobs.start_rating_table(streams, folders)
    jobs.await_all([query])
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) == 1
    table = jobs.current_table(spark, folders, "ratings")
    assert sorted(map(tuple, table.collect())) == [("tt1", 5.0, 5), ("tt19", 6.0, 6)]


def test_growing_table_keeps_one_row_per_key(spark):
    schema = "key string, at int, value string"
    loads = [[("a", 5, "a5"), ("a", 7, "a7"), (None, 5, "none")], [("a", 3, "a3"), ("c", 1, "c1")], [("a", 9, "a9"), ("b", 2, "b2")],
             [], [("c", 0, "c0"), (None, 6, "none later")]]
    tables = {last: GrowingTable(spark, tempfile.mkdtemp(prefix="growing-"), ["key"], ["at"], last) for last in (False, True)}
    for last, table in tables.items():
        assert table.read() is None
        want = {}
        for batch_id, load in enumerate(loads):
            for _ in range(2):  # as after a failure
                table.add(spark.createDataFrame(load, schema), batch_id)
            for row in load:
                want[row[0]] = (max if last else min)(row, want.get(row[0], row), key=lambda r: r[1])
            assert sorted(map(tuple, table.read().collect()), key=str) == sorted(want.values(), key=str)


def test_reading_some_columns_leaves_the_others_out_of_the_shuffle(spark):
    table = GrowingTable(spark, tempfile.mkdtemp(prefix="growing-"), ["key"], ["at"])
    table.add(spark.createDataFrame([("a", 5, "a5", "x"), ("a", 3, "a3", "y")], "key string, at int, value string, other string"), 0)
    some = table.read(columns=["key", "value"])
    assert list(map(tuple, some.collect())) == [("a", "a3")]
    assert "other" not in some._jdf.queryExecution().sparkPlan().toString()


def test_row_counts_take_few_tasks_and_leave_the_session_as_it_was(spark):
    lines = feed_df(spark, "titles", [(day(2), 0, ["tt1\tshort\tOne\tOne\t0\t\\N\t\\N\t\\N\t\\N", "bad line"]), (day(9), 0, [])])
    root = tempfile.mkdtemp(prefix="stream-")
    folders = jobs.StreamFolders(output=os.path.join(root, "out"), checkpoints=os.path.join(root, "cp"))
    _land(lines, os.path.join(root, "in"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        query = jobs.start_row_counts({"titles": landed_lines(spark, os.path.join(root, "in"))}, folders)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "30"
        jobs.await_all([query])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    counts = {r["dump_at"]: r[2:] for r in jobs.current_table(spark, folders, "row_counts").collect()}
    assert counts == {day(2): (2, 1, 1), day(9): (0, 0, 0)}
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] <= 4
