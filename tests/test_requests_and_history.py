"""Load requests, rating history and dump files without a time in their name (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from builders import HEADERS, day, feed_df

from reelmerge.plans import jobs
from reelmerge.plans.catalogue import Catalogue
from reelmerge.session import local_path, shared_dir
from reelmerge.sources.dump_files import load_dump_directory, read_dump_files
from reelmerge.sources.feeds import FEED_TABLES


def _title(key, name="T"):
    return f"{key}\tmovie\t{name}\t{name}\t0\t1990\t\\N\t90\tDrama"


def _tables(spark) -> str:
    folder = tempfile.mkdtemp(prefix="requests-")
    feeds = {
        "title_feed": feed_df(spark, "titles", [(day(2), 0, [_title("tt1", "old")]), (day(9), 0, [_title("tt1", "new"), _title("tt2"), "short"])]),
        "person_feed": feed_df(spark, "names", [(day(2, 1), 0, ["nm1\tAda\t\\N\t\\N\tactor\ttt1,tt2"])]),
        "credit_feed": feed_df(spark, "principals", [(day(2, 2), 0, ["tt2\tnm1,nm2"])]),
        "rating_feed": feed_df(spark, "ratings", [
            (day(2, 3), 0, ["tt1\t5.0\t1", "tt1\t6.0\t2", "tt2\t1.0\t1"]), (day(2, 9), 0, ["tt1\t6.0\t2"]),
            (day(9, 3), 0, ["tt1\t\\N\t3", "tt2\t2.0\t9"])]),
    }
    for name, table in feeds.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    requests = [(1, "RATINGS", day(9, 3)), (2, "titles", day(9)), (3, " names", day(2, 1)), (4, "ratings", day(9, 3)),
                (5, "ratings", day(2, 9)), (6, "Names", day(2, 1)), (7, "titles", day(2)), (8, "ratings", day(2, 3)),
                (9, "principals", day(2, 2)), (10, "titles", day(9)), (11, "ratings", day(20))]
    spark.createDataFrame(requests, "request_id long, ingestion_type string, dump_at timestamp").write.parquet(
        os.path.join(folder, "load_requests.parquet"))
    return folder


def test_requested_loads_run_in_request_order(spark):
    folder = _tables(spark)
    rows = jobs.load_requests_catalogue(spark, folder).collect()
    by_table = lambda name, *columns: sorted(tuple(r[c] for c in columns) for r in rows if r["table_name"] == name)
    assert by_table("titles", "title_id", "primary_title") == [("tt1", "new"), ("tt2", "T")]
    assert by_table("names", "name_id", "primary_name") == [("nm1", "Ada")]
    # The first ratings load ran before any title was stored and kept nothing; its rerun collapses into it.
    assert by_table("ratings", "title_id", "average_rating", "num_votes") == [("tt1", 6.0, 2), ("tt2", 1.0, 1)]
    assert by_table("links", "title_id", "name_id", "relation_type") == [("tt1", "nm1", 2), ("tt2", "nm1", 1), ("tt2", "nm1", 2)]
    report = {r["request_id"]: (r["load_kind"], r["accepted"]) for r in jobs.run_load_requests(spark, folder).collect()}
    assert report[1] == ("ratings", True) and report[3] == (None, False) and len(report) == 11


def test_rating_history(spark):
    rows = sorted(tuple(r) for r in jobs.rating_history(spark, _tables(spark)).collect())
    assert [(r[0].day, r[0].hour, *r[1:]) for r in rows] == [
        (2, 3, "tt1", "inserted", None, None, 6.0, 2), (9, 3, "tt1", "updated", 6.0, 2, None, 3),
        (9, 3, "tt2", "inserted", None, None, 2.0, 9)]


def test_files_without_a_time_in_their_name(spark):
    folder = tempfile.mkdtemp(prefix="dumps-")
    for kind, feed, line in (("title.basics", "titles", _title("tt1")), ("title.ratings", "ratings", "tt1\t7.5\t10")):
        with open(os.path.join(folder, f"{kind}.tsv"), "w", encoding="utf-8") as file:
            file.write(f"{HEADERS[feed]}\n{line}\n")
    tables = load_dump_directory(spark, folder, dt.datetime(2026, 11, 3))
    assert {kind: table.count() for kind, table in tables.items()} == {"title.basics": 1, "title.ratings": 1}
    titles = read_dump_files(spark, f"{folder}/title.basics.tsv", dt.datetime(2026, 11, 2))
    ratings = read_dump_files(spark, f"{folder}/title.ratings.tsv", dt.datetime(2026, 11, 3))
    cat = Catalogue(spark, feeds={"titles": titles, "ratings": ratings})
    assert [tuple(r) for r in cat.ratings.collect()] == [("tt1", 7.5, 10)]
    with pytest.raises(Exception, match="no dump time"):
        read_dump_files(spark, folder).collect()


def test_blank_lines_have_a_key(spark):
    from reelmerge.plans.reports import approx_distinct_keys

    lines = feed_df(spark, "ratings", [(day(2, 3), 0, ["tt1\t1.0\t1", "", "tt1\t2.0\t1", "tt2"])])
    cat = Catalogue(spark, feeds={feed: lines for feed in ("titles", "names", "principals", "ratings")})
    assert {r["approx_keys"] for r in approx_distinct_keys(cat).collect()} == {3}


def test_as_of_is_read_in_utc(spark):
    folder = _tables(spark)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert jobs.ratings_as_of(spark, folder, "2026-11-09 00:00:00").count() == 1
            assert jobs.ratings_as_of(spark, folder, "2026-11-09 03:00:00").count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_second_pass_takes_the_stored_parents(spark):
    written = os.path.join(local_path(shared_dir(spark)), "*-since-*")
    before = set(glob.glob(written))
    rows = jobs.reload_changes_nothing(spark, _tables(spark)).collect()
    assert [r["table_name"] for r in rows] == ["titles", "names", "ratings", "links"]
    assert all(r["rows_after"] == r["rows_before"] and r["changed_rows"] == 0 for r in rows)
    assert set(glob.glob(written)) == before


def test_a_second_pass_applies_what_the_first_kept(spark, monkeypatch):
    """Ratings and links are checked against their parents once, not again for the second pass."""
    files = {}

    def noted(name, operator):
        def run(target, source, *args):
            files[name] = source.inputFiles()
            return operator(target, source, *args)
        return run

    for name in ("upsert", "set_union"):
        monkeypatch.setattr(jobs, name, noted(name, getattr(jobs, name)))
    rows = {r["table_name"]: tuple(r)[1:] for r in jobs.reload_changes_nothing(spark, _tables(spark)).collect()}
    assert files["upsert"] and all("kept-ratings" in file for file in files["upsert"])
    assert files["set_union"] and all("kept-known_for" in f or "kept-principals" in f for f in files["set_union"])
    tables = jobs.write_catalogue(Catalogue(spark, _tables(spark)), "counted")
    assert rows == {name: (table.count(), table.count(), 0) for name, table in tables.items()}


def test_a_second_pass_over_empty_feeds(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    for feed in ("titles", "names", "principals", "ratings"):
        feed_df(spark, feed, []).write.parquet(f"{folder}/{FEED_TABLES[feed]}.parquet")
    rows = jobs.reload_changes_nothing(spark, folder).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0)] * 4
