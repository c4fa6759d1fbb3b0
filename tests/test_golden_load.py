"""A tiny catalogue loaded end to end, with every outcome worked out by hand (made-up content)."""

from __future__ import annotations

import pytest

from reelmerge.operators.merge import insert_new, rows_differing, set_union, upsert
from reelmerge.plans import reports
from reelmerge.plans.catalogue import Catalogue
from reelmerge.sources.feeds import LOAD_ORDER

from builders import day, feed_df


@pytest.fixture(scope="module")
def cat(spark):
    feeds = {
        "titles": feed_df(spark, "titles", [
            (day(2), 0, ["tt1\tmovie\tOne\tOne\t0\t2001\t\\N\t90\tDrama", "tt2\tshort\tTwo\tTwo\t\\N\t\\N\t\\N\t\\N\t\\N"]),
            (day(9), 0, ["tt1\tmovie\tOne again\tOne\t0\t2001\t\\N\t91\tDrama", "tt3\tmovie\tThree\tThree\t1\t2003\t\\N\t80\t"]),
        ]),
        "names": feed_df(spark, "names", [
            (day(2, 1), 0, ["nm1\tAda\t1950\t\\N\tactor,writer\ttt1, tt3,tt9", "nm2\tBo\t\\N\t\\N\t\\N\t\\N"]),
            (day(9, 1), 0, ["nm3\tCy\t1970\t\\N\t\ttt1", "nm1\tAda B\t1950\t\\N\tactor\ttt2"]),
        ]),
        "principals": feed_df(spark, "principals", [
            (day(2, 2), 0, ["tt1\tnm1, nm2,nm4"]),
            (day(9, 2), 0, ["tt3\tnm3", " tt2\tnm1 "]),
        ]),
        "ratings": feed_df(spark, "ratings", [
            (day(2, 3), 0, ["tt1\t5.0\t10", "tt1\t6.0\t20", "tt3\t7.0\t5"]),
            (day(9, 3), 0, ["tt3\t8.0\t7", "tt1\t\\N\t30", "tt1 \t9.9\t1"]),
        ]),
    }
    return Catalogue(spark, feeds=feeds)


def test_titles_first_line_wins(cat):
    rows = {r["title_id"]: (r["primary_title"], r["runtime_minutes"]) for r in cat.titles.collect()}
    assert rows == {"tt1": ("One", 90), "tt2": ("Two", None), "tt3": ("Three", 80)}


def test_names_first_line_wins(cat):
    rows = {r["name_id"]: (r["primary_name"], r["primary_profession"]) for r in cat.names.collect()}
    assert rows == {"nm1": ("Ada", ["actor", "writer"]), "nm2": ("Bo", None), "nm3": ("Cy", None)}


def test_ratings_last_kept_wins(cat):
    rows = {r["title_id"]: (r["average_rating"], r["num_votes"]) for r in cat.ratings.collect()}
    assert rows == {"tt1": (None, 30), "tt3": (8.0, 7)}


def test_orphan_ratings(cat):
    rows = {(r["dump_at"].day, r["title_id"], r["known_later"]) for r in reports.orphan_ratings(cat).collect()}
    assert rows == {(2, "tt3", True), (9, "tt1 ", False)}


def test_links(cat):
    links = {tuple(r) for r in cat.links.collect()}
    assert links == {("tt1", "nm1", 2), ("tt1", "nm3", 2), ("tt2", "nm1", 2), ("tt1", "nm1", 1),
                     ("tt1", "nm2", 1), ("tt3", "nm3", 1), ("tt2", "nm1", 1)}


def test_pairs_under_both_relations(cat):
    pairs = {tuple(r) for r in reports.pairs_with_both_relations(cat).collect()}
    # nm1's 01:00 person load adds (tt2, nm1) as known-for before the 02:00 principals load.
    assert pairs == {("tt1", "nm1", 2), ("tt2", "nm1", 2)}


def test_reload_changes_nothing(cat):
    titles, names, ratings, links = cat.titles, cat.names, cat.ratings, cat.links
    again = [
        (titles.unionByName(insert_new(titles, cat.rows("titles"), ["title_id"], LOAD_ORDER)), titles, ["title_id"]),
        (names.unionByName(insert_new(names, cat.rows("names"), ["name_id"], LOAD_ORDER)), names, ["name_id"]),
        (upsert(ratings, cat.kept_ratings, ["title_id"], ["dump_at"]), ratings, ["title_id"]),
        (set_union(links, cat.kept_links.select(*links.columns)), links, links.columns),
    ]
    for after, before, keys in again:
        assert after.count() == before.count()
        assert rows_differing(before, after, keys).count() == 0


def test_integrity(cat):
    checks = {r["check_name"]: r["violations"] for r in
              reports.integrity_checks(cat.titles, cat.names, cat.ratings, cat.links).collect()}
    assert set(checks.values()) == {0}


def test_rating_report(cat):
    rows = {r["dump_at"].day: tuple(r)[1:] for r in reports.rating_load_report(cat).collect()}
    # rows_read, malformed, staged, orphans, inserted, updated, unchanged
    assert rows == {2: (3, 0, 2, 1, 1, 0, 0), 9: (3, 0, 3, 1, 1, 1, 0)}
