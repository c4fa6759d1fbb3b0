"""Episodes, seasons, crew, alternative titles and title records worked out by hand (all content is made up)."""

from __future__ import annotations

import pytest

from builders import day, feed_df

from reelmerge.plans import jobs, title_pages
from reelmerge.plans.catalogue import Catalogue
from reelmerge.sinks.tables import write_table


def _title(key, kind="tvEpisode"):
    return f"{key}\t{kind}\t{key}\t{key}\t0\t1990\t\\N\t90\tDrama"


FILES = {
    "titles": [(day(2), [_title(k) for k in ("tt1", "tt2", "tt3", "tt4", "tt5")] + [_title("s1", "tvSeries")]),
               (day(9), [_title("late")])],
    "names": [(day(2, 1), ["nm1\tAda\t\\N\t\\N\t\\N\ttt1", "nm2\t\\N\t\\N\t\\N\t\\N\t\\N"]), (day(9, 1), ["nm3\tCy\t\\N\t\\N\t\\N\ttt1"])],
    "principals": [(day(2, 2), ["tt1\tnm2,nm1,nm2"])],
    "ratings": [(day(2, 3), ["tt1\t8.0\t10", "tt2\t8.0\t30", "tt3\t\\N\t5", "tt4\t9.9\t0"]), (day(9, 3), ["tt1\t8.0\t10", "late\t2.0\t1"])],
    "crew": [(day(2, 4), [" tt1\tnm2, nm1,\tnm1", "tt1\t\\N\tnm9", "short\tnm1"]), (day(9, 4), ["tt2\tnm1\t"])],
    "episodes": [(day(2, 5), ["tt1\ts1\t1\t1", "tt2\ts1\t1\t2", "tt1\ts1\t9\t9", "tt3\ts1\t1\t3", "tt4\ts1\t0\t\\N", "late\ts1\t1\t4",
                              "tt5\t\\N\t1\t1", "tt5\ts1\tS2\t1", "tt5\tnone\t1\t1", "tt5\ts1\t\\N\t7"]),
                 (day(16, 5), ["late\ts1\t2\t1"])],
    "akas": [(day(2, 6), ["tt1\t2\tEins\tDE\tde\ta,,b\t\\N\t0", "tt1\t02\tother\t\\N\t\\N\t\\N\t\\N\t1", "tt1\t1\t\tde\t\\N\t\t\\N\t\\N",
                          "tt1\t\\N\tx\t\\N\t\\N\t\\N\t\\N\t0", "tt1\t3\tx\t\\N\t\\N\t\\N\t\\N\tyes", "late\t1\tx\t\\N\t\\N\t\\N\t\\N\t0"]),
             (day(9, 6), ["tt1\t4\tEins\t\\N\t\\N\t\\N\t\\N\t0", "tt1\t5\t\\N\t\\N\t\\N\t\\N\t\\N\t0"])],
}


def _feeds(spark, keep):
    return {feed: feed_df(spark, feed, [(at, 0, lines) for at, lines in files if keep(at)]) for feed, files in FILES.items()}


@pytest.fixture(scope="module")
def cat(spark):
    return Catalogue(spark, feeds=_feeds(spark, lambda at: True))


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_loads(cat):
    assert _rows(cat.episodes) == [("late", "s1", 2, 1), ("tt1", "s1", 1, 1), ("tt2", "s1", 1, 2), ("tt3", "s1", 1, 3),
                                   ("tt4", "s1", 0, None), ("tt5", "s1", None, 7)]
    assert _rows(cat.crew) == [("tt1", "nm1", "director"), ("tt1", "nm1", "writer"), ("tt1", "nm2", "director"),
                               ("tt2", "nm1", "director")]
    assert _rows(cat.alternative_titles) == [
        ("tt1", 1, "", "de", None, None, None, None), ("tt1", 2, "Eins", "DE", "de", ["a", "", "b"], None, False),
        ("tt1", 4, "Eins", None, None, None, None, False), ("tt1", 5, None, None, None, None, None, False)]


def test_seasons(cat):
    assert _rows(title_pages.season_ratings(cat.episodes, cat.ratings)) == [
        ("s1", 0, 1, 0, 0, None, None), ("s1", 1, 3, 2, 40, 8.0, "tt2"), ("s1", 2, 1, 1, 1, 2.0, "late")]


def test_records_read_titles_and_people_where_first_lines_are_stored(spark, cat):
    tables = jobs._record_tables(Catalogue(spark, feeds=_feeds(spark, lambda at: True)), "records")
    for name, firsts in (("titles", "title-firsts"), ("names", "name-firsts")):
        assert all(firsts in file for file in tables[name].inputFiles())
        assert sorted(map(str, tables[name].collect())) == sorted(map(str, getattr(cat, name).collect()))
    assert all(".zstd.parquet" in file or ".zst" in file for table in tables.values() for file in table.inputFiles())
