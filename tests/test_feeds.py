"""Feed parsing: malformed lines, typing, and numbering of lines in load order."""

from __future__ import annotations

from reelmerge.sources.feeds import LAYOUTS, parse_feed, with_load_position, data_lines

from builders import day, feed_df


def test_rating_lines_parse_and_reject(spark):
    lines = ["tt1\t7.5\t100", "tt2\t7,5\t10", "tt3\t8.0\t1,234", "tt4\t\\N\t-7", "\\N\t5.0\t1",
             "tt5\t6.0", "", "tt6\t6.1\t12\tsurplus", "tt7 \t9.0\t5\r", "tt8\t9\t5", "tt9\t1.0\t12x"]
    parsed = parse_feed(feed_df(spark, "ratings", [(day(2, 3), 0, lines)]), LAYOUTS["ratings"])
    rows = {r["line_no"]: (r["title_id"], r["average_rating"], r["num_votes"]) for r in parsed.rows.collect()}
    assert rows == {2: ("tt1", 7.5, 100), 5: ("tt4", None, -7), 9: ("tt6", 6.1, 12), 10: ("tt7 ", 9.0, 5)}
    reasons = {r["line_no"]: r["reason"] for r in parsed.malformed.collect()}
    assert reasons == {3: "bad_value", 4: "bad_value", 6: "null_key", 7: "short_line", 8: "short_line",
                       11: "bad_value", 12: "bad_value"}


def test_title_fields_are_exact(spark):
    lines = ['tt1\tmovie\t  "Quoted\t\\N\t0\t1999\t\\N\t90\tDrama,,Comedy',
             "tt2\tshort\tA\tA\t2\t2000\t\\N\t5\tX",
             "tt3\tshort\tB\tB\t1\tc1920\t\\N\t5\tX",
             "tt4\tshort\tC\tC\t\\N\t\\N\t\\N\t\\N\t\\N"]
    parsed = parse_feed(feed_df(spark, "titles", [(day(2), 0, lines)]), LAYOUTS["titles"])
    rows = {r["title_id"]: r for r in parsed.rows.collect()}
    assert set(rows) == {"tt1", "tt4"}
    assert rows["tt1"]["primary_title"] == '  "Quoted'
    assert rows["tt1"]["original_title"] is None
    assert rows["tt1"]["is_adult"] is False and rows["tt1"]["start_year"] == 1999
    assert rows["tt1"]["genres"] == "Drama,,Comedy"
    assert rows["tt4"]["is_adult"] is None and rows["tt4"]["genres"] is None


def test_load_position_spans_files_and_dumps(spark):
    files = [(day(9), 1, ["b1", "b2"]), (day(2), 0, ["a1"]), (day(9), 0, ["c1", "c2", "c3"]), (day(2), 1, [])]
    numbered = with_load_position(data_lines(feed_df(spark, "ratings", files)))
    got = [(r["file_name"][-8:-4], r["line_no"], r["ord"]) for r in numbered.orderBy("ord").collect()]
    assert [g[2] for g in got] == [1, 2, 3, 4, 5, 6]
    assert [(g[0], g[1]) for g in got] == [("p000", 2), ("p000", 2), ("p000", 3), ("p000", 4), ("p001", 2), ("p001", 3)]
