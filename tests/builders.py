"""Small feed tables built inside tests (all content is made up for the tests)."""

from __future__ import annotations

import datetime as dt

FEED_SCHEMA = ("line_id bigint, file_name string, line_no bigint, line string, "
               "dump_at timestamp, landed_at timestamp")

HEADERS = {
    "titles": "titleId\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres",
    "names": "nameId\tprimaryName\tbirthYear\tdeathYear\tprimaryProfession\tknownForTitles",
    "principals": "titleId\tnameIds",
    "ratings": "titleId\taverageRating\tnumVotes",
    "crew": "titleId\tdirectors\twriters",
    "episodes": "titleId\tparentTitleId\tseasonNumber\tepisodeNumber",
    "akas": "titleId\tordering\ttitle\tregion\tlanguage\ttypes\tattributes\tisOriginalTitle",
}
KINDS = {"titles": "title.basics", "names": "name.basics", "principals": "title.principals",
         "ratings": "title.ratings", "crew": "title.crew", "episodes": "title.episode", "akas": "title.akas"}


def day(d: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 11, d, hour)


def feed_rows(feed: str, files: list[tuple[dt.datetime, int, list[str]]], landed: dict | None = None) -> list[tuple]:
    """Rows of a feed table: each file is (dump time, part number, data lines); a header comes first."""
    rows = []
    line_id = 0
    for dump_at, part, lines in files:
        name = f"{KINDS[feed]}.{dump_at:%Y%m%dT%H%M}.p{part:03d}.tsv"
        landed_at = (landed or {}).get(name, dump_at + dt.timedelta(minutes=5 + part))
        for number, text in enumerate([HEADERS[feed], *lines], start=1):
            line_id += 1
            rows.append((line_id, name, number, text, dump_at, landed_at))
    return rows


def feed_df(spark, feed: str, files, landed: dict | None = None):
    return spark.createDataFrame(feed_rows(feed, files, landed), FEED_SCHEMA)
