"""Streaming loads: keep the catalogue tables current as dump files land.

Every job reads streams of landed lines (:func:`~reelmerge.streaming.sources.landed_lines`)
and gives, once every file has landed, exactly the table of the matching
batch load, whatever order the files arrived in:

* titles and people keep each key's first well-formed line in load order, so
  a late file of an earlier dump displaces a row first taken from a later one;
* ratings keep the last line of each title, which counts once a title dump
  that it can depend on has landed;
* links keep the last dump of each candidate, which is a link once the dumps of
  its parents have landed;
* row counts are a streaming count per feed and dump with no watermark, so
  no late line is ever dropped.

All but the counts are kept as :class:`~reelmerge.streaming.sources.GrowingTable`:
a micro-batch costs what its own rows cost, however large the tables have become.
Lines are parsed within the stream, and each micro-batch is one pass over its files
and one write, also where it brings several feeds.

Malformed lines go to a Parquet quarantine through the file sink, which
records every batch it commits and so writes each line once across
restarts.  A stopped job resumes where its checkpoint says.  All checkpoints
and outputs belong in shared storage.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmerge.functions.text import KNOWN_FOR, PRINCIPAL
from reelmerge.operators.links import LINK_COLUMNS, keep_with_parents, known_for_candidates, principal_candidates
from reelmerge.sources.feeds import LAYOUTS, LOAD_ORDER, NAMES, TITLES, parse_feed, parse_lines, text_lines
from reelmerge.streaming.sources import GrowingTable, read_version, write_once, write_version

# What readers of a table see.
COLUMNS = {
    "titles": TITLES.names,
    "names": [c for c in NAMES.names if c != "known_for_titles"],
    "ratings": ["title_id", "average_rating", "num_votes"],
    "links": LINK_COLUMNS,
}


def _first_dumps(feed: str, key: str):
    """The dumps that bring each key of a feed, out of the rows of several feeds."""
    return lambda rows: rows.filter(F.col("feed") == feed).select(key, F.col("dump_at").alias("since"))


def _last_ratings(rows: DataFrame) -> DataFrame:
    return rows.filter("feed = 'ratings'").select(*COLUMNS["ratings"], *LOAD_ORDER)


def _candidates(rows: DataFrame) -> DataFrame:
    """Candidate links of credit and person rows."""
    credits = principal_candidates(rows.filter("feed = 'principals'"))
    known_for = known_for_candidates(rows.filter("feed = 'names'"))
    return credits.unionByName(known_for).select(*LINK_COLUMNS, "dump_at")


# Tables that micro-batches add to: keys, order, whether the last row of a key stays or the first, and for those made from
# the rows of several feeds, where these are and how.
GROWING = {
    "titles": (["title_id"], LOAD_ORDER, False),
    "names": (["name_id"], LOAD_ORDER, False),
    "rated_titles": (["title_id"], ["since"], False, "rating_rows", _first_dumps("titles", "title_id")),
    "last_ratings": (["title_id"], LOAD_ORDER, True, "rating_rows", _last_ratings),
    "title_since": (["title_id"], ["since"], False, "link_rows", _first_dumps("titles", "title_id")),
    "name_since": (["name_id"], ["since"], False, "link_rows", _first_dumps("names", "name_id")),
    "candidates": (LINK_COLUMNS, ["dump_at"], True, "link_rows", _candidates),
}
AVAILABLE_NOW = {"availableNow": True}
# Row counts have one short row per feed and dump, for which a few partitions do.
COUNT_PARTITIONS = 4
# A micro-batch of so many files is listed without a Spark job, which would take longer than the listing.
FILES_LISTED_DIRECTLY = 100


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job writes: its table versions, quarantine and checkpoints."""

    output: str
    checkpoints: str

    def table(self, name: str) -> str:
        return f"{self.output}/{name}"

    def quarantine(self, feed: str) -> str:
        return f"{self.output}/quarantine/{feed}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"


@contextmanager
def _setting(spark: SparkSession, name: str, choose):
    """Hold a session setting, a whole number, as ``choose`` changes it."""
    before = spark.conf.get(name)
    spark.conf.set(name, str(choose(int(before))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _start(df: DataFrame, name: str, folders: StreamFolders, trigger: dict, output_mode: str,
           batch_fn=None, path: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.queryName(f"{name}-{abs(hash(folders.output)) % 10**8}")
              .option("checkpointLocation", folders.checkpoint(name))
              .outputMode(output_mode).trigger(**trigger))
    writer = writer.format("parquet") if batch_fn is None else writer.foreachBatch(batch_fn)
    return writer.start(path)


def start_quarantine(lines: DataFrame, feed: str, folders: StreamFolders,
                     trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append each malformed data line of a feed stream to the feed's quarantine, exactly once."""
    malformed = parse_feed(lines, LAYOUTS[feed]).malformed
    return _start(malformed, f"quarantine-{feed}", folders, trigger, "append", path=folders.quarantine(feed))


def _growing(spark: SparkSession, folders: StreamFolders, name: str) -> GrowingTable:
    """A table that micro-batches add to."""
    keys, order, last, *shared = GROWING[name]
    added, derive = shared or (None, None)
    return GrowingTable(spark, folders.table(name), keys, order, last, added and folders.table(added), derive)


def _rows_of(lines: DataFrame, feed: str, columns: list[str]) -> DataFrame:
    """Well-formed rows of a feed stream."""
    return parse_feed(lines, LAYOUTS[feed]).rows.select(*columns, *LOAD_ORDER)


def _several(rows: dict[str, DataFrame]) -> DataFrame:
    """The rows of several feeds as one stream; columns that a feed lacks are null."""
    union = None
    for feed, own in rows.items():
        own = own.withColumn("feed", F.lit(feed))
        union = own if union is None else union.unionByName(own, allowMissingColumns=True)
    return union


def _add_rows(folders: StreamFolders, added: str):
    """The micro-batch step of a stream of several feeds: its rows are written once, for all tables made from them."""
    tables = [name for name, kept in GROWING.items() if added in kept[3:]]

    def step(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, folders.table(added), batch_id)
        for name in tables:
            _growing(batch.sparkSession, folders, name).pick(batch_id)

    return step


def start_first_line_table(lines: DataFrame, feed: str, folders: StreamFolders,
                           trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Insert-only table of a title or person stream: each key's first well-formed line in load order."""

    def step(batch: DataFrame, batch_id: int) -> None:
        _growing(batch.sparkSession, folders, feed).add(batch, batch_id)

    return _start(_rows_of(lines, feed, COLUMNS[feed]), f"table-{feed}", folders, trigger, "append", batch_fn=step)


def start_rating_table(streams: dict[str, DataFrame], folders: StreamFolders,
                       trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Rating table of the title and rating streams.

    A rating counts when its title was stored by a title dump earlier than its own dump.  If any rating of a title
    counts, its last one does, so only that one is held: it waits until the file that defines its title lands.
    """
    rows = {"titles": _rows_of(streams["titles"], "titles", ["title_id"]),
            "ratings": _rows_of(streams["ratings"], "ratings", COLUMNS["ratings"])}
    return _start(_several(rows), "table-ratings", folders, trigger, "append", batch_fn=_add_rows(folders, "rating_rows"))


def _write_each_version(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, folder, batch_id)
    return write


def start_row_counts(streams: dict[str, DataFrame], folders: StreamFolders,
                     trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Lines read, malformed and well-formed per feed and dump, counted as files land.

    Header lines enter with no count so that a dump of header-only files
    still gets its row of zeros.
    """
    parts = []
    for feed, lines in streams.items():
        parsed = parse_lines(text_lines(lines.filter("line_no >= 1")), LAYOUTS[feed])
        data = F.col("line_no") > 1
        parts.append(parsed.select(F.lit(feed).alias("feed"), "dump_at", data.cast("int").alias("data"),
                                   (data & F.col("reason").isNotNull()).cast("int").alias("malformed")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counts = (union.groupBy("feed", "dump_at")
              .agg(F.sum("data").cast("bigint").alias("rows_read"),
                   F.sum("malformed").cast("bigint").alias("rows_malformed"))
              .withColumn("rows_well_formed", F.col("rows_read") - F.col("rows_malformed")))
    # Every micro-batch runs a task for each partition of the state.  The stream takes the setting over as it starts.
    with _setting(counts.sparkSession, "spark.sql.shuffle.partitions", lambda partitions: min(partitions, COUNT_PARTITIONS)):
        return _start(counts, "row-counts", folders, trigger, "complete",
                      batch_fn=_write_each_version(folders.table("row_counts")))


def start_links(streams: dict[str, DataFrame], folders: StreamFolders, trigger: dict = AVAILABLE_NOW,
                known_for: bool = True) -> StreamingQuery:
    """Link table of the title, person and principals streams.

    A candidate is a link when its title came from an earlier dump and its person from an earlier dump (the same dump
    for known-for links).  If any dump of a candidate makes it a link, its last one does, so only that one is held: it
    waits until the files that define its parents land.  A parent file landing late never admits a candidate its dump
    order rejects.  Without ``known_for`` the table holds the links of credits alone.
    """
    rows = {"titles": _rows_of(streams["titles"], "titles", ["title_id"]),
            "names": _rows_of(streams["names"], "names", ["name_id", "known_for_titles"]),
            "principals": _rows_of(streams["principals"], "principals", ["title_id", "name_ids"])}
    if not known_for:
        rows["names"] = rows["names"].withColumn("known_for_titles", F.lit(None).cast("array<string>"))
    return _start(_several(rows), "links", folders, trigger, "append", batch_fn=_add_rows(folders, "link_rows"))


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries that stop by themselves (``availableNow``); raise the first failure."""
    with _setting(SparkSession.active(), "spark.sql.sources.parallelPartitionDiscovery.threshold",
                  lambda files: max(files, FILES_LISTED_DIRECTLY)):
        for query in queries:
            query.awaitTermination()
            if query.exception() is not None:
                raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def current_table(spark: SparkSession, folders: StreamFolders, name: str) -> DataFrame | None:
    """A table that a streaming job keeps, as it stands; None before its first micro-batch."""
    if name == "ratings":
        table = _current_ratings(spark, folders)
    elif name == "links":
        table = _current_links(spark, folders)
    elif name in GROWING:
        table = _growing(spark, folders, name).read(columns=COLUMNS.get(name))
    else:
        return read_version(spark, folders.table(name))
    return None if table is None else table.select(*COLUMNS[name])


def _current_ratings(spark: SparkSession, folders: StreamFolders) -> DataFrame | None:
    """The last rating of every title that an earlier dump stored."""
    ratings = _growing(spark, folders, "last_ratings").read(columns=[*COLUMNS["ratings"], "dump_at"])
    if ratings is None:
        return None
    return ratings.join(_growing(spark, folders, "rated_titles").read(), "title_id").filter("since < dump_at")


def _current_links(spark: SparkSession, folders: StreamFolders) -> DataFrame | None:
    """The candidates whose title and person were stored before them."""
    candidates = _growing(spark, folders, "candidates").read()
    if candidates is None:
        return None
    title_since, name_since = (_growing(spark, folders, name).read() for name in ("title_since", "name_since"))
    kept = [keep_with_parents(candidates.filter(F.col("relation_type") == relation), title_since, name_since,
                              name_same_dump=relation == KNOWN_FOR) for relation in (PRINCIPAL, KNOWN_FOR)]
    return kept[0].unionByName(kept[1])


def quarantined(spark: SparkSession, folders: StreamFolders, feed: str) -> DataFrame:
    """The quarantine a stream wrote for a feed (only committed batches are read)."""
    return spark.read.parquet(folders.quarantine(feed))
