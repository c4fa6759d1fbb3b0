"""Runnable jobs: each takes a session and the folder holding the feed tables.

Jobs that the catalogue calls *loads* write their table to a fresh folder in
the shared storage and return it read back; the others return a lazy
DataFrame for the caller to write or collect.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmerge.operators.links import LINK_COLUMNS
from reelmerge.operators.merge import insert_if_absent, insert_new, pick_per_key, rows_differing, set_union, upsert
from reelmerge.plans import people, reports, title_pages
from reelmerge.plans.catalogue import NAME_COLUMNS, RATING_COLUMNS, TITLE_COLUMNS, Catalogue, load_kind
from reelmerge.plans.stored import KEYS, Merged, StoredCatalogue, merge_dumps
from reelmerge.functions import relation_code, strip_space
from reelmerge.session import new_location
from reelmerge.sinks import jdbc
from reelmerge.sinks.tables import write_table
from reelmerge.sources.dump_files import read_downloads
from reelmerge.sources.feeds import FEED_TABLES, LAYOUTS, LOAD_ORDER, parse_feed

log = logging.getLogger(__name__)

# -- scans and parsing -------------------------------------------------------------


def split_feed_fields(spark: SparkSession, tables_dir: str, feed: str = "ratings") -> DataFrame:
    """Data lines of a feed split into raw tab-separated fields, numbered in load order."""
    return Catalogue(spark, tables_dir).split_lines(feed)


def read_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed title rows of every well-formed line (malformed lines: :func:`quarantine_malformed_lines`)."""
    return Catalogue(spark, tables_dir).rows("titles").select("file_name", "line_no", *TITLE_COLUMNS)


def read_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed person rows with profession and known-for lists."""
    return Catalogue(spark, tables_dir).rows("names").select("file_name", "line_no", *LAYOUTS["names"].names)


def read_principals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A title and its raw list of people per well-formed credit line."""
    return Catalogue(spark, tables_dir).rows("principals").select("file_name", "line_no", "title_id", "name_ids")


def read_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rating rows with their load position ``ord``."""
    cat = Catalogue(spark, tables_dir)
    parsed = parse_feed(cat.feed("ratings"), LAYOUTS["ratings"], numbered=True)
    return parsed.rows.select("file_name", "line_no", "ord", *RATING_COLUMNS)


def filter_parsed_rows(spark: SparkSession, tables_dir: str, predicate=None, min_votes: int = 1000) -> DataFrame:
    """Parsed rating rows passing a caller's predicate (default: at least ``min_votes`` votes).

    A predicate that is NULL for a row drops it, as in SQL.
    """
    rows = Catalogue(spark, tables_dir).rows("ratings").select("file_name", "line_no", *RATING_COLUMNS)
    if predicate is None:
        predicate = F.col("num_votes") >= F.lit(min_votes)
    return rows.filter(predicate)


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every malformed data line of the four feeds to its own table and return it."""
    return write_table(reports.malformed_lines(Catalogue(spark, tables_dir)), "quarantine")


def scan_title_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored title key."""
    return Catalogue(spark, tables_dir).titles.select("title_id")


def scan_name_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored person key."""
    return Catalogue(spark, tables_dir).names.select("name_id")


# -- the old link store --------------------------------------------------------------


def read_link_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/link_snapshot.parquet")


def scan_link_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored link row of the old store, exactly as stored."""
    return read_link_snapshot(spark, tables_dir).select("row_id", "title_id", "name_id", "relation_type")


def parse_relation_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relation code of every stored link row (NULL when its text names no relation)."""
    return read_link_snapshot(spark, tables_dir).select("row_id", relation_code("relation_type").alias("relation_code"))


def normalize_links(snapshot: DataFrame) -> DataFrame:
    """Trimmed IDs and relation codes, rows with no relation dropped, repeats removed."""
    return (snapshot.select(strip_space("title_id").alias("title_id"), strip_space("name_id").alias("name_id"),
                            relation_code("relation_type").alias("relation_type"))
            .filter(F.col("relation_type").isNotNull())
            .distinct())


def normalize_link_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The old store's links as a clean link table."""
    return normalize_links(read_link_snapshot(spark, tables_dir))


def merge_feeds_into_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of the person and principals loads merged into the normalized snapshot, as a set.

    The result goes to a new folder; the snapshot is left as it was.
    """
    target = normalize_links(read_link_snapshot(spark, tables_dir))
    cat = Catalogue(spark, tables_dir)
    cat.store_parsed("names")  # for the people and for their links
    merged = set_union(target, cat.links)
    return write_table(merged, "links-merged")


def reconcile_link_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which links the old store, the loads or both hold, and why the loads lack one."""
    cat = Catalogue(spark, tables_dir)
    cat.pin_parents()
    return reports.reconcile_links(normalize_links(read_link_snapshot(spark, tables_dir)), cat)


# -- loads ----------------------------------------------------------------------------


def title_tables(cat: Catalogue) -> dict[str, DataFrame]:
    """Load every title dump and write ``titles``, their ``malformed`` lines and the ``row_counts`` per dump."""
    parsed = cat.store_parsed("titles")
    return _written({"titles": cat.titles, "malformed": parsed.malformed,
                     "row_counts": reports.row_counts("titles", cat.feed("titles"), parsed.parsed)}, "title-load")


def name_tables(cat: Catalogue) -> dict[str, DataFrame]:
    """Load every person dump and write ``names``, their known-for ``links`` and their ``malformed`` lines."""
    parsed = cat.store_parsed("names")
    return _written({"names": cat.names, "links": cat.known_for_links, "malformed": parsed.malformed}, "name-load")


def rating_tables(cat: Catalogue) -> dict[str, DataFrame]:
    """Load every rating dump and write ``ratings`` and their ``malformed`` lines."""
    parsed = cat.store_parsed("ratings")
    return _written({"ratings": cat.ratings, "malformed": parsed.malformed}, "rating-load")


def _written(tables: dict[str, DataFrame], load: str) -> dict[str, DataFrame]:
    return {name: write_table(table, f"{load}-{name}") for name, table in tables.items()}


def load_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title dump in order into the title table, insert-only (:func:`title_tables` also gives what it set aside)."""
    return title_tables(Catalogue(spark, tables_dir))["titles"]


def load_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person dump in order into the person table (:func:`name_tables` also gives the links it adds)."""
    return name_tables(Catalogue(spark, tables_dir))["names"]


def load_known_for_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known-for links the person loads add (relation 2)."""
    return Catalogue(spark, tables_dir).known_for_links


def load_principals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal links of every credit dump whose title and person exist; writes the link table."""
    return write_table(Catalogue(spark, tables_dir).principal_links, "links-principals")


def load_catalogue_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole link table after every person and credit dump; written once."""
    cat = Catalogue(spark, tables_dir)
    cat.store_parsed("names")  # for the people and for their links
    return write_table(cat.links, "links")


def load_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating dump in order into the rating table (:func:`rating_tables` also gives its malformed lines)."""
    return rating_tables(Catalogue(spark, tables_dir))["ratings"]


def ratings_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2026-11-16 00:00:00") -> DataFrame:
    """The rating table as it stood after the rating dumps at or before ``as_of`` (UTC)."""
    return Catalogue(spark, tables_dir).ratings_as_of(as_of)


def build_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all four loads and write the title, person, rating and link tables together.

    Returns one row per table with its row count and location.  The first
    line of each title and person key is checkpointed once and shared by all
    four tables.
    """
    cat = Catalogue(spark, tables_dir)
    cat.pin_parents()
    out = []
    for name, df in (("titles", cat.titles), ("names", cat.names), ("ratings", cat.ratings), ("links", cat.links)):
        written = write_table(df, name)
        location = written.inputFiles()[0].rsplit("/", 1)[0] if written.inputFiles() else ""
        out.append((name, written.count(), location))
    return spark.createDataFrame(out, "table_name string, rows bigint, location string")


def rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept rating change of every title over the dumps, with the values before and after."""
    return Catalogue(spark, tables_dir).rating_changes


def run_load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each requested run's load type and run the accepted ones.

    A request is accepted when its type, lower-cased and otherwise exact,
    names a load; refused requests are reported as errors and change no
    table.  The accepted ones build the four tables of ``load_requested_tables``,
    which are written to the shared folder.  Returns one row per request.
    """
    resolved = _resolved_requests(spark, tables_dir)
    refused = resolved.filter(~F.col("accepted")).select("request_id").orderBy("request_id")
    for row in refused.toLocalIterator():
        log.error("load request %s refused: unknown load type", row["request_id"])
    load_requested_tables(spark, tables_dir)
    return resolved.select("request_id", "load_kind", "accepted")


def _resolved_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = spark.read.parquet(f"{tables_dir}/load_requests.parquet")
    resolved = requests.select("request_id", "dump_at", load_kind(F.col("ingestion_type")).alias("load_kind"))
    return resolved.withColumn("accepted", F.col("load_kind").isNotNull())


def requested_catalogue(spark: SparkSession, tables_dir: str) -> Catalogue:
    """A catalogue whose feeds hold only the dumps of accepted load requests, in the order they were requested.

    A dump requested again counts once, at its first request.  Load order is what the catalogue reads from
    ``dump_at``, so each dump's time is replaced by one that grows with its ``request_id``.
    """
    accepted = _resolved_requests(spark, tables_dir).filter("accepted")
    runs = accepted.groupBy("load_kind", "dump_at").agg(F.min("request_id").alias("request_id"))
    base = Catalogue(spark, tables_dir)
    feeds = {}
    for feed in ("titles", "names", "principals", "ratings"):
        own = runs.filter(F.col("load_kind") == feed).select("dump_at", F.timestamp_seconds("request_id").alias("_turn"))
        feeds[feed] = base.feed(feed).join(own, "dump_at").withColumn("dump_at", F.col("_turn")).drop("_turn")
    return Catalogue(spark, tables_dir, feeds)


def load_requested_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Write the title, person, rating and link tables that the accepted load requests give, and their bad lines."""
    cat = requested_catalogue(spark, tables_dir)
    written = write_catalogue(cat, "requested")
    write_table(reports.malformed_lines(cat), "requested-quarantine")
    return written


def write_catalogue(cat: Catalogue, load: str, counts: dict[str, Observation] | None = None) -> dict[str, DataFrame]:
    """Write the title, person, rating and link tables of a catalogue.

    ``counts`` is for a catalogue that is loaded again: it takes the number of rows of each table, and what the loads keep
    is stored for the next pass.
    """
    cat.pin_parents()
    if counts:
        cat.pin_kept()
    tables = {"titles": cat.titles, "names": cat.names, "ratings": cat.ratings, "links": cat.links}
    return _written(_counted(tables, counts) if counts else tables, load)


def _counted(tables: dict[str, DataFrame], counts: dict[str, Observation]) -> dict[str, DataFrame]:
    """The tables, whose rows are counted as they are written."""
    return {name: table.observe(counts[name], F.count(F.lit(1)).alias("rows")) for name, table in tables.items()}


def in_one_table(tables: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Rows of several tables together: ``table_name`` tells them apart, and columns that a table lacks are null."""
    out = None
    for name, table in tables.items():
        table = table.withColumn("table_name", F.lit(name))
        out = table if out is None else out.unionByName(table, allowMissingColumns=True)
    return out.select(columns)


REQUESTED_COLUMNS = ["table_name", "title_id", "name_id", "relation_type", *TITLE_COLUMNS[1:], *NAME_COLUMNS[1:],
                     "average_rating", "num_votes"]


def load_requests_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four tables built from only the dumps that accepted load requests name, in one: ``table_name`` tells them apart."""
    return in_one_table(load_requested_tables(spark, tables_dir), REQUESTED_COLUMNS)


def load_downloads(spark: SparkSession, files: dict) -> DataFrame:
    """Load downloaded dump files, given by path with their dump times, into the four typed tables.

    The tables and the malformed lines are written to the shared folder.  Returns the tables in one.
    """
    cat = Catalogue(spark, feeds=read_downloads(spark, files, store=True))
    tables = write_catalogue(cat, "downloaded")
    write_table(reports.malformed_lines(cat), "downloaded-quarantine")
    return in_one_table(tables, REQUESTED_COLUMNS)


# -- new dumps on top of stored tables --------------------------------------------------


def _feeds_around(spark: SparkSession, tables_dir: str, since: str, feeds) -> tuple[dict, dict]:
    """The feeds' dumps before ``since`` (UTC), and the others."""
    cat, at = Catalogue(spark, tables_dir), F.lit(f"{since}+00:00").cast("timestamp")
    return ({feed: cat.feed(feed).filter(F.col("dump_at") < at) for feed in feeds},
            {feed: cat.feed(feed).filter(F.col("dump_at") >= at) for feed in feeds})


def merge_new_dumps(spark: SparkSession, tables_dir: str, since: str) -> tuple[dict[str, DataFrame], Merged]:
    """The stored tables of the dumps before ``since``, and what loading all later dumps into them gives.

    The tables are kept in a new folder of the shared storage, where the second load writes only the buckets it changes.
    """
    before, after = _feeds_around(spark, tables_dir, since, ("titles", "names", "principals", "ratings"))
    catalogue = StoredCatalogue(spark, new_location(spark, "catalogue"))
    catalogue.load(before)
    stored = catalogue.tables()
    changes, malformed = catalogue.load(after)
    return stored, Merged(catalogue.tables(), changes, malformed)


def load_new_dumps(spark: SparkSession, tables_dir: str, since: str = "2026-11-23 00:00:00") -> DataFrame:
    """The rows that the dumps from ``since`` on add to the stored tables or change there."""
    return in_one_table(merge_new_dumps(spark, tables_dir, since)[1].changes,
                        ["table_name", "change", *REQUESTED_COLUMNS[1:]])


# -- crew, episodes, alternative titles, and what builds on them ---------------------------


def _load_more(spark: SparkSession, tables_dir: str, feed: str, table: str) -> DataFrame:
    cat = Catalogue(spark, tables_dir)
    parsed = cat.store_parsed(feed)
    return _written({table: getattr(cat, table), "malformed": parsed.malformed}, f"{feed}-load")[table]


def load_crew_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who directed and who wrote each title, from every crew dump."""
    return _load_more(spark, tables_dir, "crew", "crew")


def load_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The series, season and number of every episode, from every episode dump."""
    return _load_more(spark, tables_dir, "episodes", "episodes")


def load_alternative_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The names of each title by region and language, from every dump of alternative titles."""
    return _load_more(spark, tables_dir, "akas", "alternative_titles")


def frequent_collaborators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of people with at least two titles in common, by credits of principals and crew."""
    cat = Catalogue(spark, tables_dir)
    cat.pin_parents()
    credits = cat.principal_links.select("title_id", "name_id").unionByName(cat.crew.select("title_id", "name_id"))
    return people.collaborators(write_table(credits.distinct(), "credited-people"), cat.titles)


def degrees_of_separation(spark: SparkSession, tables_dir: str, start: str = "nm00000017") -> DataFrame:
    """How many shared titles lead from each person to ``start``, and the first step of a shortest way."""
    cat = Catalogue(spark, tables_dir)
    cat.pin_parents()
    return people.degrees(write_table(cat.links.select("title_id", "name_id").distinct(), "linked-people"), cat.names, start)


def season_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating of every season of every series from its episodes' current ratings, and its best episode."""
    cat = Catalogue(spark, tables_dir)
    return title_pages.season_ratings(cat.episodes, cat.ratings)


def _record_tables(cat: Catalogue, load: str) -> dict[str, DataFrame]:
    """The tables that title records are made of; titles and people are read where their first lines are stored."""
    cat.pin_parents()
    others = {"ratings": cat.ratings, "links": cat.links, "crew": cat.crew, "episodes": cat.episodes,
              "akas": cat.alternative_titles}
    return {"titles": cat.titles, "names": cat.names} | _written(others, load)


def title_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One complete record per title: attributes, rating, series, people and alternative titles."""
    tables = _record_tables(Catalogue(spark, tables_dir), "records")
    return write_table(title_pages.title_records(tables), "title-records")


def refresh_title_documents(spark: SparkSession, tables_dir: str, since: str = "2026-11-23 00:00:00") -> DataFrame:
    """The title records that the dumps from ``since`` on add or change, for a search index to read again."""
    before, after = _feeds_around(spark, tables_dir, since, FEED_TABLES)
    stored = _record_tables(Catalogue(spark, feeds=before), "stored-records")
    records = write_table(title_pages.title_records(stored), "title-records")
    return write_table(title_pages.changed_records(records, merge_dumps(after, stored)), "changed-title-records")


def genre_charts(spark: SparkSession, tables_dir: str, places: int = 250, pull: int = 25000) -> DataFrame:
    """The best-rated titles of every genre, with ratings from few votes pulled towards the average."""
    cat = Catalogue(spark, tables_dir)
    cat.pin_parents()
    return title_pages.genre_charts(cat.genres(), cat.titles, write_table(cat.ratings, "ratings"), places, pull)


def reload_changes_nothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every dump a second time on top of complete tables and count what changes.

    The second pass keeps the parents' first dumps, so that ratings and links
    are accepted or refused as they were.  It applies every title and person
    line, and every rating and link that a load accepted, to the written tables
    by the merge operators.
    """
    cat = Catalogue(spark, tables_dir)
    once, twice = ({name: Observation() for name in KEYS} for _ in range(2))
    before = write_catalogue(cat, "loaded-once", once)
    after = {
        "titles": insert_if_absent(before["titles"], cat.rows("titles"), ["title_id"], LOAD_ORDER),
        "names": insert_if_absent(before["names"], cat.rows("names"), ["name_id"], LOAD_ORDER),
        "ratings": upsert(before["ratings"], cat.kept_ratings, ["title_id"], ["dump_at"]),
        "links": set_union(before["links"], cat.kept_links.select(*LINK_COLUMNS)),
    }
    again = _written(_counted(after, twice), "loaded-twice")
    out = [(name, once[name].get["rows"], twice[name].get["rows"], rows_differing(table, again[name], KEYS[name]).count())
           for name, table in before.items()]
    return spark.createDataFrame(out, "table_name string, rows_before bigint, rows_after bigint, changed_rows bigint")


# -- merges -----------------------------------------------------------------------------


def _latest_dump(df: DataFrame):
    return df.agg(F.max("dump_at")).first()[0]


def insert_new_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles the latest title dump adds to the table built from all earlier dumps."""
    cat = Catalogue(spark, tables_dir)
    rows = cat.rows("titles")
    latest = _latest_dump(cat.feed("titles"))
    target = pick_per_key(rows.filter(F.col("dump_at") < F.lit(latest)), ["title_id"], LOAD_ORDER,
                          values=TITLE_COLUMNS[1:])
    source = rows.filter(F.col("dump_at") == F.lit(latest))
    return insert_new(target, source, ["title_id"], ["file_name", "line_no"])


def insert_new_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People the latest person dump adds to the table built from all earlier dumps."""
    cat = Catalogue(spark, tables_dir)
    rows = cat.rows("names")
    latest = _latest_dump(cat.feed("names"))
    target = pick_per_key(rows.filter(F.col("dump_at") < F.lit(latest)), ["name_id"], LOAD_ORDER,
                          values=NAME_COLUMNS[1:])
    source = rows.filter(F.col("dump_at") == F.lit(latest))
    return insert_new(target, source, ["name_id"], ["file_name", "line_no"])


def upsert_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title table where every line inserts or overwrites all attributes (last line wins)."""
    rows = Catalogue(spark, tables_dir).rows("titles")
    empty = rows.select(*TITLE_COLUMNS).limit(0)
    return upsert(empty, rows, ["title_id"], LOAD_ORDER)


def upsert_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person table where every line inserts or overwrites all attributes (last line wins)."""
    rows = Catalogue(spark, tables_dir).rows("names")
    empty = rows.select(*NAME_COLUMNS).limit(0)
    return upsert(empty, rows, ["name_id"], LOAD_ORDER)


def dedup_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One staged rating per dump and title: the dump's last line wins."""
    return Catalogue(spark, tables_dir).staged_ratings.select("dump_at", *RATING_COLUMNS)


def upsert_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the latest rating dump did to each staged, known title: inserted, updated or unchanged."""
    return reports.upsert_latest_ratings(Catalogue(spark, tables_dir))


def insert_new_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links the latest credit dump adds to the link table."""
    return reports.latest_principal_additions(Catalogue(spark, tables_dir))


def insert_new_link_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link table keyed by (title, person): each pair with the relation of its first load."""
    return reports.link_pairs(Catalogue(spark, tables_dir))


# -- candidates and checks -------------------------------------------------------------------


def explode_principals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candidate principal link per listed person of every well-formed credit line."""
    return Catalogue(spark, tables_dir).principal_candidates


def explode_known_for(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candidate known-for link per listed title of every well-formed person line."""
    return Catalogue(spark, tables_dir).known_for_candidates


def orphan_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.orphan_links(Catalogue(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.orphan_ratings(Catalogue(spark, tables_dir))


def flag_known_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Catalogue(spark, tables_dir).known_title_flags()


def pairs_with_both_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pairs_with_both_relations(Catalogue(spark, tables_dir))


def split_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Catalogue(spark, tables_dir).genres()


def title_revisions_refused(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.title_revisions_refused(Catalogue(spark, tables_dir))


def name_revisions_refused(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.name_revisions_refused(Catalogue(spark, tables_dir))


# -- reports ----------------------------------------------------------------------------------


def feed_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.feed_file_report(Catalogue(spark, tables_dir))


def load_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.load_row_counts(Catalogue(spark, tables_dir))


def approx_distinct_keys_per_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_keys(Catalogue(spark, tables_dir))


def title_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.title_load_report(Catalogue(spark, tables_dir))


def name_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.name_load_report(Catalogue(spark, tables_dir))


def rating_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rating_load_report(Catalogue(spark, tables_dir))


def link_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.link_load_report(Catalogue(spark, tables_dir))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeated_lines(Catalogue(spark, tables_dir))


def late_rating_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_rating_conflicts(Catalogue(spark, tables_dir))


def modulo_slice(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Rating table rows per vote-count slice ``pmod(num_votes, n)``."""
    return reports.modulo_slices(Catalogue(spark, tables_dir).ratings, n)


def export_catalogue_jdbc(spark: SparkSession, tables_dir: str, url: str | None = None,
                          properties: dict | None = None, batchsize: int = 1000) -> DataFrame:
    """Build the four catalogue tables and export each whole to a database, replacing earlier exports.

    ``url`` defaults to the session setting ``reelmerge.export.url``; with
    neither, a local session exports to an in-memory Derby database that only
    this process sees, which checks the round trip without a database server.
    Returns per table the rows written, rows read back and read-back rows
    equal to no source row.
    """
    url, properties = _database(spark, url, properties)
    tables = write_catalogue(Catalogue(spark, tables_dir), "exported")
    return jdbc.export_tables(spark, url, tables, prefix="catalogue_", properties=properties, batchsize=batchsize)


def _database(spark: SparkSession, url: str | None, properties: dict | None) -> tuple[str, dict]:
    """The database to use, as ``export_catalogue_jdbc`` describes it."""
    url = url or spark.conf.get("reelmerge.export.url", None)
    if not url and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set reelmerge.export.url: executors can't see an in-memory database of the driver")
    url = url or "jdbc:derby:memory:reelmerge_export;create=true"
    properties = dict(properties or {})
    if url.startswith("jdbc:derby:"):
        properties.setdefault("driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver")
    return url, properties


def update_catalogue_jdbc(spark: SparkSession, tables_dir: str, since: str = "2026-11-23 00:00:00", url: str | None = None,
                          properties: dict | None = None, batchsize: int = 1000) -> DataFrame:
    """Merge the dumps from ``since`` on into a database that holds the catalogue of the earlier ones.

    The database (see :func:`export_catalogue_jdbc`) first gets the earlier tables.  After that, only new and changed rows
    are sent.  Returns per table the rows before and after, those inserted and updated, and how many rows are only in the
    database or only in the tables loaded from all dumps.
    """
    url, properties = _database(spark, url, properties)
    stored, merged = merge_new_dumps(spark, tables_dir, since)
    loaded = write_catalogue(Catalogue(spark, tables_dir), "loaded")
    keys = {"titles": ["title_id"], "names": ["name_id"], "ratings": ["title_id"], "links": LINK_COLUMNS}
    report = []
    for name, table in stored.items():
        target, changes = f"updated_{name}", merged.changes[name]
        jdbc.write_jdbc(table, url, target, properties, batchsize)
        jdbc.index_jdbc(spark, url, target, keys[name], properties)
        before = jdbc.read_jdbc(spark, url, target, table, properties).count()
        jdbc.merge_jdbc(changes.drop("change"), url, target, keys[name], properties, batchsize)
        back = write_table(jdbc.read_jdbc(spark, url, target, loaded[name], properties), f"read-back-{name}")
        counts = {row["change"]: row["count"] for row in changes.groupBy("change").count().collect()}
        mismatched = back.exceptAll(loaded[name]).count() + loaded[name].exceptAll(back).count()
        report.append((name, before, counts.get("inserted", 0), counts.get("updated", 0), back.count(), mismatched))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, inserted bigint, updated bigint, "
                                         "rows_after bigint, mismatched bigint")


def catalogue_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and parent audit of the finished catalogue, read back from written tables."""
    return reports.integrity_checks(**write_catalogue(Catalogue(spark, tables_dir), "audited"))
