"""The film catalogue loads: titles, people, ratings and links from raw dump feeds.

Each feed is a sequence of dumps loaded in ``dump_at`` order.  The loads
are expressed as whole-feed set operations that give the same tables as
applying the dumps one after another:

* titles and people are insert-only: a key keeps its first well-formed line
  in load order (``dump_at, file_name, line_no``);
* a rating dump stages the last line per title, keeps it when the title was
  stored by an earlier title dump, and overwrites the stored rating;
* links are a set: a candidate is kept when its title (and person) were
  stored by the loads that ran before it.

Every pick is a ``min_by``/``max_by`` aggregate, combined map-side before
its shuffle, and every parent check is one join against a ``(key, since)``
table, so hot keys never gather in one task and no dump is replayed alone.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmerge.operators.links import (
    LINK_COLUMNS,
    candidates_per_dump,
    crew_candidates,
    explode_list,
    known_for_candidates,
    parent_presence,
    principal_candidates,
)
from reelmerge.operators.merge import pick_per_key
from reelmerge.sinks.tables import write_table
from reelmerge.sources.feeds import (
    AKAS,
    EPISODES,
    LAYOUTS,
    LOAD_ORDER,
    NAMES,
    TITLES,
    ParsedFeed,
    data_lines,
    parse_feed,
    read_feed,
    split_fields,
    store_parsed,
    with_load_position,
)

TITLE_COLUMNS = TITLES.names
NAME_COLUMNS = [c for c in NAMES.names if c != "known_for_titles"]
RATING_COLUMNS = ["title_id", "average_rating", "num_votes"]
FEEDS = ("titles", "names", "principals", "ratings")


def load_kind(ingestion_type):
    """A requested load type, lower-cased, when it names a load exactly; NULL otherwise.

    White space is part of the text: a padded type names no load.
    """
    lowered = F.lower(ingestion_type)
    return F.when(lowered.isin(*FEEDS), lowered)


class Catalogue:
    """Lazily planned loads over the feed tables of one folder.

    ``feeds`` maps a feed name to its raw line table; by default each is read
    from ``tables_dir``.  Tables are plans, not data: nothing runs until a
    result is written or collected.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None = None,
                 feeds: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._feeds = dict(feeds or {})
        self._rows: dict[str, DataFrame] = {}

    # -- raw and parsed feeds -------------------------------------------------

    def feed(self, name: str) -> DataFrame:
        if name not in self._feeds:
            if self.tables_dir is None:
                raise ValueError(f"no table for feed {name!r}")
            self._feeds[name] = read_feed(self.spark, self.tables_dir, name)
        return self._feeds[name]

    def parsed(self, name: str) -> ParsedFeed:
        return parse_feed(self.feed(name), LAYOUTS[name])

    def rows(self, name: str) -> DataFrame:
        """Well-formed typed rows of a feed with their line position."""
        if name not in self._rows:
            self._rows[name] = self.parsed(name).rows
        return self._rows[name]

    def store_parsed(self, name: str) -> ParsedFeed:
        """Parse a feed once into the shared folder; every table planned from it afterwards reads that."""
        parsed = store_parsed(self.feed(name), name)
        self._rows[name] = parsed.rows
        return parsed

    def pin_parents(self) -> None:
        """Store the first line of every title and person key in the shared folder.

        The title, person, rating and link tables all derive from these two
        tables, so storing them lets a job that writes several of those read
        and parse the title and person feeds once.
        """
        for kind, key in (("title", "title_id"), ("name", "name_id")):
            firsts = write_table(getattr(self, f"{kind}_firsts"), f"{kind}-firsts")
            self.__dict__[f"{kind}_firsts"] = firsts
            self.__dict__[f"{kind}_since"] = firsts.select(key, F.col("dump_at").alias("since"))

    def pin_kept(self) -> None:
        """Store the ratings and links that each load keeps, for jobs that use them more than once.

        The parents should be stored before (:meth:`pin_parents`).  What the loads refuse is not in these tables.
        """
        links_kept = "title_ok AND name_ok"
        for name, kept in (("ratings", "kept"), ("known_for", links_kept), ("principals", links_kept)):
            rows = getattr(self, f"checked_{name}").filter(kept)
            self.__dict__[f"checked_{name}"] = write_table(rows, f"kept-{name}")

    def continue_from(self, titles: DataFrame, names: DataFrame) -> None:
        """Plan the loads on top of stored tables: their titles and people are known from the start, and only others are new.

        The new ones are written, as :meth:`pin_parents` does.  A feed that this catalogue lacks brings none.
        """
        for kind, key, stored in (("title", "title_id", titles), ("name", "name_id", names)):
            known = stored.select(key, F.timestamp_seconds(F.lit(0)).alias("since"))
            if f"{kind}s" in self._feeds:
                new = getattr(self, f"{kind}_firsts").join(stored.select(key), key, "left_anti")
                new = write_table(new, f"new-{kind}s")
                self.__dict__[f"{kind}_firsts"] = new
                known = known.unionByName(new.select(key, F.col("dump_at").alias("since")))
            self.__dict__[f"{kind}_since"] = known

    def split_lines(self, name: str) -> DataFrame:
        """Every data line split into raw fields, numbered in load order."""
        lines = with_load_position(data_lines(self.feed(name)))
        return split_fields(lines).select("file_name", "line_no", "ord", "fields")

    # -- titles ---------------------------------------------------------------

    @cached_property
    def title_firsts(self) -> DataFrame:
        """Per title key, its first well-formed line in load order (with the line's position)."""
        rows = self.rows("titles")
        return pick_per_key(rows, ["title_id"], LOAD_ORDER,
                            values=["dump_at", "file_name", "line_no", *TITLE_COLUMNS[1:]])

    @property
    def titles(self) -> DataFrame:
        """The title table after every title dump (insert-only, first line wins)."""
        return self.title_firsts.select(*TITLE_COLUMNS)

    @cached_property
    def title_since(self) -> DataFrame:
        """When each title was first stored, as a written table: joins to it can split a hot title over tasks."""
        return write_table(self.title_firsts.select("title_id", F.col("dump_at").alias("since")), "title-since")

    # -- people ---------------------------------------------------------------

    @cached_property
    def name_firsts(self) -> DataFrame:
        rows = self.rows("names")
        return pick_per_key(rows, ["name_id"], LOAD_ORDER,
                            values=["dump_at", "file_name", "line_no", *NAME_COLUMNS[1:]])

    @property
    def names(self) -> DataFrame:
        """The person table after every person dump; known-for titles are not stored."""
        return self.name_firsts.select(*NAME_COLUMNS)

    @cached_property
    def name_since(self) -> DataFrame:
        """When each person was first stored, as a written table."""
        return write_table(self.name_firsts.select("name_id", F.col("dump_at").alias("since")), "name-since")

    # -- ratings --------------------------------------------------------------

    @cached_property
    def staged_ratings(self) -> DataFrame:
        """One rating per (dump, title): the dump's last line for that title."""
        rows = self.rows("ratings")
        return pick_per_key(rows, ["dump_at", "title_id"], ["file_name", "line_no"], last=True,
                            values=["average_rating", "num_votes"])

    @cached_property
    def checked_ratings(self) -> DataFrame:
        """Staged ratings with ``kept``: the title was stored by an earlier title dump."""
        since = self.title_since.select("title_id", F.col("since").alias("_since"))
        return (self.staged_ratings.join(since, "title_id", "left")
                .withColumn("kept", F.coalesce(F.col("_since") < F.col("dump_at"), F.lit(False)))
                .withColumn("known_later", F.col("_since").isNotNull())
                .drop("_since"))

    @property
    def kept_ratings(self) -> DataFrame:
        return self.checked_ratings.filter("kept").select("dump_at", *RATING_COLUMNS)

    def ratings_as_of(self, as_of=None) -> DataFrame:
        """The rating table after every rating dump at or before ``as_of``, text in UTC (all dumps when None)."""
        kept = self.kept_ratings
        if as_of is not None:
            kept = kept.filter(F.col("dump_at") <= F.lit(f"{as_of}+00:00").cast("timestamp"))
        return pick_per_key(kept, ["title_id"], ["dump_at"], last=True,
                            values=["average_rating", "num_votes"])

    @property
    def rating_changes(self) -> DataFrame:
        """Every kept rating that is new or differs from the one stored before its dump, with old and new values.

        The window holds one row per dump for a title, however many lines it has.
        """
        before = Window.partitionBy("title_id").orderBy("dump_at")
        old = F.lag(F.struct("average_rating", "num_votes")).over(before)
        rows = self.kept_ratings.withColumn("old", old)
        same = F.col("old").isNotNull() & F.expr("old.average_rating <=> average_rating and old.num_votes <=> num_votes")
        return rows.filter(~same).select(
            "dump_at", "title_id", F.when(F.col("old").isNull(), "inserted").otherwise("updated").alias("change"),
            F.col("old.average_rating").alias("old_average_rating"), F.col("old.num_votes").alias("old_num_votes"),
            "average_rating", "num_votes")

    @property
    def ratings(self) -> DataFrame:
        """The rating table after every rating dump (last staged rating of a known title wins)."""
        return self.ratings_as_of(None)

    # -- links ----------------------------------------------------------------

    @property
    def principal_candidates(self) -> DataFrame:
        return principal_candidates(self.rows("principals"))

    @property
    def known_for_candidates(self) -> DataFrame:
        return known_for_candidates(self.rows("names"))

    @cached_property
    def checked_known_for(self) -> DataFrame:
        """Distinct known-for candidates per person dump with their parent flags."""
        return parent_presence(candidates_per_dump(self.known_for_candidates),
                               self.title_since, self.name_since, name_same_dump=True)

    @cached_property
    def checked_principals(self) -> DataFrame:
        """Distinct principal candidates per credit dump with their parent flags."""
        return parent_presence(candidates_per_dump(self.principal_candidates),
                               self.title_since, self.name_since, name_same_dump=False)

    @property
    def kept_known_for(self) -> DataFrame:
        return self.checked_known_for.filter("title_ok AND name_ok").drop("title_ok", "name_ok")

    @property
    def kept_principals(self) -> DataFrame:
        return self.checked_principals.filter("title_ok AND name_ok").drop("title_ok", "name_ok")

    @property
    def kept_links(self) -> DataFrame:
        """Every kept candidate of every person and credit load, with its dump."""
        return self.kept_known_for.unionByName(self.kept_principals)

    @property
    def known_for_links(self) -> DataFrame:
        return self.kept_known_for.select(*LINK_COLUMNS).distinct()

    @property
    def principal_links(self) -> DataFrame:
        return self.kept_principals.select(*LINK_COLUMNS).distinct()

    @property
    def links(self) -> DataFrame:
        """The link table after every person and principals load."""
        return self.kept_links.select(*LINK_COLUMNS).distinct()

    # -- crew, episodes, alternative titles -------------------------------------

    def _of_known_titles(self, rows: DataFrame, key: str = "title_id") -> DataFrame:
        """Rows whose title was stored by an earlier title dump than their own."""
        since = self.title_since.select(F.col("title_id").alias(key), F.col("since").alias("_since"))
        return rows.join(since, key).filter(F.col("_since") < F.col("dump_at")).drop("_since")

    @property
    def crew(self) -> DataFrame:
        """Who directed and who wrote each title, as a set: credits whose title and person were stored before."""
        credits = crew_candidates(self.rows("crew")).distinct()
        checked = parent_presence(credits, self.title_since, self.name_since, name_same_dump=False)
        return checked.filter("title_ok AND name_ok").select("title_id", "name_id", "role").distinct()

    @property
    def episodes(self) -> DataFrame:
        """Each episode's place in its series, from its first line whose title and series were stored before.

        One series may have a large share of all lines; its join key is split by adaptive execution.
        """
        kept = self._of_known_titles(self._of_known_titles(self.rows("episodes")), "parent_title_id")
        return pick_per_key(kept, ["title_id"], LOAD_ORDER, values=EPISODES.names[1:])

    @property
    def alternative_titles(self) -> DataFrame:
        """The names of each stored title by ``ordering``; the first line of each wins."""
        kept = self._of_known_titles(self.rows("akas"))
        return pick_per_key(kept, ["title_id", "ordering"], LOAD_ORDER, values=AKAS.names[2:])

    # -- other views ----------------------------------------------------------

    def genres(self) -> DataFrame:
        """One row per genre item of each stored title, in list order."""
        from reelmerge.functions import split_list

        rows = self.titles.select("title_id", split_list("genres").alias("genre_list"))
        return explode_list(rows, "genre_list", item="genre").select("title_id", "position", "genre")

    def known_title_flags(self) -> DataFrame:
        """Every well-formed rating line with whether its title is in the full title table."""
        keys = self.title_since.select("title_id", F.lit(True).alias("_known"))
        return (self.rows("ratings").join(keys, "title_id", "left")
                .select("file_name", "line_no", "title_id",
                        F.coalesce("_known", F.lit(False)).alias("title_known")))
