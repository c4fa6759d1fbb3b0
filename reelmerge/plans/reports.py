"""Load reports and audits over a :class:`~reelmerge.plans.catalogue.Catalogue`.

Each report says what the dump-by-dump loads did, computed for all dumps at
once: a line's fate depends only on the first line of its key (insert-only
tables) or on the previous kept rating of its title (the rating upsert), both
of which are joins or bounded windows, never a replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.operators.links import LINK_COLUMNS, first_kept, pair_relations
from reelmerge.operators.merge import changed_fields, differs
from reelmerge.plans.catalogue import NAME_COLUMNS, TITLE_COLUMNS, Catalogue
from reelmerge.functions import drop_trailing_cr
from reelmerge.sinks.tables import write_table
from reelmerge.sources.feeds import LAYOUTS, LOAD_ORDER, data_lines, parse_lines

FEED_LABELS = ("titles", "names", "principals", "ratings")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def malformed_lines(cat: Catalogue, feeds: tuple[str, ...] = FEED_LABELS) -> DataFrame:
    """Every data line of the given feeds that its layout cannot take, with the reason."""
    out = None
    for feed in feeds:
        part = cat.parsed(feed).malformed.select("feed", "file_name", "line_no", "line", "reason")
        out = part if out is None else out.unionByName(part)
    return out


def row_counts(feed: str, raw: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per dump of one feed: data lines read, malformed and well-formed (header-only dumps give 0)."""
    lines = parsed.select("dump_at", F.lit(True).alias("data"), F.col("reason").isNotNull().alias("malformed"))
    headers = raw.filter(F.col("line_no") == 1).select(
        "dump_at", F.lit(False).alias("data"), F.lit(False).alias("malformed"))
    return (lines.unionByName(headers).groupBy("dump_at")
            .agg(_count_if(F.col("data")).alias("rows_read"), _count_if(F.col("malformed")).alias("rows_malformed"))
            .select(F.lit(feed).alias("feed"), "dump_at", "rows_read", "rows_malformed",
                    (F.col("rows_read") - F.col("rows_malformed")).alias("rows_well_formed")))


def load_row_counts(cat: Catalogue) -> DataFrame:
    """The row counts of all four feeds."""
    out = None
    for feed in FEED_LABELS:
        raw = cat.feed(feed)
        counts = row_counts(feed, raw, parse_lines(data_lines(raw), LAYOUTS[feed]))
        out = counts if out is None else out.unionByName(counts)
    return out


def feed_file_report(cat: Catalogue) -> DataFrame:
    """Per dump file: size, header, line ending, arrival and whether it landed behind a later dump."""
    out = None
    for feed in FEED_LABELS:
        files = (cat.feed(feed).groupBy("dump_at", "file_name")
                 .agg(F.min("landed_at").alias("landed_at"),
                      F.count(F.lit(1)).alias("lines"),
                      F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_header"),
                      F.bool_and(F.col("line").endswith("\r")).alias("crlf")))
        # Earliest arrival among files of strictly later dumps: a window over one row per dump.
        per_dump = files.groupBy("dump_at").agg(F.min("landed_at").alias("_first_landed"))
        later = Window.orderBy(F.col("dump_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
        after = per_dump.select("dump_at", F.min("_first_landed").over(later).alias("_later_landed"))
        report = (files.join(after, "dump_at")
                  .select(F.lit(feed).alias("feed"), "file_name", "dump_at", "landed_at", "lines",
                          (F.col("lines") - 1).alias("data_lines"),
                          drop_trailing_cr("_header").alias("header"), "crlf",
                          F.coalesce(F.col("_later_landed") < F.col("landed_at"), F.lit(False)).alias("late")))
        out = report if out is None else out.unionByName(report)
    return out


def approx_distinct_keys(cat: Catalogue, lg_nom_entries: int = 14) -> DataFrame:
    """Per feed and dump, an estimate of the distinct keys (text before the first tab).

    A theta sketch per dump is merged map-side, so a dump's keys never meet
    in one place.  With ``2**lg_nom_entries`` entries the sketch is exact up
    to that many distinct keys and has a relative standard error of about
    ``1 / sqrt(2**lg_nom_entries)`` (0.8% at the default) beyond it.
    """
    out = None
    for feed in FEED_LABELS:
        lines = data_lines(cat.feed(feed))
        # A sketch skips empty text, but blank lines do have a key; any fixed first character keeps it in.
        key = F.concat(F.lit("="), F.substring_index(F.col("text"), "\t", 1))
        est = (lines.groupBy("dump_at")
               .agg(F.theta_sketch_agg(key, lg_nom_entries).alias("_sketch"))
               .select(F.lit(feed).alias("feed"), "dump_at",
                       F.round(F.theta_sketch_estimate("_sketch")).cast("bigint").alias("approx_keys")))
        out = est if out is None else out.unionByName(est)
    return out


def repeated_lines(cat: Catalogue) -> DataFrame:
    """Data lines that repeat an earlier line of the same feed exactly, with the first occurrence.

    The first occurrence of each text is a ``min_by`` aggregate, written as a
    table; the lines are then joined to it.  Both sides of that join are plain
    shuffles, so adaptive execution can split a text that is repeated very often.
    """
    out = None
    for feed in FEED_LABELS:
        lines = data_lines(cat.feed(feed)).select("dump_at", "file_name", "line_no", "text")
        firsts = (lines.groupBy("text")
                  .agg(F.count(F.lit(1)).alias("_n"),
                       F.min(F.struct("dump_at", "file_name", "line_no")).alias("_first"))
                  .filter(F.col("_n") > 1)
                  .select("text", F.col("_first.dump_at").alias("_first_dump"),
                          F.col("_first.file_name").alias("first_file_name"),
                          F.col("_first.line_no").alias("first_line_no")))
        rep = (lines.join(write_table(firsts, f"repeated-{feed}"), "text")
               .filter((F.col("dump_at") != F.col("_first_dump")) | (F.col("file_name") != F.col("first_file_name")) |
                       (F.col("line_no") != F.col("first_line_no")))
               .select(F.lit(feed).alias("feed"), "file_name", "line_no", "first_file_name", "first_line_no"))
        out = rep if out is None else out.unionByName(rep)
    return out


# -- insert-only loads -----------------------------------------------------------


def _revisions(rows: DataFrame, firsts: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Lines after the first of their key, with the attributes that differ from the stored row."""
    stored = firsts.select(key, F.struct(*LOAD_ORDER).alias("_first"),
                           *[F.col(c).alias(f"_s_{c}") for c in attributes])
    later = (rows.join(stored, key)
             .filter(F.struct(*LOAD_ORDER) != F.col("_first")))
    changes = changed_fields([(c, F.col(c), F.col(f"_s_{c}")) for c in attributes])
    return later.select("file_name", "line_no", key, "dump_at", changes.alias("changed_fields"))


def title_revisions_refused(cat: Catalogue) -> DataFrame:
    """Later title lines whose attributes differ from the stored (first) row."""
    revs = _revisions(cat.rows("titles"), cat.title_firsts, "title_id", TITLE_COLUMNS[1:])
    return revs.filter(F.size("changed_fields") > 0)


def name_revisions_refused(cat: Catalogue) -> DataFrame:
    """Later person lines whose stored attributes differ from the stored (first) row."""
    revs = _revisions(cat.rows("names"), cat.name_firsts, "name_id", NAME_COLUMNS[1:])
    return revs.filter(F.size("changed_fields") > 0)


def title_load_report(cat: Catalogue) -> DataFrame:
    """Per title dump: lines read, malformed, added, refused as repeats and refused with changes."""
    malformed = cat.store_parsed("titles").malformed  # all that follows reads the feed as parsed here
    revs = _revisions(cat.rows("titles"), cat.title_firsts, "title_id", TITLE_COLUMNS[1:])
    fates = (revs.select("dump_at", F.when(F.size("changed_fields") > 0, F.lit("refused_changed"))
                         .otherwise(F.lit("refused_same")).alias("fate"))
             .unionByName(cat.title_firsts.select("dump_at", F.lit("added").alias("fate")))
             .unionByName(malformed.select("dump_at", F.lit("malformed").alias("fate"))))
    counts = fates.groupBy("dump_at").agg(
        *[_count_if(F.col("fate") == f).alias(f) for f in ("malformed", "added", "refused_same", "refused_changed")])
    dumps = _dumps(cat, "titles")
    return (dumps.join(counts, "dump_at", "left").na.fill(0)
            .select("dump_at", "rows_read", "malformed", "added", "refused_same", "refused_changed"))


def _dumps(cat: Catalogue, feed: str) -> DataFrame:
    """Every dump of a feed with its data-line count (header-only dumps give 0)."""
    raw = cat.feed(feed)
    return raw.groupBy("dump_at").agg(_count_if(F.col("line_no") > 1).alias("rows_read"))


def name_load_report(cat: Catalogue) -> DataFrame:
    """Per person dump: lines read, malformed, people added, lines refused and known-for links added."""
    malformed = cat.store_parsed("names").malformed
    rows = cat.rows("names")
    firsts = cat.name_firsts.select(*LOAD_ORDER, F.lit(True).alias("_first"))
    fates = (rows.join(firsts, LOAD_ORDER, "left")
             .select("dump_at", F.when(F.col("_first"), F.lit("added")).otherwise(F.lit("refused")).alias("fate"))
             .unionByName(malformed.select("dump_at", F.lit("malformed").alias("fate"))))
    counts = fates.groupBy("dump_at").agg(
        *[_count_if(F.col("fate") == f).alias(f) for f in ("malformed", "added", "refused")])
    links = (first_kept(cat.kept_known_for).groupBy(F.col("added_at").alias("dump_at"))
             .agg(F.count(F.lit(1)).alias("links_added")))
    return (_dumps(cat, "names").join(counts, "dump_at", "left").join(links, "dump_at", "left").na.fill(0)
            .select("dump_at", "rows_read", "malformed", "added", "refused", "links_added"))


# -- ratings ---------------------------------------------------------------------


def rating_changes(cat: Catalogue) -> DataFrame:
    """Every staged rating with what its load did: orphan, inserted, updated or unchanged.

    The stored rating a kept rating meets is the previous kept rating of its
    title: a ``lag`` over the kept ratings of one title, at most one per dump.
    """
    checked = cat.checked_ratings
    kept = checked.filter("kept")
    by_title = Window.partitionBy("title_id").orderBy("dump_at")
    prev = kept.select(
        "dump_at", "title_id", "average_rating", "num_votes",
        F.lag(F.struct("average_rating", "num_votes")).over(by_title).alias("_prev"))
    change = (F.when(F.col("_prev").isNull(), F.lit("inserted"))
              .when(differs(F.col("average_rating"), F.col("_prev.average_rating")) |
                    differs(F.col("num_votes"), F.col("_prev.num_votes")), F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    classified = prev.select("dump_at", "title_id", change.alias("change"), "average_rating", "num_votes")
    orphans = checked.filter(~F.col("kept")).select(
        "dump_at", "title_id", F.lit("orphan").alias("change"), "average_rating", "num_votes")
    return classified.unionByName(orphans)


def rating_load_report(cat: Catalogue) -> DataFrame:
    """Per rating dump: lines read, malformed, staged ratings and what the upsert did with them."""
    malformed = cat.store_parsed("ratings").malformed.groupBy("dump_at").agg(F.count(F.lit(1)).alias("malformed"))
    changes = rating_changes(cat).groupBy("dump_at").agg(
        F.count(F.lit(1)).alias("staged"),
        *[_count_if(F.col("change") == c).alias(n) for c, n in
          (("orphan", "orphans"), ("inserted", "inserted"), ("updated", "updated"), ("unchanged", "unchanged"))])
    return (_dumps(cat, "ratings").join(malformed, "dump_at", "left").join(changes, "dump_at", "left")
            .na.fill(0)
            .select("dump_at", "rows_read", "malformed", "staged", "orphans", "inserted", "updated", "unchanged"))


def upsert_latest_ratings(cat: Catalogue) -> DataFrame:
    """What applying the latest rating dump did to each of its staged, known titles."""
    changes = rating_changes(cat).filter(F.col("change") != "orphan")
    latest = cat.feed("ratings").agg(F.max("dump_at").alias("dump_at"))
    return changes.join(latest, "dump_at").select("title_id", "change", "average_rating", "num_votes")


def orphan_ratings(cat: Catalogue) -> DataFrame:
    """Staged ratings dropped because their title was not stored before their dump."""
    return cat.checked_ratings.filter(~F.col("kept")).select("dump_at", "title_id", "known_later")


# -- links -----------------------------------------------------------------------


def orphan_links(cat: Catalogue) -> DataFrame:
    """Distinct candidate links each load drops, with the missing side."""
    checked = cat.checked_known_for.unionByName(cat.checked_principals)
    reason = (F.when(~F.col("title_ok") & F.col("name_ok"), F.lit("missing_title"))
              .when(F.col("title_ok") & ~F.col("name_ok"), F.lit("missing_name"))
              .otherwise(F.lit("missing_both")))
    return (checked.filter(~(F.col("title_ok") & F.col("name_ok")))
            .select("dump_at", *LINK_COLUMNS, reason.alias("reason")))


def link_load_report(cat: Catalogue) -> DataFrame:
    """Per person and credit dump: candidates, distinct candidates, kept and newly added links."""
    for feed in ("names", "principals"):
        cat.store_parsed(feed)
    added = first_kept(cat.kept_links)
    out = None
    for feed, cands, checked in (("names", cat.known_for_candidates, cat.checked_known_for),
                                 ("principals", cat.principal_candidates, cat.checked_principals)):
        n_cands = cands.groupBy("dump_at").agg(F.count(F.lit(1)).alias("candidates"))
        flags = checked.join(added.withColumnRenamed("added_at", "_added_at"), LINK_COLUMNS, "left")
        per = flags.groupBy("dump_at").agg(
            F.count(F.lit(1)).alias("distinct_candidates"),
            _count_if(F.col("title_ok") & F.col("name_ok")).alias("kept"),
            _count_if(F.col("title_ok") & F.col("name_ok") & (F.col("_added_at") == F.col("dump_at"))).alias("added"))
        dumps = cat.feed(feed).select("dump_at").distinct()
        report = (dumps.join(n_cands, "dump_at", "left").join(per, "dump_at", "left").na.fill(0)
                  .select(F.lit(feed).alias("feed"), "dump_at", "candidates", "distinct_candidates", "kept", "added"))
        out = report if out is None else out.unionByName(report)
    return out


def link_pairs(cat: Catalogue) -> DataFrame:
    """The link table keyed by (title, person): the relation of the load that first added the pair."""
    return pair_relations(cat.kept_links).select("title_id", "name_id", F.col("first_relation").alias("relation_type"))


def pairs_with_both_relations(cat: Catalogue) -> DataFrame:
    """Pairs held under both relations, with the relation that came first."""
    return (pair_relations(cat.kept_links).filter(F.col("min_relation") != F.col("max_relation"))
            .select("title_id", "name_id", "first_relation"))


def latest_principal_additions(cat: Catalogue) -> DataFrame:
    """Links the latest credit dump adds to the link table built from all earlier loads."""
    latest = cat.feed("principals").agg(F.max("dump_at")).first()[0]
    kept = cat.kept_links
    before = kept.filter(F.col("dump_at") < F.lit(latest)).select(*LINK_COLUMNS).distinct()
    source = (kept.filter((F.col("dump_at") == F.lit(latest)) & (F.col("relation_type") == 1))
              .select(*LINK_COLUMNS).distinct())
    return source.join(before, LINK_COLUMNS, "left_anti")


def reconcile_links(old: DataFrame, cat: Catalogue) -> DataFrame:
    """Every link of the old store and of the loads: who holds it, and why the loads lack an old one.

    ``reason`` is the first that applies: its title or person is unknown, no dump lists it, or its parents always came
    too late.
    """
    def flagged(links: DataFrame, flag: str) -> DataFrame:
        return links.withColumn(flag, F.lit(True))

    listed = cat.known_for_candidates.select(LINK_COLUMNS).unionByName(cat.principal_candidates.select(LINK_COLUMNS))
    rows = (flagged(old, "_old").join(flagged(cat.links, "_new"), LINK_COLUMNS, "full_outer")
            .join(flagged(listed.distinct(), "_listed"), LINK_COLUMNS, "left")
            .join(flagged(cat.title_since.select("title_id"), "_title"), "title_id", "left")
            .join(flagged(cat.name_since.select("name_id"), "_name"), "name_id", "left"))
    status = F.when(F.col("_new").isNull(), "old_only").when(F.col("_old").isNull(), "new_only").otherwise("both")
    reason = (F.when(F.col("_title").isNull(), "unknown_title").when(F.col("_name").isNull(), "unknown_person")
              .when(F.col("_listed").isNull(), "not_listed").otherwise("parent_too_late"))
    return rows.select(*LINK_COLUMNS, status.alias("status"), F.when(F.col("_new").isNull(), reason).alias("reason"))


# -- audits ----------------------------------------------------------------------


def integrity_checks(titles: DataFrame, names: DataFrame, ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Violation counts of the catalogue's key and parent rules (every count should be 0)."""
    def extra_rows(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v"))

    def missing(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
        return child.join(parent.select(key).distinct(), key, "left_anti").agg(F.count(F.lit(1)).alias("v"))

    checks = [
        ("duplicate_title_keys", extra_rows(titles, ["title_id"])),
        ("duplicate_name_keys", extra_rows(names, ["name_id"])),
        ("duplicate_rating_keys", extra_rows(ratings, ["title_id"])),
        ("duplicate_links", extra_rows(links, LINK_COLUMNS)),
        ("links_missing_title", missing(links, titles, "title_id")),
        ("links_missing_name", missing(links, names, "name_id")),
        ("ratings_missing_title", missing(ratings, titles, "title_id")),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"), F.col("v").cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def late_rating_conflicts(cat: Catalogue) -> DataFrame:
    """Titles whose last rating differs between dump order and arrival order of the files.

    Both winners come from one aggregate per title, combined map-side, so the
    hot title costs one partial row per input partition.
    """
    rows = cat.rows("ratings")
    values = F.struct("average_rating", "num_votes")
    winners = rows.groupBy("title_id").agg(
        F.max_by(values, F.struct("dump_at", "file_name", "line_no")).alias("_d"),
        F.max_by(values, F.struct("landed_at", "file_name", "line_no")).alias("_a"))
    return (winners.filter(differs(F.col("_d"), F.col("_a")))
            .select("title_id",
                    F.col("_d.average_rating").alias("dump_average_rating"),
                    F.col("_d.num_votes").alias("dump_num_votes"),
                    F.col("_a.average_rating").alias("arrival_average_rating"),
                    F.col("_a.num_votes").alias("arrival_num_votes")))


def modulo_slices(ratings: DataFrame, n: int = 100) -> DataFrame:
    """Rating rows per slice ``pmod(num_votes, n)``; a NULL vote count is its own slice."""
    return (ratings.select(F.pmod(F.col("num_votes"), F.lit(n)).cast("int").alias("slice"))
            .groupBy("slice").agg(F.count(F.lit(1)).alias("titles")))
