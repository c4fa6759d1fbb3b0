"""Link operators: flatten ID lists into candidate links and check their parents.

A load of dump ``d`` sees a parent key when that key was stored by a load
that ran before it.  Because parent tables are insert-only, that is true
exactly when the key's first well-formed line came from an earlier dump
(or, for the person table of a person load, from the same dump).  So every
check reduces to one equi-join against a table of ``(key, since)`` rows and
a comparison of dump times; no load has to be replayed one dump at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmerge.functions import strip_space
from reelmerge.functions.text import KNOWN_FOR, PRINCIPAL

LINK_COLUMNS = ["title_id", "name_id", "relation_type"]


def explode_list(rows: DataFrame, list_col: str, item: str = "item") -> DataFrame:
    """One row per list item with its 1-based ``position``; a NULL list gives no rows."""
    others = [c for c in rows.columns if c != list_col]
    return rows.select(*others, F.posexplode(list_col).alias("position", item)).withColumn(
        "position", (F.col("position") + 1).cast("int"))


def principal_candidates(principal_rows: DataFrame) -> DataFrame:
    """Principal links of parsed credit lines: both IDs trimmed, relation 1."""
    items = explode_list(principal_rows, "name_ids")
    return items.select(
        "file_name", "line_no", "position", "dump_at",
        strip_space("title_id").alias("title_id"),
        strip_space("item").alias("name_id"),
        F.lit(PRINCIPAL).alias("relation_type"))


def known_for_candidates(name_rows: DataFrame) -> DataFrame:
    """Known-for links of parsed person lines: title IDs trimmed, person ID as written, relation 2."""
    items = explode_list(name_rows.select("file_name", "line_no", "dump_at", "name_id", "known_for_titles"),
                         "known_for_titles")
    return items.select(
        "file_name", "line_no", "position", "dump_at",
        strip_space("item").alias("title_id"),
        "name_id",
        F.lit(KNOWN_FOR).alias("relation_type"))


def crew_candidates(crew_rows: DataFrame) -> DataFrame:
    """Credits of parsed crew lines, one per listed director and writer: both IDs trimmed."""
    lists = [crew_rows.select("dump_at", "title_id", F.lit(role).alias("role"), F.explode(column).alias("item"))
             for role, column in (("director", "directors"), ("writer", "writers"))]
    return lists[0].unionByName(lists[1]).select(
        "dump_at", strip_space("title_id").alias("title_id"), strip_space("item").alias("name_id"), "role")


def candidates_per_dump(candidates: DataFrame) -> DataFrame:
    """Distinct ``(dump_at, title_id, name_id, relation_type)``: repeats within a load collapse.

    A partial aggregate: repeated items and lines are combined before the shuffle.
    """
    return candidates.select("dump_at", *LINK_COLUMNS).distinct()


def parent_presence(links: DataFrame, title_since: DataFrame, name_since: DataFrame,
                    name_same_dump: bool) -> DataFrame:
    """Add ``title_ok`` and ``name_ok`` to per-dump links.

    ``title_since`` / ``name_since`` hold ``(title_id|name_id, since)``: the
    dump of each key's first stored line.  A title counts when it was stored
    by an earlier dump; a person by an earlier dump, or by the same dump when
    ``name_same_dump`` (a person load stores its people before its links).
    An empty ID never names a parent.
    """
    t = title_since.select("title_id", F.col("since").alias("_title_since"))
    n = name_since.select("name_id", F.col("since").alias("_name_since"))
    joined = links.join(t, "title_id", "left").join(n, "name_id", "left")
    name_cmp = (F.col("_name_since") <= F.col("dump_at")) if name_same_dump else (
        F.col("_name_since") < F.col("dump_at"))
    title_ok = F.coalesce((F.col("_title_since") < F.col("dump_at")) & (F.col("title_id") != ""), F.lit(False))
    name_ok = F.coalesce(name_cmp & (F.col("name_id") != ""), F.lit(False))
    return joined.withColumn("title_ok", title_ok).withColumn("name_ok", name_ok).drop(
        "_title_since", "_name_since")


def keep_with_parents(links: DataFrame, title_since: DataFrame, name_since: DataFrame,
                      name_same_dump: bool) -> DataFrame:
    """Per-dump links whose title and person both exist at that load."""
    checked = parent_presence(links, title_since, name_since, name_same_dump)
    return checked.filter(F.col("title_ok") & F.col("name_ok")).drop("title_ok", "name_ok")


def first_kept(kept: DataFrame) -> DataFrame:
    """Per link triple, the dump that first added it to the link table."""
    return kept.groupBy(*LINK_COLUMNS).agg(F.min("dump_at").alias("added_at"))


def pair_relations(kept: DataFrame) -> DataFrame:
    """Per (title, person) pair: the relation of the first load that added it and the relations held."""
    return (kept.groupBy("title_id", "name_id")
            .agg(F.min_by("relation_type", "dump_at").alias("first_relation"),
                 F.min("relation_type").alias("min_relation"),
                 F.max("relation_type").alias("max_relation")))
