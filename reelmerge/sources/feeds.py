"""Feed scans: raw dump lines to load-ordered, split and typed rows.

A feed table holds one row per physical line of its dump files
(``file_name``, ``line_no``, ``line``, ``dump_at``, ``landed_at``).  Line 1 of
every file is a header and is dropped unread.  Lines are split on tabs with
no quoting, the two-character null marker decodes to NULL in every field,
and each layout names the fields it takes and how they are typed.  A line
the layout cannot take is *malformed*: it gives no typed row and is returned
separately with the first reason that applies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmerge.functions import decimal_text, drop_trailing_cr, int_text, null_if_marker, split_list
from reelmerge.sinks.tables import write_table

# Feed name -> table holding its raw lines.
FEED_TABLES = {
    "titles": "title_feed",
    "names": "person_feed",
    "principals": "credit_feed",
    "ratings": "rating_feed",
    "crew": "crew_feed",
    "episodes": "episode_feed",
    "akas": "akas_feed",
}

LINE_COLUMNS = ["file_name", "line_no", "dump_at", "landed_at"]

# Columns that fix the load order of data lines: dumps in time order, then
# files by name, then lines by number.  Together they also identify a line:
# files of different dumps may share a name.
LOAD_ORDER = ["dump_at", "file_name", "line_no"]


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # key, text, flag, int, long, number (an int that must be there), decimal or list


@dataclass(frozen=True)
class Layout:
    feed: str
    fields: tuple[Field, ...]

    @property
    def width(self) -> int:
        return len(self.fields)

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


TITLES = Layout("titles", (
    Field("title_id", "key"), Field("title_type", "text"), Field("primary_title", "text"),
    Field("original_title", "text"), Field("is_adult", "flag"), Field("start_year", "int"),
    Field("end_year", "int"), Field("runtime_minutes", "int"), Field("genres", "text"),
))
NAMES = Layout("names", (
    Field("name_id", "key"), Field("primary_name", "text"), Field("birth_year", "int"),
    Field("death_year", "int"), Field("primary_profession", "list"), Field("known_for_titles", "list"),
))
PRINCIPALS = Layout("principals", (Field("title_id", "key"), Field("name_ids", "list")))
RATINGS = Layout("ratings", (
    Field("title_id", "key"), Field("average_rating", "decimal"), Field("num_votes", "long"),
))
CREW = Layout("crew", (Field("title_id", "key"), Field("directors", "list"), Field("writers", "list")))
EPISODES = Layout("episodes", (
    Field("title_id", "key"), Field("parent_title_id", "text"), Field("season_number", "int"), Field("episode_number", "int"),
))
AKAS = Layout("akas", (
    Field("title_id", "key"), Field("ordering", "number"), Field("title", "text"), Field("region", "text"),
    Field("language", "text"), Field("types", "list"), Field("attributes", "text"), Field("is_original_title", "flag"),
))

LAYOUTS = {layout.feed: layout for layout in (TITLES, NAMES, PRINCIPALS, RATINGS, CREW, EPISODES, AKAS)}


def read_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """The raw line table of one feed."""
    return spark.read.parquet(f"{tables_dir}/{FEED_TABLES[feed]}.parquet")


def text_lines(feed_df: DataFrame) -> DataFrame:
    """Every line with one trailing carriage return removed."""
    return feed_df.select(*LINE_COLUMNS, drop_trailing_cr("line").alias("text"))


def data_lines(feed_df: DataFrame) -> DataFrame:
    """Every line but line 1 of each file, with one trailing carriage return removed."""
    return text_lines(feed_df.filter(F.col("line_no") > 1))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add the raw tab-separated fields; a line with k tabs gives k + 1 fields."""
    return lines.withColumn("fields", F.split("text", "\t", -1))


def _split_once(lines: DataFrame) -> DataFrame:
    """Add ``fields`` as the output of a one-row generator.

    A filter on values derived from the fields is pushed below plain
    projections with every field reference replaced by its ``split``
    expression, so each line would be split once per field check.  A
    generator's output cannot be inlined that way: the line is split once.
    """
    others = [c for c in lines.columns]
    return lines.select(*others, F.inline(F.array(F.struct(F.split("text", "\t", -1).alias("fields")))))


def with_load_position(lines: DataFrame) -> DataFrame:
    """Add ``ord``: data lines numbered from 1 over the whole feed in load order.

    Numbering is done by offsets, not by a global sort of the lines: lines
    are counted per file (a partial aggregate), each file gets the running
    total of the files before it in (dump_at, file_name) order, and each
    line adds its place in its file.  The window runs over one row per file,
    a number that grows with the file count, not with the data.  A feed
    table holds every physical line of a file, so data lines of a file are
    numbered ``2..n`` without gaps and a line's place is ``line_no - 1``.
    """
    per_file = lines.groupBy("dump_at", "file_name").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("dump_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("dump_at", "file_name", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return (lines.join(F.broadcast(offsets), ["dump_at", "file_name"])
            .withColumn("ord", (F.col("offset") + F.col("line_no") - 1).cast("bigint"))
            .drop("offset"))


def _typed(raw: Column, kind: str) -> tuple[Column, Column | None]:
    """Typed value of a decoded field and the check that it parses (None: always)."""
    if kind in ("key", "text"):
        return raw, None
    if kind == "flag":
        return raw == F.lit("1"), raw.isNull() | raw.isin("0", "1")
    if kind in ("int", "long"):
        value = raw.try_cast("int" if kind == "int" else "bigint")
        return value, raw.isNull() | (int_text(raw) & value.isNotNull())
    if kind == "number":
        value = raw.try_cast("int")
        return value, F.coalesce(int_text(raw) & value.isNotNull(), F.lit(False))
    if kind == "decimal":
        value = raw.try_cast("double")
        return value, raw.isNull() | (decimal_text(raw) & value.isNotNull())
    if kind == "list":
        return split_list(raw), None
    raise ValueError(f"unknown field kind {kind!r}")


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Typed fields of every data line plus ``reason`` (NULL for a well-formed line).

    reason is the first that applies: ``short_line`` (fewer fields than the
    layout; a blank line has one), ``null_key`` (the first field is the null
    marker) or ``bad_value`` (a flag, integer or decimal that does not parse).
    Surplus fields are ignored.
    """
    split = _split_once(lines)
    fields = F.col("fields")
    values, checks = [], []
    for i, field in enumerate(layout.fields):
        value, ok = _typed(null_if_marker(F.get(fields, i)), field.kind)
        values.append(value.alias(field.name))
        if ok is not None:
            checks.append(ok)
    parses = F.lit(True)
    for ok in checks:
        parses = parses & ok
    key = null_if_marker(F.get(fields, 0))
    reason = (F.when(F.size(fields) < layout.width, F.lit("short_line"))
              .when(key.isNull(), F.lit("null_key"))
              .when(~parses, F.lit("bad_value")))
    extra = [c for c in lines.columns if c not in LINE_COLUMNS and c != "text"]
    return split.select(*LINE_COLUMNS, *extra, "text", *values, reason.alias("reason"))


@dataclass
class ParsedFeed:
    """Typed rows and malformed lines of one feed."""

    layout: Layout
    parsed: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Typed rows of the well-formed lines, with their line columns (and ``ord`` when numbered)."""
        extra = ["ord"] if "ord" in self.parsed.columns else []
        return self.parsed.filter(F.col("reason").isNull()).select(*LINE_COLUMNS, *extra, *self.layout.names)

    @property
    def malformed(self) -> DataFrame:
        return self.parsed.filter(F.col("reason").isNotNull()).select(
            F.lit(self.layout.feed).alias("feed"), "file_name", "line_no", "dump_at",
            F.col("text").alias("line"), "reason")


def parse_feed(feed_df: DataFrame, layout: Layout, numbered: bool = False) -> ParsedFeed:
    """Parse a raw line table with a layout; ``numbered`` adds the load position ``ord``."""
    lines = data_lines(feed_df)
    if numbered:
        lines = with_load_position(lines)
    return ParsedFeed(layout, parse_lines(lines, layout))


def store_parsed(feed_df: DataFrame, feed: str) -> ParsedFeed:
    """Parse a raw line table once into the shared folder, for loads that take both its rows and its malformed lines.

    Only malformed lines keep their text.
    """
    layout = LAYOUTS[feed]
    parsed = parse_feed(feed_df, layout).parsed
    parsed = parsed.withColumn("text", F.when(F.col("reason").isNotNull(), F.col("text")))
    return ParsedFeed(layout, write_table(parsed, f"parsed-{feed}"))
