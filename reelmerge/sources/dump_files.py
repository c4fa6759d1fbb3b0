"""Dump files on storage: plain or gzip text, one header line per file.

A dump file is named ``<kind>.<yyyymmddThhmm>.<part>.tsv`` (optionally
``.gz``); the time in the name is the dump's snapshot time in UTC.  Files named
``<kind>.tsv`` belong to one dump whose time the caller gives.  Reading a
folder of such files gives the same raw line table as the feed tables:
``file_name, line_no, line, dump_at, landed_at``.

Text scans carry no line numbers, so they are rebuilt without a sort: within
one split of one file, rows arrive in file order with consecutive
``monotonically_increasing_id`` values, so a line's number is its split's
offset (a running count over the splits of the file, one row each) plus its
distance from the split's first id.  A gzip file is never split; plain files
may be, and large dumps should arrive as several files so that their reading
spreads over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmerge.functions import drop_trailing_cr, null_if_marker
from reelmerge.session import new_location
from reelmerge.sinks.tables import write_table, write_tables

# Published names of the dump files and the feeds they hold.
PUBLISHED = {
    "title.basics": "titles", "name.basics": "names", "title.principals": "principals", "title.ratings": "ratings",
    "title.crew": "crew", "title.episode": "episodes", "title.akas": "akas",
}

DUMP_TIME_PATTERN = r"\.(\d{8}T\d{4})\."
KIND_PATTERN = r"^(.*?)(?:\.\d{8}T\d{4}(?:\..*)?)?\.tsv$"


def dump_time_from_name(file_name) -> F.Column:
    """The dump time written in a file name, as a UTC timestamp."""
    text = F.regexp_extract(file_name, DUMP_TIME_PATTERN, 1)
    return F.to_timestamp(F.concat(F.nullif(text, F.lit("")), F.lit("Z")), "yyyyMMdd'T'HHmmX")


def read_dump_files(spark: SparkSession, path: str | list[str],
                    dump_at: dt.datetime | Mapping[str, dt.datetime] | None = None, store: bool = False) -> DataFrame:
    """Raw lines of every dump file under ``path`` (a folder or glob), header lines included.

    Lines end at a line feed only; a carriage return before it stays in the
    line, as in the feed tables.  ``.gz`` files are decompressed by the
    reader and named without the suffix.  ``dump_at`` is the dump time of files
    that have none in their name (naive times are UTC), or gives each file's own
    by path; without it such files are an error when their lines are read, since
    loads order lines by dump.  With ``store`` the text is copied to the shared
    folder first: a compressed file, which only one task can read, is then read
    once, and whatever follows spreads over many tasks.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.col("_metadata.file_modification_time").alias("landed_at"),
                   F.monotonically_increasing_id().alias("_id")))
    if store:
        raw = write_table(raw, "dump-text")
    # One row per split of a file: its name and time are worked out here, once, and not for every line.  They come from an
    # aggregate, since a later filter on them would be moved down to the lines if they came from a grouping column.
    blocks = raw.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n"), F.min("_path").alias("_file"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    base = F.regexp_extract(F.col("_file"), r"([^/]+)$", 1)
    blocks = blocks.withColumn("file_name", F.regexp_replace(base, r"\.gz$", ""))
    missing = F.raise_error(F.concat(F.lit("no dump time in the name of "), F.col("file_name"), F.lit(" and none given")))
    if isinstance(dump_at, Mapping):
        times = [(_qualified(spark, file), _utc(time)) for file, time in dump_at.items()]
        times = spark.createDataFrame(times, "_key string, _time timestamp")
        blocks = blocks.withColumn("_key", F.regexp_replace("_file", r"^(\w+):/+", "$1:/")).join(times, "_key", "left")
        untimed = F.coalesce("_time", missing.cast("timestamp"))
    elif dump_at is None:
        untimed = missing
    else:
        untimed = F.timestamp_micros(F.lit(round(_utc(dump_at).timestamp() * 1_000_000)))
    blocks = blocks.select("_path", "_block", "_first_id", "_offset", "file_name",
                           F.coalesce(dump_time_from_name(F.col("file_name")), untimed.cast("timestamp")).alias("dump_at"))
    return (raw.join(F.broadcast(blocks), ["_path", "_block"])
            .select("file_name",
                    (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1).cast("bigint").alias("line_no"),
                    "line", "dump_at", "landed_at"))


def _qualified(spark: SparkSession, path: str) -> str:
    """A path with its file system, as scans report it but for the number of slashes."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()
    scheme, _, rest = uri.partition(":")
    return f"{scheme}:/{rest.lstrip('/')}"


def read_downloads(spark: SparkSession, files: Mapping[str, dt.datetime | None],
                   store: bool = False) -> dict[str, DataFrame]:
    """The raw lines of downloaded dump files by feed, for files under their published names (``title.ratings.tsv.gz``).

    Published names are the same in every download and carry no time, so ``files`` gives each path its dump time.  A file
    without one, or with a name that no feed has, is an error.  Two files of one feed can't be of the same time.
    ``store`` copies the text of all feeds at the same time (see :func:`read_dump_files`).
    """
    by_feed: dict[str, dict[str, dt.datetime]] = {}
    for path, time in files.items():
        kind = path.rsplit("/", 1)[-1].removesuffix(".gz").removesuffix(".tsv")
        if kind not in PUBLISHED:
            raise ValueError(f"{path} is named like no dump file")
        if time is None:
            raise ValueError(f"no dump time given for {path}")
        own = by_feed.setdefault(PUBLISHED[kind], {})
        if _utc(time) in map(_utc, own.values()):
            raise ValueError(f"{path} has the dump time of another {kind} file")
        own[path] = time
    with ThreadPoolExecutor(len(PUBLISHED)) as pool:
        return dict(zip(by_feed, pool.map(lambda own: read_dump_files(spark, list(own), own, store), by_feed.values())))


def _utc(time: dt.datetime) -> dt.datetime:
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def dump_kind(file_name) -> F.Column:
    """The kind of a dump file: its name before the dump time, if any (``title.ratings`` and so on)."""
    return F.regexp_extract(file_name, KIND_PATTERN, 1)


def load_dump_directory(spark: SparkSession, path: str, dump_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Write one table per kind of dump file under ``path``, columns named from the header line, and ``malformed`` lines.

    Every field is text with the null marker decoded; surplus fields are
    dropped.  Lines with fewer fields than their header are set aside.  The
    files are read once, whatever number of kinds they hold.  Header lines are
    read on the driver (one short string per kind).  Files of one kind must
    share one header.  The tables are written at the same time.
    """
    lines = read_dump_files(spark, path, dump_at).withColumn("kind", dump_kind("file_name"))
    fields = F.split(drop_trailing_cr("line"), "\t", -1)
    location = new_location(spark, "dump-lines")
    lines.withColumn("fields", fields).drop("line").write.partitionBy("kind").parquet(location)
    lines = spark.read.parquet(location).withColumn("kind", F.col("kind").cast("string"))
    headers = lines.filter(F.col("line_no") == 1).groupBy("kind").agg(F.collect_set("fields").alias("headers")).collect()
    tables, malformed = {}, None
    for row in headers:
        if len(row["headers"]) != 1:
            raise ValueError(f"files of kind {row['kind']!r} have different headers: {sorted(row['headers'])}")
        columns = row["headers"][0]
        data = lines.filter((F.col("kind") == row["kind"]) & (F.col("line_no") > 1))
        whole = F.size("fields") >= len(columns)
        tables[row["kind"]] = data.filter(whole).select(
            "file_name", "line_no", "dump_at",
            *[null_if_marker(F.get("fields", F.lit(i))).alias(c) for i, c in enumerate(columns)])
        short = data.filter(~whole)
        malformed = short if malformed is None else malformed.unionByName(short)
    if malformed is not None:
        with ThreadPoolExecutor(1) as pool:
            refused = pool.submit(write_table, malformed, "malformed-dump-lines")
            tables = write_tables(tables)
            refused.result()
    return tables


def split_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of the dump files under ``path`` (plain or gzip) split into raw fields, numbered in load order."""
    from reelmerge.sources.feeds import data_lines, split_fields, with_load_position

    lines = with_load_position(data_lines(read_dump_files(spark, path)))
    return split_fields(lines).select("file_name", "line_no", "ord", "fields")


def dump_directory_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row of the loaded tables as ``kind`` (the feed's name) and ``fields``, a list of names and values."""
    out = None
    for kind, table in sorted(tables.items()):
        columns = [c for c in table.columns if c not in ("file_name", "line_no", "dump_at")]
        row = table.select(F.lit(PUBLISHED.get(kind, kind)).alias("kind"), F.array(*[
            F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").alias("value")) for c in columns]).alias("fields"))
        out = row if out is None else out.unionByName(row)
    return out
