"""Streams of landed dump files and versioned tables written by streaming jobs.

Landed files: each dump file arrives as a Parquet file of its raw lines under
``<folder>/file_name=<dump file name>/``, holding the feed-table columns.  The
file source takes files in the order of their modification time, which is
when they landed, so a stream sees dump files in arrival order, late files
included.  ``maxFileAge`` is lifted so that a file is never ignored for being
older than the newest one already seen: a late file of an old dump must still
be read.

Versioned tables: a streaming job rewrites its result once per micro-batch
into ``<folder>/batch=<id>``.  A batch that runs again after a failure
overwrites its own version, so a table version is written exactly once per
batch id and the newest version is the current table.

Growing tables: a table with one row per key would cost its whole size in every
micro-batch if it were rewritten each time.  So each micro-batch only adds its
own rows (:class:`GrowingTable`), and the rows that stay are picked now and then.
Tables that one stream feeds share the rows added, so that a micro-batch is read
and written once, by one job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from reelmerge.operators.merge import pick_per_key
from reelmerge.session import file_system

LINE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("dump_at", TimestampType()),
    StructField("landed_at", TimestampType()),
    StructField("file_name", StringType()),
])

# Files older than this, relative to the newest file seen, would otherwise be skipped.
_NEVER_TOO_OLD = "36500d"


def landed_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the raw lines of the dump files landing in ``folder``."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", _NEVER_TOO_OLD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def versions(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the complete versions in ``folder``, oldest first."""
    path, fs = file_system(spark, folder)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if name.startswith("batch=") and done:
            out.append(int(name[len("batch="):]))
    return sorted(out)


def write_version(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one version of a table; rewriting the same batch id replaces it."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(f"{folder}/batch={batch_id}")


def read_version(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The newest version (below batch id ``before`` when given), or None when there is none."""
    ids = [v for v in versions(spark, folder) if before is None or v < before]
    if not ids:
        return None
    return spark.read.parquet(f"{folder}/batch={ids[-1]}")


def write_once(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one version of a table, unless an earlier attempt at the same batch finished it."""
    done, files = file_system(df.sparkSession, f"{folder}/batch={batch_id}/_SUCCESS")
    if not files.exists(done):
        write_version(df, folder, batch_id)


@dataclass(frozen=True)
class GrowingTable:
    """A table in ``folder`` that micro-batches add rows to, with one row per ``keys``: the first by ``order``, or the last.

    A micro-batch writes its own rows and reads no others.  After the 4th, 16th, 64th and so on, the rows that stay are
    picked from all so far and written too, which together costs about a third more than the last time.  Readers start from
    there and pick from the rows added since.  A batch that runs again leaves what it had finished as it is.

    Several tables can be made from the rows in one folder ``added``, which :func:`write_once` adds to; ``derive`` makes a
    table's rows from those.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    order: Sequence[str]
    last: bool = False
    added: str | None = None
    derive: Callable[[DataFrame], DataFrame] | None = None

    @property
    def _added(self) -> str:
        return self.added or f"{self.folder}/added"

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch."""
        write_once(rows, self._added, batch_id)
        self.pick(batch_id)

    def pick(self, batch_id: int) -> None:
        """Write the rows that stay, if it is time to after this micro-batch."""
        count = batch_id + 1
        if count > 1 and count & batch_id == 0 and count.bit_length() % 2:  # a power of four
            write_once(self.read(before=batch_id), f"{self.folder}/picked", batch_id)

    def read(self, before: int | None = None, columns: Sequence[str] | None = None) -> DataFrame | None:
        """The current rows, None before the first micro-batch.  ``before`` passes over picks from that batch on.

        With ``columns`` only these are carried along with each key, which leaves less to shuffle.
        """
        picked = [v for v in versions(self.spark, f"{self.folder}/picked") if before is None or v < before][-1:]
        added = [v for v in versions(self.spark, self._added) if not picked or v > picked[0]]
        rows = self.spark.read.parquet(f"{self.folder}/picked/batch={picked[0]}") if picked else None
        if not added:
            return rows
        new = self.spark.read.parquet(*[f"{self._added}/batch={v}" for v in added])
        if self.derive is not None:
            new = self.derive(new)
        values = columns and [c for c in columns if c not in self.keys]
        return pick_per_key(new if rows is None else rows.unionByName(new), self.keys, self.order, self.last, values)
