"""Writing finished tables.

Every load writes its table to a fresh folder under the shared folder the
session names (``spark.checkpoint.dir``) and reads it back from there, so a
table never overwrites the data its own plan reads, a lost executor only
loses work since the last written table, and later steps start from a short
lineage.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from reelmerge.session import new_location


def write_table(df: DataFrame, name: str, location: str | None = None, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``location`` (a new shared folder by default) and read it back.

    ``partitions`` bounds the number of output files for small tables; big
    tables keep the partitioning of their last shuffle.  Files are compressed by
    Zstandard, which takes less of the shared storage than Spark's default.
    """
    spark = df.sparkSession
    location = location or new_location(spark, name)
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("errorifexists").option("compression", "zstd").parquet(location)
    return spark.read.parquet(location)


def write_tables(tables: Mapping[str, DataFrame], prefix: str = "") -> dict[str, DataFrame]:
    """Write several tables at the same time, so that the last tasks of one don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(tables), 1)) as pool:
        return dict(zip(tables, pool.map(lambda name: write_table(tables[name], f"{prefix}{name}"), tables)))
