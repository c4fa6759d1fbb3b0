"""Session settings and shared storage for jobs that write intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library is planned for: adaptive execution so
# skewed join keys (a title that carries a tenth of all ratings, a person in
# 6% of credit lists) are split at run time, and small shuffle outputs are
# coalesced.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "reelmerge",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are planned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_dir(spark: SparkSession) -> str | None:
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    return spark.conf.get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode session
    with no such setting gets a fresh folder of its own, since a machine-local
    folder is not visible to the executors of a real cluster.
    """
    configured = _configured_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="reelmerge-")
    spark.sparkContext.setCheckpointDir(folder)
    return _configured_dir(spark).rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder; written tables never overwrite their inputs."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, location: str):
    """The Hadoop path of ``location`` and the file system that holds it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def local_path(location: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can use a local-mode location."""
    if location.startswith("file:"):
        location = location[len("file:"):]
        while location.startswith("//"):
            location = location[1:]
    return location


__all__ = ["RECOMMENDED_CONF", "build_session", "shared_dir", "new_location", "file_system", "local_path"]
