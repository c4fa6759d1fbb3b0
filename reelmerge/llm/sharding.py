"""Shards by jump consistent hashing.

A row's key and the number of shards decide its shard; no table of shards is kept or sent around.  The key's hash drives
a walk of ever longer jumps over the shard numbers, and the last stop below the number of shards is the key's shard.
Appending a shard only adds a possible last stop, so rows either stay or move to the new shard, and just the share that
the new shard is due.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.session import new_location
from reelmerge.sinks.tables import write_table

_STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of every 64-bit key."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), dtype=np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * _STEP + np.uint64(1)
        chance = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        target = ((shard[moving] + 1) * chance).astype(np.int64)
        moving, target = moving[target < shards], target[target < shards]
        shard[moving] = target
    return shard.astype(np.int32)


def assign_shards(rows: DataFrame, key: str = "doc_id", shards: int = 24) -> DataFrame:
    """Add ``shard, slot`` and ``grown_shard``, the shard that a row has once one more is appended.

    ``slot`` numbers the rows of each shard from 0 without gaps, in no promised order.  Rows with equal keys, null keys
    too, share a shard, however many they are; other columns have no say.  Pass narrow rows: they are written once, so
    that slots hold still when an executor is lost.  No columns of ``rows`` may have the names of the new ones.
    """
    columns = rows.columns
    hashed = rows.withColumn("_key", F.xxhash64(key))
    fields = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns]

    def place(batches):
        task, counts = TaskContext.get().partitionId(), np.zeros(shards, dtype=np.int64)
        for batch in batches:
            keys = batch.column("_key").to_numpy().view(np.uint64)
            shard, grown = jump_hash(keys, shards), jump_hash(keys, shards + 1)
            order = np.argsort(shard, kind="stable")
            begins = np.searchsorted(shard[order], np.arange(shards))
            found = np.diff(np.append(begins, len(order)))
            turn = np.empty(len(order), dtype=np.int64)
            turn[order] = np.arange(len(order)) - np.repeat(begins - counts, found)
            counts += found
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(shard), pa.array(grown),
                 pa.array(np.full(len(order), task), pa.int32()), pa.array(turn)],
                names=[*columns, "shard", "grown_shard", "_task", "_turn"])

    placed = hashed.mapInArrow(place, ", ".join([*fields, "shard int", "grown_shard int", "_task int", "_turn bigint"]))
    placed = write_table(placed, "sharded-rows")
    # One row per task and shard: the slots that earlier tasks fill.
    filled = placed.groupBy("shard", "_task").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.select("shard", "_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(filled, ["shard", "_task"]).select(
        *columns, "shard", (F.col("_before") + F.col("_turn")).alias("slot"), "grown_shard")


def write_shards(documents: DataFrame, key: str = "doc_id", shards: int = 24, files: int = 1) -> str:
    """Write whole rows as Parquet, a folder ``shard=<n>`` for each shard with up to ``files`` files; returns the location.

    Rows of a shard are dealt over its files by chance, so that no task writes a large shard alone.
    """

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy().view(np.uint64), shards))

    location = new_location(documents.sparkSession, "shards")
    rows = documents.withColumn("shard", shard_of(F.xxhash64(key)))
    rows = rows.repartition(shards * files, "shard", F.pmod(F.xxhash64(*documents.columns), F.lit(files)))
    rows.write.partitionBy("shard").parquet(location)
    return location
