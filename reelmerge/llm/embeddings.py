"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products within cells, one kept per group.

Centroids are fitted per label on a bounded sample; every vector is then placed in its nearest cell and in any other
cell that is nearly as close, so that neighbours on either side of a border meet.  Cells above ``BLOCK`` vectors are cut
into blocks, and each pair of blocks is a task's group of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmerge.llm.components import connected_components
from reelmerge.sinks.tables import write_table

BLOCK = 1500
PAIRS = 100_000


def spherical_k_means(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Unit centroids of unit vectors."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)].copy()
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def _unit(rows: pa.Array) -> np.ndarray:
    """Vectors of equal length as unit rows in double precision."""
    flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _centroids(vectors: DataFrame, sample_rows: int, cell_rows: int) -> dict:
    """Centroids by (label, dimension), from the ``sample_rows`` vectors with the smallest hashes."""
    sizes = vectors.groupBy("group").count()
    share = 1.5 * sample_rows / max(1, vectors.count())
    if share < 1:  # keys are hashes, so this leaves somewhat more than the sample: tasks send no more than that
        smallest = vectors.filter(F.col("vector_key") < int(share * 2**64) - 2**63)
    else:
        smallest = vectors
    sample = smallest.orderBy("vector_key").limit(sample_rows).join(sizes, "group").select("group", "embedding", "count")
    found = {}
    table = sample.toArrow()
    groups = np.array(table.column("group").to_pylist(), dtype=object)
    for group in sorted(set(groups.tolist())):
        own = pa.table(table).filter(pa.array(groups == group))
        cells = min(own.column("count")[0].as_py() // cell_rows, own.num_rows // 8)
        if cells > 1:
            found[group] = spherical_k_means(_unit(own.column("embedding").combine_chunks()), cells)
    return found


def _cells(vectors: DataFrame, centroids: dict, margin: float) -> DataFrame:
    """The cells of every vector, nearest first: ``cells`` as an array of numbers."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches):
        for batch in batches:
            groups = np.array(batch.column("group").to_pylist(), dtype=object)
            cells = [[0] for _ in range(batch.num_rows)]
            for group in set(groups.tolist()) & shared.value.keys():
                rows = np.flatnonzero(groups == group)
                near = _unit(batch.column("embedding").take(pa.array(rows))) @ shared.value[group].T
                best = near.argmax(axis=1)
                close = near >= near.max(axis=1, keepdims=True) - margin
                for i, row in enumerate(rows):
                    cells[row] = [int(best[i]), *(int(c) for c in np.flatnonzero(close[i]) if c != best[i])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "cells"])

    schema = "group string, embedding array<float>, vector_key long, copies long, cells array<int>"
    return vectors.select("group", "embedding", "vector_key", "copies").mapInArrow(assign, schema)


def _earlier_cells(cells: list[list[int]], cell: int) -> np.ndarray:
    """One row of bits per vector: which of the cells below ``cell`` it is in."""
    place = {c: i for i, c in enumerate(sorted({c for own in cells for c in own if c < cell}))}
    flags = np.zeros((len(cells), len(place)), dtype=bool)
    for row, own in zip(flags, cells):
        row[[place[c] for c in own if c < cell]] = True
    return np.packbits(flags, axis=1)


def _compare(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links of a cell's block pair: weights per vector, and a forest with the same components as the links."""
        keys, copies = table.column("vector_key").to_numpy(), table.column("copies").to_numpy()
        cell, side = table.column("cell").to_numpy(), table.column("side").to_numpy()
        left, right = np.flatnonzero(side != 2), np.flatnonzero(side != 1)  # side 0: a block with itself
        unit = _unit(table.column("embedding").combine_chunks())
        a, b = np.nonzero(unit[left] @ unit[right].T >= threshold)
        a, b = left[a], right[b]
        keep = (a < b) if (side == 0).all() else np.ones(len(a), dtype=bool)
        a, b = a[keep], b[keep]
        # A pair that meets in several cells counts in the smallest of them.
        earlier = _earlier_cells(table.column("cells").to_pylist(), cell[0])
        first = [~(earlier[a[i:i + PAIRS]] & earlier[b[i:i + PAIRS]]).any(axis=1) for i in range(0, len(a), PAIRS)]
        keep = np.concatenate([np.zeros(0, dtype=bool), *first])
        a, b = a[keep], b[keep]
        links = np.bincount(a, copies[b], len(keys)) + np.bincount(b, copies[a], len(keys))
        root = np.arange(len(keys))
        while len(a):
            low = np.minimum(root[a], root[b])
            new = root.copy()
            np.minimum.at(new, root[a], low)
            np.minimum.at(new, root[b], low)
            new = new[new]
            new = new[root]
            if (new == root).all():
                break
            root = new
        linked = np.flatnonzero(links > 0)
        return pa.table({"vector_key": keys[linked], "links": links[linked].astype(np.int64), "root": keys[root[linked]]})

    return compare


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.93, margin: float = 0.08,
                           sample_rows: int = 20_000, cell_rows: int = 600) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    ``embeddings`` needs ``vec_id, embedding, label``.  Returns one row per row: ``vec_id, n_links`` (other vectors
    linked directly), ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (it is that vector).  Vectors that
    are null, empty, zero or hold null or non-finite components, and those without a label or ``vec_id``, link with
    nothing.  Vectors of different lengths never link.  Equal vectors are compared once.  Links are looked for in the
    cells within ``margin`` of the nearest one; a found link is exact, and a wider margin finds more of them.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<float>").alias("embedding"), "label")
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = F.expr(f"vec_id is not null and label is not null and size(embedding) > 0 and {finite} "
                    "and exists(embedding, x -> x <> 0)")
    rows = rows.withColumn("group", F.concat_ws(":", F.col("label").cast("string"), F.size("embedding").cast("string")))
    rows = rows.withColumn("vector_key", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("group", "embedding")))
    vectors = rows.filter("vector_key is not null").groupBy("vector_key", "group", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    vectors = write_table(vectors, "distinct-vectors")

    placed = write_table(_cells(vectors, _centroids(vectors, sample_rows, cell_rows), margin), "vector-cells")
    members = placed.withColumn("cell", F.explode("cells"))
    blocks = members.groupBy("group", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, ["group", "cell"]).withColumn("own", F.expr("cast(pmod(vector_key, blocks) as int)"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumns({
        "low": F.least("own", "other"), "high": F.greatest("own", "other"),
        "side": F.expr("case when own = other then 0 when own < other then 1 else 2 end")})
    found = members.groupBy("group", "cell", "low", "high").applyInArrow(
        _compare(threshold), "vector_key long, links long, root long")
    found = write_table(found, "vector-links")

    groups = connected_components(found.select(F.col("vector_key").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vector_key").agg(F.sum("links").alias("links"))
    named = vectors.select("vector_key", "copies", "first_id").join(links, "vector_key", "left")
    named = named.join(groups.withColumnRenamed("node", "vector_key"), "vector_key", "left")
    named = named.withColumn("component", F.coalesce("component", "vector_key"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = write_table(named.join(smallest, "component"), "vector-components")
    result = rows.select("vec_id", "vector_key").join(
        named.select("vector_key", "copies", "links", "component_id"), "vector_key", "left")
    return result.select("vec_id", F.expr("coalesce(links, 0) + coalesce(copies, 1) - 1").alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id"),
                         F.expr("coalesce(vec_id = coalesce(component_id, vec_id), false)").alias("kept"))
