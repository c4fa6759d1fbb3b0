"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmerge.sinks.tables import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (``a``, ``b``, of one type) the smallest node it can reach.

    Returns ``node, component``.  Nodes without an edge are absent; null ends and loops are ignored, repeated edges
    count once.  Each pass hangs every node's neighbours on its smallest neighbour, first the larger ones, then the
    smaller ones, until only stars are left, which takes a number of passes that grows with the logarithm of the
    longest path.  Minima are partial aggregates, and every pass is written to the shared folder, so a lost
    executor costs one pass.  All edges of a hub meet in one task when they are joined with the minima.
    """
    stars = write_table(_distinct_edges(edges.select("a", "b")), "component-edges")
    while True:
        hung = _hang(stars, larger=True)
        after = write_table(_hang(hung, larger=False), "component-edges")
        same = after.count() == stars.count() and after.join(stars, ["a", "b"], "left_anti").isEmpty()
        stars = after
        if same:
            break
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Edges from the larger to the smaller end, once each."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of every node, and the node, to its smallest neighbour."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = edges.join(least, "a")
    moved = joined.filter("b > a" if larger else "b < a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("low").alias("b")))
    return _distinct_edges(moved)
