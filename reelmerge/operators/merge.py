"""Keyed merge patterns: pick one row per key, insert-if-absent, upsert, set union.

Picking the first or last row of a key by an order is an aggregate
(``min_by``/``max_by`` over a struct), not a window: Spark combines it
map-side before the shuffle, so a key holding a large share of all rows costs
one partial row per input partition instead of one task holding the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], last: bool = False,
                 values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of its first (or last) row by ``order``.

    ``values`` defaults to every column but the keys; order columns may be
    among them.
    """
    keys = list(keys)
    if values is None:
        values = [c for c in df.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    order_key = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in values])
    return (df.groupBy(*keys)
            .agg(pick(row, order_key).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in values]))


def insert_new(target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key ``target`` lacks, one per key, the first by ``order``.

    A stored row always wins; among new rows of one key the first wins.
    """
    columns = target.columns
    first = pick_per_key(source, keys, order, last=False, values=[c for c in columns if c not in keys])
    return first.join(target.select(*keys), list(keys), "left_anti").select(*columns)


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The merged table: ``target`` plus the rows :func:`insert_new` adds."""
    return target.unionByName(insert_new(target, source, keys, order))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Insert or overwrite: the last source row of a key replaces the stored row whole, NULLs included."""
    columns = target.columns
    latest = pick_per_key(source, keys, order, last=True, values=[c for c in columns if c not in keys])
    kept = target.join(latest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(latest.select(*columns))


def set_union(target: DataFrame, source: DataFrame) -> DataFrame:
    """Union without repeats; nothing in ``target`` is removed."""
    return target.unionByName(source.select(*target.columns)).distinct()


def differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL equal to NULL and NULL unequal to a value."""
    return ~a.eqNullSafe(b)


def changed_fields(pairs: Sequence[tuple[str, Column, Column]]) -> Column:
    """Names of the columns whose two values differ, in the given order."""
    flags = [F.when(differs(a, b), F.lit(name)) for name, a, b in pairs]
    return F.array_compact(F.array(*flags))


def rows_differing(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose row differs between two tables, plus keys present in only one."""
    keys = list(keys)
    values = [c for c in left.columns if c not in keys]
    lhs = left.select(*keys, F.struct(*values).alias("_l"), F.lit(True).alias("_in_l"))
    rhs = right.select(*keys, F.struct(*values).alias("_r"), F.lit(True).alias("_in_r"))
    joined = lhs.join(rhs, keys, "full_outer")
    return joined.filter(F.col("_in_l").isNull() | F.col("_in_r").isNull() | differs(F.col("_l"), F.col("_r")))
