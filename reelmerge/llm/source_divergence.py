"""How differently the sources of a language use its words.

Every group of documents (one language, one source) has a smoothed share of each term that its language keeps.  Two
shares ``p`` and ``q`` differ by ``(p - q)^2 / (p + q)``, and two groups by the sum of that over all terms.

Shares depend on nothing but a group's count of a term, so terms with equal counts are told apart only as far as the
other group does.  A group is stored as one bitmap of terms for each of its counts.  ANDing two bitmaps and counting bits
tells how many terms have just these two counts, and the difference is worked out once for all of them.  Terms that a
group lacks are what its bitmaps leave over.  Bitmaps are cut into chunks of terms, which different tasks compare.

All arithmetic is exact: shares are whole numbers of billionths.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.llm import words
from reelmerge.llm.worker_memory import returning_memory
from reelmerge.sinks.tables import write_table

CHUNK_TERMS = 512
SLICE_BYTES = 2 << 20


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each term in each group, and the number of ``docs`` that hold it: ``lang, source, term, n, docs``.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case.  The empty term stands for the group itself, so
    that groups without terms are listed too.  Null texts, languages and sources count as empty ones.
    """
    separators = words.separator_table(words.NOT_LETTERS)

    def count(batches):
        for batch in batches:
            groups: dict[tuple[str, str], int] = {}
            pairs = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            codes = np.array([groups.setdefault(pair, len(groups)) for pair in pairs], dtype=np.int64)
            names = list(groups)
            for row, data, offsets in words.text_slices(batch.column("text"), SLICE_BYTES):
                found = words.Words(data, offsets, separators)
                doc = np.repeat(np.arange(len(offsets) - 1), np.diff(found.bounds))
                group = codes[row + doc]
                order = np.lexsort((doc, found.hashes, group))
                doc, hashes, group = doc[order], found.hashes[order], group[order]
                edge = np.ones(len(order), dtype=bool)
                edge[1:] = (hashes[1:] != hashes[:-1]) | (group[1:] != group[:-1])
                begins = np.flatnonzero(edge)
                edge[1:] |= doc[1:] != doc[:-1]
                docs = np.add.reduceat(edge.astype(np.int64), begins) if len(begins) else begins
                terms = [data[found.starts[i]:found.ends[i]].tobytes().lower() for i in order[begins]]
                listed, held = np.unique(codes[row:row + len(offsets) - 1], return_counts=True)
                of = np.concatenate((group[begins], listed))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[i][0] for i in of], pa.string()), pa.array([names[i][1] for i in of], pa.string()),
                     pa.array(terms + [b""] * len(listed), pa.binary()).cast(pa.string()),
                     pa.array(np.concatenate((np.diff(np.append(begins, len(order))), np.zeros(len(listed), dtype=np.int64)))),
                     pa.array(np.concatenate((docs, held)).astype(np.int64))],
                    names=["lang", "source", "term", "n", "docs"])

    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = rows.mapInArrow(returning_memory(count), "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str, terms: str) -> Column:
    """The smoothed share of a count in billionths, never 0."""
    return F.expr(f"1 + (1000000000BD * ({count} + 2)) div ({total} + 2 * {terms})")


def _joint_cells(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many terms have each pair of counts.  Row and column 0 are for terms that a group lacks."""
    cells = np.zeros((len(a[1]), len(b[1])), dtype=np.int64)
    cells[1:, 1:] = np.bitwise_count(a[0][:, None, :] & b[0][None, :, :]).sum(axis=2, dtype=np.int64)
    cells[1:, 0] = a[1][1:] - cells[1:, 1:].sum(axis=1)
    cells[0, 1:] = b[1][1:] - cells[1:, 1:].sum(axis=0)
    cells[0, 0] = a[1].sum() - cells.sum()
    return cells


def _compare_groups(table: pa.Table) -> pa.Table:
    """The part of each pair's difference that one chunk of terms makes up."""
    source = table.column("source").to_numpy(zero_copy_only=False)
    n, share_of, bit = (table.column(c).to_numpy() for c in ("n", "share", "bit"))
    names, code = np.unique(source, return_inverse=True)
    order = np.lexsort((n, code))
    code, n, share_of, bit = code[order], n[order], share_of[order], bit[order]
    terms = int(table.column("terms").to_numpy().max())
    edges = np.searchsorted(code, np.arange(len(names) + 1))
    levels, shares = [], []
    for begin, end in zip(edges[:-1], edges[1:]):  # a group's first row is the one for terms that it lacks
        own, first, level = np.unique(n[begin:end], return_index=True, return_inverse=True)
        maps = np.zeros((len(own) - 1, (terms + 63) // 64), dtype=np.uint64)
        place = bit[begin + 1:end]
        np.bitwise_or.at(maps, (level[1:] - 1, place // 64), np.uint64(1) << (place % 64).astype(np.uint64))
        sizes = np.bincount(level[1:], minlength=len(own))
        sizes[0] = terms - (end - begin - 1)
        levels.append((maps, sizes))
        shares.append(share_of[begin:end][first])
    found = []
    for a, b in combinations(range(len(names)), 2):
        p, q = shares[a][:, None], shares[b][None, :]
        found.append((names[a], names[b], int((_joint_cells(levels[a], levels[b]) * ((p - q) ** 2 // (p + q))).sum())))
    one, other, value = zip(*found) if found else ((), (), ())
    return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(found), pa.string()),
                     "source": pa.array(one, pa.string()), "item": pa.array(other, pa.string()),
                     "value": pa.array(value, pa.int64())})


def source_divergence(documents: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language by the terms in at least ``min_docs`` of the language's documents.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair`` the item is another source of the language and the
    value tells how much it differs; all are ranked.  In part ``term`` the items are the ``top_terms`` terms that the
    source uses more than its language does, by the same measure.  Ranks go by value, ties by item.  Null texts, languages
    and sources count as empty ones; a source without terms is compared too, and a language that keeps no term has
    values of 0.  Repeated rows count as often as they stand there.  Other columns are ignored.
    """
    counts = write_table(term_counts(documents), "term-counts")
    found = counts.filter("term <> ''")
    kept = found.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = write_table(kept.filter(F.col("docs") >= min_docs).select("lang", "term", "lang_n"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    langs = write_table(langs.withColumn("chunks", F.expr(f"1 + v div {CHUNK_TERMS}")), "kept-terms-by-language")

    chunked = kept.join(langs, "lang").withColumn("chunk", F.pmod(F.xxhash64("term"), "chunks"))
    order = Window.partitionBy("lang", "chunk").orderBy("term")
    chunked = write_table(chunked.withColumn("bit", F.row_number().over(order) - 1), "numbered-terms")
    cells = found.select("lang", "source", "term", "n").join(chunked, ["lang", "term"])
    cells = write_table(cells, "group-terms")
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.filter("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left")
    groups = write_table(groups.fillna(0, ["total"]), "groups")

    sizes = chunked.groupBy("lang", "chunk", "v").agg(F.count("*").alias("terms"))
    lacking = groups.join(sizes, "lang").select(
        "lang", "chunk", "source", F.lit(0).cast("long").alias("n"), share("0", "total", "v").alias("share"),
        F.lit(-1).alias("bit"), "terms")
    held = cells.join(groups, ["lang", "source"]).select(
        "lang", "chunk", "source", "n", share("n", "total", "v").alias("share"), "bit", F.lit(0).cast("long").alias("terms"))
    parts = lacking.unionByName(held).groupBy("lang", "chunk").applyInArrow(
        _compare_groups, "lang string, source string, item string, value bigint")
    # Languages that keep no term have pairs as well.
    same = groups.join(langs, "lang", "left_anti")
    same = same.select("lang", "source").join(same.select("lang", F.col("source").alias("item")), "lang")
    pairs = parts.unionByName(same.filter("source < item").withColumn("value", F.lit(0).cast("long")))
    pairs = write_table(pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "source-pairs")
    pairs = pairs.unionByName(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    terms = cells.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share("n", "total", "v").alias("p"),
        share("lang_n", "lang_total", "v").alias("q")).filter("p > q")
    terms = terms.select("lang", "source", "item", F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(ranks))
    terms = terms.withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(
        terms.withColumn("part", F.lit("term")).select(columns))
