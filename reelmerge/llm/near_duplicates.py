"""Near-duplicate documents: a join of word-shingle sets on parity sketches.

Two sets that are alike differ in few shingles, at most ``limit`` for their sizes.  Every shingle flips one bit of a
document's sketch, so the bits in which two sketches differ never outnumber the shingles in which the sets differ.
The sketch is cut into more than ``limit`` blocks: alike sets then agree in a whole block (pigeonhole).  Documents are
joined on the hash of equal blocks within a band of sizes, compared by a compact sketch of the same kind, and verified
on their exact sets.

Steps, each a Spark job over written tables:

1. ``sketch_documents``: one pass over the texts gives set size, set fingerprint, compact sketch and block hashes.
2. ``shared_blocks``: block hashes are regrouped; those of a single document go.
3. ``candidate_pairs``: documents that share a block are compared by compact sketch inside tasks.  Only pairs within
   the limit leave a task, and a first round leaves out pairs that a common neighbour would connect anyway.  Blocks
   above ``BLOCK_SETS`` sets are cut into parts, so that many near copies are compared by many tasks.
4. ``verified_links``: exact Jaccard similarity over the sets of the documents in question.
5. A second round goes back to what was left out and compares the sets that are still in different components, so no
   link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmerge.llm import tokens, words
from reelmerge.llm.components import connected_components
from reelmerge.llm.worker_memory import release_memory, returning_memory, take_few_rows
from reelmerge.sinks.tables import write_table

SEEDS = 6
BUCKET_BYTES = 8 << 20
PACKED_ROWS = 1000
BLOCK_SETS = 1000


class Bands:
    """Size bands with their number of sketch blocks for a similarity of at least ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent = percent
        self.low = [1]

    def limit(self, total: int) -> int:
        """Most shingles in which two alike sets with ``total`` elements together can differ."""
        return (100 - self.percent) * total // (100 + self.percent)

    def first(self, band: int) -> int:
        while len(self.low) <= band:
            self.low.append(max(self.low[-1] + 1, self.low[-1] * 5 // 4))
        return self.low[band]

    def of(self, size: int) -> list[int]:
        """Bands in which a set of ``size`` can meet an alike set that is no smaller: its own and the next."""
        band = 0
        while self.first(band + 1) <= size:
            band += 1
        found = [band]
        while 100 * size >= self.percent * self.first(found[-1] + 1):
            found.append(found[-1] + 1)
        return found

    def blocks(self, band: int) -> tuple[int, int]:
        """Number of blocks, and how many of a document's blocks may be empty without its needing another seed."""
        least = self.limit(2 * (self.first(band + 1) - 1)) + 1
        empty = least * np.exp(-self.percent / 100 * self.first(band) / least)
        spare = int(empty + 2 * np.sqrt(empty))
        return least + spare, spare

    def width(self, band: int) -> int:
        """Bits of the compact sketch: a power of two, wide enough that few flips fall on each other."""
        return 1 << max(6, int(8 * self.limit(2 * (self.first(band + 1) - 1))).bit_length())


@lru_cache(maxsize=4)
def _bands(percent: int) -> Bands:
    return Bands(percent)


@lru_cache(maxsize=100_000)
def _bands_of(percent: int, size: int) -> tuple[tuple[int, int, int], ...]:
    bands = _bands(percent)
    return tuple((band, *bands.blocks(band)) for band in bands.of(size) if bands.limit(2 * (bands.first(band + 1) - 1)))


def block_hashes(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the sketch blocks of a set (sorted distinct hashes); the low byte is the band.

    Empty blocks say nothing, as unlike documents share them too, so they are left out.  A document with more empty
    blocks than its band has to spare is cut into blocks again under the next seed.  Two alike documents then share a
    block that isn't empty under the first seed at which one of them has enough; if none has under any seed, the last
    one's empty blocks count.
    """
    found = []
    values = words.mix(shingles, 1)
    for band, blocks, spare in _bands_of(percent, len(shingles)):
        for seed in range(SEEDS):
            spread = np.sort(words.mix(shingles, seed + 2)) if seed else shingles
            where = ((spread >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            begins = np.flatnonzero(np.concatenate(([True], where[1:] != where[:-1])))
            parity = np.bitwise_xor.reduceat(words.mix(spread, 1) if seed else values, begins)
            place = where[begins]
            if blocks - len(begins) > spare and seed == SEEDS - 1:
                full = np.zeros(blocks, dtype=np.uint64)
                full[place.astype(np.int64)] = parity
                place, parity = np.arange(blocks, dtype=np.uint64), full
            hashes = words.mix(parity ^ words.mix(place + np.uint64((band << 40) + (seed << 32)), 9))
            found.append(hashes & ~np.uint64(0xFF) | np.uint64(band))
            if blocks - len(begins) <= spare:
                break
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def compact_sketch(shingles: np.ndarray, percent: int) -> bytes:
    """One bit flipped per shingle, as wide as the document's highest band asks for."""
    bands = _bands_of(percent, len(shingles))
    if not bands:
        return b""
    width = _bands(percent).width(bands[-1][0])
    flips = np.bincount((words.mix(shingles, 1) & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def _shingle_sets(column: pa.Array, size: int):
    """The shingle set of every text of a column."""
    separators = words.separator_table(words.WHITE_SPACE)
    for _, data, offsets in words.text_slices(column):
        found = words.Words(data, offsets, separators)
        for begin, end in zip(found.bounds[:-1], found.bounds[1:]):
            yield words.shingle_hashes(found.hashes[begin:end], size)


def _print_of(shingles: np.ndarray) -> int:
    """Fingerprint of a set; equal sets have equal ones."""
    with np.errstate(over="ignore"):
        total = np.add.reduce(words.mix(shingles, 17)) + np.uint64(len(shingles))
    return int(words.mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def sketch_documents(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Set size, fingerprint, compact sketch and block hashes of every document.

    Sketch and hashes are null in rows without a ``doc_id``, and in those whose set an earlier row of the same task has:
    copies add nothing to the join.
    """

    def sketch(batches):
        tokens.forget_pieces()  # workers live on between jobs, and this one needs the room
        seen = set()
        for batch in batches:
            rows = []
            named = batch.column("doc_id").is_valid().to_pylist()
            for has_id, shingles in zip(named, _shingle_sets(batch.column("text"), shingle_words), strict=True):
                key = _print_of(shingles) if len(shingles) else None
                new = has_id and key is not None and key not in seen
                if new:
                    seen.add(key)
                rows.append((len(shingles), key, compact_sketch(shingles, percent) if new else None,
                             block_hashes(shingles, percent).tobytes() if new else None))
            sizes, keys, sketches, hashes = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(sketches, pa.binary()), pa.array(hashes, pa.binary())],
                names=["doc_id", "n_shingles", "set_print", "sketch", "blocks"])

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(returning_memory(sketch), "doc_id long, n_shingles long, set_print long, sketch binary, blocks binary")


_PAIR = np.dtype([("block", "<u8"), ("set_print", "<i8")])


def shared_blocks(sketches: DataFrame) -> DataFrame:
    """Blocks that several different sets have: ``block, set_print, members``.

    Hashes travel packed, one row per task and bucket of hashes.  Near copies share many blocks, and blocks of one band
    with the same members ask for the same comparisons.  So a block is named after its members from here on, and blocks
    of one name become one.  Should two different blocks ever get one name, their sets are compared together.
    """
    total = sketches.agg(F.sum(F.length("blocks"))).first()[0] or 0
    buckets = 12 + 2 * total // BUCKET_BYTES

    def pack(batches):
        for batch in (b.slice(i, PACKED_ROWS) for b in batches for i in range(0, b.num_rows, PACKED_ROWS)):
            hashes = [np.frombuffer(x, dtype=np.uint64) for x in batch.column("blocks").to_pylist()]
            pairs = np.empty(sum(map(len, hashes)), dtype=_PAIR)
            pairs["block"] = np.concatenate(hashes)
            pairs["set_print"] = np.repeat(batch.column("set_print").to_numpy(), list(map(len, hashes)))
            bucket = (pairs["block"] >> np.uint64(8)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            pairs, cuts = pairs[order], np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            full = np.flatnonzero(cuts[1:] > cuts[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int64()), pa.array([pairs[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary())],
                names=["bucket", "pairs"])

    def share(table: pa.Table) -> pa.Table:
        pairs = np.concatenate([np.frombuffer(x.as_buffer(), dtype=_PAIR) for x in table.column("pairs")])
        pairs = pairs[np.argsort(pairs["block"])]
        edge = np.flatnonzero(np.concatenate(([True], pairs["block"][1:] != pairs["block"][:-1], [True])))
        pairs = pairs[np.repeat(np.diff(edge) > 1, np.diff(edge))]
        pairs = pairs[np.lexsort((pairs["set_print"], pairs["block"]))]
        if len(pairs):
            pairs = pairs[np.concatenate(([True], pairs[1:] != pairs[:-1]))]
        _, where, members = np.unique(pairs["block"], return_inverse=True, return_counts=True)
        members = members[where] if len(pairs) else np.zeros(0, dtype=np.int64)
        pairs, members = pairs[members > 1], members[members > 1]
        begins = np.flatnonzero(np.concatenate((pairs["block"][:1] == pairs["block"][:1],
                                                pairs["block"][1:] != pairs["block"][:-1])))
        if not len(begins):
            return pa.table({name: pa.array([], pa.int64()) for name in ("block", "set_print", "members")})
        names = words.mix(np.add.reduceat(words.mix(pairs["set_print"].view(np.uint64), 23), begins))
        names = names & ~np.uint64(0xFF) | pairs["block"][begins] & np.uint64(0xFF)
        first = np.zeros(len(begins), dtype=bool)
        first[np.unique(names, return_index=True)[1]] = True
        lengths = members[begins]
        keep = np.repeat(first, lengths)
        return pa.table({"block": np.repeat(names, lengths)[keep].view(np.int64), "set_print": pairs["set_print"][keep],
                         "members": members[keep].astype(np.int64)})

    packed = sketches.filter("length(blocks) > 0").select("set_print", "blocks").mapInArrow(
        returning_memory(pack), "bucket long, pairs binary")
    return packed.groupBy("bucket").applyInArrow(share, "block long, set_print long, members long").distinct()


def _folded(sketches: list[bytes], width: int) -> np.ndarray:
    """Sketches as rows of 64-bit words, folded to ``width`` bits."""
    rows = np.zeros((len(sketches), width // 64), dtype=np.uint64)
    for i, sketch in enumerate(sketches):
        rows[i] = np.bitwise_xor.reduce(np.frombuffer(sketch, dtype=np.uint64).reshape(-1, width // 64), axis=0)
    return rows


def _close_pairs(sketches: np.ndarray, sizes: np.ndarray, percent: int):
    """Pairs of members whose sketches are within the limit of their sizes, and what was left out.

    Pairs with a common earlier partner are left out, and such partners are returned with all their followers.
    """
    pairs, leaders = [], set()
    lead = np.full(len(sizes), -1)
    for i in range(len(sizes)):
        apart = np.bitwise_count(sketches[i + 1:] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero(apart <= (100 - percent) * (sizes[i + 1:] + sizes[i]) // (100 + percent)) + i + 1
        own = lead[i] if lead[i] >= 0 else i
        new = near[lead[near] != own]
        if len(new) < len(near):
            leaders.add(own)
        lead[new[lead[new] < 0]] = own
        pairs.extend((i, j) for j in new)
    return pairs, [(leader, i) for leader in leaders for i in (leader, *np.flatnonzero(lead == leader))]


def _close_strangers(sketches: np.ndarray, sizes: np.ndarray, group: np.ndarray, side: np.ndarray, percent: int):
    """Pairs of members of different groups whose sketches are within the limit: across both sides, or within side 0."""
    if side.any():
        rows, others = np.flatnonzero(side == 2), np.flatnonzero(side == 1)
    else:  # pairs inside the largest group are never asked for, so its members needn't take a turn
        names, found = np.unique(group, return_counts=True)
        rows, others = np.flatnonzero(group != names[found.argmax()]), np.arange(len(sizes))
    theirs, pairs = sketches[others], []
    for i in rows:
        apart = np.bitwise_count(theirs ^ sketches[i]).sum(axis=1, dtype=np.int64)
        near = (apart <= (100 - percent) * (sizes[others] + sizes[i]) // (100 + percent)) & (group[others] != group[i])
        pairs.extend((i, j) for j in others[near])
    return pairs


def cut_blocks(shared: DataFrame) -> DataFrame:
    """Deal the sets of each block above ``BLOCK_SETS`` into parts of about that size, twice over: adds ``part, side``.

    Two dealings, the same ones in all blocks, put near copies of different parts in touch through common partners.
    """
    parts = f"cast(pow(2, ceil(log2(members / {BLOCK_SETS}))) as long)"
    part = F.expr(f"explode(if(members > {BLOCK_SETS}, array(pmod(xxhash64(set_print), {parts}), "
                  f"{parts} + pmod(xxhash64(set_print, 1), {parts})), array(0L)))")
    return shared.select("*", part.alias("part"), F.lit(0).alias("side"))


def cut_mixed_blocks(shared: DataFrame) -> DataFrame:
    """Keep blocks with several components, and cut those above ``BLOCK_SETS`` sets: adds ``members, part, side``.

    Each ``part`` is a pair of cuts, with the sets of either on ``side`` 1 and 2, or one cut with itself (side 0).  All
    pairs of different components meet.  The largest component has cuts of its own, which don't meet each other.
    """
    counts = shared.groupBy("block", "component").agg(F.count("*").alias("sets"))
    blocks = counts.groupBy("block").agg(F.sum("sets").alias("members"), F.max(F.struct("sets", "component")).alias("main"))
    blocks = blocks.filter("main.sets < members").selectExpr(
        "block", "members", f"if(members > {BLOCK_SETS}, main.component, null) as main",
        f"if(members > {BLOCK_SETS}, ceil(main.sets / {BLOCK_SETS}), 0L) as inner_cuts",
        f"if(members > {BLOCK_SETS}, ceil((members - main.sets) / {BLOCK_SETS}), 1L) as outer_cuts")
    blocks = write_table(blocks, "mixed-block-sizes")  # a join with a written table can split the rows of a large block
    rows = write_table(shared.join(blocks, "block"), "mixed-blocks")
    rows = rows.withColumn("own", F.expr("if(component <=> main, pmod(xxhash64(set_print), inner_cuts), "
                                         "inner_cuts + pmod(xxhash64(set_print), outer_cuts))"))
    rows = rows.withColumn("other", F.expr(
        "explode(sequence(if(own < inner_cuts, inner_cuts, 0L), inner_cuts + outer_cuts - 1))"))
    return rows.select("block", "set_print", "component", "members",
                       F.expr("shiftleft(least(own, other), 32) | greatest(own, other)").alias("part"),
                       F.expr("case when own = other then 0 when own < other then 1 else 2 end").alias("side"))


def candidate_pairs(shared: DataFrame, sets: DataFrame, groups: DataFrame | None, percent: int) -> DataFrame:
    """Pairs of sets that share a block and whose compact sketches allow a link: ``a < b``, perhaps repeated.

    ``sets`` has ``set_print, n_shingles, sketch``.  Pairs that a common partner may connect are left out; rows with
    a ``block`` name such a partner as ``a`` and each of the sets around it as ``b``.  Of blocks above ``BLOCK_SETS``
    members, pairs in different parts are left out too, and no such rows are given: the whole block is still to be
    compared.  With ``groups`` (``node, component``), all pairs of different components are returned, and no others.
    """
    split = groups is not None
    if split:
        shared = shared.join(groups.withColumnRenamed("node", "set_print"), "set_print", "left")
        shared = cut_mixed_blocks(shared.withColumn("component", F.coalesce("component", "set_print")))
    else:
        shared = cut_blocks(shared.withColumn("component", F.lit(None).cast("long")))
    weight = shared.groupBy("set_print").agg(F.sum("members").alias("weight"))
    rows = shared.join(weight, "set_print").join(sets, "set_print")
    lengths = sets.select("set_print", F.length("sketch").alias("bytes"))
    total = shared.join(lengths, "set_print").agg(F.sum(F.col("bytes") + 64)).first()[0] or 0
    buckets = 12 + total // BUCKET_BYTES
    largest = BLOCK_SETS

    def compare(table: pa.Table) -> pa.Table:
        block, part = table.column("block").to_numpy(), table.column("part").to_numpy()
        order = np.lexsort((-table.column("weight").to_numpy(), part, block))
        block, part = block[order], part[order]
        prints, sizes = table.column("set_print").to_numpy()[order], table.column("n_shingles").to_numpy()[order]
        members, side = table.column("members").to_numpy()[order], table.column("side").to_numpy()[order]
        component = table.column("component").to_numpy()[order] if split else None
        sketches = table.column("sketch")
        edge = np.flatnonzero(np.concatenate(([True], (block[1:] != block[:-1]) | (part[1:] != part[:-1]), [True])))
        found, unfinished = set(), []
        for begin, end in zip(edge[:-1], edge[1:]):
            width = _bands(percent).width(int(block[begin]) & 0xFF)
            bits = _folded([sketches[int(i)].as_py() for i in order[begin:end]], width)
            own = prints[begin:end]
            if split:
                pairs = _close_strangers(bits, sizes[begin:end], component[begin:end], side[begin:end], percent)
            else:
                pairs, around = _close_pairs(bits, sizes[begin:end], percent)
                if members[begin] <= largest:
                    unfinished.extend((own[i], own[j], block[begin]) for i, j in around)
            found.update((min(own[i], own[j]), max(own[i], own[j]), None) for i, j in pairs)
        a, b, where = zip(*found, *unfinished) if found or unfinished else ((), (), ())
        release_memory()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "block": pa.array(where, pa.int64())})

    rows = rows.select("block", "part", "side", "members", "set_print", "n_shingles", "sketch", "weight", "component")
    bucketed = rows.withColumn("bucket", F.pmod(F.xxhash64("block", "part"), F.lit(buckets)))
    return bucketed.groupBy("bucket").applyInArrow(compare, "a long, b long, block long")


def verified_links(documents: DataFrame, classes: DataFrame, pairs: DataFrame, shingle_words: int,
                   percent: int) -> DataFrame:
    """The pairs whose exact sets are alike: 100 x intersection >= percent x union."""
    wanted = pairs.select(F.col("a").alias("set_print")).union(pairs.select("b")).distinct()
    wanted = write_table(wanted.join(classes, "set_print").select("set_print", "first_id"), "wanted-sets")

    def sets(batches):
        for batch in batches:
            found = [(_print_of(x), x.tobytes()) for x in _shingle_sets(batch.column("text"), shingle_words) if len(x)]
            prints, members = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(prints, pa.int64()), pa.array(members, pa.binary())],
                                             names=["set_print", "members"])

    def verify(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("members_a"), batch.column("members_b")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
            pa.default_memory_pool().release_unused()

    texts = documents.select(F.col("doc_id").cast("long").alias("first_id"), "text")
    texts = texts.join(wanted.select("first_id").distinct(), "first_id", "left_semi").select("text")
    found = texts.mapInArrow(returning_memory(sets), "set_print long, members binary")
    # Not written first: both joins below then read one shuffle of the sets.
    found = found.join(wanted.select("set_print"), "set_print", "left_semi").dropDuplicates(["set_print"])
    both = pairs.join(found.select(F.col("set_print").alias("a"), F.col("members").alias("members_a")), "a")
    both = both.join(found.select(F.col("set_print").alias("b"), F.col("members").alias("members_b")), "b")
    return both.select("a", "b", "members_a", "members_b").mapInArrow(returning_memory(verify), "a long, b long")


def _sets_and_components(documents: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The documents' sketches, and the smallest reachable ``doc_id`` of every set with copies or links."""
    sketches = write_table(sketch_documents(documents, shingle_words, percent), "document-sketches")
    named = sketches.filter("doc_id is not null and set_print is not null")
    classes = write_table(
        named.groupBy("set_print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "set-classes")
    sets = named.filter("length(sketch) > 0").select("set_print", "n_shingles", "sketch")
    sets = write_table(sets.dropDuplicates(["set_print"]), "set-sketches")
    shared = write_table(shared_blocks(named), "shared-blocks")

    compared = write_table(candidate_pairs(shared, sets, None, percent), "compared-blocks")
    first = write_table(compared.filter("block is null").select("a", "b").distinct(), "first-pairs")
    links = write_table(verified_links(documents, classes, first, shingle_words, percent), "first-links")
    groups = write_table(connected_components(links), "first-groups")
    # What stands around a common partner is compared as a block of its own, in the same band (the low byte).  Blocks that
    # were cut are compared whole.
    around = compared.filter("block is not null").select(
        F.expr("(xxhash64(block, a) & -256L) | (block & 255L)").alias("block"), F.col("b").alias("set_print"))
    cut = shared.filter(F.col("members") > BLOCK_SETS).select("block", "set_print")
    second = candidate_pairs(around.unionByName(cut), sets, groups, percent).select("a", "b").distinct()
    second = write_table(second.join(first, ["a", "b"], "left_anti"), "second-pairs")
    more = write_table(verified_links(documents, classes, second, shingle_words, percent), "second-links")
    if not more.isEmpty():
        groups = write_table(connected_components(links.unionByName(more)), "groups")

    grouped = classes.join(groups.withColumnRenamed("node", "set_print"), "set_print", "left")
    grouped = grouped.filter("component is not null or copies > 1")
    grouped = grouped.withColumn("component", F.coalesce("component", "set_print"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named_sets = write_table(grouped.join(smallest, "component").select("set_print", "component_id"), "set-components")
    return sketches, named_sets


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand tasks few rows at a time: a row here may hold a long text or two large sets."""
    before = take_few_rows(spark)
    try:
        yield
    finally:
        take_few_rows(spark, int(before))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are runs of characters other than
    ASCII white space, A-Z in lower case; a text with fewer than ``shingle_words`` words is one shingle.  Returns one
    row per document: ``doc_id, n_shingles, component_id``, where ``component_id`` is the smallest ``doc_id``
    reachable by links.  Null and blank texts are linked with nothing and are their own component.  Rows without a
    ``doc_id`` link nothing and have no component.  Repeated rows link as copies do.
    """
    with _small_batches(documents.sparkSession):
        sketches, named_sets = _sets_and_components(documents, shingle_words, percent)
    return (sketches.select("doc_id", "n_shingles", "set_print").join(named_sets, "set_print", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def keep_one_per_group(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest ``doc_id`` stays.

    Columns are those of ``documents``.  Rows without a ``doc_id`` stay.  Of repeated rows with the kept id, one stays.
    """
    groups = near_duplicate_groups(documents, shingle_words, percent)
    dropped = write_table(groups.filter("component_id <> doc_id").select("doc_id").distinct(), "dropped-duplicates")
    repeated = groups.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    repeated = write_table(repeated, "repeated-ids")
    kept = documents.join(dropped, "doc_id", "left_anti")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(documents.columns)
