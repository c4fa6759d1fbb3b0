"""Packing token sequences into as few training sequences as possible with a grouping genetic algorithm.

Documents are tokenised and cut into pieces of at most ``capacity`` tokens.  Full pieces are sequences of their own.  The
others are packed in shards of a few thousand pieces.  Each shard is evolved on several islands: a crossover takes whole
well-filled sequences from one parent into the other, drops what is then there twice, and places displaced pieces where
they fit best.  The islands' elites migrate to a common island that crosses them once more.  What is left in poorly
filled sequences of all shards is packed again together, until one shard holds the rest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmerge.llm import tokens, words
from reelmerge.llm.worker_memory import returning_memory
from reelmerge.sinks.tables import write_table

SHARD_PIECES = 6000
ISLANDS = 2
POPULATION = 4
GENERATIONS = 12
WELL_FILLED = 0.98
END_ID = 0

PIECE_SCHEMA = "piece_key long, doc_id long, piece int, start long, length long, ids_crc32 long, token_ids array<int>"


def cut_into_pieces(documents: DataFrame, definition: str, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Tokenise every whole text, end it with id 0 and cut it into pieces of at most ``capacity`` ids."""

    def cut(batches):
        encoder = tokens.piece_encoder(definition)
        key = TaskContext.get().partitionId() << 36
        for batch in batches:
            doc_ids, rows = batch.column("doc_id").to_pylist(), []
            for row, data, offsets in words.text_slices(batch.column("text"), tokens.SLICE_BYTES):
                ids, begins = encoder.token_ids(data, offsets)
                for i in range(len(offsets) - 1):
                    own = np.append(ids[begins[i]:begins[i + 1]], np.uint32(END_ID)).astype("<u4")
                    for number, start in enumerate(range(0, len(own), capacity)):
                        part = own[start:start + capacity]
                        rows.append((key, doc_ids[row + i], number, start, len(part), zlib.crc32(part),
                                     part.astype(np.int32) if keep_ids else None))
                        key += 1
                if len(rows) > 20_000:
                    yield _piece_batch(rows)
                    rows = []
            yield _piece_batch(rows)

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(returning_memory(cut), PIECE_SCHEMA)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 7
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    names = ["piece_key", "doc_id", "piece", "start", "length", "ids_crc32", "token_ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)


class Packing:
    """Bins of items with the room left in each."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.free: list[int] = []

    def place(self, items: list[int]) -> Packing:
        """Put each item into the bin that it fills best, or a new one."""
        by_room: dict[int, list[int]] = {}
        rooms = 0  # bit r is set when some bin has exactly r left
        for number, room in enumerate(self.free):
            by_room.setdefault(room, []).append(number)
            rooms |= 1 << room
        for item in items:
            length = self.lengths[item]
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                number = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                number, room = len(self.bins), self.capacity
                self.bins.append([])
                self.free.append(room)
            self.bins[number].append(item)
            self.free[number] = room - length
            by_room.setdefault(room - length, []).append(number)
            rooms |= 1 << (room - length)
        return self

    def fitness(self) -> tuple[int, int]:
        """Fewer bins first, then more uneven room, which leaves space for what comes."""
        return -len(self.bins), sum(room * room for room in self.free)


def cross(first: Packing, second: Packing, rng: np.random.Generator) -> Packing:
    """Take well-filled bins of ``first`` whole, what they don't touch of ``second``, and place the rest anew."""
    order = sorted(range(len(first.bins)), key=first.free.__getitem__)
    best = order[:max(1, int(len(order) * rng.uniform(0.3, 0.9)))]
    child = Packing(first.lengths, first.capacity)
    taken = set()
    for number in best:
        child.bins.append(list(first.bins[number]))
        child.free.append(first.free[number])
        taken.update(first.bins[number])
    displaced = []
    for items, room in zip(second.bins, second.free):
        if taken.isdisjoint(items):
            child.bins.append(list(items))
            child.free.append(room)
        else:
            displaced += [item for item in items if item not in taken]
    return child.place(sorted(displaced, key=child.lengths.__getitem__, reverse=True))


def evolve(population: list[Packing], rng: np.random.Generator) -> Packing:
    """The best packing after some generations, or as soon as one needs no more bins than the total length does."""
    least = -(-sum(population[0].lengths) // population[0].capacity)
    population = sorted(population, key=Packing.fitness, reverse=True)
    for _ in range(GENERATIONS if len(population) > 1 else 0):
        if len(population[0].bins) <= least:
            break
        a, b = rng.choice(len(population), 2, replace=False)
        population = sorted([*population, cross(population[a], population[b], rng)], key=Packing.fitness, reverse=True)[:-1]
    return population[0]


def _start_population(lengths: list[int], capacity: int, rng: np.random.Generator) -> list[Packing]:
    """Best fit from long to short, and others with a jittered order where that isn't perfect already."""
    order = np.argsort(-np.array(lengths), kind="stable")
    found = [Packing(lengths, capacity).place(order.tolist())]
    if len(found[0].bins) > -(-sum(lengths) // capacity):
        for _ in range(POPULATION - 1):
            jittered = np.argsort(-np.array(lengths) * rng.uniform(0.8, 1.2, len(lengths)), kind="stable")
            found.append(Packing(lengths, capacity).place(jittered.tolist()))
    return found


def pack_lengths(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack ``piece_key, length``: returns ``piece_key, sequence_id, offset``."""

    def island(table: pa.Table) -> pa.Table:
        keys, lengths = table.column("piece_key").to_numpy(), table.column("length").to_pylist()
        shard, number = table.column("shard")[0].as_py(), table.column("island")[0].as_py()
        rng = np.random.default_rng([shard, number])
        best = evolve(_start_population(lengths, capacity, rng), rng)
        where = [b for b, items in enumerate(best.bins) for _ in items]
        items = [item for items in best.bins for item in items]
        return pa.table({"shard": pa.array([shard] * len(keys), pa.int64()), "island": pa.array([number] * len(keys), pa.int32()),
                         "piece_key": keys[items], "length": pa.array([lengths[i] for i in items], pa.int64()),
                         "bin": pa.array(where, pa.int64())})

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece_key")
        islands = table.column("island").to_numpy()
        names = np.unique(islands)
        keys = table.column("piece_key").to_numpy()[islands == names[0]]
        lengths = table.column("length").to_numpy()[islands == names[0]].tolist()
        elites = []
        for name in names:
            elite, bins = Packing(lengths, capacity), table.column("bin").to_numpy()[islands == name]
            elite.bins = [[] for _ in range(bins.max() + 1)]
            for item, number in enumerate(bins.tolist()):
                elite.bins[number].append(item)
            elite.free = [capacity - sum(lengths[i] for i in items) for items in elite.bins]
            elites.append(elite)
        best = evolve(elites, np.random.default_rng(table.column("shard")[0].as_py()))
        rows = []
        for items, room in zip(best.bins, best.free):
            at, name = 0, int(keys[items[0]])
            for item in items:
                rows.append((int(keys[item]), lengths[item], name, at, capacity - room))
                at += lengths[item]
        columns = zip(*rows)
        return pa.table({name: pa.array(column, pa.int64()) for name, column in
                         zip(("piece_key", "length", "sequence_id", "offset", "filled"), columns)})

    packed, rest, before = [], pieces.select("piece_key", "length"), None
    while True:
        count = rest.count()
        shards = -(-count // SHARD_PIECES) or 1
        rows = rest.withColumn("shard", F.pmod(F.xxhash64("piece_key", F.lit(count)), F.lit(shards)))
        rows = rows.withColumn("island", F.explode(F.expr(f"sequence(0, {ISLANDS - 1})")))
        elites = rows.groupBy("shard", "island").applyInArrow(
            island, "shard long, island int, piece_key long, length long, bin long")
        done = write_table(elites.groupBy("shard").applyInArrow(
            settle, "piece_key long, length long, sequence_id long, offset long, filled long"), "packed-pieces")
        if shards == 1 or before is not None and count > before // 2:
            packed.append(done)
            break
        settled = F.col("filled") >= WELL_FILLED * capacity
        packed.append(done.filter(settled))
        rest, before = done.filter(~settled).select("piece_key", "length"), count
    result = packed[0]
    for more in packed[1:]:
        result = result.unionByName(more)
    return result.select("piece_key", "sequence_id", "offset")


def pack_documents(documents: DataFrame, definition: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; ``definition`` is the JSON of a tokenizer.  A document is its text's ids
    without added special tokens, then id 0; a null text is empty.  Only longer documents are cut.  Returns one row per
    piece: ``doc_id, piece, start`` (ids before it in its document)``, length, ids_crc32`` (of its little-endian 32-bit
    ids)``, sequence_id, offset`` (its place there, without gaps), and with ``keep_ids`` also ``token_ids``.
    """
    pieces = write_table(cut_into_pieces(documents, definition, capacity, keep_ids), "token-pieces")
    places = pack_lengths(pieces.filter(F.col("length") < capacity), capacity)
    joined = pieces.join(places, "piece_key", "left")
    found = joined.select("doc_id", "piece", "start", "length", "ids_crc32",
                          F.coalesce("sequence_id", "piece_key").alias("sequence_id"),
                          F.coalesce("offset", F.lit(0).cast("long")).alias("offset"), "token_ids")
    return found if keep_ids else found.drop("token_ids")
