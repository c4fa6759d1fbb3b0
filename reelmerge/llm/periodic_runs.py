"""Periodic runs: stretches of a text that repeat the same words over and over.

Words a fixed distance apart are equal all along a run.  At each dyadic scale the words are cut into blocks, and every
block is looked up in the window that follows it: the sum of squared differences between block and window is zero just
where the block occurs again.  All those sums of a window come from one convolution, done exactly by number-theoretic
transforms.  A block's distance to its next occurrence is a possible period, which is extended to both
sides as far as it holds.

A run of three periods or more is longer than twice its period by what any block of the right scale needs, wherever the
blocks are cut.  So no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmerge.llm import words
from reelmerge.llm.worker_memory import returning_memory

PRIME = 65537  # its residues have transforms of every power of two up to 65536, and sums of products fit a double
SMALLEST_BLOCK, LARGEST_BLOCK = 8, 32768
MATRIX = 64
BATCH_VALUES = 1 << 18
MIN_LENGTH, MIN_PERIODS = 24, 3


def _reduced(values: np.ndarray) -> np.ndarray:
    """Whole numbers below 2 ** 48, modulo the prime."""
    values -= np.floor((values + 0.5) * (1 / PRIME)) * PRIME
    return values


@lru_cache(maxsize=64)
def _roots(rows: int, columns: int, size: int, inverse: bool) -> np.ndarray:
    """Powers ``row * column`` of a root of unity of order ``size``."""
    root = pow(3, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = [1]
    for _ in range(size - 1):
        powers.append(powers[-1] * root % PRIME)
    return np.array(powers, dtype=np.float64)[np.outer(np.arange(rows), np.arange(columns)) % size]


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; the inverse is not divided by the length of a row."""
    count, size = rows.shape
    if size <= MATRIX:
        return _reduced(rows @ _roots(size, size, size, inverse))
    rest = size // MATRIX
    inner = _reduced(_roots(MATRIX, MATRIX, MATRIX, inverse) @ rows.reshape(count, MATRIX, rest))
    inner = _reduced(inner * _roots(MATRIX, rest, size, inverse))
    outer = transform(inner.reshape(count * MATRIX, rest), inverse)
    return outer.reshape(count, MATRIX, rest).transpose(0, 2, 1).reshape(count, size)


def _scales(longest: int) -> Iterator[tuple[int, int]]:
    """Block lengths, each with the distance beyond which its blocks are looked up, for periods up to ``longest``."""
    block, beyond = SMALLEST_BLOCK, 0
    while beyond < longest:
        yield block, beyond
        beyond += block
        block = min(max(block, beyond), LARGEST_BLOCK)


def _occurrences(codes: np.ndarray, squares: np.ndarray, starts: np.ndarray, block: int, beyond: int):
    """Blocks (by start) and the distances in ``beyond + 1 .. beyond + block`` at which they occur again.

    ``codes`` are words as residues of the prime.  Unlike words may share one, so an occurrence is only likely.
    """
    size = 2 * block
    own, ahead = np.arange(block), np.arange(size) + beyond
    found = []
    for some in np.array_split(starts, max(1, len(starts) * size // BATCH_VALUES)):
        blocks = np.zeros((len(some), size))
        blocks[:, :block] = codes[some[:, None] + own]
        windows = codes[some[:, None] + ahead]
        products = transform(_reduced(transform(blocks, inverse=True) * transform(windows)), inverse=True)[:, 1:block + 1]
        places = some[:, None] + beyond + np.arange(1, block + 1)
        sums = (squares[some + block] - squares[some])[:, None] + squares[places + block] - squares[places]
        differences = _reduced(_reduced(sums) * size + 2 * (PRIME - products))
        row, column = np.nonzero(differences == 0)
        found.append((some[row], column + beyond + 1))
    return tuple(map(np.concatenate, zip(*found)))


class _Prints:
    """Compares stretches of a sequence of 64-bit values in constant time, by two hashes of different kinds."""

    MODULUS = np.uint64((1 << 31) - 1)

    def __init__(self, values: np.ndarray):
        count = len(values) + 1
        self.powers = np.full(count, 0x9E3779B97F4A7C15, dtype=np.uint64)
        self.powers[0] = 1
        self.powers = np.multiply.accumulate(self.powers)
        self.small_powers = np.ones(count, dtype=np.uint64)
        done, base = 1, 1_000_003
        while done < count:
            more = min(done, count - done)
            self.small_powers[done:done + more] = self.small_powers[:more] * np.uint64(base) % self.MODULUS
            done, base = done + more, base * base % int(self.MODULUS)
        self.sums = np.zeros(count, dtype=np.uint64)
        np.cumsum(values * self.powers[:-1], out=self.sums[1:])
        self.small_sums = np.zeros(count, dtype=np.uint64)
        np.cumsum(values % self.MODULUS * self.small_powers[:-1] % self.MODULUS, out=self.small_sums[1:])

    def same(self, begin: np.ndarray, length: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether the stretches at ``begin`` and ``distance`` further on are equal."""
        end = begin + length
        one, other = self.sums[end] - self.sums[begin], self.sums[end + distance] - self.sums[begin + distance]
        alike = one * self.powers[distance] == other
        one = (self.small_sums[end] - self.small_sums[begin]) % self.MODULUS
        other = (self.small_sums[end + distance] - self.small_sums[begin + distance]) % self.MODULUS
        return alike & (one * self.small_powers[distance] % self.MODULUS == other)

    def reach(self, begin: np.ndarray, distance: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words before or from ``begin`` on equal those ``distance`` further on, ``most`` at most."""
        least = np.zeros_like(most)
        most = most.copy()
        while (least < most).any():
            middle = (least + most + 1) // 2
            good = self.same(begin - middle if back else begin, middle, distance)
            least, most = np.where(good, middle, least), np.where(good, most, middle - 1)
        return least


def find_runs(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run in a sequence of texts, by start and period.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``.  A run lies within one text, has at least ``MIN_LENGTH`` words
    and ``MIN_PERIODS`` periods, and can't be extended.
    """
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)
    longest = int(lengths.max(initial=0)) // MIN_PERIODS
    codes = np.zeros(len(hashes) + 2 * LARGEST_BLOCK)
    codes[:len(hashes)] = hashes % np.uint64(PRIME)
    squares = np.concatenate(([0.0], np.cumsum(_reduced(codes * codes))))
    prints, found = None, []
    for block, beyond in _scales(longest if len(hashes) >= MIN_LENGTH else 0):
        starts = np.arange(0, max(0, len(hashes) - block), block)
        ends = bounds[text[starts] + 1]
        starts = starts[(lengths[text[starts]] >= MIN_PERIODS * (beyond + 1)) & (starts + block + beyond < ends)]
        if not len(starts):
            continue
        begin, distance = _occurrences(codes, squares, starts, block, beyond)
        inside = begin + block + distance <= bounds[text[begin] + 1]
        begin, distance = begin[inside], distance[inside]
        order = np.lexsort((begin, distance))
        begin, distance = begin[order], distance[order]
        # The next block at the same distance continues the same stretch.
        follows = (distance[1:] == distance[:-1]) & (begin[1:] == begin[:-1] + block) & (text[begin[1:]] == text[begin[:-1]])
        first = np.concatenate((np.ones(min(1, len(begin)), dtype=bool), ~follows))
        begin, distance = begin[first], distance[first]
        if not len(begin):
            continue
        prints = prints or _Prints(hashes)
        left = prints.reach(begin, distance, begin - bounds[text[begin]], back=True)
        right = prints.reach(begin, distance, bounds[text[begin] + 1] - distance - begin, back=False)
        start, end = begin - left, begin + distance + right
        long = end - start >= np.maximum(MIN_LENGTH, MIN_PERIODS * distance)
        found.append((start[long], end[long], distance[long]))
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    start, end, period = map(np.concatenate, zip(*found))
    order = np.lexsort((period, end, start))  # multiples of a period give the same stretch: the smallest comes first
    start, end, period = start[order], end[order], period[order]
    first = np.concatenate((np.ones(min(1, len(start)), dtype=bool), (start[1:] != start[:-1]) | (end[1:] != end[:-1])))
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_periodic_runs(documents: DataFrame) -> DataFrame:
    """Find the periodic runs of every whole text, and keep just the first period of each.

    Words are runs of characters other than ASCII white space, compared exactly.  Returns one row per row of
    ``documents``: ``doc_id, n_words, runs, text``.  ``runs`` holds ``start`` (a word number from 0), ``length`` and
    ``period`` by start and period; it is empty, never null.  ``text`` has the words that no run repeats, joined by
    single spaces.  A null text has no words.  Other columns are ignored.
    """
    separators = words.separator_table(words.WHITE_SPACE)

    def collapse(batches):
        for batch in batches:
            for row, data, offsets in words.text_slices(batch.column("text")):
                found = words.Words(data, offsets, separators, cased=True)
                start, end, period = find_runs(found.hashes, found.bounds)
                own = np.searchsorted(found.bounds, start, side="right") - 1
                edges = np.searchsorted(own, np.arange(len(offsets)))
                keep = np.ones(len(found.hashes), dtype=bool)
                for a, b, p in zip(start, end, period):
                    keep[a + p:b] = False
                runs, texts = [], []
                for i, (begin, stop) in enumerate(zip(offsets[:-1], offsets[1:])):
                    some, base = slice(edges[i], edges[i + 1]), found.bounds[i]
                    runs.append([{"start": a - base, "length": b - a, "period": p}
                                 for a, b, p in zip(start[some].tolist(), end[some].tolist(), period[some].tolist())])
                    kept = data[begin:stop].tobytes().split()
                    texts.append(b" ".join(compress(kept, keep[base:found.bounds[i + 1]]) if runs[-1] else kept))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(runs)), pa.array(np.diff(found.bounds), pa.int64()),
                     pa.array(runs, pa.list_(RUN)), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "text"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(returning_memory(collapse), "doc_id long, n_words long, "
                           "runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(collapsed: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with the most periods, and digests of all runs and of the kept text.

    ``start, length, period, exponent_milli`` (periods in thousandths) are null without a run; of equals the first run is
    taken.
    """
    best = F.expr("reduce(runs, cast(null as struct<start: long, length: long, period: long>), (best, run) -> "
                  "if(best is null or run.length * best.period > best.length * run.period, run, best))")
    listed = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')")
    return collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
