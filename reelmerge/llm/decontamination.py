"""Benchmark passages in documents, found with suffix arrays over the documents' words.

Each task treats the texts it holds as a shard.  It sorts the shard's suffixes, as sequences of words, and looks every
suffix of the benchmark items up by binary search.  A suffix of a document can only match if its first words also stand
together somewhere in the benchmark, so others are left out of the array.  Windows found next to each other join into
the longest verbatim match with its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmerge.llm import words
from reelmerge.llm.worker_memory import returning_memory
from reelmerge.sinks.tables import write_table

PREFIX = 5
SLICE_BYTES = 1 << 20
MATCH_TYPE = "array<struct<item_id: string, start: int, words: int>>"

_SEPARATORS = words.separator_table(words.NOT_ALPHANUMERIC)


def _sequences(hashes: np.ndarray, at: np.ndarray, lengths: np.ndarray, window: int, pad: int) -> np.ndarray:
    """Runs of word hashes as byte strings that sort word by word; words beyond a run's length are ``pad``."""
    rows = np.full((len(at), window), pad, dtype=">u8")
    for k in range(window):
        has = lengths > k
        rows[has, k] = hashes[at[has] + k]
    return rows.view(f"S{8 * window}").ravel()


def _prefix_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from every position on."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = (total + hashes[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
    return total ^ (total >> np.uint64(29))


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every start, as many as its count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class BenchmarkIndex:
    """The suffixes of benchmark items that begin a window: ``window`` words, or the whole item if it has fewer.

    It travels as the items' texts; each Python process that looks something up builds the arrays once.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window = window
        self.names = [name for name, _ in items]
        self.texts = [text for _, text in items]

    @cached_property
    def windows(self) -> SimpleNamespace:
        """Word hashes of all items; item, first word and length of every window; windows by their first words."""
        hashes, item, place, lengths, at = [np.zeros(0, np.uint64)], [], [], [], 0
        for row, data, offsets in words.text_slices(pa.array(self.texts, pa.string())):
            found = words.Words(data, offsets, _SEPARATORS)
            size = np.diff(found.bounds)
            count = np.where(size > 0, np.maximum(size - self.window + 1, 1), 0)
            item.append(np.repeat(row + np.arange(len(size)), count))
            place.append(_spread(at + found.bounds[:-1], count))
            lengths.append(np.repeat(np.minimum(size, self.window), count))
            hashes.append(found.hashes)
            at += len(found.hashes)
        hashes = np.concatenate(hashes)
        item, place, lengths = (np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (item, place, lengths))
        prefixes = {}
        for size in np.unique(np.minimum(lengths, PREFIX)).tolist():
            chosen = np.flatnonzero(np.minimum(lengths, PREFIX) == size)
            own = _prefix_hashes(hashes, size)[place[chosen]]
            order = np.argsort(own, kind="stable")
            known, first = np.unique(own[order], return_index=True)
            table = np.zeros(1 << 20, dtype=bool)
            table[known & np.uint64(len(table) - 1)] = True
            prefixes[size] = SimpleNamespace(known=known, bounds=np.append(first, len(own)), windows=chosen[order], table=table)
        return SimpleNamespace(hashes=hashes, item=item, place=place, lengths=lengths, prefixes=prefixes)

    def matches(self, found: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence of a window in a shard: number of the window, first word, text.

        Only windows whose first words stand in the shard are looked up.
        """
        own = self.windows
        begins, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, prefix in own.prefixes.items():
            hashes = _prefix_hashes(found.hashes, size)
            maybe = np.flatnonzero(prefix.table[hashes & np.uint64(len(prefix.table) - 1)])
            group = np.minimum(np.searchsorted(prefix.known, hashes[maybe]), len(prefix.known) - 1)
            same = prefix.known[group] == hashes[maybe]
            begins.append(maybe[same])
            group = np.unique(group[same])
            windows.append(prefix.windows[_spread(prefix.bounds[group], prefix.bounds[group + 1] - prefix.bounds[group])])
        begins, windows = np.unique(np.concatenate(begins)), np.concatenate(windows)
        text = np.searchsorted(found.bounds, begins, side="right") - 1
        suffixes = _sequences(found.hashes, begins, found.bounds[text + 1] - begins, self.window, 0)
        order = np.argsort(suffixes, kind="stable")
        suffixes, begins, text = suffixes[order], begins[order], text[order]
        low, high = (_sequences(own.hashes, own.place[windows], own.lengths[windows], self.window, pad)
                     for pad in (0, (1 << 64) - 1))
        low = np.searchsorted(suffixes, low, side="left")
        count = np.searchsorted(suffixes, high, side="right") - low
        at = _spread(low, count)
        return np.repeat(windows, count), begins[at], text[at]


def _longest(index: BenchmarkIndex, window: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Join windows that go on in both the item and the text: item, first word, number of words."""
    own = index.windows
    item, shift = own.item[window], at - own.place[window]
    order = np.lexsort((at, shift, item))
    item, shift, at, ends = item[order], shift[order], at[order], (at + own.lengths[window])[order]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (at[1:] > ends[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return zip(item[first].tolist(), at[first].tolist(), (ends[last] - at[first]).tolist())


def _covered(matches: list[dict]) -> int:
    """Words inside any match."""
    total = done = 0
    for match in sorted(matches, key=lambda m: m["start"]):
        end = match["start"] + match["words"]
        total += max(0, end - max(done, match["start"]))
        done = max(done, end)
    return total


def _index_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[BenchmarkIndex]:
    """Indexes of benchmark items, each over at most about ``block_bytes`` of text; one at least."""
    items, size, made = [], 0, False
    for name, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        items.append((name, text))
        size += len(text or "")
        if size >= block_bytes:
            yield BenchmarkIndex(items, window)
            items, size, made = [], 0, True
    if items or not made:
        yield BenchmarkIndex(items, window)


def mark_matches(documents: DataFrame, benchmark: DataFrame, window: int = 13,
                 block_bytes: int = 16 << 20) -> tuple[DataFrame, list[str]]:
    """Add the benchmark matches of every whole text as three columns, whose names are also returned.

    They hold the number of words, the number of words inside any match, and the longest matches
    (``item_id, start, words``).  The names avoid those of ``documents``.  A benchmark above ``block_bytes`` is looked
    up block by block, with the marks written in between, so that the driver and each task hold one block at a time.
    """
    prefix = "benchmark"
    while any(column.startswith(prefix) for column in documents.columns):
        prefix = f"_{prefix}"
    names = [f"{prefix}_{name}" for name in ("words", "hits", "matches")]
    marked = documents.withColumns({
        names[0]: F.lit(0).cast("long"), names[1]: F.lit(0).cast("long"), names[2]: F.array().cast(MATCH_TYPE)})
    shared = None
    for block in _index_blocks(benchmark, window, block_bytes):
        if shared:
            marked = write_table(marked, "benchmark-marks")
            shared.unpersist()
        shared = documents.sparkSession.sparkContext.broadcast(block)
        marked = marked.mapInArrow(returning_memory(_marker(shared, names)), marked.schema)
    return marked, names


def _marker(shared, names: list[str]):
    def mark(batches):
        index = shared.value
        for batch in batches:
            matches = batch.column(names[2]).to_pylist()
            counts = []
            for row, data, offsets in words.text_slices(batch.column("text"), SLICE_BYTES):
                found = words.Words(data, offsets, _SEPARATORS)
                counts += np.diff(found.bounds).tolist()
                window, at, text = index.matches(found)
                for i in np.unique(text):
                    own = text == i
                    matches[row + i] = matches[row + i] + [
                        {"item_id": index.names[item], "start": start - int(found.bounds[i]), "words": length}
                        for item, start, length in _longest(index, window[own], at[own])]
            for name, values in zip(names, (counts, [_covered(m) for m in matches], matches)):
                place = batch.schema.get_field_index(name)
                field = batch.schema.field(place)
                batch = batch.set_column(place, field, pa.array(values, field.type))
            yield batch

    return mark


def _is_contaminated(n_words: str, n_hit: str, share: int) -> str:
    return f"(`{n_hit}` > 0 and {share} * `{n_hit}` >= `{n_words}`)"


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """Benchmark matches per document.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  Words are runs of digits,
    letters and characters beyond ASCII, A-Z in lower case.  Returns one row per row of ``documents``: ``doc_id,
    n_words, n_hit, matches, contaminated``, the last true if at least one word in ``share`` is inside a match.  Null
    texts have no words.  An item without an ``item_id`` matches as others do, with a null name.
    """
    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked, (n_words, n_hit, matches) = mark_matches(columns, benchmark, window)
    return marked.select("doc_id", F.col(n_words).alias("n_words"), F.col(n_hit).alias("n_hit"),
                         F.col(matches).alias("matches"), F.expr(_is_contaminated(n_words, n_hit, share))
                         .alias("contaminated"))


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    marked, (n_words, n_hit, _) = mark_matches(documents, benchmark, window)
    return marked.filter(f"not {_is_contaminated(n_words, n_hit, share)}").select(documents.columns)


def match_report(found: DataFrame) -> DataFrame:
    """The matches of ``contamination`` as a number of items and a digest of their ids, sorted as text."""
    ids = F.array_sort(F.array_distinct(F.expr("filter(transform(matches, m -> m.item_id), i -> i is not null)")))
    return found.select("doc_id", "n_words", "n_hit", F.size(ids).cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), "contaminated")
