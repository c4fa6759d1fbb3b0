"""Token ids and token counts of whole texts, exactly as a tokenizer file's library gives them.

Both kinds of work here rest on *stable boundaries*: places where white space follows another character.  The byte-level
and word-level tokenizers of this library end a pre-token there whatever stands around it, so tokens never reach across.

* Huge texts are encoded in overlapping chunks with offsets (``spliced_ids``).  Neighbouring chunks are joined at a
  stable boundary at which both agree on the tokens around it; if there is none, the overlap is widened.
* Other texts are cut at their stable boundaries, and each distinct piece is encoded once (``PieceEncoder``).  Here a
  punctuation mark after a letter counts as one too, which spares "word," where "word" is known.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmerge.llm import words

SLICE_BYTES = 1 << 20
KEPT_PIECES = 1_500_000
KEPT_IDS = 8_000_000

_SPACE = words.separator_table(words.WHITE_SPACE)
_LETTER = words.separator_table([*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)])
_POINT = words.separator_table([ord(c) for c in ",.;:!?"])
_BYTE_VALUES = words.mix(np.arange(301, 557, dtype=np.uint64))
_BOUNDARY = re.compile(r"(?<=\S)[ \t\n\v\f\r]")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file; the folder is ``TOKENIZER_DIR`` unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """A tokenizer from its JSON definition, once per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _common_cut(text: str, left, left_at: int, right, right_at: int, end: int) -> tuple[int, int, int] | None:
    """First stable boundary in ``right_at:end`` from which both encodings agree up to the next one.

    Returns the boundary and the number of tokens before it in either encoding.
    """
    bounds = [m.start() for m in _BOUNDARY.finditer(text, right_at + 1, end)]
    left_starts = [a + left_at for a, _ in left.offsets]
    right_starts = [a + right_at for a, _ in right.offsets]
    for cut, after in zip(bounds, bounds[1:]):
        i, j = bisect_left(left_starts, cut), bisect_left(right_starts, cut)
        until = bisect_left(left_starts, after)
        if until > i and left.ids[i:until] == right.ids[j:j + until - i]:
            return cut, i, j
    return None


def spliced_ids(text: str, encode: Callable, chunk: int, overlap: int) -> Iterator[list[int]]:
    """Token ids of a huge text from overlapping chunks, in runs that follow each other.

    ``encode`` gives ``ids`` and ``offsets`` of a string.  A chunk that shares no boundary with the one before is
    encoded again from further left, at last from where the ids already given end.
    """
    begin, end, skip = 0, min(chunk, len(text)), 0
    here, done = encode(text[:end]), 0
    while end < len(text):
        width, cut = overlap, None
        while cut is None:
            start = max(done, end - width)
            until = min(len(text), end + max(chunk, width))
            there = encode(text[start:until])
            if start == done:
                cut = done, skip, 0
            else:
                cut = _common_cut(text, here, begin, there, start, end)
                width *= 4
        done, upto, after = cut
        yield here.ids[skip:upto]
        here, begin, end, skip = there, start, until, after
    yield here.ids[skip:]


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once for as long as it is kept.

    At most ``KEPT_PIECES`` pieces are kept besides those of the slice in hand.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.mark = next(((i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items() if t.special), None)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)  # sorted hashes of pieces
        self.places = np.zeros(0, dtype=np.int64)
        self.begins = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        space = _SPACE[data]
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[1:] |= _POINT[data[1:]] & _LETTER[data[:-1]]
        # White space beyond ASCII (U+0085, U+00A0, U+1680, U+2000 and on, U+3000) is no end of a piece.
        if len(data) > 3 and (data >= 0xC2).any():
            begins[2:] &= ~((data[:-2] == 0xC2) & ((data[1:-1] == 0x85) | (data[1:-1] == 0xA0)))
            begins[3:] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3) & np.isin(data[1:-2], (0x9A, 0x80, 0x81)))
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        return starts, np.append(starts[1:], len(data))

    def _encode_new(self, pieces: list[str]) -> list[np.ndarray]:
        """Ids of pieces, encoded in one go with a special token between them where there is one."""
        if not self.mark:
            return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        mark, name = self.mark
        plain = [piece if name not in piece else "" for piece in pieces]
        ids = np.array(self.tokenizer.encode_batch_fast([name.join(plain)], add_special_tokens=False)[0].ids, np.uint32)
        cuts = np.flatnonzero(ids == mark)
        found = [ids[a:b] for a, b in zip([0, *(cuts + 1)], [*cuts, len(ids)])]
        for i, piece in enumerate(pieces):
            if name in piece:
                found[i] = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, np.uint32)
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of a slice as places in ``self.begins``, and the first piece of every text."""
        if len(self.known) > KEPT_PIECES or len(self.ids) > KEPT_IDS:
            self._forget()
        starts, ends = self._pieces(data, offsets)
        hashes = words.range_hashes(_BYTE_VALUES[data], starts, ends)
        distinct, first, where = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes()
            found = self._encode_new([raw[starts[k]:ends[k]].decode("utf-8", "replace") for k in first[new]])
            places = np.arange(len(found)) + len(self.begins) - 1
            self.known = np.insert(self.known, at[new], distinct[new])
            self.places = np.insert(self.places, at[new], places)
            self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum([len(x) for x in found])])
            self.ids = np.concatenate([self.ids, *found])
            at = np.searchsorted(self.known, distinct)
        return self.places[at][where], np.searchsorted(starts, offsets)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of every text of a slice."""
        pieces, texts = self.encode(data, offsets)
        total = np.concatenate(([0], np.cumsum(np.diff(self.begins)[pieces])))
        return np.diff(total[texts])

    def token_ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a slice's texts after each other, and where each text begins."""
        pieces, texts = self.encode(data, offsets)
        lengths = np.diff(self.begins)[pieces]
        total = np.concatenate(([0], np.cumsum(lengths)))
        shift = np.repeat(self.begins[pieces] - total[:-1], lengths)
        return self.ids[shift + np.arange(total[-1])], total[texts]


@lru_cache(maxsize=2)
def piece_encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(load_tokenizer(definition))


def forget_pieces() -> None:
    """Free what this worker process keeps from earlier token jobs."""
    piece_encoder.cache_clear()
    load_tokenizer.cache_clear()


def token_counts(documents: DataFrame, definition: str, limit: int = 1024, huge_bytes: int = 1 << 16,
                 chunk: int = 1 << 15, overlap: int = 256) -> DataFrame:
    """Count the tokens of every whole text.

    ``documents`` needs ``doc_id`` and ``text``; ``definition`` is the JSON of a tokenizer.  No special tokens are
    added; their strings inside a text count as the tokenizer's default has it.  Returns one row per row of
    ``documents``: ``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit`` tokens).  A null text counts as
    empty.  Texts above ``huge_bytes`` are encoded in chunks of ``chunk`` characters, so that memory doesn't grow with
    their length unless they lack white space.
    """

    def count(batches):
        encoder = piece_encoder(definition)

        def encode(part):
            return encoder.tokenizer.encode(part, add_special_tokens=False)

        for batch in batches:
            sizes, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, data, offsets in words.text_slices(batch.column("text"), SLICE_BYTES):
                size = np.diff(offsets)
                huge = np.flatnonzero(size > huge_bytes)
                kept = data
                if len(huge):
                    keep = np.ones(len(data), dtype=bool)
                    for i in huge:
                        keep[offsets[i]:offsets[i + 1]] = False
                    kept = data[keep]
                small = np.where(size > huge_bytes, 0, size)
                tokens = encoder.counts(kept, np.concatenate(([0], np.cumsum(small))))
                for i in huge:
                    text = data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")
                    tokens[i] = sum(map(len, spliced_ids(text, encode, chunk, overlap)))
                sizes.append(size)
                found.append(tokens)
            tokens = np.concatenate(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(sizes)), pa.array(tokens), pa.array(tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
