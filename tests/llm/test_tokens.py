"""Token counts and ids against the tokenizer's own encoding of whole texts (texts are made up for the tests)."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelmerge.llm import tokens, words

PIECES = ["word", "Wörter", "naïve", " ", "  ", "\n", "\t", "\r\n", " ", " ", "　", "。", "12", "3.4", "don't",
          "'s", "!!", "<|endoftext|>", "<|startoftext|>", "́", "é", "日本語", "🙂", "\x1c", "\x85", "A", "Σ", "aΣ"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def definition(request):
    return tokens.tokenizer_file(request.param)


def _texts(count, length):
    rng = random.Random(length)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randrange(length))) for _ in range(count)]


def test_pieces_give_the_library_ids(definition):
    texts = _texts(3000, 30)
    tokenizer = tokens.load_tokenizer(definition)
    encoder = tokens.PieceEncoder(tokenizer)
    for _, data, offsets in words.text_slices(pa.array(texts), 5000):
        ids, begins = encoder.token_ids(data, offsets)
        for i in range(len(offsets) - 1):
            text = data[offsets[i]:offsets[i + 1]].tobytes().decode()
            assert ids[begins[i]:begins[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_splicing_gives_the_library_ids(definition):
    tokenizer = tokens.load_tokenizer(definition)
    encode = lambda part: tokenizer.encode(part, add_special_tokens=False)
    for text in [*_texts(60, 900), "a" * 3000, "a b " * 900, "ab " + "x" * 2000 + " cd" * 500, "\n" * 2000]:
        got = [t for run in tokens.spliced_ids(text, encode, chunk=200, overlap=20) for t in run]
        assert got == encode(text).ids, text[:80]


def test_counts_and_odd_rows(spark, definition):
    texts = [*_texts(50, 300), None, "", "long text, " * 20_000]
    rows = [(i // 2, text, i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = tokens.token_counts(docs, definition, limit=100, huge_bytes=500, chunk=300, overlap=30).collect()
    tokenizer = tokens.load_tokenizer(definition)
    want = [(d, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for d, t, _ in rows]
    assert sorted(tuple(r) for r in got) == sorted((*w, w[2] > 100) for w in want)
    assert tokens.token_counts(docs.limit(0), definition).count() == 0
    assert np.all([r["n_bytes"] >= 0 for r in got])
