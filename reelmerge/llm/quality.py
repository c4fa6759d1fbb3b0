"""Quality scores from supervised subword embeddings.

A document is the average of learned vectors of its words and character n-grams, hashed into a fixed number of buckets;
a softmax layer turns it into class probabilities.  Vectors and layer are trained together by stochastic gradient
descent in numpy, on a bounded sample of labelled documents and in one task.  For scoring, each bucket's vector is
multiplied by the layer beforehand, so a document's score is an average of numbers looked up per word and n-gram.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmerge.llm import words
from reelmerge.llm.worker_memory import returning_memory

BUCKETS = 1 << 17
DIMENSIONS = 12
NGRAMS = (3, 5)

_SEPARATORS = words.separator_table(words.WHITE_SPACE)


def _features(data: np.ndarray, offsets: np.ndarray):
    """Buckets of the slice's words and n-grams, each kind with the range of every text in it.

    Pairs of words count by one thing only: whether they are the same word (bucket 1) or not (bucket 0).
    """
    found = words.Words(data, offsets, _SEPARATORS)
    yield (found.hashes >> np.uint64(47)).astype(np.int64), found.bounds[:-1], found.bounds[1:]
    repeated = np.zeros(len(found.hashes), dtype=np.int64)
    repeated[1:] = found.hashes[1:] == found.hashes[:-1]
    yield repeated, found.bounds[:-1], found.bounds[1:]
    wide = data.astype(np.uint64)
    for size in NGRAMS:
        count = max(0, len(data) - size + 1)
        packed = np.full(count, size, dtype=np.uint64)
        for k in range(size):
            packed = packed << np.uint64(8) | wide[k:k + count]
        buckets = ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)).astype(np.int64)
        begin = np.minimum(offsets[:-1], count)
        yield buckets, begin, np.clip(offsets[1:] - size + 1, begin, count)


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 4, rate: float = 1.0, seed: int = 5) -> np.ndarray:
    """Log-odds of the second class per bucket, and as the last number those of a text without features."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    layer = np.zeros((DIMENSIONS, 2))
    samples = []
    for row, data, offsets in words.text_slices(texts):
        kinds = list(_features(data, offsets))
        for i in range(len(offsets) - 1):
            own, counts = np.unique(np.concatenate([x[a[i]:b[i]] for x, a, b in kinds]), return_counts=True)
            if len(own):
                samples.append((own.astype(np.int32), (counts / counts.sum()).astype(np.float32), int(labels[row + i])))
    positive = labels.sum()
    bias = np.log((positive + 1) / (len(labels) - positive + 1))
    steps = max(1, epochs * len(samples))
    step = 0
    for _ in range(epochs):
        for k in rng.permutation(len(samples)):
            own, weight, label = samples[k]
            hidden = weight @ vectors[own]
            logits = hidden @ layer
            chance = np.exp(logits - logits.max())
            error = -chance / chance.sum()
            error[label] += 1
            now = rate * (1 - step / steps)
            vectors[own] += (now * len(own) ** 0.5) * weight[:, None] * (layer @ error)
            layer += now * np.outer(hidden, error)
            step += 1
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), bias).astype(np.float32)


def train_quality_model(documents: DataFrame, labels: DataFrame, sample_rows: int = 4000,
                        longest_bytes: int = 50_000) -> np.ndarray:
    """Fit on at most ``sample_rows`` documents of at most ``longest_bytes``, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality``; rows with other values than 0 and 1 are left out.  Without any labelled
    document every text scores one half.
    """
    chosen = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    texts = documents.filter(F.octet_length("text") <= longest_bytes).select("doc_id", "text")
    sample = texts.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), F.xxhash64("text")).limit(
        sample_rows).select("text", "quality")

    def fit(batches):
        batches = list(batches)
        if sum(batch.num_rows for batch in batches):
            table = pa.Table.from_batches(batches)
            model = train(table.column("text").combine_chunks(), table.column("quality").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], names=["model"])

    fitted = sample.coalesce(1).mapInArrow(returning_memory(fit), "model binary").first()
    return np.frombuffer(fitted["model"], np.float32) if fitted else np.zeros(BUCKETS + 1, np.float32)


def _scores(column: pa.Array, model: np.ndarray) -> np.ndarray:
    found = [np.zeros(0)]
    for _, data, offsets in words.text_slices(column):
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1, dtype=np.int64)
        for buckets, begin, end in _features(data, offsets):
            sums = np.concatenate(([0.0], np.cumsum(model[buckets], dtype=np.float64)))
            total += sums[end] - sums[begin]
            count += end - begin
        odds = np.where(count > 0, total / np.maximum(count, 1), model[-1])
        found.append(1 / (1 + np.exp(-np.clip(odds, -500, 500))))
    return np.concatenate(found)


def score_quality(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """The probability of good quality for every whole text: ``doc_id, score``; null texts score as empty ones."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(batch.column("text"), shared.value))],
                                             names=["doc_id", "score"])

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(returning_memory(score), "doc_id long, score double")


def keep_good_documents(documents: DataFrame, model: np.ndarray, least: float = 0.3) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text"), shared.value) >= least))

    return documents.mapInArrow(returning_memory(keep), documents.schema)
