"""The quality classifier: accuracy on documents it has not seen, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from reelmerge.llm import quality


def test_accuracy_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    model = quality.train_quality_model(docs, labels.filter(~held_out))
    rows = quality.score_quality(docs, model).join(labels.filter(held_out), "doc_id").filter(
        "quality is not null").select("score", "quality").toPandas()
    good, bad = rows[rows.quality == 1].score.to_numpy(), rows[rows.quality == 0].score.to_numpy()
    order = (good[:, None] > bad[None]).mean()
    accuracy = ((rows.score >= 0.3) == (rows.quality == 1)).mean()
    print("order", order, "accuracy", accuracy, "bad kept", (bad >= 0.3).mean(), "good dropped", (good < 0.3).mean())
    assert order > 0.97 and accuracy > 0.95


def test_odd_rows(spark):
    # Made-up texts: clean words against shouting.
    rows = [(i, "plain words in a row" if i % 2 else "LOUD!! LOUD!! NOISE!!", i % 2) for i in range(60)]
    docs = spark.createDataFrame([(a, b, 1) for a, b, _ in rows] + [(None, None, 2), (3, "", 3)],
                                 "doc_id long, text string, score int")
    labels = spark.createDataFrame([(a, c) for a, _, c in rows] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels)
    scores = quality.score_quality(docs, model).collect()
    assert len(scores) == 62 and all(0 <= r["score"] <= 1 for r in scores)
    kept = quality.keep_good_documents(docs, model)
    assert kept.columns == docs.columns
    assert {r["text"] for r in kept.collect()} == {"plain words in a row", None, ""}
    empty = quality.train_quality_model(docs.limit(0), labels)
    assert np.all(empty == 0) and quality.score_quality(docs.limit(0), empty).count() == 0
