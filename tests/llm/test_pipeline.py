"""The pipeline's stages on the test tables and on odd rows."""

import os

import corpus_pipeline
from reelmerge.llm.personal_data import PHONE


def test_stages_take_effect(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        docs = start = spark.read.parquet(f"{folder}/documents.parquet")
        counts = [docs.count()]
        for stage, function in corpus_pipeline.STAGES[:-1]:
            docs = function(spark, docs, folder)
            assert docs.columns == start.columns, stage
            counts.append(docs.count())
        assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > counts[0] // 2
        texts = [r["text"] for r in docs.select("text").collect()]
        assert not any(PHONE.search(text or "") for text in texts) and any("<EMAIL>" in (text or "") for text in texts)


def test_run_packs_every_kept_document(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    sums = packed.groupBy("sequence_id").agg({"length": "sum"}).toPandas()["sum(length)"]
    assert sums.max() <= 2048 and len(sums) <= sums.sum() // 2048 + 1


def test_no_documents_make_no_sequences(spark, data_root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        (table.limit(0) if name == "documents" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == 0 and "sequence_id" in packed.columns
    assert spark.conf.get(setting) == before
