"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` takes the ``documents`` table through ``STAGES`` in order.  Each stage is a function
``(spark, docs, tables_dir)`` whose result is written as Parquet and read again as the next stage's documents.  All but
the last return the columns of ``documents``.  Stages set how many rows Spark hands to a Python task at a time, which
``run`` sets back at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmerge.llm import decontamination, near_duplicates, packing, personal_data, quality, tokens
from reelmerge.llm.queries import quality_model
from reelmerge.llm.worker_memory import take_few_rows
from reelmerge.sinks.tables import write_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier, trained on ``labels``, scores 0.3 or more."""
    take_few_rows(spark)
    return quality.keep_good_documents(docs, quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % of shared 5-word shingles."""
    return near_duplicates.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in ``benchmark``, in runs of 13 words."""
    take_few_rows(spark)
    return decontamination.decontaminate(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; ``n_chars`` follows the new text."""
    take_few_rows(spark)
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    take_few_rows(spark)
    return packing.pack_documents(docs, tokens.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = take_few_rows(spark)
    try:
        for name, stage in STAGES:
            docs = write_table(stage(spark, docs, tables_dir), f"stage-{name}")
    finally:
        take_few_rows(spark, int(rows))
    return docs
