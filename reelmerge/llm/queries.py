"""Runnable queries ``(spark, tables_dir)``: each applies one operator to its whole table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmerge.llm import (
    decontamination,
    embeddings,
    html_text,
    near_duplicates,
    packing,
    personal_data,
    quality,
    sharding,
    source_divergence,
    tokens,
    url_filter,
    warc,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shingle count and group, for links at 85 % of shared 4-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=4, percent=85)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind and positions."""
    return personal_data.span_report(personal_data.personal_data(_table(spark, tables_dir, "documents")))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words it shares with benchmark items in windows of 13 words."""
    documents, benchmark = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return decontamination.match_report(decontamination.contamination(documents, benchmark))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 50,257-entry byte-level vocabulary."""
    return tokens.token_counts(_table(spark, tables_dir, "documents"), tokens.tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its links at a cosine of 0.93 within its label, and whether its group keeps it."""
    return embeddings.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = _table(spark, tables_dir, "pages")
    texts = html_text.extract_main_text(pages, html_text.train_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


# A fifth of all documents is held out from training, so that accuracy can be measured on it.
HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 5 = 0, false)"


def quality_model(documents: DataFrame, labels: DataFrame):
    """The quality model, trained without the held-out documents."""
    return quality.train_quality_model(documents, labels.filter(f"not {HELD_OUT}"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; 1 is predicted from 0.3 on."""
    documents = _table(spark, tables_dir, "documents")
    model = quality_model(documents, _table(spark, tables_dir, "labels"))
    return quality.score_quality(documents, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", F.expr("if(score >= 0.3, 1, 0)").alias("predicted"))


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then list the records read back from the archives."""
    files = warc.write_archives(_table(spark, tables_dir, "pages"), warc.archive_folder(spark))
    return warc.read_archives(files, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the 49,408-entry lower-case vocabulary."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokens.tokenizer_file("word_bpe_49k.json"))


URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page allowed or blocked by URL rules, or else by its host's standing in the link graph."""
    return url_filter.judge_pages(_table(spark, tables_dir, "pages"), URL_RULES)


SHARDS = 24


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard by the consistent hash of its id, its place there, and its shard once one more is added.

    ``size`` counts the text's bytes and the 8 of the id; ``text_crc32`` lets a reader check what arrived.
    """
    rows = _table(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.expr("cast(coalesce(octet_length(text), 0) + 8 as long)").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def source_word_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the words that set each source apart."""
    return source_divergence.source_divergence(_table(spark, tables_dir, "documents"))
