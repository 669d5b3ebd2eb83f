"""The operators of this package applied to whole tables: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from . import (backoff_lm, decontamination, embedding_dedup, license_scan, packing, quality, sharding, simhash_dedup,
               token_counts, toxicity, url_filter)

# Sites and paths whose pages are taken or left, as (host, path, verdict).
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    kept_out = toxicity.held_out("doc_id", 4)
    model = toxicity.train(docs, labels.where(~kept_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", kept_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "sentences")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    return quality.judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.93 or more."""
    return embedding_dedup.near_vectors(_table(spark, tables_dir, "embeddings"), 0.93)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), capacity=2048)


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a backoff model of six sevenths of them."""
    kept_out = toxicity.held_out("doc_id", 7)
    scores = backoff_lm.score_texts(_table(spark, tables_dir, "documents"), kept_out)
    return scores.select("doc_id", kept_out.alias("held_out"), *scores.columns[1:])


def link_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    return simhash_dedup.simhash_components(_table(spark, tables_dir, "documents"), shingle=3, max_bits=2)


def find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), rules)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether there are more than 512."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), limit=512)
