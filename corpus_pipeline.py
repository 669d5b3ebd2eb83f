"""Cleaning a text corpus for training, from raw documents to packed sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written and read again
as the next one's documents. Tables other than the documents come from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.config import run_folder
from sensorlake.llm import decontamination, packing, quality, simhash_dedup, toxicity


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are far less predictable than trusted text."""
    return quality.drop_low_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.drop_near_copies(docs, shingle=3, max_bits=2)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, capacity=2048)


STAGES = [
    ("quality classifier", keep_quality),
    ("toxicity", remove_toxic),
    ("SimHash near-dedup", remove_near_copies),
    ("benchmark decontamination", remove_benchmarks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; returns the packed pieces."""
    root = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
