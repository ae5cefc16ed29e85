"""From raw documents to packed training sequences, in stages that each store their result.

A stage takes all documents that the one before it kept. All but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.benchmark_leaks import without_leaks
from shelfcast.llm.frames import shared_folder
from shelfcast.llm.language_model import judged_documents, trusted_documents
from shelfcast.llm.near_text import near_duplicates
from shelfcast.llm.packing import packed_documents
from shelfcast.llm.secrets import masked_secrets


def readable(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that don't read like trusted text of their language."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return docs.join(judged_documents(docs, trusted_documents(labels)).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def distinct_enough(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def untested(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a test item of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask secrets in all texts."""
    return masked_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality", readable),
    ("near_duplicates", distinct_enough),
    ("benchmark", untested),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on the documents table and return the places in the packed sequences."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = shared_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
