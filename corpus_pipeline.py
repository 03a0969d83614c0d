"""Prepare a text corpus for training: filter, deduplicate and pack documents.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.llm.language import in_known_languages
from tesoro.llm.line_runs import dedup_lines
from tesoro.llm.packing import TOKENIZER_FILE, pack_documents
from tesoro.llm.quality import target_like
from tesoro.llm.similarity import similar_documents
from tesoro.llm.stored import numbered, stored
from tesoro.session import limit_python_batches


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    limit_python_batches(spark)
    return target_like(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the corpus's languages, such as bare numbers or random letters."""
    limit_python_batches(spark)
    return in_known_languages(docs, docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete line runs that repeat earlier ones, and documents of which nothing is left."""
    cleaned = dedup_lines(docs, removed="_removed").where("_removed = 0 or trim(text) != ''")
    return cleaned.withColumn("n_chars", F.when(F.col("_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest ``doc_id``.

    Rows are told apart by where they are stored, so ``doc_id`` may be null or repeated.
    """
    limit_python_batches(spark)
    rows = numbered(docs)
    groups = similar_documents(rows.select(F.col("_row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row_key")
    first = groups.join(rows.select("_row_key", "doc_id"), "_row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first._row_key"), "_row_key", "left_semi").select(docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    limit_python_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what the one before has written."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
