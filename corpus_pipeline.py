"""Prepares a document table for language-model training, stage by stage.

Every stage takes tables with null texts, repeated rows and no rows at all. A
null text reads as an empty one. Rows that repeat a doc_id are one document:
they stay or go together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidings.llm.decontamination import with_leaks
from tidings.llm.line_dedup import drop_repeated_lines
from tidings.llm.near_duplicates import near_duplicates
from tidings.llm.quality import with_quality
from tidings.llm.sentencepiece_codec import with_checked_tokens
from tidings.session import new_work_folder
from tidings.sources.tables import read_table

LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier does not reject."""
    return with_quality(docs, read_table(spark, sf_dir, "labels")).where(F.col("quality") >= LEAST_QUALITY).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the lines that an earlier one holds."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without near duplicates of one with a smaller doc_id; documents without an id stay."""
    copies = near_duplicates(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return with_leaks(docs, read_table(spark, sf_dir, "benchmark")).where(F.size("leaks") == 0).select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids, and whether these decode to the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_checked_tokens(docs, model)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece encoding and decoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
