"""Prepares a text corpus for training, one operator after another.

Every stage takes ``(spark, docs, folder)``, where the folder holds the tables, and
returns the rows it keeps with the columns of ``docs``; the last returns token ids.  :func:`run` writes each stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowseq.llm import byte_bpe, decontaminate, language_id, line_dedup, near_dedup
from flowseq.llm.queries import tokenizer_file
from flowseq.session import new_work_dir, short_lived_shuffles
from flowseq.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in no language: null, blank, or without a letter."""
    return language_id.keep_identified(docs, language_id.learn_profiles(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat earlier ones, and documents of which nothing is left."""
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.remove_near_duplicates(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.remove_leaked(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts to token ids and check that they decode to the same bytes."""
    return byte_bpe.round_trip(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    with short_lived_shuffles(spark):
        for name, stage in STAGES:
            stage(spark, docs, folder).write.parquet(f"{work}/{name}")
            docs = spark.read.parquet(f"{work}/{name}")
    return docs
