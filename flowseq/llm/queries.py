"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowseq.llm import (byte_bpe, decontaminate, html_text, language_id, line_dedup, near_dedup, phrases, piece_bpe, spot_fingerprints,
                         token_counts, whitening)
from flowseq.session import new_work_dir
from flowseq.sources.tables import read_table

TOKEN_LIMIT = 1024


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """Marks the fourth of all documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def cached_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                       f"{new_work_dir(spark, 'token-counts')}/cache")
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.round_trip(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How far fingerprints tell an edited copy of a document from another document."""
    return spot_fingerprints.compare_edited(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles learned from three fourths of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language_id.learn_profiles(documents.filter(~held_out()))
    found = language_id.identify_languages(documents.select("doc_id", "text", held_out().alias("held_out")), profiles)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one to keep of each."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which items of the benchmark."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document repeat earlier ones, and which stay."""
    return line_dedup.count_repeated_lines(read_table(spark, folder, "documents"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading components of every embedding, scaled to unit variance."""
    return whitening.whiten_embeddings(read_table(spark, folder, "embeddings"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return piece_bpe.round_trip(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
