"""Token counts with a cache keyed by content and tokenizer version.

Encoding is the costly part, and much of a corpus repeats, both within one run
and from one run to the next.  Counts are therefore stored by the digest of the
content together with the digest of the tokenizer's file.  A run joins its
documents' digests to the cache, encodes one document for each digest that the
cache lacks, and appends those counts.
"""

from __future__ import annotations

import hashlib

from pyspark.core.broadcast import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowseq.llm.columns import map_columns

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; an empty table where none have been written yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


_TOKENIZERS: dict[str, Tokenizer] = {}


def _tokenizer(version: str, definition: Broadcast) -> Tokenizer:
    """One tokenizer for each version in a Python worker, which serves many tasks."""
    if version not in _TOKENIZERS:
        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _TOKENIZERS[version] = tokenizer
    return _TOKENIZERS[version]


def _encode_misses(misses: DataFrame, definition: str, version: str) -> DataFrame:
    shipped = misses.sparkSession.sparkContext.broadcast(definition)

    def make():
        tokenizer = _tokenizer(version, shipped)

        def count(columns: dict) -> dict:
            encoded = tokenizer.encode_batch_fast(columns["text"], add_special_tokens=False)
            return {"content": columns["content"], "tokenizer": [version] * len(encoded), "n_tokens": [len(e) for e in encoded]}

        return count

    return map_columns(misses, CACHE_SCHEMA, make)


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    A null text counts as empty.  Repeated rows each get a result; columns other
    than ``doc_id`` and ``text`` are ignored.  New counts are appended to the
    Parquet table at ``cache_path`` in one commit, so a run that stops half-way
    leaves the cache as it was.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(text, 256))
    keyed = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), content.alias("content"))

    known = read_cache(spark, cache_path).filter(F.col("tokenizer") == version)
    misses = (keyed.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
              .join(known, "content", "left_anti"))
    # A document id may repeat with another text, so both columns pick the row to encode.
    texts = documents.select("doc_id", text.alias("text"), content.alias("content"))
    to_encode = (texts.join(misses.hint("shuffle_hash"), [texts.doc_id.eqNullSafe(misses.doc_id), texts.content == misses.content], "left_semi")
                 .select("content", "text"))
    _encode_misses(to_encode, definition, version).write.mode("append").parquet(cache_path)

    counts = (read_cache(spark, cache_path).filter(F.col("tokenizer") == version)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    return keyed.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
