"""Near-duplicate documents by MinHash with tensored banding.

Plain banding needs fresh minhashes for each of its tables.  Here two collections
of ``GROUPS`` short minhash groups are computed, and every pair of a group from the
first and a group from the second forms the key of one table: ``GROUPS`` squared
tables from twice ``GROUPS`` groups.

Candidates are confirmed on full shingle sets, and no group of copies is ever
paired with itself in full:

* Documents with equal sets are one class, and only its smallest id goes on.
* Every member of a table's bucket is compared with the bucket's smallest id.
* Documents whose buckets those links leave in different components meet once more
  in an exact join on their rarest shingles, so that no link is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowseq.llm.columns import map_columns
from flowseq.llm.components import connected_components
from flowseq.llm.words import distinct, hashed, spaced_words
from flowseq.session import new_work_dir

SHINGLE_WORDS = 5
# Linked when 100 * shared >= PERCENT * united.
PERCENT = 75
GROUPS = 10
GROUP_HASHES = 2

_POWERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], dtype=np.uint64)
_MIX = np.random.default_rng(11).integers(1, 1 << 63, (2 * GROUPS * GROUP_HASHES, 2), dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of a text's five-word shingles; a shorter text is one shingle."""
    words = spaced_words(text)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=len(words))] if words else [], dtype=np.uint64)
    hashes = hashed(words, xxhash.xxh64_intdigest)
    n = len(hashes) - SHINGLE_WORDS + 1
    mixed = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        mixed = (mixed ^ hashes[k: k + n]) * _POWERS[k]
        mixed ^= mixed >> np.uint64(29)
    return distinct(mixed)


def group_keys(hashes: np.ndarray) -> np.ndarray:
    """The keys of both collections' minhash groups, first collection first."""
    least = np.full(len(_MIX), np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), 4096):
        mixed = hashes[start: start + 4096] ^ _MIX[:, :1]
        mixed *= _MIX[:, 1:]
        np.minimum(least, mixed.min(axis=1), out=least)
    keys = np.zeros(2 * GROUPS, dtype=np.uint64)
    for column in least.reshape(2 * GROUPS, GROUP_HASHES).T:
        keys = (keys ^ column) * _POWERS[0]
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def signatures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (a digest of the set) and the keys ``first`` and ``second``."""

    def make():
        def sign(columns: dict) -> dict:
            sets = [shingles(t) for t in columns["text"]]
            keys = [group_keys(s).tolist() if len(s) else [] for s in sets]
            return {"doc_id": columns["doc_id"], "n_shingles": [len(s) for s in sets],
                    "content": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "first": [k[:GROUPS] for k in keys], "second": [k[GROUPS:] for k in keys]}

        return sign

    schema = "doc_id long, n_shingles long, content binary, first array<long>, second array<long>"
    return map_columns(documents.select("doc_id", "text"), schema, make)


def compare(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``shared`` and ``united``, the sizes of intersection and union, to pairs ``a`` and ``b`` of ids."""
    texts = documents.groupBy("doc_id").agg(F.first("text").alias("text")) if "text" in documents.columns else documents
    first, second = (texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    both = pairs.select("a", "b").join(first, "a").join(second, "b")

    def make():
        last = [None, None]

        def measure(columns: dict) -> dict:
            shared, united = [], []
            for a, text_a, text_b in zip(columns["a"], columns["text_a"], columns["text_b"]):
                if last[0] != a:
                    last[:] = a, shingles(text_a)
                x, y = last[1], shingles(text_b)
                both = len(np.intersect1d(x, y, assume_unique=True))
                shared.append(both)
                united.append(len(x) + len(y) - both)
            return {"a": columns["a"], "b": columns["b"], "shared": shared, "united": united}

        return measure

    return map_columns(both, "a long, b long, shared long, united long", make)


def _prefix_candidates(documents: DataFrame, folder: str) -> DataFrame:
    """Pairs ``a`` and ``b`` from different components that may be linked, leaving out no link.

    With all sets in one order, rarest shingles first, linked documents share a
    shingle within the first quarter of both.  Passages that many documents quote
    come last there and bring nobody together.
    """
    spark = documents.sparkSession

    def make():
        def spread(columns: dict) -> dict:
            sets = [shingles(t).view(np.int64) for t in columns["text"]]
            repeat = lambda values: [v for v, own in zip(values, sets) for _ in range(len(own))]
            return {"doc_id": repeat(columns["doc_id"]), "component": repeat(columns["component"]), "n": repeat(map(len, sets)),
                    "shingle": np.concatenate([*sets, np.zeros(0, np.int64)])}

        return spread

    map_columns(documents.select("doc_id", "component", "text"), "doc_id long, component long, n int, shingle long", make).write.parquet(f"{folder}/spread")
    rows = spark.read.parquet(f"{folder}/spread")
    repeated = rows.groupBy("shingle").count().filter("count > 1")
    in_order = Window.partitionBy("doc_id").orderBy("count", "shingle")
    prefix = (rows.join(repeated, "shingle", "left").withColumn("count", F.coalesce("count", F.lit(1)))
              .withColumn("at", F.row_number().over(in_order) - 1)
              .filter((F.col("count") > 1) & (F.lit(100) * F.col("at") <= F.lit(100 - PERCENT) * F.col("n"))))
    one, two = (prefix.select("shingle", *[F.col(c).alias(f"{c}_{k}") for c in ("doc_id", "component", "n", "at")]) for k in "ab")
    # Nothing before the first common shingle is shared, which bounds the intersection.
    most = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    possible = (100 + PERCENT) * most >= PERCENT * (F.col("n_a") + F.col("n_b"))
    return (one.join(two, "shingle").filter((F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("component_a") != F.col("component_b")) & possible)
            .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct())


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when their shingle sets have a Jaccard similarity of
    ``PERCENT`` hundredths or more.  ``component_id`` is the smallest id reachable
    by links, and ``kept`` marks the document that has it.  A text that is null or
    has no word is linked with nothing.  Ids should be unique: of rows that share
    one, each gets a result, and links go by the text of one of them.  Other columns are
    ignored.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "near-duplicates")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = kept(signatures(texts), "signatures")
    classes = signed.filter("content is not null").groupBy("content").agg(F.min("doc_id").alias("class_id"))
    leaders = signed.join(classes, [signed.content == classes.content, signed.doc_id == classes.class_id], "left_semi")

    keys = (leaders.select("doc_id", F.col("n_shingles").cast("int").alias("n"), "second", F.posexplode("first").alias("i", "x"))
            .select("doc_id", "n", "i", "x", F.posexplode("second").alias("j", "y"))
            .select(F.xxhash64("i", "j", "x", "y").alias("key"), "doc_id", "n"))
    smallest = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.count("doc_id").alias("members")).filter("members > 1").select("key", "a")
    members = kept(keys.join(smallest, "key"), "members")

    linked = F.lit(100) * F.col("shared") >= F.lit(PERCENT) * F.col("united")
    candidates = members.filter("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    needed = lambda pairs: texts.join(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id", "left_semi")
    stars = kept(compare(candidates, needed(candidates)), "stars")
    found = connected_components(stars.filter(linked).select("a", "b"))

    # Documents that share a bucket with another component may still have links that no star holds.
    placed = (members.select("key", "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high").select("key")
    placed = kept(placed.join(apart, "key", "left_semi").select("doc_id", "component").distinct(), "apart")
    rest = kept(_prefix_candidates(texts.join(placed, "doc_id"), folder), "rest")
    if not rest.isEmpty():
        more = kept(compare(rest, needed(rest)), "more")
        found = connected_components(stars.union(more).filter(linked).select("a", "b"))

    membership = signed.select("doc_id", "n_shingles", "content").join(classes, "content", "left")
    joined = membership.join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
    component = F.coalesce("component", "class_id", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def remove_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with all columns of ``documents``."""
    others = near_duplicates(documents).filter(~F.col("kept")).select("doc_id").distinct()
    return documents.join(others, "doc_id", "left_anti").select(documents.columns)
