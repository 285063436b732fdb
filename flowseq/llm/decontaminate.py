"""Benchmark decontamination: test items whose text is contained in training documents.

A test item is short and a document may be long, so their Jaccard similarity says
little.  Two steps turn containment into something that minhashes can find:

* Shingles that occur in no test item cannot add to any containment.  Documents are
  reduced to the others, which leaves nothing of most of them.
* Reduced documents are partitioned by size.  An item with at least half the size
  class of the reduced document has a known least similarity at the wanted
  containment, and ``HASHES`` minhashes find it.  A reduced document that is larger
  than that holds parts of several items, and its shingles are looked up one by one.

* Size classes are part of the keys on which documents and items meet, and single
  shingles are looked up only among each item's rarest.  A passage that many texts
  share, such as a common opening, therefore brings few of them together.

Every candidate is confirmed by exact shingle containment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowseq.llm.shingle_columns import shingle_hashes, word_hashes
from flowseq.session import new_work_dir

# A leak is an item with at least this share of its shingles in a document.
CONTAINMENT = 0.75
# The least similarity within a size class is 1/3, so one leak in 15,000 has no equal minhash among 24.
HASHES = 24
# The test items' shingles are sent to every executor up to this many, some 30 MB.
BROADCAST_SHINGLES = 1_000_000


def _size_class(size: str) -> F.Column:
    return F.floor(F.log2(size) + 1e-9).cast("int")


def _minhashes(prefix: str) -> list[F.Column]:
    return [F.min(F.xxhash64("shingle", F.lit(k))).alias(f"{prefix}{k}") for k in range(HASHES)]


def _keys(prefix: str, size_class: F.Column) -> F.Column:
    return F.explode(F.array(*[F.xxhash64(F.lit(k), F.col(f"{prefix}{k}"), size_class) for k in range(HASHES)])).alias("key")


def _rarest(items: DataFrame, held: DataFrame) -> DataFrame:
    """So many of each item's shingles, rarest in documents first, that every leak holds one."""
    in_documents = held.groupBy("shingle").agg(F.count("doc_id").alias("times"))
    order = Window.partitionBy("item_id").orderBy("times", "shingle")
    most_missing = F.col("n_item") - F.ceil(F.col("n_item") * CONTAINMENT - 1e-9)
    return (items.join(in_documents, "shingle", "left").withColumn("place", F.row_number().over(order))
            .filter(F.col("place") <= most_missing + 1).drop("place", "times"))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shared``, ``n_item`` and ``containment`` of every leaked test item.

    ``n_item`` counts the item's distinct five-word shingles.  Texts that are null
    or blank leak and hold nothing.  An item of fewer than five words is one
    shingle, which only a document of just those words has.  Rows that repeat an id
    count as one text with all their shingles; other columns are ignored.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "leaks")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def shingled(frame: DataFrame, key: str) -> DataFrame:
        hashes = frame.select(F.col(key), word_hashes(F.col("text")).alias("hashes"))
        return hashes.select(key, F.explode(shingle_hashes(F.col("hashes"))).alias("shingle"))

    items = kept(shingled(benchmark, "item_id").distinct(), "items")
    universe = items.select("shingle").distinct()
    if universe.count() <= BROADCAST_SHINGLES:
        universe = F.broadcast(universe)
    held = kept(shingled(documents, "doc_id").join(universe, "shingle", "left_semi").distinct(), "held")

    doc_sets = held.groupBy("doc_id").agg(F.count("shingle").alias("n_doc"), *_minhashes("m"))
    item_sets = items.groupBy("item_id").agg(F.count("shingle").alias("n_item"), *_minhashes("m"))
    doc_sets = doc_sets.withColumn("class", _size_class("n_doc"))
    item_sets = item_sets.withColumn("class", _size_class("n_item"))
    fits = F.col("n_doc") >= F.lit(CONTAINMENT) * F.col("n_item")

    # A document with three fourths of an item's shingles, but none of a larger class, is at most one class below.
    item_classes = item_sets.select("*", F.explode(F.array("class", F.col("class") - 1)).alias("doc_class"))
    item_keys = item_classes.select("item_id", "n_item", _keys("m", F.col("doc_class")))
    by_minhash = doc_sets.select("doc_id", "n_doc", _keys("m", F.col("class"))).join(item_keys, "key").filter(fits)
    items_sized = items.join(item_sets.select("item_id", "n_item", F.col("class").alias("item_class")), "item_id")
    by_shingle = (held.join(doc_sets.select("doc_id", "n_doc", "class"), "doc_id").join(_rarest(items_sized, held), "shingle")
                  .filter(fits & (F.col("class") > F.col("item_class"))))
    pair = ["doc_id", "item_id", "n_item"]
    candidates = by_minhash.select(*pair).union(by_shingle.select(*pair)).distinct()

    shared = (candidates.join(items, "item_id").join(held, ["doc_id", "shingle"])
              .groupBy(*pair).agg(F.count("shingle").alias("n_shared")))
    return (shared.withColumn("containment", F.col("n_shared") / F.col("n_item")).filter(F.col("containment") >= CONTAINMENT)
            .select("doc_id", "item_id", "n_shared", "n_item", "containment"))


def remove_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    leaked = find_leaks(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti").select(documents.columns)
