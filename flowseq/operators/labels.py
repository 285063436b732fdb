"""The class dictionary: extending it, encoding names and decoding ids.

The dictionary (``label_name``, ``label_id``) holds one row per class, so it
is broadcast to every task that codes or names rows.  Existing ids never
change; an unseen name gets the next id after the current maximum, in order of
its first appearance (source name, then time order within the source).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowseq.functions.time import epoch_seconds
from flowseq.operators.ordering import dense_position

UNKNOWN_ID = -1


def trimmed(col: Column | str) -> Column:
    """Strip leading and trailing white space, keeping case and inner text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def new_label_names(flows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Names not in ``catalog`` with new ids, in order of first appearance.

    First appearance is the least ``(source, parsed time, line)`` among a
    name's rows, found with one grouped aggregate.
    """
    names = flows.select(
        "source", trimmed("label").alias("label_name"), epoch_seconds("timestamp").alias("t"), "line_no")
    names = names.where(F.col("label_name").isNotNull() & (F.col("label_name") != ""))
    first = names.groupBy("label_name").agg(F.min(F.struct("source", "t", "line_no")).alias("first"))
    unseen = first.join(F.broadcast(catalog.select("label_name")), "label_name", "left_anti")
    base = catalog.select(F.coalesce(F.max("label_id"), F.lit(-1))).scalar()
    numbered = dense_position(unseen.select("label_name", F.col("first.source").alias("s"),
                                            F.col("first.t").alias("t"), F.col("first.line_no").alias("l")),
                              [], ["s", "t", "l"], out="k")
    return numbered.select("label_name", (base + 1 + F.col("k")).cast("int").alias("label_id"))


def extend_label_map(flows: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog plus every unseen trimmed label name; ``is_new`` marks the
    additions."""
    old = catalog.select("label_name", F.col("label_id").cast("int"), F.lit(False).alias("is_new"))
    new = new_label_names(flows, catalog).withColumn("is_new", F.lit(True))
    return old.unionByName(new)


def encode_labels(df: DataFrame, catalog: DataFrame, label: str = "label", out: str = "label_id",
                  unknown: int = UNKNOWN_ID) -> DataFrame:
    """Add ``out``: the id of the trimmed label, or ``unknown``."""
    lookup = F.broadcast(catalog.select(F.col("label_name").alias("_fs_name"), F.col("label_id").alias("_fs_id")))
    joined = df.withColumn("_fs_name", trimmed(label)).join(lookup, "_fs_name", "left")
    return joined.withColumn(out, F.coalesce(F.col("_fs_id").cast("int"), F.lit(unknown))).drop("_fs_name", "_fs_id")


def decode_labels(df: DataFrame, catalog: DataFrame, id_col: str = "label", out: str = "label_name",
                  prefix: str = "") -> DataFrame:
    """Add ``out``: the class name of ``id_col``, or ``prefix`` + the id as text
    when the dictionary lacks it."""
    lookup = F.broadcast(catalog.select(F.col("label_id").cast("int").alias("_fs_id"),
                                        F.col("label_name").alias("_fs_name")))
    joined = df.join(lookup, df[id_col] == lookup["_fs_id"], "left")
    name = F.coalesce(F.col("_fs_name"), F.concat(F.lit(prefix), F.col(id_col).cast("string")))
    return joined.withColumn(out, name).drop("_fs_id", "_fs_name")
