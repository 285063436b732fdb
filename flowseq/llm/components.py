"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowseq.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node that has a link.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and loops do not
    matter.  Each round first hangs every node's larger neighbours on its smallest
    one, then its smaller neighbours, until each component is a star around its
    smallest node.  A round is written to the shared working folder, which keeps
    plans short and survives lost executors.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())

    def kept(frame: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        frame.write.parquet(f"{folder}/{name}")
        saved = spark.read.parquet(f"{folder}/{name}")
        return saved, tuple(saved.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, state = kept(edges, "0")
    turn = 0
    while True:
        turn += 1
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = larger.filter("a <> b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        smaller = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = smaller.filter("a <> b").union(smallest.select("a", "least")).distinct()
        edges, new_state = kept(small, str(turn))
        if new_state == state:
            break
        state = new_state
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
