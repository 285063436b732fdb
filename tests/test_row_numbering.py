"""Positions and running sums hold for data that needs many sort partitions."""

import pytest
from pyspark.sql import functions as F

from flowseq.operators.ordering import dense_position, running_sum

ROWS = 1_000_000


@pytest.fixture(scope="module", params=[32, 7])
def shuffle_partitions(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def rows(spark):
    """Three sources, one of which holds most rows, with a payload that is no sort key."""
    source = F.when(F.col("id") % 10 == 0, "b").when(F.col("id") % 10 == 1, "c").otherwise("a")
    return spark.range(ROWS, numPartitions=16).select(
        source.alias("source"), F.xxhash64("id").alias("t"), F.concat(F.lit("payload "), F.col("id")).alias("payload"))


def test_dense_position_keeps_every_row(spark, shuffle_partitions):
    numbered = dense_position(rows(spark), ["source"], ["t"])
    found = numbered.groupBy("source").agg(
        F.count("payload").alias("n"), F.countDistinct("pos").alias("distinct"), F.min("pos").alias("low"), F.max("pos").alias("high"))
    by_source = {r["source"]: (r["n"], r["distinct"], r["low"], r["high"]) for r in found.collect()}
    sizes = {"a": ROWS * 8 // 10, "b": ROWS // 10, "c": ROWS // 10}
    assert by_source == {s: (n, n, 0, n - 1) for s, n in sizes.items()}


def test_running_sum_counts_all_earlier_rows(spark, shuffle_partitions):
    ones = rows(spark).withColumn("one", F.lit(1))
    summed = running_sum(ones, ["source"], ["t"], ["one"])
    found = summed.groupBy("source").agg(F.count("payload").alias("n"), F.sum("before_one").alias("total")).collect()
    assert {r["source"] for r in found} == {"a", "b", "c"}
    assert all(r["total"] == r["n"] * (r["n"] - 1) // 2 for r in found)
    assert sum(r["n"] for r in found) == ROWS
