"""Exact quantiles per group, found without holding a group's values in one task.

A bounded sketch first gives each group a narrow range that is sure to hold the quantile.
Only values in that range are then tallied; all smaller ones count as one.  Running
counts over the sorted tallies, spread over many tasks, lead to the value at the wanted rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowseq.operators.ordering import running_sum
from flowseq.session import new_work_dir

# The sketch misses a rank by at most one row in ACCURACY; ranges reach five times as far.
ACCURACY = 1000
MARGIN = 5 / ACCURACY
# In groups of up to so many values all are tallied, as ranges of few rows could miss a rank.
SMALL_GROUP = 10_000


def quantile_ranges(value: Column, probs: tuple[float, ...]) -> Column:
    """Aggregate: the number of ``value`` and, for each of ``probs``, a range that holds its quantile."""
    edges = F.percentile_approx(value, F.array(*[F.lit(p + side) for p in probs for side in (-MARGIN, MARGIN)]), ACCURACY)
    small = F.count(value) <= SMALL_GROUP
    ranges = [F.struct(F.lit(p).alias("p"), F.when(small, float("-inf")).otherwise(edges[2 * i]).alias("low"),
                       F.when(small, float("inf")).otherwise(edges[2 * i + 1]).alias("high")) for i, p in enumerate(probs)]
    return F.struct(F.count(value).alias("n"), F.array(*ranges).alias("ranges"))


def exact_quantiles(values: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """Exact quantiles ``keys, p, quantile``, interpolated linearly at rank ``p * (n - 1)``.

    ``values`` has ``keys`` and finite doubles ``value`` (nulls are ignored); ``found`` has ``keys`` and the
    ``sketch`` of :func:`quantile_ranges` over the same values.  Groups without a value give no row.
    """
    spark = values.sparkSession
    path = f"{new_work_dir(spark, 'ranges')}/ranges"
    found.select(*keys, F.col("sketch.n").alias("n"), F.explode("sketch.ranges").alias("r")).select(*keys, "n", "r.*").write.parquet(path)
    # Read back, the ranges have a known size, and Spark sends them to the values if they are small.
    ranges = spark.read.parquet(path)
    near = values.join(ranges, keys).where(F.col("value") <= F.col("high"))
    folded = F.when(F.col("value") < F.col("low"), F.lit(float("-inf"))).otherwise(F.col("value"))
    tallies = near.groupBy(*keys, "p", "n", folded.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    ranked = running_sum(tallies, [*keys, "p"], ["value"], ["rows"])
    place = F.col("p") * (F.col("n") - 1)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("before_rows") <= rank) & (rank < F.col("before_rows") + F.col("rows")), F.col("value")))

    picked = ranked.groupBy(*keys, "p", "n").agg(at(F.floor(place)).alias("lower"), at(F.ceil(place)).alias("upper"))
    share = place - F.floor(place)
    return picked.select(*keys, "p", F.when(F.col("lower") == F.col("upper"), F.col("lower")).otherwise(
        (1 - share) * F.col("lower") + share * F.col("upper")).alias("quantile"))
