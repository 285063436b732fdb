"""Synthetic feature vectors for rare classes (SMOTE).

A new vector lies between a vector of the class and one of its nearest neighbours in
the class.  Every vector of the class starts as many new ones as any other, give or take
one.  Neighbours are exact: a class is cut into blocks by vector length, each vector is first
compared with its own block, and then with those blocks whose lengths do not rule out a
nearer one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowseq.functions.columns import nan_to_zero
from flowseq.operators.ordering import dense_position
from flowseq.operators.splits import SEED, seeded_hash
from flowseq.session import new_work_dir

RARE_SHARE = 0.05
NEIGHBOURS = 5
BLOCK_ROWS = 8192


def smote_plan(rows: DataFrame, share: float = RARE_SHARE) -> DataFrame:
    """Per source and rare label: its ``members`` and the ``needed`` new rows that
    bring it to ``share`` of the source.  Classes of one row get none."""
    counts = rows.groupBy("source", "label").agg(F.count(F.lit(1)).alias("members"))
    totals = counts.groupBy("source").agg(F.sum("members").alias("_fs_rows"))
    target = F.floor(F.col("_fs_rows") * F.lit(share / (1 - share)) + F.lit(1e-9))
    return (counts.join(totals, "source").withColumn("needed", target - F.col("members"))
            .where("members >= 2 and needed > 0").select("source", "label", "members", "needed"))


_FOUND = "source string, label int, pos long, distance double, near_pos long, near array<double>"


def _nearest(starts: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """The members nearest to each start, without itself; of equally near ones those that come first."""
    found = {name: [] for name in ("source", "label", "pos", "distance", "near_pos", "near")}
    members = members.sort_values("pos")
    places = members["pos"].to_numpy()
    vectors = np.stack(members["x"].to_numpy()).astype("float64") if len(members) else np.empty((0, 0))
    for source, label, pos, x in zip(*(starts[c] for c in ("source", "label", "pos", "x"))) if len(members) else ():
        distances = ((vectors - x) ** 2).sum(axis=1)
        distances[places == pos] = np.inf
        last = np.partition(distances, min(NEIGHBOURS, len(distances)) - 1)[min(NEIGHBOURS, len(distances)) - 1]
        near = np.flatnonzero(distances <= last)
        for i in near[np.argsort(distances[near], kind="stable")][:NEIGHBOURS]:
            if places[i] != pos:
                for name, value in zip(found, (source, label, pos, distances[i], places[i], vectors[i])):
                    found[name].append(value)
    return pd.DataFrame(found)


def smote_oversample(rows: DataFrame, share: float = RARE_SHARE, seed: int = SEED) -> DataFrame:
    """The new rows ``source, label, features`` of every rare class.

    ``rows`` has ``source, pos, label, features``; NaN elements count as 0.  Each new
    vector is ``x + u * (y - x)`` with ``y`` among the nearest neighbours of ``x``.
    The draw depends on ``seed`` and the rows only, not on how they are partitioned.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "smote")
    group, start = ["source", "label"], ["source", "label", "pos"]
    rare = rows.select(*start, nan_to_zero("features").alias("x")).join(smote_plan(rows, share), group)
    rare = rare.withColumn("norm", F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, v: total + v.cast("double") * v)))
    # Shares of the needed rows, rounded so that they add up; where the rounding begins is drawn.
    drawn = F.pmod(seeded_hash(seed, *group), F.col("members"))
    ranked = (dense_position(rare, group, ["norm", "pos"], out="rank").withColumn("drawn", drawn)
              .withColumn("copies", F.expr("(needed * (rank + 1) + drawn) div members - (needed * rank + drawn) div members"))
              .withColumn("block", F.expr(f"rank div {BLOCK_ROWS}")))
    ranked.select(*start, "x", "norm", "copies", "block").write.parquet(f"{folder}/ranked")
    ranked = spark.read.parquet(f"{folder}/ranked")
    starts = ranked.where("copies > 0")

    def gathered(found: DataFrame, name: str) -> DataFrame:
        near = F.sort_array(F.collect_list(F.struct("distance", "near_pos", "near")))
        return found.groupBy(*start).agg(F.slice(near, 1, NEIGHBOURS).alias(name))

    own = ranked.groupBy(*group, "block").applyInPandas(lambda rows: _nearest(rows[rows["copies"] > 0], rows), _FOUND)
    starts.join(gathered(own, "own"), start, "left").write.parquet(f"{folder}/starts")
    starts = spark.read.parquet(f"{folder}/starts")

    # Vectors are at least as far apart as their lengths differ.
    ranges = ranked.groupBy(*group, F.col("block").alias("other")).agg(F.min("norm").alias("low"), F.max("norm").alias("high"))
    reach = F.coalesce(F.sqrt(F.get("own", F.lit(NEIGHBOURS - 1))["distance"]), F.lit(float("inf")))
    gap = F.greatest(F.col("low") - F.col("norm"), F.col("norm") - F.col("high"))
    asking = (starts.withColumn("reach", reach).join(ranges, group)
              .where((F.col("other") != F.col("block")) & (F.col("reach") > 0) & (gap <= F.col("reach") + F.lit(1e-9) * (1 + F.col("norm"))))
              .select(*start, "x", "block", "other"))
    asked = asking.select(*group, "block", "other").distinct().join(ranked.select(*start, "x", F.col("block").alias("other")), [*group, "other"])
    asked = asked.select(*[F.col(c).alias(c) for c in asked.columns])
    key = [*group, "block", "other"]
    others = gathered(asking.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(_nearest, _FOUND), "others")

    none = F.array().cast("array<struct<distance:double,near_pos:bigint,near:array<double>>>")
    near = F.slice(F.sort_array(F.concat(F.coalesce("own", none), F.coalesce("others", none))), 1, NEIGHBOURS)
    draws = (starts.join(others, start, "left").select(*start, "x", near.alias("near"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("draw")))
    chosen = F.get("near", F.pmod(seeded_hash(seed, *start, "draw"), F.size("near")).cast("int"))["near"]
    part = F.pmod(seeded_hash(seed + 1, *start, "draw"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (draws.select("source", "label", "x", chosen.alias("y"), part.alias("u"))
            .select("source", "label", F.zip_with("x", "y", lambda x, y: (x + F.col("u") * (y - x)).cast("float")).alias("features")))
