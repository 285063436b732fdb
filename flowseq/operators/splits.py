"""Train/validation split and class rebalancing on window keys.

All of this works on window *keys* (``source, window_id, label, ord``); the
60-vector contents are attached only when a dataset is written.  Draws are
repeatable and independent of partitioning: a window's draw order is a seeded
hash of its key, and draws with replacement hash ``(seed, class, draw number)``
to a position within the class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowseq.operators.ordering import dense_position

VAL_SHARE = 0.2
TOP_UP_MIN = 100
TOP_UP_SHARE = 0.005
TARGET_TRAIN = 50_000
BLOCK_LEN = 200
SEED = 42


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and key columns, the same on every run."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def tail_split(merged: DataFrame, share: float = VAL_SHARE) -> DataFrame:
    """``split`` is ``val`` for the last ``floor(share * N)`` windows by
    ``ord``, else ``train``."""
    n = merged.select(F.count(F.lit(1))).scalar()
    val_size = F.floor(n.cast("double") * F.lit(share)).cast("long")
    return merged.withColumn("split", F.when(F.col("ord") >= n - val_size, F.lit("val")).otherwise(F.lit("train")))


def missing_classes(split: DataFrame) -> DataFrame:
    """Labels present in training and absent from validation, with their
    training counts."""
    train = split.where(F.col("split") == "train").groupBy("label").agg(F.count(F.lit(1)).alias("train_windows"))
    val = split.where(F.col("split") == "val").select("label").distinct()
    return train.join(val, train["label"].eqNullSafe(val["label"]), "left_anti")


def top_up_plan(split: DataFrame, minimum: int = TOP_UP_MIN, share: float = TOP_UP_SHARE,
                move: bool = True) -> DataFrame:
    """For each class missing from validation: its training count, the quota
    ``max(minimum, floor(share * val size))`` and how many windows go to
    validation (``min(quota, n div 2)`` when moving, ``min(quota, n)`` when
    copying)."""
    val_size = split.where(F.col("split") == "val").select(F.count(F.lit(1))).scalar()
    quota = F.greatest(F.lit(minimum).cast("long"), F.floor(val_size.cast("double") * F.lit(share)).cast("long"))
    n = F.col("train_windows")
    moved = F.least(F.col("quota"), (n / 2).cast("long") if move else n)
    return (missing_classes(split).withColumn("quota", quota).withColumn("moved", moved.cast("long"))
            .select(F.col("label").cast("int"), "train_windows", "quota", "moved"))


def apply_top_up(split: DataFrame, plan: DataFrame, seed: int = SEED, move: bool = True) -> DataFrame:
    """Move (or copy) the planned number of training windows of each missing
    class to validation, choosing the windows with the lowest seeded hash.

    Returns the split with ``origin``: ``base`` for untouched windows and
    ``top_up`` for the windows added to validation.  Moved windows leave
    training.
    """
    train = split.where(F.col("split") == "train").join(F.broadcast(plan.select("label", "moved")), "label")
    ranked = dense_position(train.withColumn("_fs_h", seeded_hash(seed, "source", "window_id")),
                            ["label"], ["_fs_h", "source", "window_id"], out="_fs_r")
    chosen = ranked.where(F.col("_fs_r") < F.col("moved")).select("source", "window_id")
    base = split.withColumn("origin", F.lit("base"))
    added = (split.join(chosen, ["source", "window_id"], "left_semi")
             .withColumn("split", F.lit("val")).withColumn("origin", F.lit("top_up")))
    if move:
        base = base.join(chosen.withColumn("_fs_moved", F.lit(True)), ["source", "window_id"], "left")
        base = base.where(F.col("_fs_moved").isNull() | (F.col("split") != "train")).drop("_fs_moved")
    return base.unionByName(added)


def block_plan(train: DataFrame, target: int = TARGET_TRAIN, block: int = BLOCK_LEN) -> DataFrame:
    """Per training class: its count and the number of block anchors,
    ``(target - n) div block`` when ``block <= n < target``, else 0."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("train_windows"))
    n = F.col("train_windows")
    anchors = F.when((n >= block) & (n < target), ((F.lit(target) - n) / block).cast("long")).otherwise(F.lit(0))
    return counts.select(F.col("label").cast("int"), "train_windows", anchors.cast("long").alias("anchors"))


def block_copies(train: DataFrame, plan: DataFrame, block: int = BLOCK_LEN, seed: int = SEED) -> DataFrame:
    """Windows copied by block oversampling.

    ``train`` holds the training windows after the top-up with their merged
    ``ord`` and with moved windows already removed.  Each anchor is a class
    window drawn with replacement; it copies the training windows whose
    ``ord`` lies in ``[max(0, a - block/2), a + block/2 - 1]``, whatever their
    labels, as long as they are still in training.  Returns the copied window
    keys with ``draw`` (the anchor's global draw order) and ``k`` (offset in
    the block), which give the order of the added rows.
    """
    half = block // 2
    last_ord = train.select(F.max("ord")).scalar()
    members = dense_position(train.select("label", "ord"), ["label"], ["ord"], out="_fs_i")
    draws = (plan.where(F.col("anchors") > 0)
             .select("label", "train_windows",
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("anchors") - 1)).alias("draw_no")))
    draws = draws.withColumn(
        "_fs_i", F.pmod(seeded_hash(seed, "label", "draw_no"), F.col("train_windows")).cast("long"))
    anchors = draws.join(members, ["label", "_fs_i"]).select("label", "draw_no", F.col("ord").alias("anchor"))
    spans = anchors.select(
        "label", "draw_no", "anchor",
        F.explode(F.sequence(F.greatest(F.lit(0).cast("long"), F.col("anchor") - half),
                             F.least(F.col("anchor") + (block - half - 1), last_ord))).alias("ord"))
    copies = spans.join(train.select("ord", "source", "window_id", F.col("label").alias("copied_label")), "ord")
    return copies.select("source", "window_id", F.col("copied_label").alias("label"), "ord",
                         F.col("label").alias("anchor_label"), "draw_no", "anchor")


def training_batches(train: DataFrame, batch_size: int = 2048, per_step: int = 4, t: str = "ord") -> DataFrame:
    """One row per batch of consecutive training windows: its update step,
    size and first and last window number."""
    b = (F.col(t) / batch_size).cast("long")
    return (train.groupBy(b.alias("batch"))
            .agg(F.count(F.lit(1)).alias("windows"), F.min(t).alias("first_t"), F.max(t).alias("last_t"))
            .select("batch", (F.col("batch") / per_step).cast("long").alias("step"), "windows",
                    F.col("first_t").cast("long"), F.col("last_t").cast("long")))
