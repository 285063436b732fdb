"""Reports over engineered feature rows: windows, splits, rebalancing,
scalers and principal components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowseq.operators import metrics, pca, scaling, smote, splits, windows
from flowseq.sources.tables import FLOW_FEATURES, read_table

SHARD_ROWS = 900_000


def _features(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FLOW_FEATURES)


def _split(spark: SparkSession, root: str) -> DataFrame:
    keys = windows.window_keys(_features(spark, root))
    return splits.tail_split(windows.merge_sequences(keys))


def sliding_sequences(spark: SparkSession, root: str, length: int = windows.WINDOW_LENGTH) -> DataFrame:
    """Every run of 60 consecutive feature vectors per source."""
    return windows.sliding_sequences(_features(spark, root), length)


def merge_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All sources' windows numbered in source-name order."""
    merged = windows.merge_sequences(windows.window_keys(_features(spark, root)))
    return merged.select("source", "window_id", "ord", "label")


def tail_split(spark: SparkSession, root: str, share: float = splits.VAL_SHARE) -> DataFrame:
    """Train/validation split by taking the last share as validation."""
    keys = windows.window_keys(_features(spark, root))
    return splits.tail_split(windows.merge_sequences(keys), share).select(
        "source", "window_id", "ord", "label", "split")


def missing_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes in training windows that validation lacks."""
    return splits.missing_classes(_split(spark, root)).select(F.col("label").cast("int"), "train_windows")


def validation_top_up(spark: SparkSession, root: str, move: bool = True) -> DataFrame:
    """How many windows of each missing class go to validation."""
    return splits.top_up_plan(_split(spark, root), move=move)


def _after_top_up(spark: SparkSession, root: str) -> DataFrame:
    split = _split(spark, root)
    return splits.apply_top_up(split, splits.top_up_plan(split))


def block_oversample(spark: SparkSession, root: str) -> DataFrame:
    """Block anchors due to each training class after the top-up."""
    train = _after_top_up(spark, root).where(F.col("split") == "train")
    return splits.block_plan(train)


def smote_oversample(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic feature vectors that raise each source's rare classes to 5 % of its rows."""
    return smote.smote_oversample(_features(spark, root))


def split_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Windows per split and class after the top-up, with blocks due."""
    moved = _after_top_up(spark, root)
    counts = moved.groupBy("split", "label").agg(F.count(F.lit(1)).alias("windows"))
    n = F.col("windows")
    blocks = F.when((F.col("split") == "train") & (n >= splits.BLOCK_LEN) & (n < splits.TARGET_TRAIN),
                    ((F.lit(splits.TARGET_TRAIN) - n) / splits.BLOCK_LEN).cast("long")).otherwise(F.lit(0))
    return counts.select("split", F.col("label").cast("int"), "windows", blocks.cast("long").alias("blocks"))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced loss weights of the training windows' classes."""
    train = _split(spark, root).where(F.col("split") == "train")
    return metrics.class_weights(train)


def training_batches(spark: SparkSession, root: str, batch_size: int = 2048, per_step: int = 4) -> DataFrame:
    """Consecutive training batches and their update steps."""
    train = _split(spark, root).where(F.col("split") == "train")
    return splits.training_batches(train, batch_size, per_step)


def overlapping_chunks(spark: SparkSession, root: str, size: int = 15_000, overlap: float = 0.5) -> DataFrame:
    """Full overlapping scoring chunks of each source's windows."""
    counts = (_features(spark, root).groupBy("source").agg(F.count(F.lit(1)).alias("n"))
              .select("source", F.greatest(F.col("n") - (windows.WINDOW_LENGTH - 1), F.lit(0)).alias("windows")))
    return windows.overlapping_chunks(counts, size, overlap)


def feature_shards(spark: SparkSession, root: str, rows_per_shard: int = SHARD_ROWS) -> DataFrame:
    """Numbered shards of at most ``rows_per_shard`` consecutive positions."""
    shard = ((F.col("pos") / rows_per_shard).cast("long") + 1).cast("int")
    return (_features(spark, root).groupBy("source", shard.alias("shard"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos")))


def fit_sample(spark: SparkSession, root: str) -> DataFrame:
    """Row count and exact fit-sample size per source."""
    return scaling.fit_sizes(_features(spark, root))


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing feature values filled linearly along each source."""
    rows = _features(spark, root).select("source", "pos", "features", "label")
    return windows.interpolate_gaps(rows)


def _vectors(spark: SparkSession, root: str) -> DataFrame:
    return scaling.vectors(_features(spark, root).select("source", "pos", "features", "label"))


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Per-source standardisation fitted on all rows."""
    rows = _vectors(spark, root)
    params = scaling.fit_standard(rows)
    return scaling.apply_standard(rows, params).select("source", "pos", "scaled")


def robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """Per-source scaling by median and interquartile range."""
    rows = _vectors(spark, root)
    return scaling.apply_robust(rows, scaling.fit_robust(rows)).select("source", "pos", "scaled")


def approx_robust_scale(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Robust scaling from approximate quartiles."""
    rows = _vectors(spark, root)
    return scaling.apply_robust(rows, scaling.fit_robust(rows, accuracy=accuracy)).select("source", "pos", "scaled")


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Per-source scaling to the span of minimum and maximum."""
    rows = _vectors(spark, root)
    return scaling.apply_minmax(rows, scaling.fit_minmax(rows)).select("source", "pos", "scaled")


def _standardised(spark: SparkSession, root: str):
    rows = _vectors(spark, root)
    return scaling.apply_standard(rows, scaling.fit_standard(rows), out="z")


def pca_fit(spark: SparkSession, root: str, components: int = pca.COMPONENTS) -> DataFrame:
    """Principal axes of each source's standardised vectors."""
    return pca.pca_fit(_standardised(spark, root), "z", components)


def pca_project(spark: SparkSession, root: str, components: int = pca.COMPONENTS, whiten: bool = False) -> DataFrame:
    """Standardised vectors projected on their source's principal axes."""
    z = _standardised(spark, root)
    stats = pca.gram_statistics(z, "z")
    projected = pca.pca_project(z, pca.solve_axes(stats, components), pca.centers(stats), "z", whiten=whiten)
    return projected.select("source", "pos", F.transform("projected", lambda v: v.cast("float")).alias("projected"),
                            "label")
