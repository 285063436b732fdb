"""The feature and dataset stages as jobs that write their outputs.

``run_features``: cleaned rows to 32 principal components per row, fitted per
source on an exact seeded sample.  ``run_dataset``: feature rows to 60-row
windows, a tail split, a validation top-up and block oversampling, written
as one stamped train/validation pair.  Both record what they finished in the
ledger after their writes commit.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowseq.operators import pca, splits, windows
from flowseq.operators.ordering import dense_position
from flowseq.plans.cleaning import run_cleaning, with_failures
from flowseq.plans.isolation import run_isolated
from flowseq.sources import ledger as ledger_ops

KEY_COLUMNS = ("source", "pos", "line_no", "label")
COMPONENTS = 32
SHARD_ROWS = 900_000
# A file of windows is read by one task, and its rows grow some 50 times when the windows are cut.
BLOCKS_PER_FILE = 64
# Sources fitted in one job; bounds what is sent to each task.
SOURCES_AT_ONCE = 1000
VECTOR_SCHEMA = "pos bigint, features array<float>, label int, source string, shard int"


@dataclass
class FeatureResult:
    vectors: str
    scaler: str
    axes: str
    status: DataFrame
    rows: DataFrame


def feature_columns(cleaned: DataFrame) -> list[str]:
    """All cleaned columns but the key columns; time is a feature too."""
    return [c for c in cleaned.columns if c not in KEY_COLUMNS]


def engineer(cleaned: DataFrame, work: str, components: int = COMPONENTS) -> tuple[DataFrame, DataFrame]:
    """Standardise per source over all its rows, then project on the leading
    principal axes.  Returns the projected rows and each source's scaler and axes, which
    are also written below ``work``.

    A source's columns are those with a value in any of its rows; null, NaN and infinity count as 0.
    """
    vector = F.array(*[F.col(c).cast("float") for c in feature_columns(cleaned)])
    rows = cleaned.select("source", "pos", vector.alias("features"), F.col("label").cast("int").alias("label"))
    pca.fit_models(rows, components).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{work}/models")
    models = cleaned.sparkSession.read.schema(pca.MODEL_SCHEMA).parquet(f"{work}/models")
    return pca.project(rows, models), models


def run_features(spark: SparkSession, cleaned: DataFrame, source_paths: DataFrame, ledger_path: str,
                 out_dir: str, components: int = COMPONENTS, shard_rows: int = SHARD_ROWS,
                 stage: str = "features") -> FeatureResult:
    """Engineer every cleaned source whose path the ledger lacks for
    ``stage``.  Sources with fewer than ``components`` columns, and those that make
    the work fail, are reported as ``failed`` and left out of the outputs and the
    ledger.  ``source_paths`` maps ``source`` to its raw ``path``.  ``status`` has
    ``path, source, status, reason, rows``."""
    base = out_dir.rstrip("/")
    ledger = ledger_ops.read_ledger(spark, ledger_path)
    done = ledger.where(F.col("stage") == stage).select("path").distinct().withColumn("_fs_done", F.lit(True))
    columns = feature_columns(cleaned)
    known = cleaned.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"_fs_n_{c}") for c in columns])
    used = F.filter(F.array(*[F.col(f"_fs_n_{c}") for c in columns]), lambda n: n > 0)
    dims = known.select("source", "rows", F.size(used).alias("dims"))
    narrow = F.col("_fs_done").isNull() & (F.col("dims") < components)
    files = (dims.join(source_paths, "source").join(done, "path", "left")
             .select("path", "source", F.when(F.col("_fs_done"), F.lit("skipped")).when(narrow, F.lit("failed")).otherwise(F.lit("pending")).alias("status"),
                     F.when(narrow, F.lit(f"fewer than {components} feature columns")).alias("reason"), F.col("rows").alias("_fs_rows")))
    files.write.mode("overwrite").parquet(f"{base}/status")
    files = spark.read.parquet(f"{base}/status")

    def write(sources: list[str]) -> None:
        for at in range(0, len(sources), SOURCES_AT_ONCE):
            projected, models = engineer(cleaned.where(F.col("source").isin(sources[at:at + SOURCES_AT_ONCE])), f"{base}/fitted", components)
            axes = models.select("source", F.posexplode(F.arrays_zip("explained_variance", "ratio", F.col("axes").alias("axis"))).alias("component", "a"))
            shard = ((F.col("pos") / shard_rows).cast("long") + 1).cast("int")
            for frame, name, parts in ((models.select("source", "n", "present", "mean", "sd"), "scaler", ["source"]),
                                       (axes.select("source", "component", "a.*"), "axes", ["source"]),
                                       (projected.withColumn("shard", shard).sortWithinPartitions("source", "pos"), "vectors", ["source", "shard"])):
                (frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
                 .partitionBy(*parts).parquet(f"{base}/{name}"))

    pending = sorted(row["source"] for row in files.where("status = 'pending'").select("source").distinct().collect())
    status = with_failures(files, run_isolated(pending, write), "engineered")
    ledger_ops.append_ledger_rows(status.where("status = 'engineered'"), ledger_path, stage)
    counts = files.select("path", "_fs_rows")
    status = status.join(counts, "path").select("path", "source", "status", "reason", F.when(
        F.col("status") == "engineered", F.col("_fs_rows")).otherwise(F.lit(0)).cast("long").alias("rows"))
    return FeatureResult(f"{base}/vectors", f"{base}/scaler", f"{base}/axes", status,
                         ledger_ops.read_or_empty(spark, f"{base}/vectors", VECTOR_SCHEMA))


def dataset_keys(keys: DataFrame, share: float = splits.VAL_SHARE, seed: int = splits.SEED) -> DataFrame:
    """Window keys of the whole dataset with ``split``, ``origin`` and the
    per-split ``ord``: base windows in merged order first, then added windows
    in draw order (top-up by class and seeded hash, blocks by anchor draw)."""
    split = splits.tail_split(windows.merge_sequences(keys), share)
    moved = splits.apply_top_up(split, splits.top_up_plan(split), seed=seed)
    train = moved.where((F.col("split") == "train") & (F.col("origin") == "base"))
    copies = splits.block_copies(train, splits.block_plan(train), seed=seed)
    base = moved.select("source", "window_id", "label", "split", "origin",
                        F.when(F.col("origin") == "base", 0).otherwise(1).alias("_g"),
                        F.when(F.col("origin") == "base", F.col("ord")).otherwise(F.col("label").cast("long")).alias("_k1"),
                        F.when(F.col("origin") == "base", F.lit(0)).otherwise(
                            splits.seeded_hash(seed, "source", "window_id")).alias("_k2"),
                        F.lit(0).cast("long").alias("_k3"))
    blocks = copies.select("source", "window_id", "label", F.lit("train").alias("split"), F.lit("block").alias("origin"),
                           F.lit(1).alias("_g"), F.col("anchor_label").cast("long").alias("_k1"),
                           F.col("draw_no").alias("_k2"), F.col("ord").alias("_k3"))
    allrows = base.unionByName(blocks)
    numbered = dense_position(allrows, ["split"], ["_g", "_k1", "_k2", "_k3"], out="ord")
    return numbered.drop("_g", "_k1", "_k2", "_k3")


def write_dataset(keys: DataFrame, rows: DataFrame, base: str, dataset_id: str) -> None:
    """Split and rebalance the windows ``keys`` and write them, with their contents from
    ``rows``, as one dataset below ``base``; other datasets there stay.

    Neighbouring windows are stored as the rows that they cover; :func:`read_datasets` cuts them again.
    """
    dataset_keys(keys).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{base}/chosen")
    chosen = keys.sparkSession.read.parquet(f"{base}/chosen")
    (windows.pack_chosen(chosen, rows, ["split", "origin"]).withColumn("dataset_id", F.lit(dataset_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", BLOCKS_PER_FILE)
     .partitionBy("dataset_id", "split").parquet(f"{base}/datasets"))
    chosen.groupBy("split", "label").agg(F.count(F.lit(1)).alias("windows")).write.mode("overwrite").parquet(
        f"{base}/label_counts")


def run_dataset(spark: SparkSession, features: DataFrame, ledger_path: str, out_dir: str,
                dataset_id: str | None = None, stage: str = "sequences", source_paths: DataFrame | None = None) -> str:
    """Build and write one stamped dataset; returns its folder.

    Writes ``sequences`` (windows per source, packed), ``datasets`` partitioned by
    ``dataset_id`` and ``split``, and ``label_counts`` per split, then
    records the built sources in the ledger: by the ``path`` that ``source_paths`` has
    for each ``source``, or else by name.
    """
    base = out_dir.rstrip("/")
    stamp = dataset_id or dt.datetime.now(dt.timezone.utc).strftime("%m%d%H%M")
    # Interpolation is a wide plan; store its result once and build on that.
    windows.without_gaps(features.select("source", "pos", "features", "label")).write.mode(
        "overwrite").parquet(f"{base}/interpolated")
    rows = spark.read.parquet(f"{base}/interpolated")
    windows.pack_windows(rows).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("source").parquet(f"{base}/sequences")
    write_dataset(windows.window_keys(rows), rows, base, stamp)
    built = features.select("source").distinct()
    paths = built.select(F.col("source").alias("path")) if source_paths is None else source_paths.join(built, "source", "left_semi")
    ledger_ops.append_ledger_rows(paths, ledger_path, stage)
    return f"{base}/datasets"


def pair_datasets(datasets: DataFrame) -> DataFrame:
    """Stamps that have both a training and a validation set, with their
    sizes; unpaired stamps are skipped."""
    counts = datasets.groupBy("dataset_id", "split").agg(F.count(F.lit(1)).alias("windows"))
    train = counts.where(F.col("split") == "train").select("dataset_id", F.col("windows").alias("train_windows"))
    val = counts.where(F.col("split") == "val").select("dataset_id", F.col("windows").alias("val_windows"))
    return train.join(val, "dataset_id")


def _clean_files(spark: SparkSession, root: str, work: str, ledger_path: str):
    """Clean the data files that the ledger lacks, for the feature stage."""
    from flowseq.sources.tables import FLOW_RECORDS, LABEL_CATALOG, SOURCE_FILES, read_table
    result = run_cleaning(spark, read_table(spark, root, FLOW_RECORDS), read_table(spark, root, SOURCE_FILES),
                          read_table(spark, root, LABEL_CATALOG), ledger_path, f"{work}/clean")
    paths = result.status.where(F.col("status") == "cleaned").select("source", "path")
    return result.rows, paths


def _feature_run(spark: SparkSession, root: str, resume: bool) -> FeatureResult:
    """With ``resume``, the stored ledger says which of all files have features; else which are cleaned already."""
    from flowseq.session import new_work_dir
    from flowseq.sources.tables import INGEST_LEDGER, read_table
    work = new_work_dir(spark, "features")
    recorded, empty = f"{work}/ledger", f"{work}/new-ledger"
    read_table(spark, root, INGEST_LEDGER).write.parquet(recorded)
    cleaned, paths = _clean_files(spark, root, work, empty if resume else recorded)
    return run_features(spark, cleaned, paths, recorded if resume else empty, f"{work}/out")


def engineer_features(spark: SparkSession, root: str) -> DataFrame:
    """Clean the capture files that are not cleaned yet, then scale and project each source's rows
    to 32 principal components."""
    result = _feature_run(spark, root, resume=False)
    return result.rows.select("source", "pos", "features", "label")


def resume_features(spark: SparkSession, root: str) -> DataFrame:
    """Engineer only the cleaned sources the ledger lacks for the feature
    stage; report each source's status and the vectors written."""
    return _feature_run(spark, root, resume=True).status.drop("reason")


def build_dataset(spark: SparkSession, root: str, dataset_id: str = "00000000") -> DataFrame:
    """Windows, split and rebalancing of the stored feature rows, written as
    one stamped dataset and returned."""
    from flowseq.session import new_work_dir
    from flowseq.sources.tables import FLOW_FEATURES, read_table
    work = new_work_dir(spark, "dataset")
    path = run_dataset(spark, read_table(spark, root, FLOW_FEATURES), f"{work}/ledger", work, dataset_id)
    return read_datasets(spark, path)


def pair_stored_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Build a dataset from the feature rows, then pair the stored training
    and validation sets by stamp."""
    return pair_datasets(build_dataset(spark, root))


DATASET_SCHEMA = ("origin string, source string, shift bigint, first bigint, windows array<struct<window_id: bigint, label: int>>, "
                  "features array<array<float>>, dataset_id string, split string")


def read_datasets(spark: SparkSession, path: str) -> DataFrame:
    """Every window of the stored datasets, with their stamp kept as text."""
    found = windows.unpack_chosen(spark.read.schema(DATASET_SCHEMA).parquet(path), ["dataset_id", "split", "origin"])
    return found.select("dataset_id", "split", "ord", "origin", "source", "window_id", "label", "sequence")
