"""Stored training windows: adding new captures to them, and redoing everything after a change of rules.

:func:`extend` windows only the captures that the ledger lacks and writes a new dataset
over all stored windows.  :func:`refresh` redoes cleaning, features and windows for every
capture in a folder of its own.  Readers find that folder with :func:`current_folder`,
which changes in one step when the refresh is complete.  Earlier folders stay as they
are, for a retention rule to remove.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowseq.functions.columns import file_stem
from flowseq.operators import splits, windows
from flowseq.plans.cleaning import run_cleaning, with_failures
from flowseq.plans.isolation import run_isolated
from flowseq.plans.stages import run_features, write_dataset
from flowseq.session import new_work_dir, short_lived_shuffles
from flowseq.sources import ledger as ledger_ops
from flowseq.sources import listing
from flowseq.sources.tables import FLOW_RECORDS, INGEST_LEDGER, LABEL_CATALOG, SOURCE_FILES, read_table

STAGE = "sequences"
REDONE_STAGES = ("cleaning", "features", STAGE)
WINDOW_SCHEMA = "first bigint, labels array<int>, features array<array<float>>, source string"
MANIFEST_SCHEMA = "dataset_id string, source string, windows bigint"
PUBLISHED_SCHEMA = "name string, published_at timestamp"
REPORT_SCHEMA = "path string, source string, withdrawn bigint, rows bigint, vectors bigint, windows bigint, reason string"


def store_windows(spark: SparkSession, vectors: DataFrame, source_paths: DataFrame, ledger_path: str, out_dir: str) -> DataFrame:
    """Write the windows of every source whose path the ledger lacks, then record the path.

    Returns ``path, source, status, reason`` for all sources of ``vectors``; ``status`` is
    ``stored``, ``skipped`` (already recorded) or ``failed``.  Writes nothing when no
    source is pending.
    """
    done = (ledger_ops.read_ledger(spark, ledger_path).where(F.col("stage") == STAGE)
            .select("path").distinct().withColumn("_fs_done", F.lit(True)))
    files = (source_paths.join(vectors.select("source").distinct(), "source").join(done, "path", "left")
             .select("path", "source", F.when(F.col("_fs_done"), F.lit("skipped")).otherwise(F.lit("pending")).alias("status"),
                     F.lit(None).cast("string").alias("reason")))
    pending = sorted(row["source"] for row in files.where("status = 'pending'").select("source").distinct().collect())
    if not pending:
        return files
    # Recording paths must not change the plan of this run.
    files.write.mode("overwrite").parquet(f"{out_dir}/windows_status")
    files = spark.read.parquet(f"{out_dir}/windows_status")

    def write(sources: list[str]) -> None:
        chosen = F.broadcast(spark.createDataFrame([(s,) for s in sources], "source string"))
        rows = vectors.join(chosen, "source", "left_semi").select("source", "pos", "features", "label")
        (windows.pack_windows(windows.without_gaps(rows))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(f"{out_dir}/sequences"))

    status = with_failures(files, run_isolated(pending, write), "stored")
    ledger_ops.append_ledger_rows(status.where("status = 'stored'"), ledger_path, STAGE)
    return status


def stored_rows(spark: SparkSession, ledger_path: str, out_dir: str) -> DataFrame:
    """The rows of the stored windows of all recorded sources; others may be left from a stopped run."""
    recorded = ledger_ops.read_ledger(spark, ledger_path).where(F.col("stage") == STAGE).select(file_stem("path").alias("source"))
    blocks = ledger_ops.read_or_empty(spark, f"{out_dir}/sequences", WINDOW_SCHEMA).join(recorded.distinct(), "source", "left_semi")
    return windows.packed_rows(blocks)


def extend(spark: SparkSession, vectors: DataFrame, source_paths: DataFrame, ledger_path: str, out_dir: str,
           dataset_id: str | None = None) -> DataFrame:
    """Add the windows of new sources to the store and write a new dataset over all of it.

    The dataset equals that of one run over all sources, whichever run stored them.  No
    dataset is written when an earlier one already holds every stored window.  Returns a row per
    source of ``vectors``: ``path, source, added, reason, windows``, the number
    ``first_ord`` of its first window among all (null without windows), and how many are
    in the validation tail.
    """
    stamp = dataset_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    status = store_windows(spark, vectors, source_paths, ledger_path, out_dir)
    stored = stored_rows(spark, ledger_path, out_dir)
    keys = windows.window_keys(stored)
    held = keys.groupBy("source").agg(F.count(F.lit(1)).alias("windows"))
    manifest = ledger_ops.read_or_empty(spark, f"{out_dir}/dataset_sources", MANIFEST_SCHEMA)
    # The store only gains sources, so a dataset with as many sources has the same ones.
    sources = held.count()
    if sources and manifest.groupBy("dataset_id").count().where(F.col("count") == sources).isEmpty():
        if not manifest.where(F.col("dataset_id") == stamp).isEmpty():
            raise ValueError(f"Dataset {stamp} is already stored.")
        write_dataset(keys, stored, out_dir, stamp)
        held.select(F.lit(stamp).alias("dataset_id"), "source", "windows").write.mode("append").parquet(f"{out_dir}/dataset_sources")
    counts = (splits.tail_split(windows.merge_sequences(keys)).groupBy("source")
              .agg(F.count(F.lit(1)).alias("windows"), F.min("ord").alias("first_ord"), F.count_if(F.col("split") == "val").alias("val_windows")))
    return status.join(counts, "source", "left").select(
        "path", "source", (F.col("status") == "stored").alias("added"), "reason", F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
        "first_ord", F.coalesce("val_windows", F.lit(0)).cast("long").alias("val_windows"))


def process_captures(spark: SparkSession, flows: DataFrame, files: DataFrame, catalog: DataFrame, ledger_path: str, out_dir: str,
                     folder: str = listing.CAPTURE_FOLDER):
    """Clean and project the captures that the ledger lacks.  Returns both stages' results and
    the path of each cleaned source."""
    cleaned = run_cleaning(spark, flows, files, catalog, ledger_path, f"{out_dir}/clean", folder)
    paths = cleaned.status.where("status <> 'failed'").select("source", "path")
    return cleaned, run_features(spark, cleaned.rows, paths, ledger_path, f"{out_dir}/features"), paths


def current_folder(spark: SparkSession, store: str) -> str | None:
    """The folder of the refresh published last, or none."""
    last = ledger_ops.read_or_empty(spark, f"{store}/published", PUBLISHED_SCHEMA).agg(F.max_by("name", "published_at")).first()[0]
    return last and f"{store}/{last}"


def refresh(spark: SparkSession, flows: DataFrame, files: DataFrame, catalog: DataFrame, ledger: DataFrame, store: str, name: str,
            folder: str = listing.CAPTURE_FOLDER) -> DataFrame:
    """Redo cleaning, features and windows for all capture files, below ``store/name``.

    ``ledger`` is the ledger so far.  The new one, ``store/name/ledger``, holds what this
    refresh finished and the earlier entries of other stages.  Call again with the same
    name and inputs to go on after a stop; finished captures are not redone, and a
    published refresh is left as it is.  Names in ``catalog`` keep their class ids.

    Returns a row per capture file: its ``withdrawn`` entries, its cleaned rows, vectors
    and windows, and the ``reason`` if a stage failed.
    """
    base, published = f"{store}/{name}", f"{store}/published"
    if not ledger_ops.read_or_empty(spark, published, PUBLISHED_SCHEMA).where(F.col("name") == name).isEmpty():
        return spark.read.schema(REPORT_SCHEMA).parquet(f"{base}/report")
    new_ledger = f"{base}/ledger"
    cleaned, features, paths = process_captures(spark, flows, files, catalog, new_ledger, base, folder)
    stored = store_windows(spark, features.rows, paths, new_ledger, base)

    redone = F.col("stage").isin(*REDONE_STAGES)
    if ledger_ops.read_ledger(spark, new_ledger).where(~redone).isEmpty():
        ledger.where(~redone).select("stage", "path", "processed_at").write.mode("append").parquet(new_ledger)

    def per_source(rows: DataFrame, column: str) -> DataFrame:
        return rows.groupBy("source").agg(F.count(F.lit(1)).alias(column))

    withdrawn = ledger.where(redone).groupBy("path").agg(F.count(F.lit(1)).alias("withdrawn"))
    reasons = (cleaned.status.select("path", "reason").unionByName(features.status.select("path", "reason"))
               .unionByName(stored.select("path", "reason")).groupBy("path").agg(F.max("reason").alias("reason")))
    report = (cleaned.status.select("path", "source").join(withdrawn, "path", "left").join(reasons, "path", "left")
              .join(per_source(cleaned.rows, "rows"), "source", "left").join(per_source(features.rows, "vectors"), "source", "left")
              .join(per_source(windows.window_keys(stored_rows(spark, new_ledger, base)), "windows"), "source", "left"))
    report.select("path", "source", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("withdrawn", "rows", "vectors", "windows")],
                  "reason").write.mode("overwrite").parquet(f"{base}/report")
    spark.range(1).select(F.lit(name).alias("name"), F.current_timestamp().alias("published_at")).write.mode("append").parquet(published)
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{base}/report")


def refresh_captures(spark: SparkSession, root: str) -> DataFrame:
    """Redo all stages for every capture file and report what each file gave."""
    flows, files, catalog, ledger = (read_table(spark, root, t) for t in (FLOW_RECORDS, SOURCE_FILES, LABEL_CATALOG, INGEST_LEDGER))
    with short_lived_shuffles(spark):
        return refresh(spark, flows, files, catalog, ledger, new_work_dir(spark, "refresh"), "first").drop("reason")
