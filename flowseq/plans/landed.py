"""Landed capture files in one run: to a training set, to alerts, or to the hosts behind attacks.

All jobs first load, clean and project every file afresh (:func:`process_landed`).  A
file that fails at one of these steps is reported with its reason, and the others go on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowseq.operators import lstm, splits, windows
from flowseq.plans import cleaning, model, stages
from flowseq.session import new_work_dir
from flowseq.sources import captures
from flowseq.sources.tables import LABEL_CATALOG, LANDED_LINES, MODEL_WEIGHTS, read_table

LANDING_FOLDER = "/capture/landing"
BENIGN = 0


@dataclass
class Landed:
    """Loaded flow rows, cleaned rows, feature vectors, and how each file fared.

    ``files`` has ``path, source, failed_at, reason, rows, bad_lines``; ``failed_at`` is
    ``load``, ``cleaning``, ``features`` or null.
    """

    rows: DataFrame
    cleaned: DataFrame
    vectors: DataFrame
    files: DataFrame
    ledger: str


def process_landed(spark: SparkSession, lines: DataFrame, catalog: DataFrame, out_dir: str, folder: str = LANDING_FOLDER) -> Landed:
    """Load, clean and project all files of ``folder`` in ``lines``; outputs go below ``out_dir``."""
    loaded = captures.parse_captures(lines, f"{out_dir}/loaded")
    accepted = loaded.files.where("reason is null")
    headers = (lines.where("line_no = 1").join(accepted.select("path"), "path", "left_semi")
               .groupBy("path").agg(F.min("text").alias("header")))
    ledger = f"{out_dir}/ledger"
    cleaned = cleaning.run_cleaning(spark, loaded.rows, headers, catalog, ledger, f"{out_dir}/clean", folder)
    paths = cleaned.status.where("status = 'cleaned'").select("source", "path")
    features = stages.run_features(spark, cleaned.rows, paths, ledger, f"{out_dir}/features")

    counts = loaded.rows.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    bad = loaded.bad_lines.groupBy("path").agg(F.count(F.lit(1)).alias("bad_lines"))
    unclean = cleaned.status.where("status = 'failed'").select("path", F.col("reason").alias("unclean"))
    made = features.status.select("path", F.col("status").alias("made"), F.col("reason").alias("unmade"))
    failed_at = (F.when(F.col("reason").isNotNull(), "load").when(F.col("unclean").isNotNull(), "cleaning")
                 .when(F.coalesce("made", F.lit("")) != "engineered", "features"))
    reason = F.coalesce("reason", "unclean", "unmade", F.when(F.col("rows").isNull(), "no rows"))
    (loaded.files.join(counts, "source", "left").join(bad, "path", "left").join(unclean, "path", "left").join(made, "path", "left")
     .select("path", "source", failed_at.alias("failed_at"), reason.alias("reason"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
             F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"))
     .write.mode("overwrite").parquet(f"{out_dir}/files"))
    return Landed(loaded.rows, cleaned.rows, features.rows, spark.read.parquet(f"{out_dir}/files"), ledger)


def prepare(spark: SparkSession, lines: DataFrame, catalog: DataFrame, out_dir: str, dataset_id: str | None = None) -> DataFrame:
    """Make one training set of all landed files.

    Returns a row per file: where it failed, its rows, bad lines and windows, and how many
    of these are among the last fifth of all, from which validation is taken.
    """
    landed = process_landed(spark, lines, catalog, out_dir)
    done = landed.files.where("failed_at is null").select("source", "path")
    stages.run_dataset(spark, landed.vectors, landed.ledger, f"{out_dir}/dataset", dataset_id, source_paths=done)
    split = splits.tail_split(windows.merge_sequences(windows.window_keys(landed.vectors)))
    counts = split.groupBy("source").agg(F.count(F.lit(1)).alias("windows"), F.count_if(F.col("split") == "val").alias("val_windows"))
    return landed.files.join(counts, "source", "left").select(
        "path", "failed_at", "rows", "bad_lines", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("windows", "val_windows")])


def score(spark: SparkSession, lines: DataFrame, weights: DataFrame, catalog: DataFrame, out_dir: str) -> tuple[Landed, dict[str, str]]:
    """Process the landed files and score their windows; see :func:`flowseq.plans.model.detect` for what is written."""
    lstm.check_lstm(lstm.load_weights(weights, model.FLOW_MODEL))   # before any other work
    landed = process_landed(spark, lines, catalog, out_dir)
    return landed, model.detect(spark, landed.vectors, weights, catalog, f"{out_dir}/detected")


def attack_sources(spark: SparkSession, landed: Landed, predictions: str, out_dir: str) -> DataFrame:
    """Per source address: flows with a verdict, those found to be attacks, their share, and the captures they are in.

    A window's prediction is the verdict on its last flow.  Every attack flow is written
    to ``out_dir`` with its source, line and class.
    """
    verdicts = spark.read.parquet(predictions).select("source", (F.col("window_id") + windows.WINDOW_LENGTH - 1).alias("pos"), "pred")
    flows = (verdicts.join(landed.cleaned.select("source", "pos", "line_no"), ["source", "pos"])
             .join(landed.rows.select("source", "line_no", "src_ip"), ["source", "line_no"]))
    attack = F.col("pred") != BENIGN
    flows.where(attack).select("source", "line_no", "src_ip", "pred").write.mode("overwrite").parquet(f"{out_dir}/attacks")
    # Counted by capture first, so that no address gathers all its flows in one task.
    per_capture = flows.groupBy("src_ip", "source").agg(F.count(F.lit(1)).alias("flows"), F.count_if(attack).alias("attacks"))
    return per_capture.groupBy("src_ip").agg(
        F.sum("flows").alias("flows"), F.sum("attacks").alias("attacks"), (F.sum("attacks") / F.sum("flows")).alias("share"),
        F.count_if(F.col("attacks") > 0).alias("captures"))


def prepare_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Make one training set of the landed capture files and report each file."""
    return prepare(spark, read_table(spark, root, LANDED_LINES), read_table(spark, root, LABEL_CATALOG), new_work_dir(spark, "prepare"), "00000000")


def _score(spark: SparkSession, root: str, work: str) -> tuple[Landed, dict[str, str]]:
    return score(spark, *(read_table(spark, root, name) for name in (LANDED_LINES, MODEL_WEIGHTS, LABEL_CATALOG)), work)


def alert_landed_captures(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class shares of every landed capture file, with alerts."""
    return spark.read.parquet(_score(spark, root, new_work_dir(spark, "alert"))[1]["shares"])


def trace_attackers(spark: SparkSession, root: str) -> DataFrame:
    """The source addresses of the landed flows that the classifier takes for attacks."""
    work = new_work_dir(spark, "trace")
    landed, paths = _score(spark, root, work)
    return attack_sources(spark, landed, paths["predictions"], work)
