"""Scoring windows with the stored attention LSTM, and the detection job."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowseq.operators import labels, lstm, metrics, windows
from flowseq.plans import scores
from flowseq.session import new_work_dir
from flowseq.sources import archives
from flowseq.sources.tables import FLOW_FEATURES, LABEL_CATALOG, MODEL_WEIGHTS, read_table

FLOW_MODEL = "flow_lstm"
ALERT_SHARE = 0.3


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FLOW_FEATURES).select("source", "pos", "features", "label")


def score_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Class logits of every 60-row window (NaN elements as 0)."""
    tensors = lstm.load_weights(read_table(spark, root, MODEL_WEIGHTS), FLOW_MODEL)
    return lstm.score_windows(spark, _rows(spark, root), tensors)


def attention_pool(spark: SparkSession, root: str) -> DataFrame:
    """Each window's vectors (NaN as 0) pooled by attention weights over its
    steps, with the stored attention vector's first entries as ``v`` and its
    bias as ``b``."""
    tensors = lstm.load_weights(read_table(spark, root, MODEL_WEIGHTS), FLOW_MODEL)
    rows = _rows(spark, root)
    dims = rows.select(F.max(F.size("features"))).first()[0] or 0
    params = {"v": tensors["attn.weight"].reshape(-1)[:dims], "b": float(tensors["attn.bias"].reshape(-1)[0])}
    pooled = lstm.map_windows(spark, rows, lstm.attention_pool_kernel, params, "pooled")
    return pooled.select("source", "window_id", "pooled")


def detect(spark: SparkSession, features: DataFrame, weights: DataFrame, catalog: DataFrame, out_dir: str,
           threshold: float = ALERT_SHARE, k: int = 3, model: str = FLOW_MODEL) -> dict[str, str]:
    """Score every window once and evaluate.

    Windows are interpolated feature rows cut into 60-row runs.  Writes, under
    ``out_dir``: ``predictions`` (probabilities, top-k classes and the
    prediction per window), ``shares`` (predicted class shares with alerts),
    ``report`` (classification report per source) and ``auc`` (one-vs-rest
    AUC per source; null under two true classes).  Missing weights raise
    before any work starts.  Returns the written paths.
    """
    tensors = lstm.load_weights(weights, model)
    lstm.check_lstm(tensors)
    rows = windows.without_gaps(features.select("source", "pos", "features", "label"))
    scored = lstm.score_windows(spark, rows, tensors, kernel=lstm.ranking_logits)
    preds = metrics.with_topk(metrics.with_pred(metrics.with_probs(scored)), k)
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("predictions", "shares", "report", "auc")}
    preds.select("source", "window_id", "label", "probs", "topk", "pred").write.mode("overwrite").parquet(
        paths["predictions"])
    stored = spark.read.parquet(paths["predictions"])
    shares = labels.decode_labels(metrics.class_shares(stored, threshold), catalog, id_col="pred", out="class_name")
    shares.select("source", "pred", "class_name", "windows", "share", "alert").write.mode("overwrite").parquet(
        paths["shares"])
    metrics.classification_report(stored).write.mode("overwrite").parquet(paths["report"])
    metrics.roc_auc_ovr(stored).write.mode("overwrite").parquet(paths["auc"])
    return paths


def detect_and_evaluate(spark: SparkSession, root: str, threshold: float = ALERT_SHARE) -> DataFrame:
    """Run :func:`detect` into a fresh folder and return the class shares."""
    out = new_work_dir(spark, "detect")
    paths = detect(spark, read_table(spark, root, FLOW_FEATURES), read_table(spark, root, MODEL_WEIGHTS),
                   read_table(spark, root, LABEL_CATALOG), out, threshold)
    return spark.read.parquet(paths["shares"])


def score_archives(spark: SparkSession, folder: str, weights: DataFrame, model: str = FLOW_MODEL) -> DataFrame:
    """Class logits of every window in a folder's archives, with ``source, window_id, label``.

    A label that the model has no class for becomes -1.  Missing weights raise before
    anything is read.
    """
    tensors = lstm.load_weights(weights, model)
    lstm.check_lstm(tensors)
    shipped, classes = spark.sparkContext.broadcast(tensors), tensors["fc.bias"].size

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby("steps"):
                for at in range(0, len(part), lstm.SCORE_BATCH):
                    rows = part.iloc[at:at + lstm.SCORE_BATCH]
                    contents = np.nan_to_num(np.stack(rows["features"].to_numpy()), nan=0.0).reshape(len(rows), rows["steps"].iloc[0], -1)
                    yield pd.DataFrame({"source": rows["source"], "window_id": rows["window_id"], "label": rows["label"].where(
                        rows["label"].between(0, classes - 1), -1), "logits": lstm.lstm_forward(contents, shipped.value).tolist()})

    return archives.read_archives(spark, folder).mapInPandas(run, "source string, window_id long, label int, logits array<double>")


def evaluate_archives(spark: SparkSession, folder: str, weights: DataFrame, catalog: DataFrame, out_dir: str,
                      threshold: float = ALERT_SHARE) -> DataFrame:
    """Score the archives' windows once, store the logits below ``out_dir`` and evaluate each archive."""
    score_archives(spark, folder, weights).write.mode("overwrite").parquet(f"{out_dir}/scores")
    return scores.evaluate(spark.read.parquet(f"{out_dir}/scores"), catalog, threshold)
