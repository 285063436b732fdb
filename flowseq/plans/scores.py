"""Reports over stored window scores (model output for test windows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowseq.functions.arrays import restrict
from flowseq.operators import labels, metrics
from flowseq.operators.windows import chunk_weights
from flowseq.sources.tables import LABEL_CATALOG, WINDOW_SCORES, read_table

ALERT_SHARE = 0.3
# Classes the restricted report keeps by default: benign and three attack families.
DEFAULT_VALID_CLASSES = (0, 2, 3, 12)


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WINDOW_SCORES)


def _preds(spark: SparkSession, root: str) -> DataFrame:
    return metrics.with_pred(_scores(spark, root))


def softmax_probs(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities of every scored window."""
    return metrics.with_probs(_scores(spark, root)).select("source", "window_id", "probs")


def restrict_classes(spark: SparkSession, root: str, valid=DEFAULT_VALID_CLASSES, mode: str = "softmax") -> DataFrame:
    """Probabilities limited to ``valid`` classes and renormalised."""
    if isinstance(valid, str) and valid.strip() == "None":
        valid = None
    probs = metrics.with_probs(_scores(spark, root))
    return probs.select("source", "window_id", restrict("probs", list(valid) if valid else None, mode).alias("restricted"))


def topk_classes(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k most probable classes of each window."""
    probs = metrics.with_probs(_scores(spark, root))
    return metrics.with_topk(probs, k).select("source", "window_id", "topk")


def predict_class(spark: SparkSession, root: str) -> DataFrame:
    """Each window's predicted class and its name."""
    preds = _preds(spark, root).select("source", "window_id", "pred")
    return labels.decode_labels(preds, read_table(spark, root, LABEL_CATALOG), id_col="pred", out="pred_name")


def class_share_alert(spark: SparkSession, root: str, threshold: float = ALERT_SHARE) -> DataFrame:
    """Share of each source's windows per predicted class, with alerts."""
    return metrics.class_shares(_preds(spark, root), threshold).select("source", "pred", "windows", "share", "alert")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Windows per source, true class and predicted class."""
    return metrics.confusion_matrix(_preds(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-source precision, recall, F1 and support with averages."""
    return metrics.classification_report(_preds(spark, root))


def weighted_f1(spark: SparkSession, root: str) -> DataFrame:
    """Support-weighted F1 over all windows: the model-selection figure."""
    return metrics.overall_f1(_preds(spark, root))


def roc_auc_ovr(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean one-vs-rest ROC AUC per source."""
    return metrics.roc_auc_ovr(metrics.with_probs(_scores(spark, root)))


def approx_roc_auc(spark: SparkSession, root: str, bins: int = 200) -> DataFrame:
    """Mean one-vs-rest ROC AUC per source from probabilities binned by rank."""
    return metrics.roc_auc_ovr(metrics.with_probs(_scores(spark, root)), bins=bins)


def focal_loss(spark: SparkSession, root: str, gamma: float = 2.0) -> DataFrame:
    """Mean class-weighted focal loss of the scored windows."""
    return metrics.focal_loss(_scores(spark, root), gamma)


def epoch_focal_loss(spark: SparkSession, root: str, batch_size: int = 2048, gamma: float = 2.0) -> DataFrame:
    """Epoch loss as the mean of consecutive batch means."""
    return metrics.epoch_focal_loss(_scores(spark, root), batch_size, gamma)


def class_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Whether labels and predictions of each source cover two classes."""
    return metrics.class_diversity(_preds(spark, root)).select(
        "source", "true_classes", "pred_classes", "truth_ok", "pred_ok")


def evaluate(scores: DataFrame, catalog: DataFrame, threshold: float = ALERT_SHARE) -> DataFrame:
    """One row per source of scored windows: how many have a known label, accuracy, macro and weighted
    F1, mean one-vs-rest AUC and the names of alerting predicted classes."""
    scores = metrics.with_pred(metrics.with_probs(scores))
    report = metrics.classification_report(scores)
    summary = report.groupBy("source").agg(
        F.max(F.when(F.col("row").isin("accuracy", "micro avg"), F.col("support"))).alias("windows"),
        F.max(F.when(F.col("row") == "macro avg", F.col("f1"))).alias("macro_f1"),
        F.max(F.when(F.col("row") == "weighted avg", F.col("f1"))).alias("weighted_f1"))
    known = scores.where(F.col("label") != metrics.UNKNOWN_ID)
    accuracy = known.groupBy("source").agg((F.count_if(F.col("pred") == F.col("label")) / F.count(F.lit(1))).alias("accuracy"))
    auc = metrics.roc_auc_ovr(scores).select("source", "auc")
    shares = metrics.class_shares(scores, threshold).where("alert")
    named = labels.decode_labels(shares, catalog, id_col="pred", out="name")
    alerts = named.groupBy("source").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pred", "name"))), lambda s: s["name"]).alias("alerts"))
    sources = scores.select("source").distinct()
    return (sources.join(summary, "source", "left").join(accuracy, "source", "left")
            .join(auc, "source", "left").join(alerts, "source", "left")
            .select("source", F.coalesce("windows", F.lit(0)).cast("long").alias("windows"), "accuracy",
                    "macro_f1", "weighted_f1", "auc",
                    F.coalesce("alerts", F.array().cast("array<string>")).alias("alerts")))


def evaluate_window_scores(spark: SparkSession, root: str, threshold: float = ALERT_SHARE) -> DataFrame:
    """Evaluate the stored window scores of each source."""
    return evaluate(_scores(spark, root), read_table(spark, root, LABEL_CATALOG), threshold)


def chunked_class_share(spark: SparkSession, root: str, size: int = 15_000, overlap: float = 0.5,
                        threshold: float = ALERT_SHARE) -> DataFrame:
    """Predicted class shares weighted as the chunked batch scorer counts
    windows: a window counts once per full overlapping chunk holding it."""
    preds = _preds(spark, root)
    weighted = chunk_weights(preds, size, overlap)
    per_class = weighted.groupBy("source", "pred", "chunks").agg(F.sum("weight").cast("long").alias("weight"))
    named = labels.decode_labels(per_class, read_table(spark, root, LABEL_CATALOG), id_col="pred", out="class_name")
    share = F.col("weight") / (F.col("chunks") * F.lit(size))
    return named.where(F.col("weight") > 0).select(
        "source", "pred", "class_name", "weight", share.alias("share"), (share > threshold).alias("alert"))
