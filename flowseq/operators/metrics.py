"""Evaluation of scored windows: probabilities, predictions, shares, the
confusion matrix, classification report, F1, ROC AUC and focal loss.

Inputs are tables with ``source``, ``window_id``, ``label`` (true class id,
-1 when unknown) and ``logits`` (raw class scores, index = class id).  Per-row
work is array expressions on the JVM; everything else aggregates first (the
confusion matrix has at most sources x classes^2 rows) and then works on that
small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowseq.functions.arrays import argmax, softmax, topk
from flowseq.operators.ordering import dense_position, running_sum

UNKNOWN_ID = -1


def with_probs(scores: DataFrame, logits: str = "logits") -> DataFrame:
    return scores.withColumn("probs", softmax(logits))


def with_pred(scores: DataFrame, logits: str = "logits") -> DataFrame:
    """Add ``pred``: the index of the largest score, ties to the lowest."""
    return scores.withColumn("pred", argmax(logits))


def with_topk(scores: DataFrame, k: int = 3, probs: str = "probs") -> DataFrame:
    return scores.withColumn("topk", topk(probs, k))


def class_shares(preds: DataFrame, threshold: float = 0.3, by: str = "source", cls: str = "pred",
                 count_name: str = "windows") -> DataFrame:
    """Per source and class: count, share of the source, and alert when the
    share is strictly above ``threshold`` (the benign class included)."""
    counts = preds.groupBy(by, cls).agg(F.count(F.lit(1)).alias(count_name))
    totals = counts.groupBy(by).agg(F.sum(count_name).alias("_fs_total"))
    return (counts.join(totals, by)
            .withColumn("share", F.col(count_name) / F.col("_fs_total"))
            .withColumn("alert", F.col("share") > F.lit(threshold))
            .drop("_fs_total"))


def confusion_matrix(preds: DataFrame, by=("source",)) -> DataFrame:
    """Window counts per group, true label and predicted class."""
    return preds.groupBy(*by, "label", "pred").agg(F.count(F.lit(1)).alias("windows"))


def class_counts(confusion: DataFrame, by: list[str]) -> DataFrame:
    """Per group and class id: tp, support (true count) and predicted count,
    over the union of true and predicted classes."""
    true = confusion.groupBy(*by, F.col("label").alias("cls")).agg(
        F.sum("windows").alias("support"),
        F.sum(F.when(F.col("label") == F.col("pred"), F.col("windows")).otherwise(0)).alias("tp"))
    predicted = confusion.groupBy(*by, F.col("pred").alias("cls")).agg(F.sum("windows").alias("predicted"))
    return (true.join(predicted, [*by, "cls"], "full")
            .select(*by, "cls", F.coalesce("tp", F.lit(0)).alias("tp"),
                    F.coalesce("support", F.lit(0)).alias("support"),
                    F.coalesce("predicted", F.lit(0)).alias("predicted")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def per_class_scores(counts: DataFrame, by: list[str]) -> DataFrame:
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    return counts.select(*by, "cls", "tp", "support", "predicted",
                         p.alias("precision"), r.alias("recall"), _f1(p, r).alias("f1"))


def classification_report(preds: DataFrame, by=("source",)) -> DataFrame:
    """Precision, recall, F1 and support per true class seen in each group,
    then 'micro avg' (or 'accuracy' when every prediction is a listed
    class), 'macro avg' and 'weighted avg' rows.  Unknown labels are left out.
    0/0 counts as 0.
    """
    by = list(by)
    known = preds.where(F.col("label") != UNKNOWN_ID)
    counts = class_counts(confusion_matrix(known, by), by)
    scored = per_class_scores(counts, by)
    listed = scored.where(F.col("support") > 0)
    class_rows = listed.select(*by, F.col("cls").cast("string").alias("row"), "precision", "recall", "f1",
                               F.col("support").cast("long").alias("support"))
    totals = scored.groupBy(*by).agg(
        F.sum(F.when(F.col("support") > 0, F.col("tp"))).alias("tp"),
        F.sum(F.when(F.col("support") > 0, F.col("predicted"))).alias("pred_listed"),
        F.sum("predicted").alias("pred_all"),
        F.sum("support").alias("support"),
        F.avg(F.when(F.col("support") > 0, F.col("precision"))).alias("macro_p"),
        F.avg(F.when(F.col("support") > 0, F.col("recall"))).alias("macro_r"),
        F.avg(F.when(F.col("support") > 0, F.col("f1"))).alias("macro_f1"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("w_p"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("w_r"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("w_f1"),
    ).where(F.col("support") > 0)
    mp = _ratio(F.col("tp"), F.col("pred_listed"))
    mr = _ratio(F.col("tp"), F.col("support"))
    micro = totals.select(
        *by, F.when(F.col("pred_listed") == F.col("pred_all"), F.lit("accuracy")).otherwise(F.lit("micro avg")).alias("row"),
        mp.alias("precision"), mr.alias("recall"), _f1(mp, mr).alias("f1"), F.col("support").cast("long").alias("support"))
    macro = totals.select(*by, F.lit("macro avg").alias("row"), F.col("macro_p").alias("precision"),
                          F.col("macro_r").alias("recall"), F.col("macro_f1").alias("f1"),
                          F.col("support").cast("long").alias("support"))
    weighted = totals.select(*by, F.lit("weighted avg").alias("row"), F.col("w_p").alias("precision"),
                             F.col("w_r").alias("recall"), F.col("w_f1").alias("f1"),
                             F.col("support").cast("long").alias("support"))
    return class_rows.unionByName(micro).unionByName(macro).unionByName(weighted)


def overall_f1(preds: DataFrame) -> DataFrame:
    """One row over all windows with a known label: count, support-weighted
    F1, macro F1 (classes with support or predictions) and accuracy."""
    known = preds.where(F.col("label") >= 0).withColumn("_fs_all", F.lit(1))
    scored = per_class_scores(class_counts(confusion_matrix(known, ["_fs_all"]), ["_fs_all"]), ["_fs_all"])
    return scored.groupBy("_fs_all").agg(
        F.sum("support").alias("windows"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
        F.avg("f1").alias("macro_f1"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
    ).select(F.col("windows").cast("long"), "weighted_f1", "macro_f1", "accuracy")


def _one_vs_rest(probs: DataFrame, by: list[str]) -> DataFrame:
    """Explode each known-label window into (class seen, score, positive)."""
    known = probs.where(F.col("label") != UNKNOWN_ID)
    seen = known.groupBy(*by, F.col("label").alias("cls")).agg(F.count(F.lit(1)).alias("n_pos"))
    exploded = known.select(*by, "label", F.posexplode("probs").alias("cls", "score"))
    return exploded.join(seen.select(*by, "cls"), [*by, "cls"], "left_semi"), seen


def roc_auc_ovr(probs: DataFrame, by=("source",), bins: int | None = None) -> DataFrame:
    """Mean one-vs-rest ROC AUC over the true classes seen per group.

    For class c, AUC_c is the chance that a window of class c scores higher on
    ``probs[c]`` than a window of another class, ties counting one half.
    Exact by default.  With ``bins``, the scores between two of that many quantiles
    of the other classes' scores count as tied, which leaves about ``2 * bins`` rows
    per class and an error of at most ``0.5 / bins``, however small a class's scores.
    Null when fewer than two classes are seen.
    """
    by = list(by)
    pairs, seen = _one_vs_rest(probs, by)
    score = F.col("score")
    if bins:
        shares = F.array(*[F.lit(i / bins) for i in range(1, bins)])
        edges = (pairs.where(F.col("label") != F.col("cls")).groupBy(*by, "cls")
                 .agg(F.array_distinct(F.percentile_approx("score", shares, F.lit(100 * bins))).alias("edges")))
        pairs = pairs.join(edges, [*by, "cls"], "left")
        # An edge is a score that occurs and keeps a place of its own, so frequent equal scores stay exact.
        below = F.size(F.filter("edges", lambda e: e < score))
        score = 2 * F.coalesce(below, F.lit(0)) + F.coalesce(F.array_contains("edges", score), F.lit(False)).cast("int")
    tallies = (pairs.groupBy(*by, "cls", score.alias("s"))
               .agg(F.count_if(F.col("label") == F.col("cls")).alias("pos"),
                    F.count_if(F.col("label") != F.col("cls")).alias("neg")))
    if bins:
        below = Window.partitionBy(*by, "cls").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
        tallies = tallies.withColumn("before_neg", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    else:
        tallies = running_sum(tallies, [*by, "cls"], ["s"], ["neg"])
    per_class = tallies.groupBy(*by, "cls").agg(
        F.sum(F.col("pos") * (F.col("before_neg") + F.col("neg") / 2.0)).alias("wins"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    per_class = per_class.withColumn("auc_c", F.when((F.col("P") > 0) & (F.col("N") > 0),
                                                     F.col("wins") / (F.col("P") * F.col("N"))))
    classes = seen.groupBy(*by).agg(F.count(F.lit(1)).alias("classes_seen"))
    mean = per_class.groupBy(*by).agg(F.avg("auc_c").alias("auc"))
    return (classes.join(mean, by, "left")
            .select(*by, F.col("classes_seen").cast("long"),
                    F.when(F.col("classes_seen") >= 2, F.col("auc")).alias("auc")))


def class_weights(labels: DataFrame, label: str = "label", max_id: Column | None = None) -> DataFrame:
    """Balanced class weights n / (k * n_c) for class ids 0..max label; absent
    ids get weight 0.  Negative labels (unknown) are ignored."""
    known = labels.where(F.col(label) >= 0)
    counts = known.groupBy(F.col(label).cast("int").alias("class_id")).agg(F.count(F.lit(1)).alias("windows"))
    summary = counts.agg(F.sum("windows").alias("n"), F.count(F.lit(1)).alias("k"),
                         F.max("class_id").alias("top"))
    ids = summary.select("n", "k", F.explode(F.sequence(F.lit(0), F.col("top"))).alias("class_id"))
    return (ids.join(counts, "class_id", "left")
            .select(F.col("class_id").cast("int"), F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
                    F.when(F.col("windows") > 0, F.col("n") / (F.col("k") * F.col("windows")))
                    .otherwise(F.lit(0.0)).alias("weight")))


def focal_terms(scores: DataFrame, weights: DataFrame, gamma: float = 2.0, logits: str = "logits") -> DataFrame:
    """Per known-label window: ``-alpha[y] (1 - p_y)^gamma ln p_y`` with
    p = softmax(logits), computed in log space."""
    known = scores.where(F.col("label") != UNKNOWN_ID)
    lg = F.col(logits)
    top = F.array_max(lg)
    log_total = F.log(F.aggregate(F.transform(lg, lambda x: F.exp(x - top)), F.lit(0.0), lambda a, x: a + x))
    log_p = F.get(lg, F.col("label")) - top - log_total
    alpha = F.broadcast(weights.select(F.col("class_id").alias("label"), F.col("weight").alias("alpha")))
    return (known.withColumn("_fs_logp", log_p).join(alpha, "label", "left")
            .withColumn("loss", -F.col("alpha") * F.pow(1 - F.exp("_fs_logp"), F.lit(gamma)) * F.col("_fs_logp")))


def focal_loss(scores: DataFrame, gamma: float = 2.0) -> DataFrame:
    """Mean class-weighted focal loss over the windows with a known label;
    class weights are balanced weights of those same windows."""
    known = scores.where(F.col("label") != UNKNOWN_ID)
    terms = focal_terms(known, class_weights(known), gamma)
    return terms.agg(F.count(F.lit(1)).alias("windows"), F.avg("loss").alias("focal_loss"))


def epoch_focal_loss(scores: DataFrame, batch_size: int = 2048, gamma: float = 2.0) -> DataFrame:
    """The epoch loss as training reports it: windows ordered by
    ``(source, window_id)``, cut into consecutive batches, and the plain mean
    of the batch means."""
    known = scores.where(F.col("label") != UNKNOWN_ID)
    terms = focal_terms(known, class_weights(known), gamma).select("source", "window_id", "loss")
    numbered = dense_position(terms, [], ["source", "window_id"], out="t")
    batches = numbered.groupBy((F.col("t") / batch_size).cast("long").alias("batch")).agg(
        F.avg("loss").alias("mean_loss"), F.count(F.lit(1)).alias("n"))
    return batches.agg(F.sum("n").cast("long").alias("windows"), F.count(F.lit(1)).alias("batches"),
                       F.avg("mean_loss").alias("epoch_loss"))


def class_diversity(preds: DataFrame, by=("source",), threshold: int = 2) -> DataFrame:
    """Distinct true classes and predicted classes per group and whether each
    reaches ``threshold``."""
    return (preds.groupBy(*by).agg(F.count_distinct("label").alias("true_classes"),
                                   F.count_distinct("pred").alias("pred_classes"))
            .withColumn("truth_ok", F.col("true_classes") >= threshold)
            .withColumn("pred_ok", F.col("pred_classes") >= threshold))
