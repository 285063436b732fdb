"""Packet reports, in batch and as streaming jobs run to the end of their
input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowseq.operators import packets
from flowseq.session import new_work_dir
from flowseq.sources.tables import MODEL_WEIGHTS, PACKET_LOG, WINDOW_SCORES, read_table
from flowseq.streaming import queries

PACKET_MODEL = "packet_linear"
ALERT_SHARE = 0.3


def ip_filter(spark: SparkSession, root: str) -> DataFrame:
    """Packets that carry an IPv4 layer."""
    return packets.ip_filter(read_table(spark, root, PACKET_LOG))


def packet_features(spark: SparkSession, root: str) -> DataFrame:
    """Source address, destination address and protocol of each packet."""
    return packets.packet_features(read_table(spark, root, PACKET_LOG)).select("packet_id", "features")


def load_linear_scorer(weights: DataFrame, model: str = PACKET_MODEL) -> tuple[list[list[float]], list[float]]:
    """The stored linear scorer's weight rows and bias (a handful of numbers)."""
    rows = {r["name"]: r for r in weights.where(F.col("model") == model).select("name", "shape", "values").collect()}
    if "weight" not in rows or "bias" not in rows:
        raise ValueError(f"no stored weights for model {model!r}")
    n_out, n_in = (int(s) for s in rows["weight"]["shape"])
    flat = [float(v) for v in rows["weight"]["values"]]
    weight = [flat[i * n_in:(i + 1) * n_in] for i in range(n_out)]
    bias = [float(v) for v in rows["bias"]["values"]]
    return weight, bias


def stream_classify(spark: SparkSession, root: str) -> DataFrame:
    """Classify IPv4 packets as they stream in, then return every scored row."""
    weight, bias = load_linear_scorer(read_table(spark, root, MODEL_WEIGHTS))
    work = new_work_dir(spark, "packet-classify")
    stream = queries.table_stream(spark, root, PACKET_LOG)
    queries.run_to_end(queries.start_packet_classifier(stream, weight, bias, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select("packet_id", "ts", "pred")


def benign_packet_log(spark: SparkSession, root: str) -> DataFrame:
    """The packets that the live classifier considers benign, from the CSV log it keeps."""
    weight, bias = load_linear_scorer(read_table(spark, root, MODEL_WEIGHTS))
    work = new_work_dir(spark, "benign-packets")
    stream = queries.table_stream(spark, root, PACKET_LOG)
    queries.run_to_end(queries.start_benign_log(stream, weight, bias, f"{work}/out", f"{work}/checkpoint"))
    return queries.read_benign_log(spark, f"{work}/out")


def live_packet_rate(spark: SparkSession, root: str) -> DataFrame:
    """Packets per second from the packet stream, with late rows counted."""
    work = new_work_dir(spark, "packet-rate")
    stream = queries.table_stream(spark, root, PACKET_LOG)
    queries.run_to_end(queries.start_packet_rate(stream, f"{work}/out", f"{work}/checkpoint"))
    return queries.latest_values(spark, f"{work}/out", ["window_start"], ["window_end", "packets"])


def stream_class_share_alert(spark: SparkSession, root: str, threshold: float = ALERT_SHARE) -> DataFrame:
    """Predicted class shares of scored windows kept up to date as they
    stream in; the final counts give the shares and alerts."""
    work = new_work_dir(spark, "class-share")
    stream = queries.table_stream(spark, root, WINDOW_SCORES)
    queries.run_to_end(queries.start_class_counts(stream, f"{work}/out", f"{work}/checkpoint"))
    counts = queries.latest_values(spark, f"{work}/out", ["source", "pred"], ["windows"])
    totals = counts.groupBy("source").agg(F.sum("windows").alias("_fs_total"))
    return (counts.join(totals, "source")
            .select("source", "pred", "windows", (F.col("windows") / F.col("_fs_total")).alias("share"))
            .withColumn("alert", F.col("share") > F.lit(threshold)))


