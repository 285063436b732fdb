"""Packet records: the IPv4 filter, three-number features and a linear
scorer.  Every function here is a stateless projection or filter, so it
works unchanged on a batch DataFrame and on a streaming one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowseq.functions.arrays import ipv4_to_long


def ip_filter(packets: DataFrame) -> DataFrame:
    """Packets with an IPv4 layer; IPv6 and non-IP frames are dropped."""
    return packets.where(F.col("ip_version") == 4)


def packet_features(packets: DataFrame, out: str = "features") -> DataFrame:
    """``[source address, destination address, protocol]`` as longs for IPv4
    packets (``w.x.y.z`` as a 32-bit number); ``[0, 0, 0]`` otherwise."""
    v4 = F.array(ipv4_to_long("src_ip"), ipv4_to_long("dst_ip"), F.col("protocol").cast("long"))
    zero = F.array(F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"))
    return packets.withColumn(out, F.when(F.col("ip_version") == 4, v4).otherwise(zero))


def linear_scores(features: F.Column, weight: list[list[float]], bias: list[float]) -> F.Column:
    """``W x + b`` as a native expression; the scorer's few numbers become
    literals of the plan, so they are loaded once per query."""
    x = [features[i].cast("double") for i in range(len(weight[0]))]
    rows = []
    for w_row, b in zip(weight, bias):
        acc = F.lit(float(b))
        for w, xi in zip(w_row, x):
            acc = acc + F.lit(float(w)) * xi
        rows.append(acc)
    return F.array(*rows)


def classify_packets(packets: DataFrame, weight: list[list[float]], bias: list[float]) -> DataFrame:
    """IPv4 packets with ``pred``, the index of the larger logit (ties to 0)."""
    feats = packet_features(ip_filter(packets), "_fs_x")
    logits = linear_scores(F.col("_fs_x"), weight, bias)
    return feats.withColumn("pred", (F.array_position(logits, F.array_max(logits)) - 1).cast("int")).drop("_fs_x")
