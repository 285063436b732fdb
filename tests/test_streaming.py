"""Streaming jobs end where the batch computation does, also after a restart."""

import os
import tempfile

from pyspark.sql import functions as F

import pytest

from flowseq.operators import packets
from flowseq.plans import cleaning, packets as packet_plans
from flowseq.plans.cleaning import run_cleaning
from flowseq.sources.tables import FLOW_RECORDS, LABEL_CATALOG, SOURCE_FILES, read_table
from flowseq.streaming import queries


def test_packet_rate_matches_batch_and_survives_restart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="flowseq-stream-test-")
    out, ckpt = f"{work}/out", f"{work}/checkpoint"
    stream = queries.file_stream(spark, folder, "packet_log.parquet")
    queries.run_to_end(queries.start_packet_rate(stream, out, ckpt))
    first = queries.latest_values(spark, out, ["window_start"], ["window_end", "packets"])
    batches_before = spark.read.parquet(out).select("batch_id").distinct().count()
    queries.run_to_end(queries.start_packet_rate(queries.file_stream(spark, folder, "packet_log.parquet"), out, ckpt))
    assert spark.read.parquet(out).select("batch_id").distinct().count() == batches_before
    batch = (spark.read.parquet(f"{folder}/packet_log.parquet")
             .groupBy(F.window("ts", "1 second").alias("w")).count()
             .select(F.col("w.start").alias("window_start"), F.col("count").alias("packets")))
    got = sorted((r["window_start"], r["packets"]) for r in first.collect())
    want = sorted((r["window_start"], r["packets"]) for r in batch.collect())
    assert got == want


def test_stream_classifier_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="flowseq-stream-test-")
    weight, bias = [[1.0, -1.0, 0.0], [0.0, 0.0, 1.0]], [0.0, 0.0]
    stream = queries.file_stream(spark, folder, "packet_log.parquet")
    queries.run_to_end(queries.start_packet_classifier(stream, weight, bias, f"{work}/out", f"{work}/ckpt"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").select("packet_id", "pred").collect())
    batch = packets.classify_packets(spark.read.parquet(f"{folder}/packet_log.parquet"), weight, bias)
    want = sorted(tuple(r) for r in batch.select("packet_id", "pred").collect())
    assert got == want


def test_benign_log_equals_batch_and_survives_restart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="flowseq-stream-test-")
    table = spark.read.parquet(f"{folder}/packet_log.parquet")
    weight, bias = [[1.0, -1.0, 0.0], [0.0, 0.0, 1.0]], [0.0, 0.0]
    for part in (0, 1):
        table.where(F.col("packet_id") % 2 == part).write.mode("append").parquet(f"{work}/in")
        stream = queries.file_stream(spark, f"{work}/in", files_per_batch=1)
        queries.run_to_end(queries.start_benign_log(stream, weight, bias, f"{work}/out", f"{work}/ckpt"))
    batch = packets.classify_packets(table, weight, bias).where("pred = 0").select("src_ip", "dst_ip", "protocol", "ts")
    got = queries.read_benign_log(spark, f"{work}/out")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_streamed_cleaning_equals_one_batch_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="flowseq-stream-test-")
    files, flows, catalog = (read_table(spark, folder, t) for t in (SOURCE_FILES, FLOW_RECORDS, LABEL_CATALOG))
    paths = sorted(r["path"] for r in files.select("path").collect())
    middle = paths[len(paths) // 2]
    for landed in (files.where(F.col("path") < middle), files.where(F.col("path") >= middle)):
        landed.coalesce(1).write.mode("append").parquet(f"{work}/in")
        stream = queries.file_stream(spark, f"{work}/in", files_per_batch=1)
        queries.run_to_end(queries.start_cleaning(stream, flows, catalog, f"{work}/ledger", f"{work}/out", f"{work}/ckpt"))
    whole = run_cleaning(spark, flows, files, catalog, f"{work}/other-ledger", f"{work}/other")
    streamed = spark.read.parquet(f"{work}/out/cleaned")
    batch = spark.read.parquet(whole.cleaned).select(streamed.columns)
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


@pytest.fixture(scope="module")
def split_tables(spark, data_dir):
    """The small tables, each stored as a folder of three files."""
    folder = tempfile.mkdtemp(prefix="flowseq-split-tables-")
    for name in ("packet_log", "window_scores", "model_weights", "source_files", "flow_records", "label_catalog", "ingest_ledger"):
        read_table(spark, os.path.join(data_dir, "sf0.001"), name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", [
    packet_plans.benign_packet_log,
    packet_plans.live_packet_rate,
    packet_plans.stream_class_share_alert,
    packet_plans.stream_classify,
    cleaning.stream_clean_flows,
])
def test_streams_read_tables_of_several_files(spark, data_dir, split_tables, query):
    got, want = query(spark, split_tables), query(spark, os.path.join(data_dir, "sf0.001"))
    assert not want.isEmpty() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
