"""Shuffle files of jobs that store each step's result."""

import glob
import os
import time

from pyspark.sql import functions as F

from flowseq.llm import line_dedup
from flowseq.session import short_lived_shuffles


def shuffle_files(spark):
    local = os.path.dirname(os.path.dirname(spark.sparkContext._temp_dir))
    return set(glob.glob(f"{local}/blockmgr-*/*/shuffle_*.data"))


def left_over(spark, before):
    """Shuffle files that are still there after ten seconds; Spark removes them in the background."""
    end = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < end:
        time.sleep(0.1)
    return left


def test_each_step_frees_its_shuffle_files(spark, tmp_path):
    before = shuffle_files(spark)
    rows = spark.range(100).repartition(4, "id")
    rows.write.parquet(f"{tmp_path}/kept")
    assert left_over(spark, before)
    before = shuffle_files(spark)
    with short_lived_shuffles(spark):
        rows.withColumn("twice", F.col("id") * 2).repartition(4, "twice").write.parquet(f"{tmp_path}/freed")
    assert not left_over(spark, before)
    assert spark.read.parquet(f"{tmp_path}/freed").count() == 100


def test_line_comparison_leaves_no_shuffle_files(spark):
    texts = [(i, f"one two three four five six seven eight nine ten {i % 3}") for i in range(30)]
    before = shuffle_files(spark)
    line_dedup.kept_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert not left_over(spark, before)
