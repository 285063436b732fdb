"""The stage jobs keep every row and can be run again."""

import os

from pyspark.sql import functions as F

from flowseq.plans import cleaning, stages
from flowseq.session import new_work_dir
from flowseq.sources.tables import FLOW_RECORDS, INGEST_LEDGER, LABEL_CATALOG, SOURCE_FILES, read_table


def pending_rows(spark, folder):
    done = read_table(spark, folder, INGEST_LEDGER).filter("stage = 'cleaning'").select("path")
    files = read_table(spark, folder, SOURCE_FILES).join(done, "path", "left_anti").filter("path rlike '^/capture/raw/[^/]*[.]csv$'")
    sources = files.select(F.regexp_replace(F.regexp_replace("path", "^.*/", ""), "[.]csv$", "").alias("source"))
    return read_table(spark, folder, FLOW_RECORDS).join(sources, "source", "left_semi")


def test_clean_flows_keeps_every_row_with_dense_positions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    expected = {r["source"]: r["count"] for r in pending_rows(spark, folder).groupBy("source").count().collect()}
    cleaned = cleaning.clean_flows(spark, folder).groupBy("source").agg(F.count("pos").alias("n"), F.countDistinct("pos").alias("d"), F.max("pos").alias("high"))
    found = {r["source"]: (r["n"], r["d"], r["high"]) for r in cleaned.collect()}
    assert found == {s: (n, n, n - 1) for s, n in expected.items()}


def test_cleaning_again_keeps_ids_and_writes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    work = new_work_dir(spark, "clean-twice")
    flows, files, catalog = (read_table(spark, folder, t) for t in (FLOW_RECORDS, SOURCE_FILES, LABEL_CATALOG))
    half = files.filter(F.crc32("path") % 2 == 0)
    run = lambda listed: cleaning.run_cleaning(spark, flows, listed, catalog, f"{work}/ledger", work)
    names = lambda r: {x["label_name"]: x["label_id"] for x in spark.read.parquet(r.label_map).collect()}
    first = names(run(half))
    result = run(files)
    second, rows = names(result), spark.read.parquet(result.cleaned).count()
    assert first.items() <= second.items() and len(set(second.values())) == len(second)
    written = spark.read.parquet(result.cleaned).inputFiles()
    again = run(files)
    assert names(again) == second and spark.read.parquet(again.cleaned).inputFiles() == written
    assert {r["status"] for r in again.status.select("status").distinct().collect()} <= {"skipped", "failed"}
    whole = cleaning.run_cleaning(spark, flows, files, catalog, f"{work}/other/ledger", f"{work}/other")
    assert spark.read.parquet(whole.cleaned).count() == rows


def test_engineer_features_takes_the_cleaned_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    vectors = stages.engineer_features(spark, folder).groupBy("source").count().collect()
    expected = {r["source"]: r["count"] for r in pending_rows(spark, folder).groupBy("source").count().collect()}
    found = {r["source"]: r["count"] for r in vectors}
    assert found and found.items() <= expected.items()
