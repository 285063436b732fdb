"""Small hand-built inputs with known answers, one per rule."""

import math

import pytest
from pyspark.sql import functions as F

from flowseq.functions import arrays, columns, time
from flowseq.operators import metrics, ordering, scaling, splits, windows


def test_header_names():
    assert columns.normalize_name_py(" Flow Bytes/s") == "flow_bytes_s"
    assert columns.normalize_name_py("A  B.1") == "a__b_1"
    assert columns.normalize_name_py("\tLabel") == "label"


def test_header_names_in_spark(spark):
    df = spark.createDataFrame([(" Flow Bytes/s",), ("A  B.1",), ("\tLabel",)], "raw string")
    got = [r[0] for r in df.select(columns.normalize_name("raw")).collect()]
    assert got == ["flow_bytes_s", "a__b_1", "label"]


def test_day_first_times(spark):
    rows = [("14/02/2018 01:05:09 PM",), ("junk",), ("",), (None,), ("12/3/2025 12:00:00 AM",),
            ("7/3/2025 16:50",), ("31/2/2025 1:00:00 AM",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(time.epoch_seconds("t")).collect()]
    assert got[0] == 1518613509
    assert got[1:4] == [1514764800] * 3
    assert got[4] == 1741737600
    assert got[5:] == [1514764800, 1514764800]


def test_stem_keeps_inner_dots(spark):
    df = spark.createDataFrame([("/capture/raw/edge00003.2025-03-06.flows.csv",)], "p string")
    assert df.select(columns.file_stem("p")).first()[0] == "edge00003.2025-03-06.flows"


def test_median_ignores_infinity(spark):
    df = spark.createDataFrame([(1.0,), (float("inf"),), (3.0,), (None,)], "x double")
    got = df.select(F.median(columns.finite_or_null("x"))).first()[0]
    assert got == 2.0


def test_forward_fill_across_buckets(spark):
    # null, 1, null, 4 with two-row buckets: the fill must cross a bucket edge
    df = spark.createDataFrame([("s", 0, None), ("s", 1, 1.0), ("s", 2, None), ("s", 3, 4.0)],
                               "source string, pos long, v double")
    got = ordering.forward_fill(df, ["source"], "pos", ["v"], bucket_rows=2).orderBy("pos").collect()
    assert [r["v"] for r in got] == [None, 1.0, 1.0, 4.0]


def test_dense_position_with_ties_and_many_partitions(spark):
    rows = [("a", i % 7, i) for i in range(200)] + [("b", 0, 0)] * 3
    df = spark.createDataFrame(rows, "source string, t int, line int").repartition(5)
    out = ordering.dense_position(df, ["source"], ["t", "line"]).collect()
    by_source = {}
    for r in out:
        by_source.setdefault(r["source"], []).append(r)
    assert sorted(r["pos"] for r in by_source["a"]) == list(range(200))
    assert sorted(r["pos"] for r in by_source["b"]) == [0, 1, 2]
    ordered = sorted(by_source["a"], key=lambda r: r["pos"])
    assert [(r["t"], r["line"]) for r in ordered] == sorted((r["t"], r["line"]) for r in ordered)


def test_interpolation(spark):
    nan = float("nan")
    vals = [nan, 1.0, nan, nan, 4.0, nan]
    df = spark.createDataFrame([("s", i, [v, nan], 0) for i, v in enumerate(vals)],
                               "source string, pos long, features array<float>, label int")
    got = windows.interpolate_gaps(df, dims=2, bucket_rows=2).orderBy("pos").collect()
    assert [r["features"][0] for r in got] == [1.0, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert all(r["features"][1] is None for r in got)


def test_interpolation_of_a_long_source(spark):
    """Every frame grows from one end, as one that shrinks is read again for each row."""
    n, known = 100_000, F.col("pos").isin(10, 70_000)
    df = spark.range(n).select(F.lit("s").alias("source"), F.col("id").alias("pos")).withColumn(
        "features", F.array(F.when(known, F.col("pos")).otherwise(F.lit(float("nan"))).cast("float"))).withColumn("label", F.lit(0))
    filled = windows.interpolate_gaps(df, dims=1)
    assert "unboundedfollowing" not in filled._jdf.queryExecution().analyzed().toString().lower()
    wrong = F.abs(F.col("features")[0] - F.least(F.greatest("pos", F.lit(10)), F.lit(70_000))) > 0.01
    assert filled.count() == n and filled.where(wrong | F.col("features")[0].isNull()).isEmpty()


def test_sliding_windows_label_last_row(spark):
    labels = [0, 0, 1, 0, 2]
    df = spark.createDataFrame([("s", i, [float(i)], lab) for i, lab in enumerate(labels)],
                               "source string, pos long, features array<float>, label int")
    got = windows.sliding_sequences(df, length=3, bucket_rows=3).orderBy("window_id").collect()
    assert [(r["window_id"], [x[0] for x in r["sequence"]], r["label"]) for r in got] == [
        (0, [0.0, 1.0, 2.0], 1), (1, [1.0, 2.0, 3.0], 0), (2, [2.0, 3.0, 4.0], 2)]


def test_chunks(spark):
    df = spark.createDataFrame([("s", 40000)], "source string, windows long")
    got = windows.overlapping_chunks(df).orderBy("chunk").collect()
    assert [r["first_window"] for r in got] == [0, 7500, 15000, 22500]


def test_tail_split(spark):
    df = spark.createDataFrame([("s", i, i, 0) for i in range(11)], "source string, window_id long, ord long, label int")
    val = [r["ord"] for r in splits.tail_split(df).where("split = 'val'").collect()]
    assert sorted(val) == [9, 10]


def test_block_anchor_counts(spark):
    rows = [(0,)] * 199 + [(1,)] * 1966
    df = spark.createDataFrame(rows, "label int")
    got = {r["label"]: r["anchors"] for r in splits.block_plan(df).collect()}
    assert got == {0: 0, 1: 240}


def test_class_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (2,)], "label int")
    got = [round(r["weight"], 6) for r in metrics.class_weights(df).orderBy("class_id").collect()]
    assert got == [0.666667, 0.0, 2.0]


def test_share_alert(spark):
    rows = [("s", 0)] * 3 + [("s", 1)] * 3 + [("s", 2)] * 4
    df = spark.createDataFrame(rows, "source string, pred int")
    got = {r["pred"]: r["alert"] for r in metrics.class_shares(df, 0.3).collect()}
    assert got == {0: False, 1: False, 2: True}


def test_report_and_f1(spark):
    true, pred = [0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 1, 0]
    df = spark.createDataFrame([("s", t, p) for t, p in zip(true, pred)], "source string, label int, pred int")
    rep = {r["row"]: r for r in metrics.classification_report(df).collect()}
    assert [round(rep[c]["f1"], 6) for c in ("0", "1", "2")] == [0.666667, 0.8, 0.0]
    assert round(rep["macro avg"]["f1"], 6) == 0.488889
    assert round(rep["weighted avg"]["f1"], 6) == 0.6
    assert "accuracy" in rep


def test_auc_one_class_example(spark):
    # class 1 scored by probs[1]; windows of class 1 are positives
    scores, truth = [0.1, 0.4, 0.4, 0.8], [0, 0, 1, 1]
    df = spark.createDataFrame([("s", t, [1 - s, s]) for s, t in zip(scores, truth)],
                               "source string, label int, probs array<double>")
    got = metrics.roc_auc_ovr(df).first()
    assert got["classes_seen"] == 2
    assert math.isclose(got["auc"], 0.875)


def test_focal_loss_value(spark):
    df = spark.createDataFrame([("s", 0, 0, [0.0, 0.0])], "source string, window_id long, label int, logits array<double>")
    weights = spark.createDataFrame([(0, 2.0)], "class_id int, weight double")
    got = metrics.focal_terms(df, weights).first()["loss"]
    assert round(got, 6) == 0.346574


def test_restrict_classes(spark):
    df = spark.createDataFrame([([0.7, 0.2, 0.1],)], "p array<double>")
    soft = df.select(arrays.restrict("p", [0, 1], "softmax")).first()[0]
    plain = df.select(arrays.restrict("p", [0, 1], "plain")).first()[0]
    assert [round(x, 6) for x in soft] == [0.622459, 0.377541, 0.0]
    assert [round(x, 6) for x in plain] == [0.777778, 0.222222, 0.0]


def test_ipv4_numbers(spark):
    df = spark.createDataFrame([("10.0.0.1", "192.168.0.1"), ("2001:db8::1", None)], "a string, b string")
    got = df.select(arrays.ipv4_to_long("a"), arrays.ipv4_to_long("b")).collect()
    assert tuple(got[0]) == (167772161, 3232235521)
    assert tuple(got[1]) == (None, None)


def test_standard_scale_population_deviation(spark):
    df = spark.createDataFrame([("s", 0, [1.0, 5.0]), ("s", 1, [3.0, 5.0])], "source string, pos long, x array<double>")
    params = scaling.fit_standard(df)
    got = scaling.apply_standard(df, params).orderBy("pos").collect()
    assert [list(r["scaled"]) for r in got] == [[-1.0, 0.0], [1.0, 0.0]]


@pytest.mark.parametrize("n,expected", [(500, 500), (692_703, 100_000), (10_000_000, 200_000)])
def test_fit_sample_sizes(spark, n, expected):
    df = spark.createDataFrame([(n,)], "n long")
    assert df.select(scaling.sample_size(F.col("n"))).first()[0] == expected
