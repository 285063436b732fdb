"""Jobs over landed capture files, with broken files among good ones.  All capture lines are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowseq.operators import lstm, lstm_training, metrics
from flowseq.plans import cleaning, landed, model, stages
from flowseq.plans.isolation import run_isolated
from flowseq.sources.captures import FLOW_COLUMNS
from flowseq.sources.ledger import read_ledger

CATALOG = "label_name string, label_id int"


def capture(name, rows, seed, columns=FLOW_COLUMNS):
    """Lines of a capture file whose text columns repeat few values."""
    draw, path = random.Random(seed), f"/capture/landing/{name}.csv"
    lines = [(path, 1, ",".join(columns))]
    for i in range(rows):
        special = {"timestamp": f"3/3/2025 {1 + i // 60}:{i % 60:02}:00 AM", "label": "BENIGN" if i % 3 else "Scan", "src_ip": f"10.0.0.{i % 5}"}
        lines.append((path, i + 2, ",".join(special.get(c) or str(draw.randint(0, 50)) for c in columns)))
    return lines


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    good = capture("a.x", 80, 1) + capture("b", 70, 2)
    bad = [("/capture/landing/broken.csv", 2, "no,header"), ("/capture/landing/unlabelled.csv", 1, "src_ip,dst_ip")]
    bad += capture("narrow", 65, 3, ["timestamp", "src_ip", "label"]) + capture("empty", 0, 4) + [("/capture/landing/b.csv", 900, "cut,short")]
    path = str(tmp_path_factory.mktemp("landed"))
    for name, lines in (("good", good), ("all", good + bad)):
        spark.createDataFrame(lines, "path string, line_no long, text string").write.parquet(f"{path}/{name}")
    tensors = lstm_training.start_tensors(32, 4, 1, 3)
    rows = [(model.FLOW_MODEL, n, list(t.shape), t.ravel().tolist()) for n, t in tensors.items()]
    weights = spark.createDataFrame(rows, "model string, name string, shape array<int>, values array<float>")
    return spark.read.parquet(f"{path}/good"), spark.read.parquet(f"{path}/all"), weights, spark.createDataFrame([("BENIGN", 0), ("Scan", 1)], CATALOG)


def test_broken_files_are_reported_and_change_nothing(spark, tables, tmp_path):
    good, everything, _, catalog = tables
    found = {r["path"].split("/")[-1]: tuple(r)[1:] for r in landed.prepare(spark, everything, catalog, f"{tmp_path}/all", "1").collect()}
    assert found == {"a.x.csv": (None, 80, 0, 21, 0), "b.csv": (None, 70, 1, 11, 6), "broken.csv": ("load", 0, 0, 0, 0),
                     "unlabelled.csv": ("load", 0, 0, 0, 0), "narrow.csv": ("features", 65, 0, 0, 0), "empty.csv": ("features", 0, 0, 0, 0)}
    reasons = {r["source"]: r["reason"] for r in spark.read.parquet(f"{tmp_path}/all/files").collect()}
    assert reasons == {"a.x": None, "b": None, "broken": "no header line", "unlabelled": "no label column",
                       "narrow": "fewer than 32 feature columns", "empty": "no rows"}
    landed.prepare(spark, good, catalog, f"{tmp_path}/good", "1")
    windows = [sorted(map(str, stages.read_datasets(spark, f"{tmp_path}/{n}/dataset/datasets").collect())) for n in ("all", "good")]
    assert windows[0] == windows[1] and len(windows[0]) >= 32
    stored = {(r["stage"], r["path"]) for r in read_ledger(spark, f"{tmp_path}/all/ledger").collect()}
    assert ("sequences", "/capture/landing/a.x.csv") in stored and ("features", "/capture/landing/narrow.csv") not in stored


def test_alerts_and_attackers_add_up(spark, tables, tmp_path):
    _, everything, weights, catalog = tables
    done, paths = landed.score(spark, everything, weights, catalog, str(tmp_path))
    shares = spark.read.parquet(paths["shares"]).collect()
    assert {r["source"] for r in shares} == {"a.x", "b"} and sum(r["windows"] for r in shares) == 32
    predictions = {(r["source"], r["window_id"]): r["pred"] for r in spark.read.parquet(paths["predictions"]).collect()}
    expected = {}
    # Minutes rise with the lines, so a flow's place in time is its line.
    for (source, window), pred in predictions.items():
        counts = expected.setdefault(f"10.0.0.{(window + 59) % 5}", [0, 0, set()])
        counts[0] += 1
        if pred:
            counts[1] += 1
            counts[2].add(source)
    found = {r["src_ip"]: r for r in landed.attack_sources(spark, done, paths["predictions"], str(tmp_path)).collect()}
    assert {ip: (r["flows"], r["attacks"], r["captures"]) for ip, r in found.items()} == {ip: (n, a, len(s)) for ip, (n, a, s) in expected.items()}
    assert spark.read.parquet(f"{tmp_path}/attacks").count() == sum(a for _, a, _ in expected.values())
    with pytest.raises(lstm.MissingWeightsError):
        landed.score(spark, everything, weights.limit(0), catalog, f"{tmp_path}/none")


def test_a_file_that_breaks_cleaning_leaves_the_others(spark, tables, tmp_path):
    good, _, _, catalog = tables
    rows = landed.captures.parse_captures(good, f"{tmp_path}/loaded").rows
    poisoned = rows.withColumn("flow_duration", F.when(F.col("source") == "b", F.raise_error(F.lit("unreadable block")).cast("long")).otherwise(F.col("flow_duration")))
    headers = good.where("line_no = 1").select("path", F.col("text").alias("header"))
    result = cleaning.run_cleaning(spark, poisoned, headers, catalog, f"{tmp_path}/ledger", f"{tmp_path}/out", landed.LANDING_FOLDER)
    found = {r["source"]: (r["status"], r["reason"]) for r in result.status.collect()}
    assert found["a.x"] == ("cleaned", None) and found["b"][0] == "failed" and "unreadable block" in found["b"][1]
    assert [r["path"] for r in read_ledger(spark, f"{tmp_path}/ledger").collect()] == ["/capture/landing/a.x.csv"]
    assert {r["source"] for r in result.rows.select("source").distinct().collect()} == {"a.x"}
    again = cleaning.run_cleaning(spark, rows, headers, catalog, f"{tmp_path}/ledger", f"{tmp_path}/out", landed.LANDING_FOLDER)
    assert again.rows.count() == 150


def test_isolation_gives_up_when_everything_fails():
    def broken(names):
        raise OSError("storage is gone")

    with pytest.raises(OSError):
        run_isolated([str(i) for i in range(50)], broken, most_failed=5)
    assert run_isolated([], broken) == {}


def test_nothing_pending_gives_no_rows(spark, tables, tmp_path):
    good, _, _, catalog = tables
    rows = landed.captures.parse_captures(good, f"{tmp_path}/loaded").rows
    headers = good.where("line_no = 1").select("path", F.col("text").alias("header"))
    (headers.selectExpr("'cleaning' as stage", "path", "current_timestamp() as processed_at").write.parquet(f"{tmp_path}/ledger"))
    result = cleaning.run_cleaning(spark, rows, headers, catalog, f"{tmp_path}/ledger", f"{tmp_path}/out", landed.LANDING_FOLDER)
    assert result.rows.count() == 0 and {r["status"] for r in result.status.collect()} == {"skipped"}
    features = stages.run_features(spark, result.rows, result.status.select("source", "path"), f"{tmp_path}/new", f"{tmp_path}/features")
    assert features.rows.count() == 0 and features.status.count() == 0


def test_archives_give_the_logits_of_their_windows(spark, tables, tmp_path):
    _, _, weights, catalog = tables
    draw = np.random.default_rng(3)
    contents = {"one.a": draw.normal(size=(7, 5, 32)).astype(np.float32), "two": draw.normal(size=(1, 9, 32)).astype(np.float32)}
    for name, x in contents.items():
        np.savez(tmp_path / f"{name}.npz", features=x, labels=np.stack([np.arange(len(x)) % 4, np.arange(len(x)) + 10], axis=1))
    found = {(r["source"], r["window_id"]): r for r in model.score_archives(spark, str(tmp_path), weights).collect()}
    tensors = lstm.load_weights(weights, model.FLOW_MODEL)
    assert len(found) == 8 and found["one.a", 13]["label"] == -1 and found["one.a", 12]["label"] == 2
    for name, x in contents.items():
        assert np.allclose([found[name, 10 + i]["logits"] for i in range(len(x))], lstm.lstm_forward(x, tensors))
    evaluated = model.evaluate_archives(spark, str(tmp_path), weights, catalog, f"{tmp_path}/out").collect()
    assert {r["source"]: r["windows"] for r in evaluated} == {"one.a": 6, "two": 1}
    np.savez(tmp_path / "bad.npz", features=np.array([{"a": 1}], dtype=object), labels=np.zeros((1, 2)))
    with pytest.raises(Exception, match="allow_pickle"):
        model.score_archives(spark, str(tmp_path), weights).collect()


def test_binned_auc_of_a_rare_class_with_small_scores(spark):
    draw = random.Random(6)
    rows = []
    for i in range(4000):
        rare = i % 100 == 0
        small = draw.uniform(0.0004, 0.001) if rare else draw.uniform(0.0, 0.0005) * draw.choice([0, 1])
        rows.append(("a", i, 1 if rare else 0, [1 - small, small]))
    probs = spark.createDataFrame(rows, "source string, window_id long, label int, probs array<double>")
    exact, binned = (metrics.roc_auc_ovr(probs, bins=b).first()["auc"] for b in (None, 200))
    assert abs(exact - binned) < 0.005 and exact > 0.9
