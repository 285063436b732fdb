"""Stored windows: adding captures and redoing all of them.  All capture rows are made up."""

import pytest
from pyspark.sql import functions as F

from flowseq.operators import windows
from flowseq.plans import landed, stages, store
from flowseq.sources.ledger import read_ledger
from tests.test_landed import CATALOG, capture

ROWS = {"a.x": 72, "b": 65, "c": 30, "d": 61}


@pytest.fixture(scope="module")
def vectors(spark, tmp_path_factory):
    rows = [(s, i, [float(i), float(len(s))], i // 8 % 3) for s, n in ROWS.items() for i in range(n)]
    path = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows, "source string, pos long, features array<float>, label int").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def paths_of(spark, names):
    return spark.createDataFrame([(n, f"/capture/raw/{n}.csv") for n in names], "source string, path string")


def dataset(spark, folder, stamp):
    rows = stages.read_datasets(spark, f"{folder}/datasets").where(F.col("dataset_id") == stamp).drop("dataset_id")
    return sorted(map(str, rows.collect()))


def test_two_partial_runs_equal_one_full_run(spark, vectors, tmp_path):
    parts, whole = f"{tmp_path}/parts", f"{tmp_path}/whole"
    store.extend(spark, vectors, paths_of(spark, ["b", "c"]), f"{parts}/ledger", parts, "1")
    first = dataset(spark, parts, "1")
    found = {r["source"]: r for r in store.extend(spark, vectors, paths_of(spark, ROWS), f"{parts}/ledger", parts, "2").collect()}
    # 13 + 6 + 0 + 2 windows, so the last 4 are validation.
    assert {s: (r["added"], r["windows"], r["first_ord"], r["val_windows"]) for s, r in found.items()} == {
        "a.x": (True, 13, 0, 0), "b": (False, 6, 13, 2), "c": (False, 0, None, 0), "d": (True, 2, 19, 2)}
    store.extend(spark, vectors, paths_of(spark, ROWS), f"{whole}/ledger", whole, "2")
    assert dataset(spark, parts, "2") == dataset(spark, whole, "2") and dataset(spark, parts, "1") == first and len(first) == 6

    def written():
        return sorted((str(p), p.stat().st_mtime_ns) for p in (tmp_path / "parts").rglob("*"))

    before = written()
    again = store.extend(spark, vectors, paths_of(spark, ROWS), f"{parts}/ledger", parts, "3").collect()
    assert not any(r["added"] for r in again) and written() == before


def test_a_run_stopped_before_its_dataset_is_made_up_for(spark, vectors, tmp_path):
    store.store_windows(spark, vectors, paths_of(spark, ["b"]), f"{tmp_path}/ledger", str(tmp_path))
    report = store.extend(spark, vectors, paths_of(spark, ["b"]), f"{tmp_path}/ledger", str(tmp_path), "1").collect()
    assert [r["added"] for r in report] == [False] and len(dataset(spark, tmp_path, "1")) == 6


def test_a_failing_source_is_reported_and_left_out(spark, vectors, tmp_path):
    broken = vectors.withColumn("features", F.when(F.col("source") == "d", F.raise_error(F.lit("unreadable block")).cast("array<float>")).otherwise(F.col("features")))
    # The vectors' width is taken from all rows of a run, so a broken source fails it as a whole at first.
    found = {r["source"]: r for r in store.extend(spark, broken, paths_of(spark, ROWS), f"{tmp_path}/ledger", str(tmp_path), "1").collect()}
    assert "unreadable block" in found["d"]["reason"] and not found["d"]["added"] and found["b"]["first_ord"] == 13
    assert "/capture/raw/d.csv" not in {r["path"] for r in read_ledger(spark, f"{tmp_path}/ledger").collect()}


def test_a_stopped_refresh_goes_on_and_equals_a_fresh_one(spark, tmp_path, monkeypatch):
    lines = capture("a.x", 80, 1) + capture("b", 62, 2) + capture("empty", 0, 3) + capture("narrow", 61, 4, ["timestamp", "src_ip", "label"])
    lines = spark.createDataFrame(lines, "path string, line_no long, text string")
    flows = landed.captures.parse_captures(lines, f"{tmp_path}/loaded").rows
    files = lines.where("line_no = 1").select("path", F.col("text").alias("header"))
    catalog = spark.createDataFrame([("BENIGN", 4)], CATALOG)
    folder = landed.LANDING_FOLDER
    old = spark.createDataFrame([("cleaning", f"{folder}/a.x.csv"), ("cleaning", f"{folder}/a.x.csv"), ("features", f"{folder}//b.csv"),
                                 ("cleaning", f"{folder}/gone.csv"), ("training", "/capture/datasets/1")], "stage string, path string")
    old = old.withColumn("processed_at", F.current_timestamp())
    run = lambda name, place: store.refresh(spark, flows, files, catalog, old, f"{tmp_path}/{place}", name, folder).collect()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(store, "store_windows", stop)
        with pytest.raises(KeyboardInterrupt):
            run("new", "stopped")
    assert store.current_folder(spark, f"{tmp_path}/stopped") is None
    resumed, fresh = run("new", "stopped"), run("new", "fresh")
    found = {r["source"]: tuple(r)[2:6] for r in resumed}
    assert found == {"a.x": (2, 80, 80, 21), "b": (0, 62, 62, 3), "empty": (0, 0, 0, 0), "narrow": (0, 61, 0, 0)}
    assert sorted(map(str, resumed)) == sorted(map(str, fresh)) == sorted(map(str, run("new", "stopped")))
    current = store.current_folder(spark, f"{tmp_path}/stopped")
    assert current == f"{tmp_path}/stopped/new"
    for table in ("clean/cleaned", "clean/label_map", "features/vectors", "sequences"):
        assert sorted(map(str, spark.read.parquet(f"{current}/{table}").collect())) == sorted(
            map(str, spark.read.parquet(f"{tmp_path}/fresh/new/{table}").collect())), table
    recorded = sorted((r["stage"], r["path"].split("/")[-1]) for r in read_ledger(spark, f"{current}/ledger").collect())
    assert recorded == [("cleaning", "a.x.csv"), ("cleaning", "b.csv"), ("cleaning", "empty.csv"), ("cleaning", "narrow.csv"),
                        ("features", "a.x.csv"), ("features", "b.csv"), ("sequences", "a.x.csv"), ("sequences", "b.csv"), ("training", "1")]


def test_stored_windows_take_little_more_than_their_rows(spark, tmp_path):
    sizes = {"a": 700, "b": 315, "c": 59}
    rows = spark.createDataFrame([(s, i, [float(i), float(n)], i // 90 % 3) for s, n in sizes.items() for i in range(n)],
                                 "source string, pos long, features array<float>, label int")
    stages.run_dataset(spark, rows, f"{tmp_path}/ledger", str(tmp_path), "1")
    found = stages.read_datasets(spark, f"{tmp_path}/datasets")
    for table, most in (("sequences", 2 * sum(sizes.values())), ("datasets", 2 * found.count())):
        assert spark.read.parquet(f"{tmp_path}/{table}").agg(F.sum(F.size("features"))).first()[0] < most, table
    whole = windows.sliding_sequences(rows)
    columns = ["source", "window_id", "label", "sequence"]
    chosen = found.where("origin <> 'block'").select(columns)
    assert sorted(map(str, chosen.collect())) == sorted(map(str, whole.select(columns).collect()))
    start, end = F.col("sequence")[0][0], F.col("sequence")[59][0]
    assert found.where((start != F.col("window_id")) | (end != F.col("window_id") + 59) | (F.size("sequence") != 60)).isEmpty()
    for split in found.groupBy("split").agg(F.count("ord").alias("n"), F.count_distinct("ord").alias("different"), F.max("ord").alias("last")).collect():
        assert split["n"] == split["different"] == split["last"] + 1
    packed = windows.packed_rows(windows.pack_windows(rows))
    assert sorted(map(str, packed.collect())) == sorted(map(str, rows.select("source", "pos", "label", "features").collect()))


def test_datasets_are_stored_in_files_that_tasks_can_share(spark, vectors, tmp_path, monkeypatch):
    monkeypatch.setattr(stages, "BLOCKS_PER_FILE", 1)
    stages.run_dataset(spark, vectors, f"{tmp_path}/ledger", str(tmp_path), "1")
    blocks = spark.read.parquet(f"{tmp_path}/datasets").count()
    assert len(list((tmp_path / "datasets").rglob("*.parquet"))) == blocks > 3
