"""Training: gradients against finite differences, learning, resuming and publishing."""

import numpy as np
import pytest

from flowseq.operators import lstm, lstm_training
from flowseq.plans import training
from flowseq.sources.ledger import read_ledger


def test_gradients_equal_finite_differences():
    draw = np.random.default_rng(1)
    tensors = lstm_training.start_tensors(inputs=3, hidden=4, layers=2, classes=3)
    x, labels, weights = draw.normal(size=(5, 6, 3)), np.array([0, 1, 2, 1, 1]), np.array([0.5, 1.0, 2.0])
    loss, gradient = lstm_training.loss_gradient(x, labels, weights, tensors)
    p = np.exp(lstm.lstm_forward(x, tensors))
    true = (p / p.sum(axis=1, keepdims=True))[np.arange(5), labels]
    assert np.isclose(loss, -(weights[labels] * (1 - true) ** 2 * np.log(true)).sum())
    assert set(gradient) == set(tensors)
    for name, value in tensors.items():
        for at in np.ndindex(value.shape):
            kept, step = value[at], 1e-5
            value[at] = kept + step
            above = lstm_training.loss_gradient(x, labels, weights, tensors)[0]
            value[at] = kept - step
            below = lstm_training.loss_gradient(x, labels, weights, tensors)[0]
            value[at] = kept
            assert np.isclose((above - below) / (2 * step), gradient[name][at], rtol=1e-4, atol=1e-7), (name, at)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two sources in which class 1 has high values, and two data sets of their windows."""
    draw = np.random.default_rng(2)
    rows = []
    for source, n in (("a", 500), ("b", 300)):
        labels = (np.arange(n) // 150) % 2
        for pos in range(n):
            rows.append((source, pos, (draw.normal(size=4) * 0.2 + 2 * labels[pos] - 1).astype(float).tolist(), int(labels[pos])))
    features = spark.createDataFrame(rows, "source string, pos long, features array<float>, label int")
    keys = []
    for stamp in ("1", "2"):
        ids = [("a", w) for w in range(441)] + [("a", w) for w in range(100, 160)] + [("b", w) for w in range(0, 200)]
        keys += [(stamp, "train", i, s, w) for i, (s, w) in enumerate(ids)]
        keys += [(stamp, "val", i, "b", 240 - 5 * i) for i in range(41)]
    keys += [("3", "train", i, "a", i) for i in range(9)]   # without a validation set
    keys = spark.createDataFrame(keys, "dataset_id string, split string, ord long, source string, window_id long")
    labels = features.selectExpr("source", "pos - 59 as window_id", "label").where("window_id >= 0")
    path = str(tmp_path_factory.mktemp("training"))
    features.write.parquet(f"{path}/features")
    keys.join(labels, ["source", "window_id"]).write.parquet(f"{path}/keys")
    return spark.read.parquet(f"{path}/features"), spark.read.parquet(f"{path}/keys")


def test_blocks_hold_every_window_once_and_parts_agree(spark, tables, tmp_path):
    features, keys = tables
    data = training.store_training_set(features, keys.where("dataset_id = '1'"), 2, str(tmp_path))
    found = []
    frame = data.blocks.where("split = 'train'").toPandas()
    for frame in (frame[:2], frame[2:]):
        found += [(round(float(x[-1, 0]), 4), int(y)) for xs, ys in training._windows(frame, 60) for x, y in zip(xs, ys)]
    last = {(r["source"], r["pos"]): round(r["features"][0], 4) for r in features.collect()}
    expected = [(last[r["source"], r["window_id"] + 59], r["label"]) for r in keys.where("dataset_id = '1' and split = 'train'").collect()]
    assert sorted(found) == sorted(expected)
    tensors = lstm_training.start_tensors(4, 5, 1, 2)
    one, four = (training.step_gradient(data, 0, tensors, 2.0, parts) for parts in (1, 4))
    assert one[1] == four[1] == len(expected) and np.isclose(one[0], four[0])
    assert all(np.allclose(one[2][n], four[2][n], atol=1e-12) for n in tensors)


def test_training_learns(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "STEP_WINDOWS", training.BLOCK_WINDOWS)
    features, keys = tables
    data = training.store_training_set(features, keys.where("dataset_id = '1'"), 2, f"{tmp_path}/blocks")
    settings = training.Settings(epochs=10, rate=0.05, patience=10, drop_every=10)
    history = list(training.train("1", data, lstm_training.start_tensors(4, 5, 1, 2), str(tmp_path), settings))
    assert data.steps == 3
    assert history[-1]["train_loss"] < history[0]["train_loss"] / 2
    assert max(h["val_f1"] for h in history) > 0.9
    assert history[-1]["best_epoch"] == max(history, key=lambda h: (h["val_f1"], -h["epoch"]))["epoch"]


def test_stopped_run_ends_with_the_same_published_weights(spark, tables, tmp_path, monkeypatch):
    features, keys = tables
    start, settings = lstm_training.start_tensors(4, 5, 1, 2), training.Settings(epochs=2, rate=0.01)
    start["lstm.weight_ih_l0"] *= 5     # these weights tell high values from low ones, so both classes are predicted
    start["fc.weight"] *= 20
    start["fc.bias"] -= lstm.lstm_forward(np.zeros((1, 60, 4)), start)[0]

    def run(name):
        return sorted(map(tuple, training.publish_pending(spark, features, keys, start, f"{tmp_path}/{name}/ledger", f"{tmp_path}/{name}", settings).collect()))

    whole = run("whole")
    assert [(r[0], r[1]) for r in whole] == [("1", 1), ("1", 2), ("2", 1), ("2", 2)]
    publish = training.publish

    def failing(spark, out_dir, dataset_id, epoch, best):
        if (dataset_id, epoch) == ("1", 2):
            raise OSError("storage is full")
        publish(spark, out_dir, dataset_id, epoch, best)

    monkeypatch.setattr(training, "publish", failing)
    with pytest.raises(OSError):
        run("stopped")
    assert training.published_weights(spark, f"{tmp_path}/stopped")[0] == 1
    assert read_ledger(spark, f"{tmp_path}/stopped/ledger").isEmpty()
    monkeypatch.undo()
    assert run("stopped") == whole
    (version, weights), (again, resumed) = (training.published_weights(spark, f"{tmp_path}/{n}") for n in ("whole", "stopped"))
    assert version == again and all((weights[n] == resumed[n]).all() for n in weights)
    assert version == 4
    assert sorted(r["path"] for r in read_ledger(spark, f"{tmp_path}/stopped/ledger").collect()) == ["/capture/datasets/1", "/capture/datasets/2"]
    assert run("stopped") == whole


def test_versions_blend(spark, tmp_path):
    for epoch, value in enumerate([1.0, 2.0, 5.0], start=1):
        training.publish(spark, str(tmp_path), "1", epoch, {"w": np.array([value])})
    training.publish(spark, str(tmp_path), "1", 3, {"w": np.array([9.0])})   # published already
    version, weights = training.published_weights(spark, str(tmp_path))
    assert version == 3 and np.isclose(weights["w"][0], 0.9 * (0.9 * 1 + 0.1 * 2) + 0.1 * 5)


def test_weighted_f1():
    assert training.weighted_f1({(0, 0): 3, (0, 1): 1, (1, 1): 2, (-1, 1): 50}) == pytest.approx((4 * 6 / 7 + 2 * 4 / 5) / 6)
    assert training.weighted_f1({}) == 0.0


def test_single_precision_gives_the_same_gradients():
    draw = np.random.default_rng(8)
    tensors = lstm_training.start_tensors(3, 4, 2, 5)
    x, labels, weights = draw.normal(size=(30, 6, 3)), draw.integers(0, 5, 30), draw.random(5)
    exact, found = (lstm_training.loss_gradient(x, labels, weights, tensors, dtype=t) for t in (np.float64, np.float32))
    assert abs(found[0] / exact[0] - 1) < 1e-5
    for name, gradient in exact[1].items():
        assert np.abs(found[1][name] - gradient).max() < 1e-4, name
