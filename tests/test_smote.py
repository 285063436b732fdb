"""New vectors are as many as needed, and lie between near vectors of their class."""

import numpy as np

from flowseq.operators import smote


def test_new_vectors_lie_between_neighbours(spark, monkeypatch):
    monkeypatch.setattr(smote, "BLOCK_ROWS", 4)
    rng = np.random.default_rng(5)
    vectors = {1: rng.normal(size=(10, 3)).astype("float32"), 2: rng.normal(size=(2, 3)).astype("float32"),
               3: rng.normal(size=(1, 3)).astype("float32"), 0: np.zeros((500, 3), "float32")}
    vectors[1][3, 1] = np.nan
    vectors[1][5] = vectors[1][4]
    rows = [("a", label * 1000 + i, label, v.tolist()) for label, vs in vectors.items() for i, v in enumerate(vs)]
    frame = spark.createDataFrame(rows, "source string, pos long, label int, features array<float>")
    made = smote.smote_oversample(frame).collect()
    target = 513 * 5 // 95
    assert {label: sum(r["label"] == label for r in made) for label in (0, 1, 2, 3)} == {0: 0, 1: target - 10, 2: target - 2, 3: 0}
    for r in made:
        known, new = np.nan_to_num(vectors[r["label"]]).astype("float64"), np.array(r["features"])
        fits = False
        for i, x in enumerate(known):
            others = np.delete(known, i, axis=0)
            for y in others[np.argsort(((others - x) ** 2).sum(axis=1), kind="stable")[:5]]:
                u = 0.0 if (y == x).all() else np.dot(new - x, y - x) / np.dot(y - x, y - x)
                fits |= -1e-5 <= u <= 1 + 1e-5 and np.allclose(new, x + u * (y - x), atol=1e-5)
        assert fits
    again = smote.smote_oversample(frame.repartition(7)).collect()
    assert sorted(map(str, made)) == sorted(map(str, again))


def test_every_row_of_a_class_starts_new_vectors(spark, monkeypatch):
    monkeypatch.setattr(smote, "BLOCK_ROWS", 500)
    rng = np.random.default_rng(6)
    # 200 groups of six near vectors: all neighbours of a vector are in its group.
    vectors = np.repeat(np.arange(200) * 100.0, 6)[:, None] + rng.normal(size=(1200, 2))
    rows = [("a", i, 1, v.tolist()) for i, v in enumerate(vectors)] + [("a", 1200 + i, 0, [0.0, 0.0]) for i in range(2400)]
    made = smote.smote_oversample(spark.createDataFrame(rows, "source string, pos long, label int, features array<float>"), share=0.5)
    groups = [round(r["features"][0] / 100) for r in made.where("label = 1").collect()]
    assert np.bincount(groups).tolist() == [12] * 200
