"""Whitened embeddings against NumPy on all rows at once."""

import numpy as np
import pytest

from flowseq.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_plane_products_are_exact():
    draw = np.random.default_rng(1)
    for spread in (1, 40, 2 ** 45):
        vectors = draw.integers(-spread, spread, (131, 5)) + 100_000
        exact = vectors.astype(object).T @ vectors.astype(object)
        assert (whitening.plane_products(vectors) == exact).all()


def test_equals_numpy(spark, monkeypatch):
    draw = np.random.default_rng(2)
    good = (draw.normal(size=(300, 12)) * np.linspace(1, 0.1, 12) + draw.normal(size=(300, 1))).astype(np.float32)
    good[:40] = good[0]  # repeated vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)]
    odd = [None, [], [1.0], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] + [0.0] * 11]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    found = whitening.whiten_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()
    assert len(found) == 300 * 8 and found["vec_id"].max() == 299

    x = np.floor(good.astype(float) * 1024) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    ours = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((white * ours).sum(axis=0))
    assert np.allclose(ours * signs, white, atol=1e-6)
    first = found[found["component"] == 1].set_index("vec_id").sort_index()
    whole = x.astype(int).astype(object)
    assert first["deviation"].tolist() == ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(found.groupby("component")["explained"].first(), values[::-1][:8] / values.sum(), rtol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-8


@pytest.mark.parametrize("rows", [[], [(1, None, "x"), (2, [], "x")]])
def test_nothing_usable_gives_no_rows(spark, rows):
    assert whitening.whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_without_variance(spark):
    rows = [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "y"), (2, [1.0, 2.0], "y")]
    found = whitening.whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in found] == [(0, None, 0.0, None)] * 6


def test_deviation_beyond_64_bits_is_null():
    whitener = whitening.Whitener(10 ** 10, [0], np.ones((1, 1)), np.ones(1), 1.0)
    assert whitener.deviations(np.array([[0], [1]])) == [0, None]
