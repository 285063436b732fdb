"""Exact quantiles against numpy, in groups of every size."""

import numpy as np
from pyspark.sql import functions as F

from flowseq.operators import pca, quantiles, scaling


def test_quantiles_equal_numpy(spark):
    draw, probs = np.random.default_rng(4), (0.25, 0.5, 0.75)
    groups = {"large": draw.normal(size=30_001), "tied": draw.integers(0, 4, 25_000).astype(float), "heavy": np.r_[np.zeros(20_000), draw.normal(size=9_999)],
              "one": np.array([3.5]), "two": np.array([1.0, 2.0]), "six": np.arange(6.0)}
    rows = [(name, float(v)) for name, values in groups.items() for v in values] + [("none", None), ("one", None)]
    values = spark.createDataFrame(rows, "g string, value double").repartition(7).persist()
    ranges = values.groupBy("g").agg(quantiles.quantile_ranges(F.col("value"), probs).alias("sketch"))
    widths = {r["g"]: r["sketch"]["ranges"] for r in ranges.collect()}
    inside = sum(widths["large"][1]["low"] <= v <= widths["large"][1]["high"] for v in groups["large"])
    assert inside < 600   # few values are tallied
    found = {(r["g"], r["p"]): r["quantile"] for r in quantiles.exact_quantiles(values, ranges, ["g"]).collect()}
    assert set(found) == {(g, p) for g in groups for p in probs}
    for (g, p), q in found.items():
        assert np.isclose(q, np.quantile(groups[g], p), rtol=1e-12, atol=1e-15), (g, p)


def test_robust_scaling_equals_numpy(spark):
    draw = np.random.default_rng(8)
    x = np.c_[draw.normal(size=(301, 2)), np.full(301, 2.0)]
    x[5, 0] = np.nan
    frame = spark.createDataFrame([("a", i, v.tolist()) for i, v in enumerate(x)], "source string, pos long, features array<double>")
    rows = scaling.vectors(frame)
    found = {r["pos"]: r["scaled"] for r in scaling.apply_robust(rows, scaling.fit_robust(rows)).collect()}
    x = np.nan_to_num(x)
    low, middle, high = np.quantile(x, [0.25, 0.5, 0.75], axis=0)
    span = np.where(high == low, 1, high - low)
    assert np.allclose([found[i] for i in range(301)], (x - middle) / span)


def test_components_equal_a_whole_decomposition(spark):
    draw = np.random.default_rng(9)
    x = {"a": draw.normal(size=(200, 4)) @ draw.normal(size=(4, 4)), "b": draw.normal(size=(50, 3)) + 7}
    frame = spark.createDataFrame([(s, i, v.tolist()) for s, m in x.items() for i, v in enumerate(m)], "source string, pos long, z array<double>")
    stats = pca.gram_statistics(frame.repartition(5))
    found = pca.pca_project(frame, pca.solve_axes(stats, 3), pca.centers(stats)).collect()
    for s, m in x.items():
        projected = np.array([r["projected"] for r in sorted((r for r in found if r["source"] == s), key=lambda r: r["pos"])])
        values, axes = np.linalg.eigh(np.cov(m.T))
        axes = axes[:, ::-1][:, :3]
        axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(3)])
        assert np.allclose(projected, (m - m.mean(axis=0)) @ axes)


def test_models_scale_and_project_in_matrices(spark):
    draw = np.random.default_rng(11)
    x = {"a": draw.normal(size=(120, 5)) * [1, 50, 3, 1, 1] + [0, 1e6, 0, 4, 0], "b": draw.normal(size=(40, 5)), "single": np.ones((1, 5))}
    x["a"][:, 3] = 4
    lists = {s: m.tolist() for s, m in x.items()}
    for row in lists["b"]:
        row[2] = None   # no column of this source
    lists["b"][7][0], lists["b"][8][1] = None, float("inf")
    x["b"][7, 0] = x["b"][8, 1] = 0
    x["b"] = np.delete(x["b"], 2, axis=1)
    frame = spark.createDataFrame([(s, i, v) for s, m in lists.items() for i, v in enumerate(m)], "source string, pos long, features array<double>").repartition(5)
    models = pca.fit_models(frame, 3)
    assert {m["source"]: len(m["mean"]) for m in models.collect()} == {"a": 5, "b": 4}
    found = pca.project(frame, models).collect()
    assert len(found) == 160
    for s in ("a", "b"):
        sd = x[s].std(axis=0)
        z = (x[s] - x[s].mean(axis=0)) / np.where(sd == 0, 1, sd)
        axes = np.linalg.eigh(np.cov(z.T))[1][:, ::-1][:, :3]
        axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(3)])
        projected = np.array([r["features"] for r in sorted((r for r in found if r["source"] == s), key=lambda r: r["pos"])])
        assert np.allclose(projected, z @ axes, atol=1e-5)
