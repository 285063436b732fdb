"""Principal components per source.

The fit is split so that no task holds a source's rows: every partition
reduces its rows to ``(source, n, sum z, sum z z^T)`` partial statistics with
NumPy (an Arrow-batched ``mapInPandas``), Spark sums the partials per source,
and only the d x d covariance of each source is solved locally (an
``applyInPandas`` over one row per source).  Projection is array arithmetic
on the JVM against the per-source axes.

:func:`fit_models` and :func:`project` do scaling and components together: the rows are
read once to fit and once to project, as matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

COMPONENTS = 32

PARTIAL_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("s1", T.ArrayType(T.DoubleType())),
    T.StructField("s2", T.ArrayType(T.DoubleType())),
])

AXES_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("component", T.IntegerType()),
    T.StructField("explained_variance", T.DoubleType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("axis", T.ArrayType(T.DoubleType())),
])


def _partials(batches):
    acc: dict[str, list] = {}
    for pdf in batches:
        if pdf.empty:
            continue
        for source, part in pdf.groupby("source", sort=False):
            z = np.stack(part["z"].to_numpy()).astype(np.float64)
            entry = acc.get(source)
            if entry is None:
                acc[source] = [len(z), z.sum(axis=0), z.T @ z]
            else:
                entry[0] += len(z)
                entry[1] += z.sum(axis=0)
                entry[2] += z.T @ z
    if acc:
        yield pd.DataFrame({
            "source": list(acc.keys()),
            "n": [v[0] for v in acc.values()],
            "s1": [v[1].tolist() for v in acc.values()],
            "s2": [v[2].ravel().tolist() for v in acc.values()],
        })


def gram_statistics(fit_rows: DataFrame, vec: str = "z") -> DataFrame:
    """Per source: row count, sum of vectors and flattened sum of outer
    products, from per-partition partial sums."""
    partial = fit_rows.select("source", F.col(vec).alias("z")).mapInPandas(_partials, PARTIAL_SCHEMA)
    # Both sums go through one aggregate, so that the rows are read once.
    entries = partial.select("source", "n", F.size("s1").alias("d"), F.posexplode(F.concat("s1", "s2")).alias("i", "v"))
    summed = entries.groupBy("source", "d", "i").agg(F.sum("v").alias("v"), F.sum("n").alias("n"))
    packed = summed.groupBy("source", "d").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("i", "v"))).alias("s"))
    values = F.transform("s", lambda s: s["v"])
    return packed.select("source", "n", F.slice(values, F.lit(1), F.col("d")).alias("s1"),
                         F.slice(values, F.col("d") + 1, F.col("d") * F.col("d")).alias("s2"))


def _leading_axes(cov: np.ndarray, components: int) -> tuple[list[float], list[float | None], np.ndarray]:
    """The largest eigenvalues, their shares of the sum, and the unit axes as rows, signed so that the largest entry is positive."""
    values, vecs = np.linalg.eigh((cov + cov.T) / 2)
    values, axes = values[::-1], vecs.T[::-1][:components]
    largest = np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)
    total = float(values.sum())
    values = values[:components].tolist()
    return values, [v / total if total != 0 else None for v in values], np.where(largest < 0, -axes, axes)


def _solve(components: int):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            n = int(r["n"])
            if n < 2:
                continue
            s1 = np.asarray(r["s1"], dtype=np.float64)
            d = len(s1)
            s2 = np.asarray(r["s2"], dtype=np.float64).reshape(d, d)
            mean = s1 / n
            cov = (s2 - n * np.outer(mean, mean)) / (n - 1)
            values, ratios, axes = _leading_axes(cov, components)
            rows += [(r["source"], k, value, ratio, axis.tolist()) for k, (value, ratio, axis) in enumerate(zip(values, ratios, axes))]
        return pd.DataFrame(rows, columns=[f.name for f in AXES_SCHEMA.fields])
    return solve


def solve_axes(stats: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per source and component (largest variance first): eigenvalue of the
    covariance (divisor n - 1), its share of the eigenvalue sum, and the unit
    axis signed so its largest-magnitude entry is positive.  ``stats`` come from
    :func:`gram_statistics`."""
    return stats.groupBy("source").applyInPandas(_solve(components), AXES_SCHEMA)


def pca_fit(fit_rows: DataFrame, vec: str = "z", components: int = COMPONENTS) -> DataFrame:
    """The principal axes of each source's vectors; see :func:`solve_axes`."""
    return solve_axes(gram_statistics(fit_rows, vec), components)


def centers(stats: DataFrame) -> DataFrame:
    """Per source, the mean vector of the fit rows, from :func:`gram_statistics`."""
    return stats.select("source", F.transform("s1", lambda v: v / F.col("n")).alias("center"))


def pack_axes(axes: DataFrame) -> DataFrame:
    """One row per source with its axes in component order (and variances)."""
    packed = axes.groupBy("source").agg(
        F.array_sort(F.collect_list(F.struct("component", "axis", "explained_variance"))).alias("p"))
    return packed.select("source", F.transform("p", lambda s: s["axis"]).alias("axes"),
                         F.transform("p", lambda s: s["explained_variance"]).alias("variances"))


def pca_project(rows: DataFrame, axes: DataFrame, centers: DataFrame, vec: str = "z", out: str = "projected",
                whiten: bool = False) -> DataFrame:
    """``(z - center) . axis_k`` for every component; with ``whiten`` each
    component is divided by the square root of its variance."""
    joined = rows.join(pack_axes(axes), "source").join(centers, "source")
    centred = F.zip_with(vec, "center", lambda z, m: z - m)
    proj = F.transform("axes", lambda a: F.aggregate(F.zip_with(centred, a, lambda x, y: x * y), F.lit(0.0),
                                                     lambda acc, v: acc + v))
    if whiten:
        proj = F.zip_with(proj, "variances", lambda p, v: p / F.sqrt(v))
    return joined.withColumn(out, proj).drop("axes", "variances", "center")


_NUMBERS = T.ArrayType(T.DoubleType())
MOMENTS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("present", T.ArrayType(T.BooleanType())),
    T.StructField("mean", _NUMBERS),
    T.StructField("products", _NUMBERS),
])
MODEL_SCHEMA = T.StructType([
    *MOMENTS_SCHEMA.fields[:4],
    T.StructField("sd", _NUMBERS),
    T.StructField("explained_variance", _NUMBERS),
    T.StructField("ratio", _NUMBERS),
    T.StructField("axes", T.ArrayType(_NUMBERS)),
])


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """For each source of a batch: its name, its rows' places, their values (0 where missing or not finite) and which are not null."""
    entries = batch.column("features").flatten()
    valid = entries.is_valid().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    values = entries.to_numpy(zero_copy_only=False).astype(np.float64).reshape(valid.shape)
    values[~np.isfinite(values)] = 0.0
    sources = batch.column("source").dictionary_encode()
    codes = sources.indices.to_numpy()
    for code, source in enumerate(sources.dictionary.to_pylist()):
        at = np.flatnonzero(codes == code)
        yield source, at, values[at], valid[at]


def _merged(a: tuple, b: tuple) -> tuple:
    """Row count, columns present, means and centred products of two sets of rows together."""
    n, apart = a[0] + b[0], b[2] - a[2]
    return n, a[1] | b[1], a[2] + apart * (b[0] / n), a[3] + b[3] + np.outer(apart, apart) * (a[0] * b[0] / n)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, tuple] = {}
    for batch in batches:
        for source, _, x, valid in _matrices(batch) if batch.num_rows else ():
            mean = x.mean(axis=0)
            own = len(x), valid.any(axis=0), mean, (x - mean).T @ (x - mean)
            found[source] = _merged(found[source], own) if source in found else own
    for source, (n, present, mean, products) in found.items():
        yield pa.RecordBatch.from_pydict({"source": [source], "n": [n], "present": [present], "mean": [mean], "products": [products.ravel()]},
                                         schema=to_arrow_schema(MOMENTS_SCHEMA))


def fit_models(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per source, how to standardise its vectors and the principal axes of the result.

    All ``features`` have one length; ``present`` tells which entries have a value in any
    row of the source, and the other columns of the result are about these only.  Null, NaN and
    infinite entries count as 0.  A source of one row has no axes and is left out.
    """
    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        total = None
        for part in parts.itertuples():
            own = part.n, np.asarray(part.present, bool), np.asarray(part.mean), np.asarray(part.products).reshape(len(part.mean), -1)
            total = _merged(total, own) if total else own
        n, present, mean, products = total
        products = products[np.ix_(present, present)]
        sd = np.sqrt(np.diag(products) / n)
        sd[sd == 0] = 1.0
        if n < 2:
            return pd.DataFrame(columns=MODEL_SCHEMA.names)
        values, ratios, axes = _leading_axes(products / np.outer(sd, sd) / (n - 1), components)
        return pd.DataFrame([(parts["source"].iloc[0], n, present.tolist(), mean[present].tolist(), sd.tolist(), values, ratios, axes.tolist())],
                            columns=MODEL_SCHEMA.names)

    return rows.select("source", "features").mapInArrow(_moments, MOMENTS_SCHEMA).groupBy("source").applyInPandas(solve, MODEL_SCHEMA)


def project(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``rows`` with their ``features`` standardised and projected on the axes of :func:`fit_models`, as floats.

    The models, some 20 kB a source, are sent to all tasks, so call this for a bounded number
    of sources.  Rows of a source without a model are left out.
    """
    known = {m["source"]: (np.array(m["present"]), np.array(m["mean"]), np.array(m["sd"]), np.array(m["axes"]).T)
             for m in models.select("source", "present", "mean", "sd", "axes").toLocalIterator()}
    shipped = rows.sparkSession.sparkContext.broadcast(known)
    schema = T.StructType([T.StructField("features", T.ArrayType(T.FloatType())) if f.name == "features" else f for f in rows.schema])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, at, x, _ in _matrices(batch) if batch.num_rows else ():
                if source in shipped.value:
                    present, mean, sd, axes = shipped.value[source]
                    found = (((x[:, present] - mean) / sd) @ axes).astype(np.float32)
                    lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())
                    part = batch.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays([(lists if f.name == "features" else part.column(f.name)).cast(f.type) for f in arrow], schema=arrow)

    return rows.mapInArrow(run, schema)
