"""Fitted per-source scalers for feature vectors and the exact fit sample.

Each scaler has a fit (a grouped aggregate returning one parameter row per
source, with one array entry per dimension) and a transform (array arithmetic
on the JVM after joining the parameter row).  Dimension statistics come from
``posexplode`` followed by a ``(source, dim)`` aggregate, which Spark
pre-aggregates map-side, so the shuffle carries partial statistics rather than
the exploded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowseq.functions.columns import nan_to_zero
from flowseq.operators import quantiles
from flowseq.operators.ordering import dense_position
from flowseq.operators.splits import seeded_hash

SAMPLE_RATIO = 0.02
SAMPLE_MIN = 100_000
SEED = 42


def sample_size(n: F.Column, ratio: float = SAMPLE_RATIO, minimum: int = SAMPLE_MIN) -> F.Column:
    """``floor(min(max(ratio * n, minimum), n))``."""
    return F.floor(F.least(F.greatest(n.cast("double") * F.lit(ratio), F.lit(float(minimum))),
                           n.cast("double"))).cast("long")


def fit_sizes(rows: DataFrame, ratio: float = SAMPLE_RATIO, minimum: int = SAMPLE_MIN) -> DataFrame:
    """Per source: row count and exact sample size."""
    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("sample_size", sample_size(F.col("rows"), ratio, minimum))


def fit_sample(rows: DataFrame, ratio: float = SAMPLE_RATIO, minimum: int = SAMPLE_MIN,
               seed: int = SEED, key: str = "pos") -> DataFrame:
    """Exactly ``sample_size`` rows per source, drawn without replacement.

    Sources that fit whole pass through untouched.  For larger ones the rows
    with the lowest seeded hash of ``(source, key)`` are kept, ranked with
    :func:`dense_position`, so the draw depends only on the seed and the row
    keys, never on partitioning.
    """
    sizes = fit_sizes(rows, ratio, minimum)
    joined = rows.join(sizes.select("source", "rows", "sample_size"), "source")
    whole = joined.where(F.col("sample_size") >= F.col("rows")).select(*rows.columns)
    large = joined.where(F.col("sample_size") < F.col("rows")).withColumn("_fs_h", seeded_hash(seed, "source", key))
    ranked = dense_position(large, ["source"], ["_fs_h", key], out="_fs_r")
    drawn = ranked.where(F.col("_fs_r") < F.col("sample_size")).select(*rows.columns)
    return whole.unionByName(drawn)


def _dims(rows: DataFrame, vec: str) -> DataFrame:
    return rows.select("source", F.posexplode(vec).alias("dim", "x"))


def _collect_params(stats: DataFrame, names: list[str]) -> DataFrame:
    """One row per source with one array per statistic, in dimension order."""
    packed = stats.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("dim", *names))).alias("_fs_p"))
    return packed.select("source", *[F.transform("_fs_p", _field(n)).alias(n) for n in names])


def _field(name: str):
    def pick(s):
        return s[name]
    return pick


def vectors(rows: DataFrame, features: str = "features") -> DataFrame:
    """Feature vectors with NaN (and null) elements as 0, as doubles."""
    return rows.withColumn("x", F.transform(nan_to_zero(features), lambda v: v.cast("double")))


def fit_standard(fit_rows: DataFrame, vec: str = "x") -> DataFrame:
    """Per source and dimension: mean and population deviation (0 -> 1)."""
    stats = _dims(fit_rows, vec).groupBy("source", "dim").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"))
    stats = stats.withColumn("sd", F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")))
    return _collect_params(stats, ["mean", "sd"])


def apply_standard(rows: DataFrame, params: DataFrame, vec: str = "x", out: str = "scaled") -> DataFrame:
    joined = rows.join(params, "source")
    shifted = F.zip_with(vec, "mean", lambda x, m: x - m)
    return joined.withColumn(out, F.zip_with(shifted, "sd", lambda d, s: d / s)).drop("mean", "sd")


def fit_robust(rows: DataFrame, vec: str = "x", accuracy: int | None = None) -> DataFrame:
    """Per source and dimension: median and interquartile range (0 -> 1).

    Exact percentiles interpolate linearly at position p(n-1); with
    ``accuracy`` a bounded-memory quantile sketch is used instead.
    """
    probs = (0.25, 0.5, 0.75)
    dims = _dims(rows, vec)
    if accuracy:
        stats = dims.groupBy("source", "dim").agg(F.percentile_approx("x", F.array(*map(F.lit, probs)), accuracy).alias("q"))
    else:
        ranges = dims.groupBy("source", "dim").agg(quantiles.quantile_ranges(F.col("x"), probs).alias("sketch"))
        found = quantiles.exact_quantiles(dims.withColumnRenamed("x", "value"), ranges, ["source", "dim"])
        stats = found.groupBy("source", "dim").agg(F.transform(F.array_sort(F.collect_list(F.struct("p", "quantile"))), _field("quantile")).alias("q"))
    iqr = F.col("q")[2] - F.col("q")[0]
    stats = stats.select("source", "dim", F.col("q")[1].cast("double").alias("center"),
                         F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).cast("double").alias("range"))
    return _collect_params(stats, ["center", "range"])


def fit_minmax(rows: DataFrame, vec: str = "x") -> DataFrame:
    """Per source and dimension: minimum and maximum."""
    stats = _dims(rows, vec).groupBy("source", "dim").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    return _collect_params(stats, ["lo", "hi"])


def apply_robust(rows: DataFrame, params: DataFrame, vec: str = "x", out: str = "scaled") -> DataFrame:
    joined = rows.join(params, "source")
    shifted = F.zip_with(vec, "center", lambda x, c: x - c)
    return joined.withColumn(out, F.zip_with(shifted, "range", lambda d, r: d / r)).drop("center", "range")


def apply_minmax(rows: DataFrame, params: DataFrame, vec: str = "x", out: str = "scaled") -> DataFrame:
    """``(x - min) / (max - min)``, unclipped; a constant dimension gives 0."""
    joined = rows.join(params, "source")
    span = F.zip_with("hi", "lo", lambda h, lo: h - lo)
    shifted = F.zip_with(vec, "lo", lambda x, lo: x - lo)
    return joined.withColumn(out, F.zip_with(shifted, span, lambda d, s: F.when(s == 0, F.lit(0.0)).otherwise(d / s))
                             ).drop("lo", "hi")
