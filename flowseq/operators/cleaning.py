"""Cleaning raw flow rows: non-finite values, imputation, categorical codes,
forward fill and feature assembly.

Fill values are statistics per source (one capture file).  They are computed
in one grouped aggregate over all columns, reshaped to one row per
``(source, column)``, and applied back with a join on ``source`` against a
table that has one row per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowseq.functions.columns import finite_or_null, float_or_zero, is_missing_number
from flowseq.functions.time import epoch_seconds
from flowseq.operators import ordering, quantiles
from flowseq.operators.profiling import numeric_columns, string_columns, unpivot_stats

RATE_COLUMNS = ("flow_bytes_s", "flow_pkts_s", "fwd_pkts_s", "bwd_pkts_s")
UNKNOWN = "UNKNOWN"
NUMERIC_STRATEGIES = ("median", "mean", "zero")


def nonfinite_to_null(df: DataFrame, columns=RATE_COLUMNS) -> DataFrame:
    """Infinities and NaN in ``columns`` become null; other columns unchanged."""
    return df.select(*[finite_or_null(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def _numeric_fill(c: str, strategy: str, accuracy: int | None):
    v = finite_or_null(c).cast("double")
    if strategy == "median":
        return F.percentile_approx(v, 0.5, accuracy)
    if strategy == "mean":
        return F.avg(v)
    return F.when(F.count(v) > 0, F.lit(0.0))


def exact_medians(flows: DataFrame, columns: list[str]) -> DataFrame:
    """``source, column_name, fill_value``: each column's exact median over its finite values."""
    values = {c: finite_or_null(c).cast("double") for c in columns}
    wide = flows.groupBy("source").agg(*[quantiles.quantile_ranges(v, (0.5,)).alias(f"r__{c}") for c, v in values.items()])
    cells = flows.select("source", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in values.items()])))
    found = quantiles.exact_quantiles(cells.where(F.col("value").isNotNull()), unpivot_stats(wide, columns, {"sketch": "r"}), ["source", "column_name"])
    return found.select("source", "column_name", F.col("quantile").alias("fill_value"))


def numeric_fill_values(flows: DataFrame, header_cols: DataFrame, strategy: str = "median",
                        accuracy: int | None = None, by: str = "source") -> DataFrame:
    """Per source and numeric header column: the fill value and how many
    cells (null, NaN or infinite) it fills.

    ``strategy`` is ``median`` (exact; or approximate when ``accuracy`` is
    given), ``mean`` or ``zero``; any other name means ``zero``.  A column
    without a present value gets a null fill value.
    """
    used = strategy if strategy in NUMERIC_STRATEGIES else "zero"
    cols = numeric_columns(flows)
    exact = used == "median" and not accuracy
    aggs = [F.count_if(is_missing_number(c)).alias(f"n__{c}") for c in cols]
    if not exact:
        aggs += [_numeric_fill(c, used, accuracy).cast("double").alias(f"v__{c}") for c in cols]
    wide = flows.groupBy(F.col(by).alias("source")).agg(*aggs)
    long = unpivot_stats(wide, cols, {"filled": "n"} if exact else {"fill_value": "v", "filled": "n"})
    if exact:
        long = long.join(exact_medians(flows.withColumn("source", F.col(by)), cols), ["source", "column_name"], "left")
    header = header_cols.select("source", "column_name").distinct()
    return (long.join(header, ["source", "column_name"], "left_semi")
            .select("source", "column_name", F.lit(strategy).alias("strategy"), "fill_value", "filled"))


def categorical_fill_values(flows: DataFrame, header_cols: DataFrame, strategy: str = "mode",
                            constant: str = UNKNOWN) -> DataFrame:
    """Per source and categorical header column (strings other than label and
    timestamp): the fill value for nulls and how many nulls there are.

    With ``mode`` the value is the most frequent non-null value (ties to the
    smallest by code point), or ``constant`` when none is present; any other
    strategy gives ``constant``.  The mode is found from value counts, which
    Spark pre-aggregates map-side, so a hot source never gathers its values in
    one place.
    """
    cols = string_columns(flows)
    header = header_cols.select("source", "column_name").distinct()
    nulls = unpivot_stats(
        flows.groupBy("source").agg(*[F.count_if(F.col(c).isNull()).alias(f"n__{c}") for c in cols]),
        cols, {"filled": "n"})
    nulls = nulls.join(header, ["source", "column_name"], "left_semi")
    if strategy != "mode":
        return nulls.select("source", "column_name", F.lit(constant).alias("fill_value"), "filled")
    values = (flows.select("source", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])))
        .where(F.col("value").isNotNull())
        .groupBy("source", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    best = values.groupBy("source", "column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value")))["value"].alias("mode"))
    return (nulls.join(best, ["source", "column_name"], "left")
            .select("source", "column_name", F.coalesce("mode", F.lit(constant)).alias("fill_value"), "filled"))


def ordinal_code_book(flows: DataFrame, header_cols: DataFrame) -> DataFrame:
    """Per source and categorical header column, each distinct non-null value
    with its 0-based rank in code-point order.

    Distinct values are ranked with :func:`ordering.dense_position`, so a
    column with very many distinct values is numbered across many tasks.
    """
    cols = string_columns(flows)
    header = header_cols.select("source", "column_name").distinct()
    values = (flows.select("source", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])))
        .where(F.col("value").isNotNull()).distinct()
        .join(header, ["source", "column_name"], "left_semi"))
    ranked = ordering.dense_position(values, ["source", "column_name"], ["value"], out="code")
    return ranked.select("source", "column_name", "value", F.col("code").cast("int").alias("code"))


def forward_fill_flows(flows: DataFrame, columns=("flow_duration", "flow_bytes_s", "flow_pkts_s"),
                       bucket_rows: int = ordering.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Rows in time order per source, with NaN and infinity in ``columns``
    made null and then filled from the nearest earlier known value."""
    ordered = ordering.time_order(flows.select("source", "line_no", "timestamp", *columns))
    cleaned = ordered.select("source", "pos", *[finite_or_null(c).alias(c) for c in columns])
    return ordering.forward_fill(cleaned, ["source"], "pos", list(columns), bucket_rows=bucket_rows)


def sources_with_times(flows: DataFrame) -> DataFrame:
    """One row per source with whether any of its rows has a timestamp."""
    return flows.groupBy("source").agg((F.count("timestamp") > 0).alias("has_time"))


def assemble_features(flows: DataFrame, exclude=("line_no",)) -> DataFrame:
    """One float vector per row: parsed epoch seconds (0 for a source without
    any timestamp), then every numeric column in table order, with null, NaN
    and infinity as 0.  The raw label text is carried alongside."""
    cols = numeric_columns(flows, exclude=exclude)
    timed = flows.join(sources_with_times(flows), "source")
    first = F.when(F.col("has_time"), epoch_seconds("timestamp").cast("float")).otherwise(F.lit(0.0).cast("float"))
    vector = F.array(first, *[float_or_zero(c) for c in cols])
    return timed.select("source", "line_no", vector.alias("features"), "label")
