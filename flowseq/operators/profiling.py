"""Per-source profiles of raw flow rows.

Each statistic here is one hash aggregate grouped by ``source`` over all
columns at once (a single scan, map-side partial aggregation), reshaped to one
row per ``(source, column)`` afterwards.  Only the columns that a source's own
header names are reported for it; the header list comes from the file listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowseq.functions.columns import is_present
from flowseq.functions.time import is_defaulted, parsed_instant

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
KEY_COLUMNS = ("source", "line_no")


def column_types(df: DataFrame) -> dict[str, str]:
    return {name: dtype for name, dtype in df.dtypes}


def numeric_columns(df: DataFrame, exclude=("line_no",)) -> list[str]:
    return [n for n, t in df.dtypes if (t in NUMERIC_TYPES or t.startswith("decimal")) and n not in exclude]


def string_columns(df: DataFrame, exclude=("source", "label", "timestamp")) -> list[str]:
    return [n for n, t in df.dtypes if t == "string" and n not in exclude]


def unpivot_stats(wide: DataFrame, columns: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn a per-source row of ``<field>__<column>`` statistics into one row
    per ``(source, column_name)``.  ``fields`` maps output name to prefix."""
    structs = [F.struct(F.lit(c).alias("column_name"),
                        *[F.col(f"{prefix}__{c}").alias(name) for name, prefix in fields.items()])
               for c in columns]
    return wide.select("source", F.inline(F.array(*structs)))


def _header_only(stats: DataFrame, header_cols: DataFrame) -> DataFrame:
    """Keep the ``(source, column_name)`` rows that the source's header names."""
    return stats.join(header_cols.select("source", "column_name").distinct(), ["source", "column_name"], "left_semi")


def source_profile(flows: DataFrame, header_cols: DataFrame) -> DataFrame:
    """Rows, header width and missing-value counts per source and column.

    Missing means null, or NaN in a floating column; infinity is a value.
    """
    types = column_types(flows)
    cols = [c for c in flows.columns if c != "source"]
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(~is_present(c, types[c])).alias(f"m__{c}") for c in cols]
    wide = flows.groupBy("source").agg(*aggs)
    long = unpivot_stats(wide.select("source", "rows", *[f"m__{c}" for c in cols]), cols, {"missing": "m"})
    long = long.join(wide.select("source", "rows"), "source")
    width = header_cols.groupBy("source").agg(F.count(F.lit(1)).cast("int").alias("columns"))
    return (_header_only(long, header_cols).join(width, "source")
            .select("source", "column_name", "rows", "columns", "missing",
                    (F.col("missing") > 0).alias("has_missing")))


def drop_sparse_columns(flows: DataFrame, header_cols: DataFrame, min_present: float = 0.7) -> DataFrame:
    """Per source and header column: keep it when at least
    ``floor(min_present * rows)`` values are present (not null, not NaN;
    infinity counts as present)."""
    types = column_types(flows)
    cols = [c for c in flows.columns if c != "source"]
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(is_present(c, types[c])).alias(f"p__{c}") for c in cols]
    wide = flows.groupBy("source").agg(*aggs)
    long = unpivot_stats(wide, cols, {"present": "p"}).join(wide.select("source", "rows"), "source")
    needed = F.floor(F.lit(float(min_present)) * F.col("rows").cast("double")).cast("long")
    return (_header_only(long, header_cols)
            .select("source", "column_name", "rows", "present", needed.alias("needed"))
            .withColumn("kept", F.col("present") >= F.col("needed")))


def label_distribution(flows: DataFrame, by=("source",), label: str = "label") -> DataFrame:
    """Row count per source and distinct label value, exactly as stored."""
    return flows.groupBy(*by, label).agg(F.count(F.lit(1)).alias("rows"))


def timestamp_quality(flows: DataFrame) -> DataFrame:
    """Per source: rows, null timestamps, defaulted (unparsable) timestamps,
    parsed count and the span of parsed instants."""
    instant = parsed_instant("timestamp")
    return flows.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("timestamp").isNull()).alias("missing"),
        F.count_if(is_defaulted("timestamp")).alias("defaulted"),
        F.count(instant).alias("parsed"),
        F.min(instant).alias("first_time"),
        F.max(instant).alias("last_time"),
    ).select("source", "rows", "missing", "defaulted", "parsed", "first_time", "last_time")
