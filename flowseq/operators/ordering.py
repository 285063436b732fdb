"""Row positions within groups, computed without putting a group in one task.

Order is data in this pipeline: forward fill, windows, the split and
resampling all use a row's position within its source.  A plain
``row_number().over(Window.partitionBy("source").orderBy(...))`` sends a whole
source to one task, and one source may hold a large share of all rows.

:func:`dense_position` instead range-partitions the rows on ``(keys, order)`` (the
same exchange a global sort uses, balanced by sampling) and numbers them inside
each sorted partition.  A small table of ``(group, partition) -> offset`` turns
those numbers into dense positions per group.

The numbered rows are written to the session's shared working folder before both
the offsets and the result read them.  Sorting twice could cut the partitions at
other places, and then offsets and rows would not fit together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowseq.functions.time import epoch_seconds
from flowseq.session import new_work_dir

_MID = "_fs_mid"
_BLK = "_fs_blk"


def _sorted_blocks(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """``df`` in ``(keys, order)`` order, with each row's number and sorted block, as a written table."""
    spark = df.sparkSession
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranked = df.sort(*[F.col(k).asc_nulls_first() for k in keys], *order_cols).withColumn(_MID, F.monotonically_increasing_id())
    path = f"{new_work_dir(spark, 'sorted')}/rows"
    ranked.withColumn(_BLK, F.shiftrightunsigned(F.col(_MID), 33)).write.parquet(path)
    return spark.read.parquet(path)


def dense_position(df: DataFrame, keys: list[str], order: list[Column | str], out: str = "pos") -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``keys``
    group, ordered by ``order``.

    Rows that tie on every order column get distinct, consecutive positions in
    an unspecified order; pass a tie-breaking column when that matters.
    """
    ranked = _sorted_blocks(df, keys, order)
    renamed = [f"_fs_key{i}" for i in range(len(keys))]
    blocks = (ranked.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], F.col(_BLK).alias("_fs_b"))
              .agg(F.min(_MID).alias("_fs_first"), F.count(F.lit(1)).alias("_fs_n")))
    running = Window.partitionBy(*renamed).orderBy("_fs_b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_fs_offset", F.coalesce(F.sum("_fs_n").over(running), F.lit(0)))
    cond = F.col(_BLK) == F.col("_fs_b")
    for k, r in zip(keys, renamed):
        cond = cond & F.col(k).eqNullSafe(F.col(r))
    joined = ranked.join(blocks, cond, "inner")
    position = (F.col("_fs_offset") + F.col(_MID) - F.col("_fs_first")).cast("long")
    return joined.select(*[F.col(c) for c in df.columns], position.alias(out))


def time_order(flows: DataFrame, out: str = "pos", with_epoch: str = "epoch_seconds") -> DataFrame:
    """Number each flow row within its source by parsed time, then line.

    Unparsable or missing times take the default instant, so a source without
    any times keeps its line order.
    """
    with_time = flows.withColumn(with_epoch, epoch_seconds("timestamp"))
    return dense_position(with_time, ["source"], [with_epoch, "line_no"], out=out)


# Rows per bucket when a positional operation is split into bounded pieces.
# A bucket and its carried neighbours must fit comfortably in one task.
DEFAULT_BUCKET_ROWS = 1 << 16


def forward_fill(df: DataFrame, keys: list[str], pos: str, columns: list[str],
                 bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Replace each null in ``columns`` by the nearest earlier non-null value of
    the same group in ``pos`` order; leading nulls stay null.

    Work is split into buckets of ``bucket_rows`` consecutive positions: each
    bucket fills from its own rows, and the last known value of every earlier
    bucket comes from a small per-bucket summary, so no task sees more than one
    bucket of a group.
    """
    bucket = (F.col(pos) / F.lit(bucket_rows)).cast("long")
    staged = df.withColumn("_fs_bucket", bucket)
    inside = Window.partitionBy(*keys, "_fs_bucket").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    summary_aggs = []
    for c in columns:
        summary_aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(pos))).alias(f"_fs_last_{c}"))
    summary = staged.groupBy(*keys, "_fs_bucket").agg(*summary_aggs)
    earlier = Window.partitionBy(*keys).orderBy("_fs_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, "_fs_bucket", *[
        F.last(f"_fs_last_{c}", ignorenulls=True).over(earlier).alias(f"_fs_prev_{c}") for c in columns])
    filled = staged.select(*df.columns, "_fs_bucket", *[
        F.last(c, ignorenulls=True).over(inside).alias(f"_fs_run_{c}") for c in columns])
    out = filled.join(carried, [*keys, "_fs_bucket"], "left")
    return out.select(*[
        F.coalesce(F.col(f"_fs_run_{c}"), F.col(f"_fs_prev_{c}")).cast(dict(df.dtypes)[c]).alias(c)
        if c in columns else F.col(c) for c in df.columns])


def running_sum(df: DataFrame, keys: list[str], order: list[Column | str], values: list[str],
                prefix: str = "before_") -> DataFrame:
    """Add ``before_<v>``: the sum of ``v`` over all earlier rows of the same
    ``keys`` group in ``order`` (0 for the first row).

    Like :func:`dense_position`, the rows are range-partitioned on
    ``(keys, order)``; each sort partition sums its own rows and a small
    per-(group, partition) table carries the totals of earlier partitions.
    """
    ranked = _sorted_blocks(df, keys, order)
    renamed = [f"_fs_key{i}" for i in range(len(keys))]
    blocks = (ranked.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], F.col(_BLK).alias("_fs_b"))
              .agg(*[F.sum(v).alias(f"_fs_tot_{v}") for v in values]))
    earlier = Window.partitionBy(*renamed).orderBy("_fs_b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*renamed, "_fs_b", *[
        F.coalesce(F.sum(f"_fs_tot_{v}").over(earlier), F.lit(0)).alias(f"_fs_off_{v}") for v in values])
    inside = Window.partitionBy(*keys, _BLK).orderBy(_MID).rowsBetween(Window.unboundedPreceding, -1)
    local = ranked.select(*df.columns, _BLK, *[
        F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_fs_loc_{v}") for v in values])
    cond = F.col(_BLK) == F.col("_fs_b")
    for k, r in zip(keys, renamed):
        cond = cond & F.col(k).eqNullSafe(F.col(r))
    joined = local.join(blocks, cond, "inner")
    return joined.select(*[F.col(c) for c in df.columns], *[
        (F.col(f"_fs_off_{v}") + F.col(f"_fs_loc_{v}")).alias(f"{prefix}{v}") for v in values])
