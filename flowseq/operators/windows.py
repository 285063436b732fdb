"""Sliding windows over feature rows, gap interpolation and scoring chunks.

A window of length L ends at every position ``p >= L - 1`` of a source, so
window keys and labels come straight from the rows: ``window_id = p - (L-1)``
and the label is the label at ``p``.  Window *contents* (L vectors each) are
60 times the input, so they are built only where a job needs them, and built
per bucket of consecutive positions: each bucket also receives the previous
bucket's last L - 1 rows, so no task holds more than one bucket of a source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowseq.operators.ordering import DEFAULT_BUCKET_ROWS

WINDOW_LENGTH = 60
# Positions per bucket of work that is heavy for each row, so that one source keeps many tasks busy.
SMALL_BUCKET_ROWS = 1 << 12
# Windows stored together: their rows take about 1.2 times the space of the source's, not 60 times.
BLOCK_WINDOWS = 256


def window_keys(rows: DataFrame, length: int = WINDOW_LENGTH, pos: str = "pos") -> DataFrame:
    """``source, window_id, label`` for every window; no contents."""
    return rows.where(F.col(pos) >= length - 1).select(
        "source", (F.col(pos) - (length - 1)).cast("long").alias("window_id"), F.col("label").cast("int"))


def with_neighbours(rows: DataFrame, carry: int, bucket_rows: int = DEFAULT_BUCKET_ROWS,
                    pos: str = "pos") -> DataFrame:
    """Add ``bucket`` (``pos div bucket_rows``) and ``native``; rows in the
    last ``carry`` positions of a bucket are also copied into the next bucket
    with ``native`` false."""
    if carry >= bucket_rows:
        raise ValueError("bucket_rows must exceed the carried rows")
    b = (F.col(pos) / F.lit(bucket_rows)).cast("long")
    tail = (F.col(pos) % F.lit(bucket_rows)) >= F.lit(bucket_rows - carry)
    targets = F.when(tail & F.lit(carry > 0), F.array(F.struct(b.alias("bucket"), F.lit(True).alias("native")),
                                                      F.struct((b + 1).alias("bucket"), F.lit(False).alias("native"))))
    targets = targets.otherwise(F.array(F.struct(b.alias("bucket"), F.lit(True).alias("native"))))
    return rows.select("*", F.inline(targets))


def sliding_sequences(rows: DataFrame, length: int = WINDOW_LENGTH, features: str = "features",
                      bucket_rows: int = SMALL_BUCKET_ROWS) -> DataFrame:
    """Every run of ``length`` consecutive vectors of a source, labelled by
    its last row: ``source, window_id, label, sequence``."""
    staged = with_neighbours(rows.select("source", "pos", "label", features), length - 1, bucket_rows)
    frame = Window.partitionBy("source", "bucket").orderBy("pos").rowsBetween(-(length - 1), 0)
    built = staged.withColumn("sequence", F.collect_list(features).over(frame))
    return built.where(F.col("native") & (F.col("pos") >= length - 1) & (F.size("sequence") == length)).select(
        "source", (F.col("pos") - (length - 1)).cast("long").alias("window_id"),
        F.col("label").cast("int"), "sequence")


def pack_windows(rows: DataFrame, length: int = WINDOW_LENGTH) -> DataFrame:
    """All windows of each source in blocks: the rows that up to ``BLOCK_WINDOWS`` neighbouring windows cover.

    ``first`` is the position of a block's first row; ``labels`` and ``features`` have an
    entry for each row.  The last blocks of a source may hold rows, but no whole window.
    """
    own = (F.col("pos") / BLOCK_WINDOWS).cast("long")
    before = F.when((F.col("pos") % BLOCK_WINDOWS < length - 1) & (own > 0), F.array(own, own - 1)).otherwise(F.array(own))
    blocks = (rows.select("source", F.explode(before).alias("block"), F.struct("pos", F.col("label").cast("int").alias("label"), "features").alias("row"))
              .groupBy("source", "block").agg(F.sort_array(F.collect_list("row")).alias("rows")))
    return blocks.select("source", (F.col("block") * BLOCK_WINDOWS).alias("first"), F.col("rows.label").alias("labels"), F.col("rows.features").alias("features"))


def packed_rows(blocks: DataFrame) -> DataFrame:
    """The rows ``source, pos, label, features`` of packed windows, each once."""
    own = [F.slice(c, 1, BLOCK_WINDOWS).alias(c) for c in ("labels", "features")]
    rows = blocks.select("source", "first", F.posexplode(F.arrays_zip(*own)).alias("at", "row"))
    return rows.select("source", (F.col("first") + F.col("at")).alias("pos"), F.col("row.labels").alias("label"), F.col("row.features").alias("features"))


def pack_chosen(keys: DataFrame, rows: DataFrame, group: list[str], length: int = WINDOW_LENGTH) -> DataFrame:
    """The windows ``keys`` in blocks, like :func:`pack_windows`, in the order of their ``ord``.

    A block holds windows of one source with equal columns ``group`` that are as far apart in
    ``ord`` as in the source; ``ord`` is ``window_id + shift``.  ``windows`` lists their ids and labels.
    """
    block = [*group, "source", "chunk", "shift"]
    placed = keys.select("*", (F.col("ord") / BLOCK_WINDOWS).cast("long").alias("chunk"), (F.col("ord") - F.col("window_id")).alias("shift"))
    spans = placed.groupBy(*block).agg(F.min("window_id").alias("first"), (F.max("window_id") + length - 1).alias("last"),
                                       F.sort_array(F.collect_list(F.struct("window_id", "label"))).alias("windows"))
    bucket = (F.col("pos") / BLOCK_WINDOWS).cast("long")
    buckets = F.explode(F.sequence((F.col("first") / BLOCK_WINDOWS).cast("long"), (F.col("last") / BLOCK_WINDOWS).cast("long")))
    covered = (spans.select(*block, "first", "last", buckets.alias("bucket")).join(rows.select("source", "pos", "features", bucket.alias("bucket")), ["source", "bucket"])
               .where(F.col("pos").between(F.col("first"), F.col("last")))
               .groupBy(*block).agg(F.sort_array(F.collect_list(F.struct("pos", "features"))).alias("rows")))
    return spans.join(covered, block).select(*group, "source", "shift", "first", "windows", F.col("rows.features").alias("features"))


def unpack_chosen(blocks: DataFrame, group: list[str], length: int = WINDOW_LENGTH) -> DataFrame:
    """Every window of :func:`pack_chosen` with its contents: ``group``, ``ord, source, window_id, label, sequence``."""
    each = blocks.select(*group, "source", "shift", "first", "features", F.explode("windows").alias("window"))
    start = F.col("window.window_id")
    return each.select(*group, (start + F.col("shift")).alias("ord"), "source", start.alias("window_id"), F.col("window.label").cast("int").alias("label"),
                       F.slice("features", (start - F.col("first") + 1).cast("int"), length).alias("sequence"))


def source_offsets(keys: DataFrame) -> DataFrame:
    """Per source: its window count and the number of windows in all sources
    before it by name.  One row per source, so the running sum over sources
    is a small computation."""
    counts = keys.groupBy("source").agg(F.count(F.lit(1)).alias("windows"))
    earlier = Window.orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("offset", F.coalesce(F.sum("windows").over(earlier), F.lit(0)).cast("long"))


def merge_sequences(keys: DataFrame) -> DataFrame:
    """Number all windows ``ord`` 0..N-1 by source name, then window id."""
    offsets = source_offsets(keys).select("source", "offset")
    return keys.join(offsets, "source").withColumn("ord", (F.col("offset") + F.col("window_id")).cast("long")).drop("offset")


def chunk_count(windows: F.Column, size: int, step: int) -> F.Column:
    return F.when(windows >= size, F.floor((windows - size) / step) + 1).otherwise(F.lit(0)).cast("long")


def overlapping_chunks(window_counts: DataFrame, size: int = 15_000, overlap: float = 0.5) -> DataFrame:
    """Full chunks of ``size`` windows starting every ``floor(size * (1 - overlap))``
    windows: ``source, chunk, first_window, last_window``."""
    step = int(size * (1 - overlap))
    n = chunk_count(F.col("windows"), size, step)
    return (window_counts.where(n > 0)
            .select("source", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("chunk"))
            .select("source", F.col("chunk").cast("int"), (F.col("chunk") * step).cast("long").alias("first_window"),
                    (F.col("chunk") * step + size - 1).cast("long").alias("last_window")))


def chunk_weights(windows: DataFrame, size: int = 15_000, overlap: float = 0.5) -> DataFrame:
    """Add ``chunks`` (the source's full chunk count) and ``weight``: how many
    chunks hold each window."""
    step = int(size * (1 - overlap))
    counts = windows.groupBy("source").agg(F.count(F.lit(1)).alias("_fs_w"))
    n = chunk_count(F.col("_fs_w"), size, step)
    w = F.col("window_id")
    lo = F.greatest(F.lit(0), F.ceil((w - size + 1) / step))
    hi = F.least(F.floor(w / step), n - 1)
    return (windows.join(counts, "source").withColumn("chunks", n)
            .withColumn("weight", F.greatest(F.lit(0), hi - lo + 1).cast("long")).drop("_fs_w"))


def interpolate_gaps(rows: DataFrame, features: str = "features", dims: int | None = None,
                     bucket_rows: int = SMALL_BUCKET_ROWS) -> DataFrame:
    """Fill NaN elements linearly over ``pos`` between the nearest known
    elements of the same dimension and source, holding the end values; a
    dimension unknown in every row of a source becomes null.

    Nearest known neighbours come from running windows inside buckets of
    consecutive positions, with per-bucket summaries carried across buckets,
    so a long source is spread over many tasks.
    """
    if dims is None:
        dims = rows.select(F.size(features).alias("n")).agg(F.max("n")).first()[0] or 0
    d = int(dims)
    known = [F.when(~F.isnan(F.col(features)[i]), F.struct(F.col("pos").alias("p"), F.col(features)[i].alias("v")))
             for i in range(d)]
    staged = rows.select("*", *[k.alias(f"_k{i}") for i, k in enumerate(known)],
                         (F.col("pos") / F.lit(bucket_rows)).cast("long").alias("_fs_bucket"))
    before = Window.partitionBy("source", "_fs_bucket").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    # The next known element is the last one seen from the end: a frame that only grows costs one step a row.
    after = Window.partitionBy("source", "_fs_bucket").orderBy(F.desc("pos")).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.select(*rows.columns, "_fs_bucket", *[
        F.last(f"_k{i}", ignorenulls=True).over(before).alias(f"_b{i}") for i in range(d)], *[
        F.last(f"_k{i}", ignorenulls=True).over(after).alias(f"_a{i}") for i in range(d)])
    summary = staged.groupBy("source", "_fs_bucket").agg(
        *[F.max_by(f"_k{i}", F.when(F.col(f"_k{i}").isNotNull(), F.col("pos"))).alias(f"_l{i}") for i in range(d)],
        *[F.min_by(f"_k{i}", F.when(F.col(f"_k{i}").isNotNull(), F.col("pos"))).alias(f"_f{i}") for i in range(d)])
    prev_w = Window.partitionBy("source").orderBy("_fs_bucket").rowsBetween(Window.unboundedPreceding, -1)
    next_w = Window.partitionBy("source").orderBy(F.desc("_fs_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("source", "_fs_bucket", *[
        F.last(f"_l{i}", ignorenulls=True).over(prev_w).alias(f"_pb{i}") for i in range(d)], *[
        F.last(f"_f{i}", ignorenulls=True).over(next_w).alias(f"_na{i}") for i in range(d)])
    joined = local.join(carried, ["source", "_fs_bucket"], "left")
    filled = []
    for i in range(d):
        prev = F.coalesce(F.col(f"_b{i}"), F.col(f"_pb{i}"))
        nxt = F.coalesce(F.col(f"_a{i}"), F.col(f"_na{i}"))
        span = (nxt["p"] - prev["p"]).cast("double")
        line = prev["v"] + (nxt["v"] - prev["v"]) * ((F.col("pos") - prev["p"]).cast("double") / span)
        value = (F.when(~F.isnan(F.col(features)[i]), F.col(features)[i])
                 .when(prev.isNotNull() & nxt.isNotNull() & (span > 0), line)
                 .when(prev.isNotNull() & nxt.isNotNull(), prev["v"])
                 .when(prev.isNotNull(), prev["v"])
                 .when(nxt.isNotNull(), nxt["v"]))
        filled.append(value.cast("float"))
    return joined.select(*[F.array(*filled).alias(features) if c == features else F.col(c) for c in rows.columns])


def without_gaps(rows: DataFrame, features: str = "features") -> DataFrame:
    """The rows with gaps interpolated, or as they are when no element is NaN."""
    # Not a filter: Spark would move that below a choice of sources and read the others too.
    gaps = rows.agg(F.max(F.exists(features, lambda v: F.isnan(v)))).first()[0]
    return interpolate_gaps(rows, features) if gaps else rows
