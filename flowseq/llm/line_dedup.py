"""Removal of lines that repeat, exactly or nearly, an earlier line of the corpus.

This is an exact set-similarity join.  A line's tokens are its distinct five-word
shingles, and two lines match when the Jaccard similarity of their token sets is
``SIMILARITY`` or more.  With every set in one global order, rarest tokens first,
matching lines must share a token within their first few, their prefixes.  So lines
meet on prefix tokens only, and pairs that the sets' lengths or the shared token's
positions rule out are dropped before the sets themselves are compared.

Equal lines are one line by then.  Lines that share a token are first compared with
the earliest of them.  Those that match it are settled; the others are compared with
the rest, except where the distances to the earliest line already tell, as Jaccard
distance is a metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowseq.llm.shingle_columns import shingle_hashes, word_hashes
from flowseq.session import new_work_dir, short_lived_shuffles

SIMILARITY = 0.75
# Tokens are counted in this many buckets by hash.  A token in more than a small share of
# all lines stands out in its bucket; the exact order among the others does not matter.
BUCKETS = 1 << 13
# Shared tokens are looked for in one part of all tokens after another, so that only
# one part's rows are on disk at a time.
TOKEN_PARTS = 4
_STAYING = "_staying_lines"
_KEY = "_document_key"


def numbered_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0) and ``line`` of every line that is not blank."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.filter(F.col("line").rlike(r"[^ \t\x0B\f\r]"))


def _tokens() -> Column:
    return shingle_hashes(F.col("hashes"))


def _rarity(lines: DataFrame) -> Column:
    """The place of each bucket when they are ordered by how many tokens they hold, as a constant array."""
    tokens = lines.select(word_hashes(F.col("line")).alias("hashes")).select(F.explode(_tokens()).alias("token"))
    counts = tokens.groupBy(F.col("token").bitwiseAND(BUCKETS - 1).alias("bucket")).count().collect()
    sizes = {r["bucket"]: r["count"] for r in counts}
    places = {b: i for i, b in enumerate(sorted(range(BUCKETS), key=lambda b: (sizes.get(b, 0), b)))}
    return F.split(F.lit(",".join(str(places[b]) for b in range(BUCKETS))), ",").cast("array<bigint>")


def _prefix_length(n: Column) -> Column:
    return n - F.ceil(n * SIMILARITY - 1e-9).cast("int") + 1


def _can_match(n: str, at: str, other_n: str, other_at: str) -> Column:
    """Whether sets of these lengths whose first common token is at these positions can be similar enough.

    Nothing before the first common token is shared.  A matching pair also meets on
    that token, so a pair dropped at a later one is not lost.
    """
    a, i, b, j = (F.col(c) for c in (n, at, other_n, other_at))
    most = F.least(a - i, b - j)
    return (F.least(a, b) >= F.lit(SIMILARITY) * F.greatest(a, b) - 1e-9) & (most * (1 + SIMILARITY) >= F.lit(SIMILARITY) * (a + b) - 1e-9)


def kept_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``kept``, the ascending numbers of its lines that repeat no earlier line.

    Lines are numbered from 0, and come earlier by ``doc_id``, then number.  Case
    and the amount of white space do not matter.  A line of fewer than five words
    matches only lines of the same words.  Blank lines are never kept, and
    documents without a kept line have no row.  Rows that share an id count as one
    document.
    """
    with short_lived_shuffles(documents.sparkSession):
        return _kept_lines(documents)


def _kept_lines(documents: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    folder = new_work_dir(spark, "lines")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    lines = numbered_lines(documents.select("doc_id", "text").filter("doc_id is not null"))
    rarity = _rarity(lines)
    in_order = F.sort_array(F.transform(_tokens(), lambda t: F.shiftleft(F.get(rarity, t.bitwiseAND(BUCKETS - 1).cast("int")), 50)
                                        .bitwiseOR(F.shiftrightunsigned(t, 14))))
    hashed = lines.select("doc_id", "line_no", word_hashes(F.col("line")).alias("hashes"))
    sets = hashed.select("doc_id", "line_no", F.xxhash64("hashes").alias("key"), F.hash("hashes").alias("check"), in_order.alias("tokens"))
    prefix = F.slice("tokens", 1, _prefix_length(F.size("tokens")))
    place = F.struct("doc_id", "line_no")
    distinct = kept(sets.groupBy("key", "check").agg(F.min(F.struct("doc_id", "line_no", F.size("tokens").alias("n"), prefix.alias("prefix"))).alias("first"))
                    .select("first.*"), "distinct")

    same_token = Window.partitionBy("token")
    postings = distinct.select(place.alias("line"), "n", F.posexplode("prefix").alias("at", "token"))
    for part in range(TOKEN_PARTS):
        (postings.filter(F.pmod("token", F.lit(TOKEN_PARTS)) == part).withColumn("lines", F.count("n").over(same_token)).filter("lines > 1")
         .withColumn("head", F.min(F.struct("line", "n", "at")).over(same_token)).write.mode("append").parquet(f"{folder}/shared"))
    shared = spark.read.parquet(f"{folder}/shared")
    heads = (shared.select("line", "n", "at", F.col("head.line").alias("earlier"), F.col("head.n").alias("head_n"), F.col("head.at").alias("head_at"))
             .filter((F.col("earlier") < F.col("line")) & _can_match("n", "at", "head_n", "head_at"))
             .select("earlier", "line").distinct())
    first_found = kept(_similarities(kept(heads, "heads"), documents), "first")

    # Lines still without a match meet all earlier lines on their tokens, but those whose distances to the head differ too much.
    settled = first_found.filter(F.col("similarity") >= SIMILARITY).select("line").distinct()
    measured = first_found.select("line", F.col("earlier").alias("head_line"), (1 - F.col("similarity")).alias("distance"))
    tokens = (shared.filter("lines > 2").select("token", "line", "n", "at", F.col("head.line").alias("head_line")).filter("line <> head_line")
              .join(measured, ["line", "head_line"], "left"))
    earlier = tokens.select("token", F.col("line").alias("earlier"), F.col("n").alias("other_n"), F.col("at").alias("other_at"), F.col("distance").alias("other_distance"))
    unlike = F.abs(F.col("distance") - F.col("other_distance")) > 1 - SIMILARITY + 1e-9
    rest = (tokens.join(settled, "line", "left_anti").join(earlier, "token")
            .filter((F.col("earlier") < F.col("line")) & _can_match("n", "at", "other_n", "other_at") & ~F.coalesce(unlike, F.lit(False)))
            .select("earlier", "line").distinct())
    # Written first, as Spark would move the condition below the steps that make the sets and repeat these.
    found = kept(_similarities(kept(rest, "rest"), documents), "second").filter(F.col("similarity") >= SIMILARITY).select("line")
    repeated = settled.union(found).distinct().select("line.*")
    return (distinct.select("doc_id", "line_no").join(repeated, ["doc_id", "line_no"], "left_anti")
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("kept")))


def _marked(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``lines`` at the places ``wanted``, and a few others.

    Every wanted place sets a bit by its hash.  Only the bits are sent to the executors,
    some ten bytes a place, so that other lines are dropped without moving any text.
    """
    bits = 1 << max(wanted.count() * 16, 64).bit_length()
    bit = F.xxhash64("doc_id", "line_no").bitwiseAND(bits - 1)
    mask = F.expr("shiftleft(1L, cast(_bit & 63 as int))")
    marks = wanted.withColumn("_bit", bit).groupBy(F.shiftright("_bit", 6).alias("_group")).agg(F.bit_or(mask).alias("_marks"))
    found = lines.withColumn("_bit", bit).withColumn("_group", F.shiftright("_bit", 6)).join(F.broadcast(marks), "_group")
    return found.filter(F.col("_marks").bitwiseAND(mask) != 0).select(lines.columns)


def _similarities(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``similarity``, from whole token sets, to pairs of lines ``earlier`` and ``line``."""
    wanted = pairs.select(F.explode(F.array("earlier", "line")).alias("place")).distinct().select("place.*")
    lines = _marked(numbered_lines(documents.select("doc_id", "text")), wanted).select(F.struct("doc_id", "line_no").alias("place"), "line")
    # Texts are moved rather than token sets, which are larger.
    first, second = (lines.select(F.col("place").alias(k), F.col("line").alias(v)) for k, v in (("earlier", "x"), ("line", "y")))
    hashed = pairs.join(first, "earlier").join(second, "line").select("earlier", "line", *[word_hashes(F.col(c)).alias(c) for c in ("x", "y")])
    sets = hashed.select("earlier", "line", *[shingle_hashes(F.col(c)).alias(c) for c in ("x", "y")])
    common = sets.select("earlier", "line", (F.size("x") + F.size("y")).alias("both"), F.size(F.array_intersect("x", "y")).alias("common"))
    return common.select("earlier", "line", (F.col("common") / (F.col("both") - F.col("common"))).alias("similarity"))


def _with_keys(documents: DataFrame) -> tuple[DataFrame, str]:
    """The documents and the column that tells them apart: ``doc_id``, or a new one if some have none.

    Each document without an id gets a key of its own, after all ids.
    """
    if documents.filter("doc_id is null").isEmpty():
        return documents, "doc_id"
    unnamed = F.col("doc_id").isNull()
    key = F.struct(unnamed.alias("unnamed"), "doc_id", F.when(unnamed, F.xxhash64("text")).alias("content"),
                   F.when(unnamed, F.monotonically_increasing_id()).alias("row"))
    # Written, as the row numbers may differ when they are computed again.
    folder = new_work_dir(documents.sparkSession, "keyed")
    documents.withColumn(_KEY, key).write.parquet(f"{folder}/documents")
    return documents.sparkSession.read.parquet(f"{folder}/documents"), _KEY


def _kept_by_key(documents: DataFrame, key: str) -> DataFrame:
    return kept_lines(documents.select(F.col(key).alias("doc_id"), "text")).withColumnRenamed("doc_id", key)


def remove_repeated_lines(documents: DataFrame, least_left: float = 0.0) -> DataFrame:
    """The documents without repeated and blank lines, with all their columns.

    ``n_chars``, where there is such a column, is set to the new length.  A document
    whose every line repeats earlier ones goes; one whose text is null or blank
    stays as it is.  Documents without an id come after all others.

    A document of which less than the share ``least_left`` of its characters would be
    left stays whole instead.  It is a copy of others rather than a text with repeated
    lines, and near-duplicate removal can only tell so from its whole text.
    """
    columns, schema = documents.columns, documents.schema
    documents, key = _with_keys(documents)
    lines = F.split("text", "\n")
    text = F.concat_ws("\n", F.transform(_STAYING, lambda i: F.get(lines, i)))
    blank = ~F.coalesce(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))
    staying = _kept_by_key(documents, key).withColumnRenamed("kept", _STAYING)
    left = F.coalesce(F.char_length(text), F.lit(0))
    whole = blank | (left < F.lit(least_left) * F.char_length("text"))
    joined = documents.join(staying, key, "left").filter(F.col(_STAYING).isNotNull() | whole)
    result = joined.withColumn("text", F.when(whole, F.col("text")).otherwise(text))
    if "n_chars" in columns:
        result = result.withColumn("n_chars", F.char_length("text").cast(schema["n_chars"].dataType))
    return result.select(columns)


def count_repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines`` (without blank ones), ``n_kept`` and ``kept`` of every document."""
    size = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(r"[^ \t\x0B\f\r]")))
    documents, key = _with_keys(documents)
    counted = documents.select(*{"doc_id": 0, key: 0}, size.alias("n_lines")).join(_kept_by_key(documents, key), key, "left")
    return counted.select("doc_id", "n_lines", F.coalesce(F.size("kept"), F.lit(0)).alias("n_kept"),
                          F.coalesce("kept", F.array().cast("array<int>")).alias("kept"))
