"""Collocations: phrases of two to four words that are far more frequent than chance.

Every word of a text starts a suffix, of which the first four words matter.  Suffixes
are sent to groups by their leading words, so that all suffixes with the same start
meet.  Each group sorts pointers to its suffixes by a multikey three-way quicksort,
word by word to the fourth.  The pointers equal to the pivot share a phrase, and their
number is its count.  Parts with too few suffixes for a frequent phrase are abandoned.

A frequent leading word would fill its group.  The most frequent words, as many as
there are groups, therefore don't decide alone: a suffix is routed by its words up to
the first that is not one of them.  No other word makes up more than one group's
share of all words.  Phrases made of frequent words only would be spread over groups
by this, so they are also sent as short suffixes of their own, which equal ones
merge into before the shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowseq.session import new_work_dir

MAX_WORDS = 4
# Suffixes that one group should hold, and words that a task gathers before it sends them on.
GROUP_SUFFIXES = 1_000_000
GATHERED_WORDS = 1_000_000

# A to Z become lower case, tabs blanks, and everything that ends a piece a full stop.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")
_STOP = b"."


def _tokens(text: str) -> list[bytes]:
    """Words of a text in order, with a full stop after every piece."""
    return text.encode().translate(_PLAIN).replace(_STOP, b" . ").split() + [_STOP]


def _gathered(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[dict[str, list[bytes]]]:
    """Tokens by language, in portions of about ``most`` or one text if it is longer."""
    tokens, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            found = _tokens(text.as_py())
            tokens[lang.as_py()] += found
            size += len(found)
            if size >= most:
                yield tokens
                tokens, size = defaultdict(list), 0
    if size:
        yield tokens


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").filter("text is not null")


def count_words(documents: DataFrame) -> DataFrame:
    """Occurrences ``f`` of every ``word`` of each ``lang``; words are UTF-8 bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _gathered(batches, GATHERED_WORDS):
            for lang, words in tokens.items():
                counts = Counter(words)
                del counts[_STOP]
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(counts), pa.string()),
                                                  "word": pa.array(list(counts), pa.binary()),
                                                  "f": pa.array(list(counts.values()), pa.int64())})

    return _texts(documents).mapInArrow(run, "lang string, word binary, f long").groupBy("lang", "word").agg(F.sum("f").alias("f"))


def _routed(words: list[bytes], hot: set[bytes], groups: int) -> Iterator[tuple[int, dict]]:
    """The distinct suffixes of one portion of words, by group.

    A suffix has up to four word numbers (0 after its end), its number of occurrences and
    the length ``least`` from which on it counts for the phrases at its start.
    """
    numbers = defaultdict(count().__next__)
    numbers[_STOP]
    text = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    vocabulary = np.array(list(numbers), dtype=object)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
    hashes[0] = 0
    is_hot = np.fromiter((word in hot for word in numbers), bool, len(numbers))

    columns = [text]
    for k in range(1, MAX_WORDS):
        later = np.append(text[k:], np.zeros(min(k, len(text)), np.int64))
        columns.append(np.where(columns[-1] == 0, 0, later))
    suffixes = np.stack(columns)[:, text != 0]
    length = (suffixes != 0).sum(axis=0)
    open_ended = np.logical_and.accumulate(is_hot[suffixes] & (suffixes != 0), axis=0).sum(axis=0)
    least = np.minimum(open_ended + 1, length)
    parts, leasts = [suffixes], [least]
    for size in range(1, MAX_WORDS):
        short = suffixes[:, least > size].copy()
        short[size:] = 0
        parts.append(short)
        leasts.append(np.full(short.shape[1], size))
    suffixes, least = np.concatenate(parts, axis=1), np.concatenate(leasts).astype(np.uint8)

    route = np.zeros(len(least), np.uint64)
    whole = np.zeros(len(least), np.uint64)
    for k in range(MAX_WORDS):
        whole = (whole ^ hashes[suffixes[k]]) * np.uint64(0x9E3779B97F4A7C15)
        whole ^= whole >> np.uint64(29)
        route = np.where(least == k + 1, whole, route)
    group = (route % np.uint64(groups)).astype(np.int64)
    # Equal suffixes end up side by side.  Should two hashes clash, some stay apart, which does no harm.
    order = np.lexsort((whole, group))
    suffixes, least, group = suffixes[:, order], least[order], group[order]
    starts = np.flatnonzero(np.append(True, (suffixes[:, 1:] != suffixes[:, :-1]).any(axis=0)))
    times = np.diff(np.append(starts, len(least))).astype(np.uint32)
    suffixes, least, group = suffixes[:, starts], least[starts], group[starts]
    edges = np.flatnonzero(np.append(True, group[1:] != group[:-1])).tolist() + [len(group)]
    for start, end in zip(edges, edges[1:]):
        used, local = np.unique(suffixes[:, start:end], return_inverse=True)
        if used[0] != 0:
            used, local = np.append(0, used), local + 1
        yield int(group[start]), {"words": b"\n".join(vocabulary[used[1:]]), "suffixes": local.astype(np.uint32).tobytes(),
                                  "least": least[start:end].tobytes(), "times": times[start:end].tobytes()}


def sort_suffixes(suffixes: np.ndarray, least: np.ndarray, times: np.ndarray, min_count: int) -> Iterator[tuple[np.ndarray, int]]:
    """Phrases with at least ``min_count`` occurrences, as word numbers, with their counts.

    ``suffixes`` has a row for each place in a suffix.  A part of the pointers that
    holds fewer occurrences than wanted is dropped without sorting it further.
    """
    pending = [(np.arange(len(times)), 0)]
    while pending:
        pointers, depth = pending.pop()
        if times[pointers].sum() < min_count:
            continue
        words = suffixes[depth, pointers]
        pivot = words[len(words) // 2]
        pending += [(pointers[words < pivot], depth), (pointers[words > pivot], depth)]
        if pivot == 0:
            continue
        equal = pointers[words == pivot]
        found = int(times[equal][least[equal] <= depth + 1].sum())
        if found >= min_count:
            yield suffixes[:depth + 1, equal[0]], found
        if depth + 1 < MAX_WORDS:
            pending.append((equal, depth + 1))


def count_phrases(documents: DataFrame, hot: dict[str, set[bytes]], groups: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase`` (words joined by blanks), its number of words ``size`` and occurrences ``f``.

    Holds phrases of one to four words with at least ``min_count`` occurrences.  ``hot``
    has words by language that occur too often to lead a group alone; any choice gives
    the same result.
    """
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _gathered(batches, GATHERED_WORDS):
            for lang, words in tokens.items():
                if len(words) == words.count(_STOP):
                    continue
                rows = [{"lang": lang, "part": part} | packed for part, packed in _routed(words, hot.get(lang, set()), groups)]
                yield pa.RecordBatch.from_pylist(rows, schema=routed_schema)

    def sort(table: pa.Table) -> pa.Table:
        numbers = defaultdict(count(1).__next__)
        suffixes, least, times = [], [], []
        for row in table.select(["words", "suffixes", "least", "times"]).to_batches():
            for words, packed, lengths, occurrences in zip(*(column.to_pylist() for column in row.columns)):
                known = words.split(b"\n")
                shared = np.append(0, np.fromiter(map(numbers.__getitem__, known), np.uint32, len(known))).astype(np.uint32)
                suffixes.append(shared[np.frombuffer(packed, np.uint32).reshape(MAX_WORDS, -1)])
                least.append(np.frombuffer(lengths, np.uint8))
                times.append(np.frombuffer(occurrences, np.uint32))
        vocabulary = [b"", *numbers]
        found = list(sort_suffixes(np.concatenate(suffixes, axis=1), np.concatenate(least),
                                   np.concatenate(times).astype(np.int64), min_count))
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(found), pa.string()),
                         "phrase": pa.array([b" ".join(vocabulary[w] for w in words).decode() for words, _ in found], pa.string()),
                         "size": pa.array([len(words) for words, _ in found], pa.int32()),
                         "f": pa.array([f for _, f in found], pa.int64())})

    routed_schema = pa.schema([("lang", pa.string()), ("part", pa.int32()), ("words", pa.binary()), ("suffixes", pa.binary()),
                               ("least", pa.binary()), ("times", pa.binary())])
    routed = _texts(documents).mapInArrow(route, "lang string, part int, words binary, suffixes binary, least binary, times binary")
    return routed.groupBy("lang", "part").applyInArrow(sort, "lang string, phrase string, size int, f long")


def _part(start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def score_phrases(counted: DataFrame) -> DataFrame:
    """Score phrases of two or more words by their weakest cut, with ``a``, ``l``, ``r`` and ``score``.

    A cut's score is ``floor(2000000 * a / (l + r))``, where ``a`` counts the phrase and
    ``l`` and ``r`` its two parts.  The lowest counts, and among equals the first.  Every
    part must be in ``counted``; it is at least as frequent as its phrase.
    """
    phrases = counted.filter("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "size", "a", "k", _part(F.lit(1), F.col("k")).alias("first"),
                       _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    cuts = (cuts.join(counted.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(counted.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]))
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div cast(l + r as decimal(20, 0))")
    weakest = cuts.groupBy("lang", "phrase").agg(F.first("size").alias("size"), F.first("a").alias("a"),
                                                 F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def drop_fragments(scored: DataFrame, percent: int) -> DataFrame:
    """Drop phrases inside a longer one that occurs at least ``percent`` in a hundred times as often."""
    longer = scored.filter("size > 2").select("lang", "size", "a", F.split("phrase", " ").alias("words"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: _part(start, size))))
    inside = (longer.select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    return scored.join(inside, ["lang", "phrase"], "left").filter(
        F.coalesce(F.col("around"), F.lit(0)).cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * percent).drop("around")


def mine_phrases(documents: DataFrame, min_count: int = 30, fragment_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language, best first.

    Texts are lower-cased (A to Z only) and cut into pieces at ``. , ; : ! ?`` and line
    ends, and phrases lie within a piece.  Columns: ``lang``, ``rank``, ``phrase``, its
    count ``a``, the counts ``l`` and ``r`` of the parts at its weakest cut, the
    language's number of words ``n``, and ``score``.  Ties go to the more frequent
    phrase, then to the first in byte order.

    A null text counts as empty, a null ``lang`` as ``und``.  Repeated rows count each.
    An empty table gives no rows.  Other columns are ignored.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "phrases")
    count_words(documents).write.parquet(f"{work}/words")
    words = spark.read.parquet(f"{work}/words")
    total = words.agg(F.sum("f")).first()[0] or 0
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // GROUP_SUFFIXES))
    hot = defaultdict(set)
    for row in words.orderBy(F.desc("f")).limit(groups).collect():
        hot[row["lang"]].add(bytes(row["word"]))
    count_phrases(documents, dict(hot), groups, min_count).write.parquet(f"{work}/phrases")

    kept = drop_fragments(score_phrases(spark.read.parquet(f"{work}/phrases")), fragment_percent)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
