"""Document fingerprints from chains of content words that follow common words.

Every common word (anchor) in a text starts a chain: itself and the next content
words, with other common words skipped.  Menus and lists hold few anchors, so the
chains describe running prose.  A text's fingerprint lists the hashes of its
chains, so equal texts have equal fingerprints and the Jaccard similarity of two
fingerprints tells how much prose two texts share.
"""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from flowseq.llm.columns import SLICE_ROWS, map_columns
from flowseq.llm.words import distinct, hashed, plain_words

# Common words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be by for from in is it of on or that the this to was with
als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
au avec dans de des du en est et la le les par pas pour que qui sur un une
al con de del el en es la las lo los no para por que se su un una y
""".split()
CHAIN_WORDS = 2
NO_ID = -(1 << 63)
_ANCHOR_CODES = np.unique(hashed([a.encode() for a in ANCHORS], zlib.crc32))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def chains(text: str | None) -> np.ndarray:
    """The sorted distinct chain hashes of a whole text.

    A text without a complete chain has one hash, of all its words, or none when
    it has no word.
    """
    words = plain_words(text)
    codes = hashed(words, zlib.crc32)
    common = _ANCHOR_CODES[np.minimum(np.searchsorted(_ANCHOR_CODES, codes), len(_ANCHOR_CODES) - 1)] == codes
    content = codes[~common]
    starts = np.cumsum(~common)[common]  # content words before each anchor
    complete = starts + CHAIN_WORDS <= len(content)
    mixed, starts = codes[common][complete], starts[complete]
    if not len(mixed):
        return np.array([zlib.crc32(b" ".join(words))] if words else [], dtype=np.uint32)
    for k in range(CHAIN_WORDS):
        mixed = (mixed ^ mixed >> np.uint64(29)) * _ODD + content[starts + k]
    mixed = (mixed ^ mixed >> np.uint64(29)) * _ODD
    return distinct((mixed >> np.uint64(32)).astype(np.uint32))


def to_text(hashes: np.ndarray) -> str:
    """Eight hexadecimal digits for each hash, in ascending order."""
    return hashes.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two chain sets; two empty sets are equal.

    When the set lengths alone show that it is under ``least``, the sets are not
    compared and the result is 0.
    """
    if not len(a) and not len(b):
        return 1.0
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def fingerprint(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``n_chains`` of every whole text; null counts as empty."""

    def make():
        def prints(columns: dict) -> dict:
            found = [chains(t) for t in columns["text"]]
            return {"doc_id": columns["doc_id"], "fingerprint": [to_text(h) for h in found], "n_chains": [len(h) for h in found]}

        return prints

    return map_columns(documents.select("doc_id", "text"), "doc_id long, fingerprint string, n_chains int", make)


def similar_fingerprints(prints: DataFrame, least: float = 0.75) -> DataFrame:
    """Pairs of different fingerprints whose likeness is ``least`` or more.

    Takes the result of :func:`fingerprint`.  Returns ``doc_id``, ``other_id``
    (the larger) and ``likeness``; documents with equal fingerprints are stood for
    by the smallest id among them, and those without a chain match nothing.

    Fingerprints are partitioned by length so that a match lies in the same or
    the next partition.  Within those they meet on the first hashes of the sorted
    sets only, as two sets this similar must share one there.
    """
    step = math.log(1 / least)
    sets = (prints.filter(F.col("n_chains") > 0).groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
            .withColumn("n", (F.length("fingerprint") / 8).cast("int"))
            .withColumn("part", F.floor(F.log("n") / step + 1e-9)))
    prefix = F.transform(F.sequence(F.lit(0), F.col("n") - F.ceil(F.col("n") * least - 1e-9).cast("int")),
                         lambda i: F.substring("fingerprint", i * 8 + 1, F.lit(8)))
    keys = sets.select("doc_id", "n", "part", F.explode(prefix).alias("hash"))
    own = keys.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), "hash", F.explode(F.array("part", F.col("part") + 1)).alias("meets"), "part")
    other = keys.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), "hash", F.col("part").alias("meets"))
    in_order = (F.col("meets") > F.col("part")) | (F.col("a") < F.col("b"))
    candidates = (own.join(other, ["hash", "meets"]).filter(in_order & (F.col("a") != F.col("b")))
                  .filter(F.least("n_a", "n_b") >= F.lit(least) * F.greatest("n_a", "n_b"))
                  .select(F.least("a", "b").alias("doc_id"), F.greatest("a", "b").alias("other_id")).distinct())
    first, second = (sets.select(F.col("doc_id").alias(k), F.col("fingerprint").alias(v)) for k, v in (("doc_id", "x"), ("other_id", "y")))
    paired = candidates.join(first, "doc_id").join(second, "other_id").select("doc_id", "other_id", "x", "y")

    def make():
        def compare(columns: dict) -> dict:
            read = lambda s: np.frombuffer(bytes.fromhex(s), dtype=">u4")
            found = [likeness(read(x), read(y), least) for x, y in zip(columns["x"], columns["y"])]
            return {"doc_id": columns["doc_id"], "other_id": columns["other_id"], "likeness": found}

        return compare

    return map_columns(paired, "doc_id long, other_id long, likeness double", make).filter(F.col("likeness") >= least)


def with_next_text(documents: DataFrame) -> DataFrame:
    """Rows ``bucket``, ``borrowed``, ``doc_id``, ``text``, sorted by these within partitions.

    A bucket holds a range of document ids and, marked as borrowed, a copy of the
    first row of the next one; the last bucket borrows the very first row.  Each
    row's successor is thus the row after it.  The range limits are fixed
    numbers, so a row's bucket depends on nothing but its id.
    """
    spark = documents.sparkSession
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shares = [i / parts for i in range(1, parts)]
    limits = sorted(set(rows.select(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] or []))
    bucket = F.size(F.filter(F.array(*[F.lit(x) for x in limits]), lambda x: x <= F.col("doc_id"))) if limits else F.lit(0)
    placed = rows.withColumn("bucket", bucket)
    firsts = {r["bucket"]: r["first"] for r in placed.groupBy("bucket").agg(F.min("doc_id").alias("first")).collect()}
    used = sorted(firsts)
    lends = {firsts[b]: used[i - 1] for i, b in enumerate(used)}  # the first bucket lends to the last
    place = F.struct(F.col("bucket"), F.lit(False).alias("borrowed"))
    if lends:
        to = F.create_map(*[F.lit(x) for pair in lends.items() for x in pair])
        copy = F.struct(F.element_at(to, F.col("doc_id")).alias("bucket"), F.lit(True).alias("borrowed"))
        places = F.when(F.col("doc_id").isin(list(lends)), F.array(place, copy)).otherwise(F.array(place))
    else:
        places = F.array(place)
    return (placed.withColumn("place", F.explode(places)).select("place.*", "doc_id", "text")
            .repartition(parts, "bucket").sortWithinPartitions("bucket", "borrowed", "doc_id", "text"))


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare them.

    The edited text keeps the first half and goes on with the start of the next
    document's text by ``doc_id`` (the last document's next is the first).  One row
    per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints,
    and the likeness of the text's fingerprint to the edited text's and to the next
    document's.  A null text counts as empty, a null id comes first, rows with
    equal ids follow each other by text, and other columns are ignored.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def run(batches):
        held = None  # the row that waits for its successor
        for batch in batches:
            out = {f.name: [] for f in arrow}
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS).to_pydict()
                for bucket, borrowed, doc_id, text in zip(rows["bucket"], rows["borrowed"], rows["doc_id"], rows["text"]):
                    own = chains(text)
                    if held and held[0] == bucket:
                        _, before_id, before, before_chains = held
                        changed = edited(before, text)
                        changed_chains = chains(changed)
                        values = (None if before_id == NO_ID else before_id, len(before), hashlib.sha256(changed.encode()).hexdigest(),
                                  to_text(before_chains), to_text(changed_chains), likeness(before_chains, changed_chains),
                                  likeness(before_chains, own))
                        for column, value in zip(out.values(), values):
                            column.append(value)
                    held = None if borrowed else (bucket, doc_id, text, own)
            yield pa.RecordBatch.from_pydict(out, schema=arrow)

    struct = _parse_datatype_string(schema)
    arrow = to_arrow_schema(struct)
    return with_next_text(documents).mapInArrow(run, struct)
