"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams in order.  A text gets the
language whose profile is nearest to its own list by the out-of-place distance:
the mean number of places by which an n-gram's ranks differ, where an n-gram that
the profile lacks counts as ``PROFILE_SIZE`` places.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowseq.llm.columns import map_columns

PROFILE_SIZE = 400
# Learning reads about so many labelled texts of each language.
SAMPLE_PER_LANGUAGE = 2000
UNDETERMINED = "und"

# N-grams of one to three characters, hashed to this many codes.
CODES = 1 << 16
_IS_LETTER = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each n-gram code occurs in the whole text; None if it has no letter.

    Case is ignored, and each run of other characters counts as one word border.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = np.where(_IS_LETTER[points], points, 0)
    if not points.any():
        return None
    points = np.concatenate([[np.uint32(0)], points, [np.uint32(0)]]).astype(np.uint32)
    points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
    pairs = (points[:-1] * np.uint32(0x9E3779B1)) ^ (points[1:] * np.uint32(0x85EBCA77))
    triples = (pairs[:-1] * np.uint32(0xC2B2AE3D)) ^ (points[2:] * np.uint32(0x27D4EB2F))
    codes = np.concatenate([points[points != 0] * np.uint32(0x9E3779B1), pairs, triples[points[1:-1] != 0]])
    return np.bincount(codes >> 16, minlength=CODES)


def ranked_codes(counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent codes, most frequent first; ties go to the smaller code."""
    present = np.flatnonzero(counts)
    order = present - counts[present] * CODES
    if len(order) > size:
        order = np.partition(order, size)[:size]
    order.sort()
    return order % CODES


@dataclass(frozen=True)
class Profiles:
    """Languages in alphabetical order, and each code's rank in each of them."""

    languages: list[str]
    ranks: np.ndarray

    @classmethod
    def of(cls, codes: dict[str, list[int]], size: int = PROFILE_SIZE) -> Profiles:
        languages = sorted(codes)
        ranks = np.full((len(languages), CODES), size, dtype=np.int32)
        for row, language in enumerate(languages):
            ranks[row, codes[language]] = np.arange(len(codes[language]))
        return cls(languages, ranks)

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score from 0 (nothing in common) to 1 (equal lists)."""
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNDETERMINED, 0.0
        codes = ranked_codes(counts)
        distances = np.abs(self.ranks[:, codes] - np.arange(len(codes))).mean(axis=1)
        best = int(distances.argmin())
        return self.languages[best], float(1 - distances[best] / PROFILE_SIZE)


def learn_profiles(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> Profiles:
    """Learn one profile for each value of ``lang`` from whole texts.

    Rows whose ``lang`` or ``text`` is null teach nothing.  About
    ``sample_per_language`` texts of each language are read, picked by a hash of
    their content; the n-grams are counted in Spark and only the profiles reach
    the driver.
    """
    known = labelled.select("lang", "text").dropna()
    shares = (known.groupBy("lang").count()
              .select("lang", (F.lit(float(sample_per_language)) / F.col("count")).alias("share")))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / F.lit(1_000_003)
    sample = known.join(F.broadcast(shares), "lang").filter(place < F.col("share")).select("lang", "text")

    def make():
        def count(columns: dict) -> dict:
            totals: dict[str, np.ndarray] = {}
            for language, text in zip(columns["lang"], columns["text"]):
                if (counts := ngram_counts(text)) is not None:
                    totals[language] = totals.get(language, 0) + counts
            present = {language: np.flatnonzero(counts) for language, counts in totals.items()}
            return {"lang": [k for k, codes in present.items() for _ in codes],
                    "code": [int(c) for codes in present.values() for c in codes],
                    "n": [int(n) for k, codes in present.items() for n in totals[k][codes]]}

        return count

    grams = map_columns(sample, "lang string, code int, n long", make).groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = grams.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= PROFILE_SIZE)
    codes: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        codes.setdefault(row["lang"], []).append(row["code"])
    return Profiles.of(codes)


def identify_languages(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """All columns of ``documents`` with ``lang_pred`` and ``score`` (0 to 1) added or replaced.

    Only ``text`` is looked at.  A text that is null or has no letter, and any
    text when no language was learned, gets ``und`` and 0.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(profiles)
    kept = [f for f in documents.schema.fields if f.name.lower() not in ("lang_pred", "score")]
    schema = StructType([*kept]).add("lang_pred", "string").add("score", "double")

    def make():
        known = shipped.value

        def identify(columns: dict) -> dict:
            found = [known.identify(text) for text in columns["text"]]
            return columns | {"lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}

        return identify

    return map_columns(documents.select(*[f"`{f.name}`" for f in kept]), schema, make)


def keep_identified(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """The documents whose text is in some language, with all their columns unchanged."""
    shipped = documents.sparkSession.sparkContext.broadcast(profiles)

    def make():
        known = shipped.value

        def keep(columns: dict) -> dict:
            found = [known.identify(text)[0] != UNDETERMINED for text in columns["text"]]
            return {name: [v for v, k in zip(values, found) if k] for name, values in columns.items()}

        return keep

    return map_columns(documents, documents.schema, make)
