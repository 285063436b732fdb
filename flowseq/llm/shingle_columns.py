"""Word and shingle hashes of text columns as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
_WHITE_SPACE = r"[ \t\n\x0B\f\r]+"


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the lower-case words of a text in order; empty for null and blank texts."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), _WHITE_SPACE)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingle_hashes(hashes: Column) -> Column:
    """Distinct hashes of runs of five words, given all word hashes; a shorter text is one run."""
    runs = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (SHINGLE_WORDS - 1), F.lit(0))),
                       lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, SHINGLE_WORDS)]))
    whole = F.array(F.xxhash64(F.concat_ws(" ", hashes.cast("array<string>"))))
    return F.when(F.size(hashes) >= SHINGLE_WORDS, F.array_distinct(runs)).when(F.size(hashes) > 0, whole).otherwise(F.array().cast("array<bigint>"))
