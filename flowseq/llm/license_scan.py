"""Licences of files: notices in their text, else the nearest licence file above them.

A file is compared with short statements, standard headers and whole licence texts.  Its words are
read on over line ends and comment marks, so it does not matter how a notice is wrapped
or what surrounds it.  Word pairs that file and notice share show where the notice
would lie, and the stretch of the notice's length there is compared with it by the
cosine of sparse TF-IDF vectors without the most common words.  A word's weight comes from how few
notices hold it; words that none holds weigh most, so that ordinary prose is unlike
every notice.  An SPDX tag names its licence itself.  A file without a notice of its
own takes the licence that a licence file states for the nearest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowseq.llm.spot_fingerprints import ANCHORS
from flowseq.session import new_work_dir

LEAST_COSINE = 0.7
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([._-].*)?$"
# Directories' licences are sent to every executor up to this many, some 20 MB.
BROADCAST_DIRECTORIES = 200_000
# Stretches of files that may be notices are sent to every executor up to this many, some 50 MB.
BROADCAST_STRETCHES = 1_000_000
# The licence expression of an SPDX tag.
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*(\(*\w(?:[\w.:-]*[\w+])?\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*\w(?:[\w.:-]*[\w+])?\)*)*)"
# A notice lies where at least one in this many of its distinctive word pairs are in place.
PAIRS_PER_HIT = 8

# Names by which short statements call a licence.
NAMES = [
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("ISC", "ISC License"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
]
CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
# Wordings that also stand in or beside other licences: they count only in files without another notice.
SHARED_WORDINGS = [
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("LicenseRef-reserved", "All rights reserved."),
]


def known_notices() -> list[tuple[str, str]]:
    """Wordings that state a licence, by SPDX identifier where there is one.

    The whole texts and standard headers are the files ``<licence>.txt`` and
    ``<licence>.header.txt`` in ``licence_texts``.
    """
    texts = sorted((item.name, item.read_text("utf-8")) for item in (resources.files("flowseq.llm") / "licence_texts").iterdir() if item.name.endswith(".txt"))
    found = [(name.removesuffix(".txt").removesuffix(".header"), text) for name, text in texts]
    found += [(licence, f"{verb} under the {name}") for licence, name in NAMES for verb in ("Licensed", "Released")]
    for code, name in CREATIVE_COMMONS:
        found += [(f"CC-{code}-4.0", text) for text in (f"Licensed under CC {code} 4.0.", f"Licensed under a Creative Commons {name} 4.0 International License.",
                                                        f"Creative Commons {name} 4.0 International Public License")]
    found += [("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
              ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.")]
    return found + SHARED_WORDINGS


NOTICES = known_notices()


def _all_words(text: str) -> list[str]:
    return [w for w in re.split(r"[^0-9a-z]+", text.lower()) if w]


def _words(text: str) -> list[str]:
    return [w for w in _all_words(text) if w not in ANCHORS]


def notice_weights(notices: list[tuple[str, str]]) -> tuple[dict[str, float], list[dict[str, float]], float]:
    """Each word's weight, each notice's unit vector, and the weight of words that no notice holds."""
    counts = [Counter(_words(text)) for _, text in notices]
    holding = Counter(word for c in counts for word in c)
    weight = {w: 1 + math.log((1 + len(notices)) / (1 + n)) for w, n in holding.items()}
    vectors = []
    for c in counts:
        norm = math.sqrt(sum((n * weight[w]) ** 2 for w, n in c.items()))
        vectors.append({w: n * weight[w] / norm for w, n in c.items()})
    return weight, vectors, 1 + math.log(1 + len(notices))


def telling_words(vectors: list[dict[str, float]], least: float) -> set[str]:
    """Words of which a text needs at least one to come within ``least`` of any notice.

    A text that shares only a notice's other words has at most their norm as its
    cosine.  The words that weigh least are left out first.
    """
    telling: set[str] = set()
    for vector in vectors:
        left_out = 0.0
        for word in sorted(vector, key=lambda w: (vector[w], w)):
            left_out += vector[word] ** 2
            if left_out >= least**2 - 1e-9:
                telling.add(word)
    return telling


def distinctive_pairs(text: str) -> list[tuple[str, int]]:
    """Pairs of neighbouring words that a notice holds once, with their places; not those of common words only."""
    words = _all_words(text)
    pairs = list(zip(words, words[1:]))
    times = Counter(pairs)
    return [(" ".join(pair), at) for at, pair in enumerate(pairs) if times[pair] == 1 and not (pair[0] in ANCHORS and pair[1] in ANCHORS)]


def find_notices(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = LEAST_COSINE) -> DataFrame:
    """``path``, ``licence`` and ``cosine`` of the notice that each file with one states most closely.

    Tags come first, then the closest notice, and of equally close ones the longest.
    """
    spark = files.sparkSession
    folder = new_work_dir(spark, "licences")
    weight, vectors, unseen = notice_weights(notices)
    terms = F.broadcast(spark.createDataFrame(sorted(weight.items()), "word string, weight double"))
    values = F.broadcast(spark.createDataFrame([(w, i, float(v[w])) for i, v in enumerate(vectors) for w in v], "word string, notice int, value double"))
    pairs = [(pair, i, at) for i, (_, text) in enumerate(notices) for pair, at in distinctive_pairs(text)]
    placed = F.broadcast(spark.createDataFrame(pairs, "pair string, notice int, at int"))
    sizes = [len(_all_words(text)) for _, text in notices]
    distinctive = Counter(i for _, i, _ in pairs)
    about = F.broadcast(spark.createDataFrame(
        [(i, name, n, max(1, n // 16), math.ceil(distinctive[i] / PAIRS_PER_HIT), (name, text) not in SHARED_WORDINGS) for i, ((name, text), n) in enumerate(zip(notices, sizes))],
        "notice int, licence string, length int, step int, least_hits int, own_wording boolean"))

    telling = F.array(*[F.lit(w) for w in sorted(telling_words(vectors, least))])
    tag = F.regexp_extract("text", SPDX_TAG, 1)
    likely = files.select("path", tag.alias("tag"), F.split(F.lower("text"), "[^0-9a-z]+").alias("words")).filter((F.col("tag") != "") | F.arrays_overlap("words", telling))
    likely.withColumn("file", F.monotonically_increasing_id()).write.parquet(f"{folder}/likely")
    likely = spark.read.parquet(f"{folder}/likely")

    # Pairs of a notice that stand in its order are equally far from their places in the notice.
    neighbours = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    shifts = (likely.select("file", F.posexplode(neighbours).alias("pos", "pair")).join(placed, "pair").join(about.select("notice", "step", "least_hits"), "notice")
              .select("file", "notice", "least_hits", "step", (F.col("pos") - F.col("at")).alias("shift")))
    hits = (shifts.groupBy("file", "notice", "least_hits", F.floor(F.col("shift") / F.col("step")).alias("place")).agg(F.count("shift").alias("hits"), F.min("shift").alias("shift"))
            .filter(F.col("hits") >= F.col("least_hits")))
    hits.groupBy("file", "notice").agg(F.max_by("shift", F.struct("hits", -F.col("shift"))).alias("shift")).write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches")
    few = stretches.count() <= BROADCAST_STRETCHES
    stretches = stretches.join(about.select("notice", "length"), "notice")
    stretches = F.broadcast(stretches) if few else stretches   # leaves the files' words where they are
    start, end = F.greatest("shift", F.lit(0)), F.greatest(F.col("shift") + F.col("length"), F.lit(0))
    words = (stretches.join(likely.select("file", "words"), "file")
             .select("file", "notice", F.explode(F.slice("words", start + 1, F.greatest(end - start, F.lit(0)))).alias("word")).filter(~F.col("word").isin("", *ANCHORS))
             .groupBy("file", "notice", "word").count().join(terms, "word", "left").join(values, ["word", "notice"], "left")
             .withColumn("own", F.col("count") * F.coalesce("weight", F.lit(unseen))))
    cosine = F.sum(F.col("own") * F.coalesce("value", F.lit(0.0))) / F.sqrt(F.sum(F.col("own") * F.col("own")))
    scored = words.groupBy("file", "notice").agg(F.round(cosine, 9).alias("cosine")).filter(F.col("cosine") >= least)

    stated = (scored.join(about, "notice").join(likely.select("file", "path"), "file")
              .select("path", "licence", "cosine", F.struct(F.lit(False).alias("tag"), "own_wording", "cosine", "length", (-F.col("notice")).alias("first")).alias("rank")))
    tagged = likely.filter("tag <> ''").select("path", F.col("tag").alias("licence"), F.lit(1.0).alias("cosine"), F.struct(
        F.lit(True).alias("tag"), F.lit(True).alias("own_wording"), F.lit(1.0).alias("cosine"), F.lit(0).alias("length"), F.lit(0).alias("first")).alias("rank"))
    best = stated.union(tagged).groupBy("path").agg(F.max(F.struct("rank", "licence", "cosine")).alias("best"))
    best.select("path", "best.licence", "best.cosine").write.parquet(f"{folder}/found")
    return spark.read.parquet(f"{folder}/found")


def _parent(path: Column) -> Column:
    """The directory of a path; the empty string stands for the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licences(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = LEAST_COSINE) -> DataFrame:
    """All columns of ``files`` but ``text``, with ``licence``, ``cosine`` and ``stated_in``.

    ``files`` has the columns ``path``, with ``/`` between directories, and
    ``text``.  ``stated_in`` is the file's own path, or that of the licence file
    whose licence it takes; all three are null for a file without a licence.  Of
    several licence files in one directory the one most like a notice counts, then
    the first by name.  Files without a path or a text have no notice of their own.
    Rows with equal paths share the best notice among them.
    """
    own = find_notices(files.select("path", "text").dropna(), notices, least)
    stating = own.filter(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
    directories = (stating.groupBy(_parent(F.col("path")).alias("above"))
                   .agg(F.min_by(F.struct("licence", "cosine", F.col("path").alias("stated_in")), F.struct(-F.col("cosine"), "path")).alias("rule")))
    if directories.count() <= BROADCAST_DIRECTORIES:
        directories = F.broadcast(directories)

    # The nearest directory is the longest path among those above.
    used = files.select(_parent(F.col("path")).alias("directory")).dropna().distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (used.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(directories, "above")
                 .groupBy("directory").agg(F.max_by("rule", F.length("above")).alias("rule")))

    others = [c for c in files.columns if c.lower() not in ("text", "licence", "cosine", "stated_in", "directory", "rule", "notice")]
    own = own.select("path", F.struct("licence", "cosine", F.col("path").alias("stated_in")).alias("notice"))
    placed = (files.select(*others).withColumn("directory", _parent(F.col("path"))).join(own, "path", "left").join(inherited, "directory", "left")
              .withColumn("found", F.coalesce("notice", "rule")))
    return placed.select(*others, "found.licence", "found.cosine", "found.stated_in")
