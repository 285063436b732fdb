"""Corpus operators against brute force and exact round trips, on rows made up for the tests."""

import hashlib
import itertools
import os
import random
import textwrap
from importlib import resources

import pytest
import tiktoken
from tokenizers import Tokenizer

from flowseq.llm import (byte_bpe, decontaminate, html_text, language_id, license_scan, line_dedup, near_dedup,
                         spot_fingerprints, token_counts)
from flowseq.llm.components import connected_components
from flowseq.session import new_work_dir

DOCS = "doc_id long, text string, lang string, n_chars long, kept string, score string"


def docs(spark, texts, langs=None):
    """Rows with null values and with columns named like some that the operators add."""
    rows = [(i, t, langs[i] if langs else None, None, "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ne", "ru", "sto"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def changed(text, seed, n):
    rng, words = random.Random(seed), text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


def runs(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


ODD = [None, "", "  \n\t ", "one", "One", "two words", "émile ÉMILE 漢字 🙂", "<|endoftext|> it's  \n\n  x", "a" * 40_000, "word " * 30_000]


@pytest.fixture(scope="module")
def copies():
    base = [prose(i, 120) for i in range(12)]
    near = [changed(b, k, n) for b in base[:6] for k, n in enumerate([1, 2, 4, 6, 9, 14])]
    return [*ODD, *base, *near, *base[:3], *base[:3]]


def test_near_duplicates_equal_all_pairs(spark, copies):
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs(spark, copies)).collect()}
    sets = [runs(t or "") for t in copies]
    parent = list(range(len(copies)))
    changes = True
    linked = [(i, j) for i, j in itertools.combinations(range(len(copies)), 2)
              if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while changes:
        changes = False
        for i, j in linked:
            low = min(parent[i], parent[j])
            changes |= parent[i] != low or parent[j] != low
            parent[i] = parent[j] = low
    assert {i: r["component_id"] for i, r in found.items()} == dict(enumerate(parent))
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in enumerate(sets)}
    left = near_dedup.remove_near_duplicates(docs(spark, copies))
    assert left.columns == docs(spark, copies).columns and {r["doc_id"] for r in left.collect()} == set(parent)


def test_components_of_long_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100), (60, 50), (50, 60), (55, 60)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 55: 50, 60: 50}


def test_lines_equal_brute_force(spark, copies):
    texts = [*copies, "\n".join(t or "" for t in copies[8:30]), prose(99, 60) + "\n" + prose(0, 120)]
    found = {(r["doc_id"], i) for r in line_dedup.kept_lines(docs(spark, texts)).collect() for i in r["kept"]}
    expected, earlier = set(), []
    for doc, text in enumerate(texts):
        for i, line in enumerate((text or "").split("\n")):
            if own := runs(line):
                if not any(4 * len(own & e) >= 3 * len(own | e) for e in earlier):
                    expected.add((doc, i))
                earlier.append(own)
    assert found == expected
    left = line_dedup.remove_repeated_lines(docs(spark, texts))
    assert left.columns == docs(spark, texts).columns
    assert {r["doc_id"] for r in left.collect()} == {d for d, _ in expected} | {0, 1, 2}


def test_documents_without_id_keep_their_own_lines(spark):
    a, b, c = (prose(i, 20) for i in range(3))
    rows = spark.createDataFrame([(1, a), (None, f"{a}\n{b}"), (None, c), (None, c), (None, None), (2, a)], "doc_id long, text string")
    left = [tuple(r) for r in line_dedup.remove_repeated_lines(rows).collect()]
    assert sorted(left, key=str) == sorted([(1, a), (None, b), (None, c), (None, None)], key=str)
    counts = [(r["doc_id"], r["n_lines"], r["n_kept"]) for r in line_dedup.count_repeated_lines(rows).collect()]
    assert sorted(counts, key=str) == sorted([(1, 1, 1), (None, 2, 1), (None, 1, 1), (None, 1, 0), (None, 0, 0), (2, 1, 0)], key=str)


def test_leaks_equal_brute_force(spark):
    items = [prose(i, n) for i, n in enumerate([3, 5, 14, 30, 30, 60])] + [None, ""]
    texts = [*ODD, *items[:6], " ".join(items[:6]) + prose(77, 3000), prose(50, 500), prose(51, 90) + " " + items[3] + " " + prose(52, 90),
             changed(items[5], 1, 1), changed(items[5], 2, 12)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs(spark, texts), bench).collect()}
    expected = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items)
                if runs(item or "") and len(runs(item) & runs(t or "")) >= 0.75 * len(runs(item))}
    assert found == expected
    left = decontaminate.remove_leaked(docs(spark, texts), bench)
    assert {r["doc_id"] for r in left.collect()} == set(range(len(texts))) - {d for d, _ in expected}


def test_bpe_tree_equals_whole_text_encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    made = ["".join(rng.choice(["a", "'re", "'", "s", " ", "  ", "\n", "\t", "\x1c", "\xa0", "12", "é", "漢", "🙂", "!?", " the"]) for _ in range(n)) for n in range(1, 300)]
    for leaf in (1, 7, 50):
        codec = byte_bpe.TreeCodec(ranks, leaf_chars=leaf)
        for text in [*made, *[t[:3000] for t in ODD if t]]:
            ids = codec.encode(text)
            assert ids.tolist() == whole.encode_ordinary(text)
            assert codec.decode(ids) == text.encode()


def test_round_trip_digests(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = byte_bpe.round_trip(docs(spark, ODD), path).collect()
    assert {r["doc_id"]: r["decoded_sha256"] for r in found} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(ODD)}
    assert all(r["restored"] for r in found)


def test_token_counts_equal_the_library_and_reuse_the_cache(spark, copies):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache = f"{new_work_dir(spark, 'counts')}/cache"
    library = Tokenizer.from_file(path)
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(copies)}
    for _ in range(2):
        assert {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs(spark, copies), path, cache).collect()} == expected
        assert token_counts.read_cache(spark, cache).count() == len({t or "" for t in copies})


def test_fingerprints(spark, copies):
    rows = {r["doc_id"]: r for r in spot_fingerprints.compare_edited(docs(spark, copies)).collect()}
    assert len(rows) == len(copies)
    for i, text in enumerate(copies):
        following = copies[(i + 1) % len(copies)] or ""
        text = text or ""
        half = len(text) // 2
        assert rows[i]["edited_sha256"] == hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()
        assert rows[i]["near_next"] == pytest.approx(spot_fingerprints.likeness(spot_fingerprints.chains(text), spot_fingerprints.chains(following)))


def test_similar_fingerprints_equal_all_pairs(spark):
    base = ["the " + prose(i, 80).replace(" ", " the ") for i in range(5)]
    texts = [*base, *[changed(b, 5, n) for b in base for n in (1, 3, 9)], *base]
    found = spot_fingerprints.similar_fingerprints(spot_fingerprints.fingerprint(docs(spark, texts)), 0.75).collect()
    sets = {}
    for i, t in enumerate(texts):
        sets.setdefault(spot_fingerprints.to_text(spot_fingerprints.chains(t)), (i, spot_fingerprints.chains(t)))
    expected = {(a, b) for (a, x), (b, y) in itertools.combinations(sorted(sets.values(), key=lambda v: v[0]), 2) if spot_fingerprints.likeness(x, y) >= 0.75}
    assert expected and {(r["doc_id"], r["other_id"]) for r in found} == expected


SPOKEN = {"en": "the cat sat on the mat with that other thing and then they went there", "de": "der Hund und die Katze sind nicht auf dem Tisch sondern unter ihm",
          "fr": "le chat est dans la maison avec les enfants qui sont tous contents"}


PAGE = """<html><head><title>x</title><script>"</p>"</script></head><body><nav><a href=/>Menu words</a></nav><div class="cookie-notice">Cookies</div>
<div class="post-{n}"><h1>Title &amp; more</h1><p><b>First&nbsp;part <br>of it<p>Second {body}</p><div class="comments"><p>A reader says {long}</p></div></div>
<aside>Aside</aside><footer>&copy; x</footer></body>"""


def test_page_text(spark):
    pages = [(i, "http://h.example/%d" % i, PAGE.format(n=i, body=prose(i, 40), long=prose(i, 99))) for i in range(4)]
    odd = [(9, None, None), (10, "", ""), (11, "x", "plain & simple"), (12, "http://h.example/", "<div><p>Other template</div>")]
    rows = spark.createDataFrame(pages + odd, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(rows).collect()}
    assert {i: found[i] for i in range(4)} == {i: f"Title & more\nFirst part of it\nSecond {prose(i, 40)}" for i in range(4)}
    assert [found[i] for i in (9, 10, 11, 12)] == ["", "", "plain & simple", "Other template"]


def test_titles_intros_and_sections_belong_to_the_article(spark):
    intro, first, second = prose(1, 40), prose(2, 300), prose(3, 90)
    menu = "<div class=links>" + "<p><a href=/>Another page of this site</a></p>" * 9 + "</div><div class=legal>Example Ltd</div>"
    nested = f"<body><div class=page><article><h1>Title</h1><div class=intro>{intro}</div><div class=body><p>{first}</p></div></article></div>{menu}</body>"
    split = f"<body>{menu}<div class=post><h1>Title</h1><section class=a><p>{first}</p></section><section class=b><h2>More</h2><p>{second}</p></section></div></body>"
    pages = [(i, f"http://{host}.example/{i}", page) for i, (host, page) in enumerate([("a", nested)] * 3 + [("b", split)] * 3)]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**dict.fromkeys(range(3), f"Title\n{intro}\n{first}"), **dict.fromkeys(range(3, 6), f"Title\n{first}\nMore\n{second}")}


def test_licences_come_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/COPYING", prose(1, 9) + "\nLicensed under CC BY-NC 4.0."),
             ("a/y.py", None), ("a/b/own.py", "# All rights reserved."), ("z.py", "the license of this"), ("ab/x.py", ""), (None, "Released under the MIT License.")]
    found = {r["path"]: (r["licence"], r["stated_in"]) for r in license_scan.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("CC-BY-NC-4.0", "a/b/COPYING"), "a/b/COPYING": ("CC-BY-NC-4.0", "a/b/COPYING"),
                     "a/y.py": ("MIT", "a/LICENSE"), "a/b/own.py": ("LicenseRef-reserved", "a/b/own.py"), "z.py": (None, None), "ab/x.py": (None, None), None: (None, None)}


def test_wrapped_and_surrounded_notices_are_found(spark):
    texts = resources.files("flowseq.llm") / "licence_texts"

    def commented(name, mark, width):
        return "\n".join(f"{mark} {line}" for line in textwrap.wrap((texts / f"{name}.txt").read_text(), width))

    # Files made up for the test.
    files = {
        "gpl.py": "#!/usr/bin/env python\n# Frobnicator, a tool\n" + commented("GPL-3.0.header", "#", 60) + "\nimport os\n" + prose(1, 300),
        "lgpl.c": "/* " + commented("LGPL-2.1.header", " *", 50) + " */\n" + prose(2, 50),
        "bsd.c": "// Copyright 2019 Example Corp. All rights reserved.\n//\n" + commented("BSD-2-Clause", "//", 45),
        "opening.c": "* Redistribution and use in source and binary forms, with or without\n* modification, are permitted provided that the following conditions\n* are met:",
        "line.js": "Copyright 2020 Example Corp. Released under the MIT License. See the project page for the list of authors and more.",
        "tag.rs": "// SPDX-License-Identifier: MIT OR Apache-2.0 \nfn main() {}", "tag.html": "<!-- SPDX-License-Identifier: GPL-2.0-or-later-->",
        "isc/LICENSE": "Copyright (c) 2021 A. Writer\n\n" + commented("ISC", "", 70), "isc/lib/code.js": "code",
        "gpl/COPYING": (texts / "GPL-3.0.txt").read_text(), "gpl/code.c": "int x;", "apache/LICENSE": (texts / "Apache-2.0.txt").read_text(),
        "prose.txt": "The software was released under the old name, and the general public has a license to copy the documentation. " + prose(3, 80),
    }
    rows = spark.createDataFrame(list(files.items()), "path string, text string")
    found = {r["path"]: r["licence"] for r in license_scan.scan_licences(rows).collect()}
    assert found == {"gpl.py": "GPL-3.0", "lgpl.c": "LGPL-2.1", "bsd.c": "BSD-2-Clause", "opening.c": "BSD-3-Clause", "line.js": "MIT", "tag.rs": "MIT OR Apache-2.0",
                     "tag.html": "GPL-2.0-or-later", "isc/LICENSE": "ISC", "isc/lib/code.js": "ISC", "gpl/COPYING": "GPL-3.0", "gpl/code.c": "GPL-3.0",
                     "apache/LICENSE": "Apache-2.0", "prose.txt": None}


def test_empty_tables(spark):
    none = docs(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    profiles = language_id.learn_profiles(none)
    for frame in (near_dedup.near_duplicates(none), line_dedup.count_repeated_lines(none), decontaminate.find_leaks(none, bench),
                  spot_fingerprints.compare_edited(none), language_id.identify_languages(none, profiles),
                  license_scan.scan_licences(spark.createDataFrame([], "path string, text string"))):
        assert frame.count() == 0
    assert language_id.identify_languages(docs(spark, ["word"]), profiles).first()["lang_pred"] == "und"
