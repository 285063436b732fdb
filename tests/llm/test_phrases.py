"""Phrase mining against counting every phrase in plain Python."""

import random
import re
from collections import Counter

import pytest

from flowseq.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def mine_plainly(rows, min_count, percent, top):
    """Expected rows by direct counting, for ``(text, lang)`` pairs."""
    counts = {}
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            tally = counts.setdefault(lang or "und", Counter())
            tally.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, tally in counts.items():
        n = sum(f for p, f in tally.items() if len(p) == 1)
        frequent = {p: a for p, a in tally.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        found = []
        for p, a in frequent.items():
            score, _, l, r = min((2000000 * a // (tally[p[:k]] + tally[p[k:]]), k, tally[p[:k]], tally[p[k:]]) for k in range(1, len(p)))
            if 100 * inside[p] < percent * a:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 5])
def test_equals_plain_counting(spark, top):
    draw = random.Random(3)
    words = ["the", "The", "of", "new", "york", "Éa", "x\x1cy", "city", "<b>", "a\xa0b"] + [f"w{i}" for i in range(40)]
    rows = [(" ".join(draw.choice(words[:draw.choice([4, 10, 50])]) + draw.choice(["", "", "", "", ".", ", ", "\n", "\t", " ; "])
                      for _ in range(draw.randint(0, 60))), draw.choice(["en", "de", None])) for _ in range(150)]
    rows += [("new york city of the", "en")] * 40 + [(None, "en"), ("", "fr"), (" . ", None), ("only once", "it")]
    frame = spark.createDataFrame([(i, text, lang, "extra", 7) for i, (text, lang) in enumerate(rows)], SCHEMA)
    found = sorted(map(tuple, phrases.mine_phrases(frame, min_count=6, top=top).collect()))
    assert found == mine_plainly(rows, 6, 80, top)
    assert len(found) > 10


def test_any_routing_gives_the_same_counts(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices("abcdef", [9, 5, 3, 1, 1, 1], k=50)), "en") for i in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    plain = Counter(tuple(t.split()[i:i + k]) for _, t, _ in rows for k in range(1, 5) for i in range(51 - k))
    expected = {" ".join(p): f for p, f in plain.items() if f >= 5}
    for hot, groups in ((set(), 1), ({b"a", b"b"}, 7), ({b"a", b"b", b"c", b"d", b"e", b"f"}, 5)):
        counted = phrases.count_phrases(frame, {"en": hot}, groups, 5).collect()
        assert len(counted) == len(expected)
        assert {row["phrase"]: row["f"] for row in counted} == expected


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
