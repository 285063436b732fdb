"""The agenda encoder against the sentencepiece library."""

import hashlib
import os
import random

import pytest

from flowseq.llm import piece_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["a", "b", "e", " ", "  ", "▁", "\n", "\t", "\0", "é", "😀", "的", "ing", "the", " th", "1", "12", ".", "<0x0A>", "<s>", "</s>", "<unk>", "�"]


@pytest.fixture(scope="module")
def codec():
    with open(PATH, "rb") as file:
        return piece_bpe.AgendaCodec(file.read())


def test_equals_the_library(codec):
    draw = random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 25))) for _ in range(5000)]
    texts += ["a" * 20_000, " " * 20_000, "的" * 5_000, "ab\n" * 5_000]
    assert codec.encode(texts) == (codec.library.encode(texts, num_threads=1), [True] * len(texts))


def test_rare_stretches_make_way(codec, monkeypatch):
    monkeypatch.setattr(piece_bpe, "MAX_STORED", 3)
    for start in range(0, 40, 2):
        text = " ".join(f"word{i}" for i in range(start, start + 4))
        assert codec.encode([text])[0] == [codec.library.encode(text)]
    assert len(codec.recent) < 20


def test_wrong_ids_are_reported_and_forgotten(codec, monkeypatch):
    monkeypatch.setattr(codec, "_merge", lambda stretches: {s: b"\5\0\0\0" for s in stretches})
    assert codec.encode(["unseenstretch", ""]) == ([[5], []], [False, True])
    monkeypatch.undo()
    assert codec.encode(["unseenstretch"])[1] == [True]


def test_documents(spark, codec):
    texts = ["Hello  world", None, "", "Hello  world", "x\ny"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    found = {r["doc_id"]: r for r in piece_bpe.round_trip(frame, PATH).collect()}
    for i, text in enumerate(texts):
        ids = codec.library.encode(text or "")
        assert found[i]["n_tokens"] == len(ids) and found[i]["agrees"]
        assert found[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    decoded = piece_bpe.decode_documents(piece_bpe.encode_documents(frame, PATH), PATH)
    assert sorted((r["doc_id"], r["text"]) for r in decoded.collect()) == [(i, t or "") for i, t in enumerate(texts)]
    assert piece_bpe.round_trip(frame.limit(0), PATH).collect() == []
