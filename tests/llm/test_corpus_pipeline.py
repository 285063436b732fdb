"""The whole pipeline on a small corpus, made up for the test."""

import os
import random

import tiktoken

import corpus_pipeline
from flowseq.llm import byte_bpe, decontaminate, language_id


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "ne", "ru", "sto"], k=draw.randint(1, 4))) for _ in range(n))


def test_run(spark, tmp_path):
    page = "\n".join(prose(i, 40) for i in range(10))
    near_copy = page.replace("\n", " changed words here\n", 3)
    shared, leak = prose(50, 60), prose(60, 20)
    texts = {1: page, 2: page, 3: near_copy, 4: f"{shared}\n{prose(4, 100)}", 5: f"{shared}\n{prose(5, 100)}",
             6: f"{prose(6, 50)} {leak} {prose(7, 50)}", 7: "12 34", 8: None, 9: prose(9, 80)}
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoding = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(file.read()), special_tokens={})
    left = {i: encoding.decode(r["ids"]) for i, r in found.items()}
    assert left == {1: page, 4: texts[4], 5: prose(5, 100), 9: texts[9]}
    assert all(r["restored"] for r in found.values())


def test_letters_of_every_script_count():
    assert language_id.ngram_counts("\U0001e900\U0001e922") is not None   # Adlam
    assert language_id.ngram_counts("\U0001f600 12") is None


def test_common_openings_bring_few_texts_together(spark, monkeypatch):
    opening = "read the following passage with care"
    documents = spark.createDataFrame([(i, f"{opening} {prose(i, 30)}") for i in range(300)] + [(900, f"{opening} {prose(5007, 25)}")], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"{opening} {prose(5000 + i, 25)}") for i in range(100)], "item_id long, text string")
    pairs = []
    distinct = type(documents).distinct

    def counted(frame):
        result = distinct(frame)
        if frame.columns == ["doc_id", "item_id", "n_item"]:
            pairs.append(frame.count())
        return result

    monkeypatch.setattr(type(documents), "distinct", counted)
    found = [(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(documents, items).collect()]
    assert found == [(900, 7)] and pairs and max(pairs) < 1000
