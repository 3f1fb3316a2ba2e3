"""All stages of the corpus pipeline on a few documents. Texts, languages and benchmark items are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SYLLABLES = {"aa": ("tho", "ing", "er", "wa"), "bb": ("ção", "lhe", "que", "os")}


def test_documents_pass_all_stages(spark, work_dir):
    rng = random.Random(21)

    def line(lang: str, words: int) -> str:
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(words))

    texts = {doc: "\n".join(line("aa" if doc % 2 else "bb", 25) for _ in range(6)) for doc in range(80)}
    item = line("aa", 40)
    texts |= {100: None, 101: "", 102: "12 !? 3", 103: texts[5], 104: texts[7] + " " + item + " " + line("aa", 30)}
    # The documents have columns that the stages use themselves.
    rows = [(doc, text, "aa" if doc % 2 else "bb", f"s{doc % 3}", "x", -1.0) for doc, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, lang_pred string, position double"
    spark.createDataFrame(rows, schema).write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")

    mixture = corpus_pipeline.run(spark, work_dir).collect()
    drawn = {row["doc_id"]: row["text"] for row in mixture}
    assert not set(drawn) & {100, 101, 102, 103, 104}
    assert len(drawn) > 60 and all(text == texts[doc] for doc, text in drawn.items())
    assert all(0 <= row["position"] < 1 for row in mixture)


def test_an_empty_table_gives_an_empty_mixture(spark, work_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([(1, "some words")], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, work_dir).count() == 0
