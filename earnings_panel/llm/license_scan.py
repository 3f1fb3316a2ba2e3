"""Finds license statements: exact phrases, and blocks of text that contain a template.

The second part is an exact set-similarity join of text blocks with license
templates, by containment: the share of a template's distinct words that a block
has. A block is a line with those after it, up to ``BLOCK_LINES``, so notices may be
wrapped. Some words may be missing, but never a template's numbers, which tell
versions apart. Words are ordered by how often they occur in the corpus, rare
ones first. A block that reaches the threshold has at least one word of a
template's short prefix, which are the only words looked up; blocks with too
few words, and matches too late in the order to still reach the threshold, are
skipped before sets are compared. Every block of every text is covered.

Only A-Z are lower-cased. A null or empty text has no words and no labels. All
steps are built-in functions; no Python runs on the executors.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
WORDS = f"{WORD}++"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that always count, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Customary short notices, with their labels.
TEMPLATES = {
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this work is licensed under the gnu general public license version 2": "gpl-2",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
    "as published by the free software foundation": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
CONTAINMENT = 0.9
BLOCK_LINES = 5


def phrase_pattern(phrases: list[str]) -> str:
    either = "|".join(GAP.join(map(re.escape, phrase.split())) for phrase in phrases)
    return f"(?i)(?<!{WORD})(?:{either})(?!{WORD})"


def count(text: Column | str, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def phrase_columns() -> dict[str, Column]:
    """The places of the phrases in ``text``, counted in words from 0."""
    pattern = phrase_pattern(list(PHRASES))
    before_first = F.regexp_extract("text", f"(?s)^(.*?){pattern}", 1)
    before_last = F.regexp_extract("text", f"(?s)^(.*){pattern}", 1)
    labels = [F.when(F.col("text").rlike(phrase_pattern([phrase])), label) for phrase, label in PHRASES.items()]
    return {
        "first_word": F.when(F.col("n_base") > 0, count(before_first, WORDS)),
        "last_word": F.when(F.col("n_base") > 0, count(before_last, WORDS)),
        "base_found": F.when(F.col("n_base") > 0, F.array_compact(F.array(*labels))).otherwise(F.array().cast("array<string>")),
    }


def word_set(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"({WORD}++)")))


def corpus_order(documents: DataFrame, words: list[str]) -> list[str]:
    """The templates' words from rare to common, by documents of the corpus that contain them."""
    own = F.regexp_extract_all("text", F.lit(phrase_pattern(words)), F.lit(0))
    counts = documents.select(F.explode(F.array_distinct(F.transform(own, F.lower))).alias("word")).groupBy("word").count()
    found = {row["word"]: row["count"] for row in counts.collect()}
    return sorted(words, key=lambda word: (found.get(word, 0), word))


def template_blocks(documents: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, label and share for every block that contains enough of a template."""
    order = corpus_order(documents, sorted({word for text in TEMPLATES for word in text.split()}))
    rows = []
    for text, label in TEMPLATES.items():
        words = sorted(set(text.split()), key=order.index)
        least = math.ceil(containment * len(words) - 1e-9)
        rows += [(label, words, least, place, word) for place, word in enumerate(words[: len(words) - least + 1])]
    index = documents.sparkSession.createDataFrame(rows, "label string, words array<string>, least int, place int, word string")
    rare = sorted({row[4] for row in rows})
    any_rare = F.col("text").rlike(phrase_pattern(rare))
    lines = documents.where(any_rare).select("doc_id", F.split("text", "\n").alias("lines"))
    joined = F.transform("lines", lambda _, at: F.array_join(F.slice("lines", at + 1, F.lit(BLOCK_LINES)), " "))
    blocks = lines.select("doc_id", F.explode(joined).alias("text")).where(any_rare).select("doc_id", word_set(F.col("text")).alias("block"))
    met = blocks.select("doc_id", "block", F.explode(F.array_intersect("block", F.array(*map(F.lit, rare)))).alias("word"))
    candidates = met.join(F.broadcast(index), "word").where(
        (F.size("block") >= F.col("least")) & (F.size("words") - F.col("place") >= F.col("least"))
    )
    shared = F.size(F.array_intersect("block", "words"))
    numbers = F.filter("words", lambda word: word.rlike("^[0-9]"))
    return candidates.where((shared >= F.col("least")) & (F.size(F.array_except(numbers, "block")) == 0)).select("doc_id", "label", (shared / F.size("words")).alias("share"))


def scanned(documents: DataFrame) -> DataFrame:
    """Word count, phrase places, labels and the best containment of every document."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = texts.withColumn("n_base", count("text", phrase_pattern(list(PHRASES))))
    base = base.select("doc_id", count("text", WORDS).alias("n_words"), "n_base", *[c.alias(n) for n, c in phrase_columns().items()])
    found = template_blocks(texts).groupBy(F.col("doc_id").alias("found_doc")).agg(
        F.collect_set("label").alias("found"), F.max("share").alias("share")
    )
    none = F.array().cast("array<string>")
    return base.join(found, F.col("doc_id") == F.col("found_doc"), "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct("base_found")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_found", F.coalesce("found", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
