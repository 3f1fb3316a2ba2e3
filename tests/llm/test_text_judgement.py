"""Languages, quality rules, page text, licenses, benchmark items and mixing. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from earnings_panel.llm import language_id, latent_search, license_scan, page_text, quality_rules, source_mix

WORD_PARTS = [a + b for a in "klmrtpsd" for b in ("an", "o", "ist", "u")]
SYLLABLES = {"aa": ("tho", "ing", "er", "wa"), "bb": ("ção", "lhe", "que", "os"), "cc": ("sch", "ung", "ßt", "ie")}


def made_words(rng: random.Random, lang: str, count: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(count))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(k, made_words(rng, lang := list(SYLLABLES)[k % 3], rng.randint(5, 200)), lang) for k in range(240)]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 !? 3", "bb"), (903, made_words(rng, "aa", 40), None)]
    found = {row["doc_id"]: row for row in language_id.document_languages(
        spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")).collect()}
    assert len(found) == 244
    held = [(found[doc]["lang_pred"], lang) for doc, _, lang in rows if found[doc]["held_out"]]
    assert len(held) > 30 and np.mean([a == b for a, b in held]) > 0.95
    assert [(found[doc]["lang_pred"], found[doc]["score"]) for doc in (900, 901, 902)] == [("und", 0.0)] * 3
    assert found[903]["lang_pred"] == "aa" and 0 < found[903]["score"] <= 1


def test_gradients_equal_differences_of_the_loss():
    rng = np.random.default_rng(2)
    weights = {name: value.astype(float) for name, value in language_id.start_weights(3, 4, rng).items()}
    codes, labels = rng.integers(0, 9, (6, 5)).astype(np.uint8), np.array([0, 1, 2, 0, 1])
    grads, _ = language_id.gradients(weights, codes, labels)
    for name, at in (("ahead_state", (1, 2)), ("back_byte", (int(codes[2, 1]), 5)), ("back_out", (0, 1)), ("ahead_byte", (int(codes[0, 0]), 10))):
        losses = []
        for step in (1e-2, -1e-2):
            moved = {key: value.copy() for key, value in weights.items()}
            moved[name][at] += step
            losses.append(language_id.gradients(moved, codes, labels)[1])
        assert grads[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-2, abs=2e-4)


def test_measurements_equal_plain_counts(spark):
    rng = random.Random(4)
    texts = [None, "", "a b", "x " * 30, "Ünd | so <b>\nsame line\nsame line\n \n \nlast"]
    texts += ["\n".join(made_words(rng, "cc", rng.randint(1, 9)) for _ in range(rng.randint(1, 30))) for _ in range(20)]
    texts += [texts[6] + "\n" + texts[6]]
    found = quality_rules.judged_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, gram in enumerate(grams) if grams.count(gram) > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_ablations_equal_policies_without_the_rule(spark):
    texts = ["a b", "x " * 40, "one # two # " * 30, " ".join(f"word{k}" for k in range(50))]
    ledger = quality_rules.rule_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in quality_rules.ablations(ledger).collect():
        policy = {"base": quality_rules.BASE, "strict": quality_rules.STRICT}[row["policy"]]
        rest = quality_rules.Policy("rest", 1, tuple(rule for rule in policy.rules if rule != row["left_out"]))
        assert row["kept"] == ledger.where(quality_rules.passes(policy)).count()
        assert row["kept_without"] == ledger.where(quality_rules.passes(rest)).count()


def test_page_text_without_site_parts(spark):
    def page(number: int) -> str:
        return (
            f"<html><head><title>t</title><script>var a='<p>';</script></head><body><div id=top><a href=/x/>Site</a> name</div>"
            f"<article><h1>Title {number}</h1><p>Say &amp;amp; do  it<br>now {number}<p>Next<div class='hint'>Read our rules</div></article>"
            f"<section class=\"comments\"><p>Nice</p></section><footer>End</footer></body></html>"
        )

    rows = [(k, "https://one.example/p", page(k)) for k in range(12)] + [(50, None, None), (51, "odd", "plain &lt;text&gt;")]
    rows += [(60 + k, "https://two.example/", f"<div class=bar>Same bar</div><div class=body>Text {k}</div>") for k in range(12)]
    found = {row["page_id"]: row for row in page_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3]["text"] == "Title 3\n\nSay &amp; do it now 3\n\nNext"
    assert found[3]["n_chars"] == len(found[3]["text"])
    assert (found[50]["text"], found[51]["text"], found[64]["text"]) == ("", "plain <text>", "Text 4")


def test_page_texts_that_differ_only_late_stay(spark):
    texts = ["Station report in tenths of a degree. " * 8 + f"Now {number:04d}" for number in range(12)]
    rows = [(k, "https://one.example/", f"<div class=bar>Same bar</div><div class=body>{text}</div>") for k, text in enumerate(texts)]
    found = page_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row["page_id"]: row["text"] for row in found} == dict(enumerate(texts))


@pytest.mark.parametrize(("page", "text"), [
    ('<body class="post has-sidebar"><p>Story here</p></body>', "Story here"),
    ("<form action=/x><h1>Title</h1><p>Story of the day<p>More</form><footer>End</footer>", "Title\n\nStory of the day\n\nMore"),
    ("<article><p>A long enough story</article><form>Search here</form>", "A long enough story"),
    ('<div class="menu-open"><main><p>Story</p></main><div class=menu>Home</div></div>', "Story"),
    ('<article><div class="entry-header"><h1>Title</h1></div><p>Story</article>', "Title\n\nStory"),
    ("<div><p>The long story of the day</div><article>Teaser</article>", "The long story of the day\n\nTeaser"),
    ("<ul><li class=ad>Buy<li>Real item</ul>", "Real item"),
    ("<p>un<wbr>broken <img src=x> and <ruby>kan<rt>ji</rt></ruby>\n <x-y>too</x-y></p>", "unbroken and kanji too"),
    ("<article><p>Story</article><section class=comments><article class=comment-body>Nice</article></section>", "Story"),
    ("<table><tr><td>a<td>b<tr><th>c</table><p>d<div>e</div>f", "a\n\nb\n\nc\n\nd\n\ne\n\nf"),
    ("</div><p>odd < 3 &lt; 4</p></p>", "odd < 3 < 4"), ("", ""), ("<nav>Home</nav>", ""),
])
def test_main_text_of_single_pages(page, text):
    assert page_text.main_text(page, set()) == text


def test_unnamed_menus_go_by_the_site_tree(spark):
    menu = "".join(f"<li><a href=/{k}>Part {k}</a>" for k in range(12))
    rows = [
        (k, "https://menus.example/", f"<body><ul>{menu}</ul><div>Home and contact</div><div><p>Story {k}<p>Same closing words</div><div>Imprint</div>")
        for k in range(100)
    ]
    # Copies of one page say nothing about the site.
    rows += [(200 + k, "https://copies.example/", "<div>The same story</div>") for k in range(20)]
    found = page_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row["page_id"]: row["text"] for row in found} == {
        k: f"Story {k}\n\nSame closing words" for k in range(100)
    } | {200 + k: "The same story" for k in range(20)}


def test_no_pages_give_no_texts(spark):
    assert page_text.extracted(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_license_phrases_and_templates(spark):
    texts = [
        "Code under the MIT\nlicense. And again: under the MIT license!", "summit license under the mit licenses",
        "This work is licensed under the GNU General Public License, version 3.", None, "", "Apache License, Version 2.0 / CC BY-NC 4.0",
    ]
    found = license_scan.scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in found] == [
        (11, 2, 1, 7, "mit", "mit"), (6, 0, None, None, "", ""), (12, 0, None, None, "", "gpl-3"),
        (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (10, 2, 0, 5, "apache-2,cc-by-nc", "apache-2,cc-by-nc"),
    ]
    assert [row["score"] for row in found] == [1.0, 0.0, 1.0, 0.0, 0.0, 1.0]


def test_license_notices_may_be_wrapped_and_changed(spark):
    texts = {
        "gpl": "Copyright someone\nThis program is free software: you can redistribute it and/or\nmodify it under the terms of the GNU General Public\n"
               "License as published by the Free Software\nFoundation, either version 3 of the License, or later.",
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        "bsd": "Redistribution and use in source and binary forms, with or without\nany modification, are permitted",
        "gpl-2": "This software is licensed under the GNU General Public License, version 2.",
        "": "The work of the public is under general terms, and this version is free.",
    }
    found = license_scan.scanned(spark.createDataFrame([(text, text) for text in texts.values()], "doc_id string, text string"))
    assert {row["doc_id"]: row["labels"] for row in found.collect()} == {text: label for label, text in texts.items()}


def test_words_before_a_license_are_counted_after_wide_characters(spark):
    texts = [f"{'😀 ' * count}code under the mit license, then under the mit license" for count in (0, 1, 12)]
    rows = license_scan.scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(row["first_word"], row["last_word"]) for row in rows] == [(count + 1, count + 6) for count in (0, 1, 12)]


def test_benchmark_items_of_every_length_are_found(spark):
    rng = random.Random(12)
    vocabulary = [f"{a}{b}{c}" for a in WORD_PARTS for b in WORD_PARTS for c in WORD_PARTS]
    lengths = [length for length in (2, 4, 6, 8, 12, 16, 40, 100, 300, 1000) for _ in range(6)]
    items = [(f"item-{k}", " ".join(rng.choices(vocabulary, k=length))) for k, length in enumerate(lengths)]
    texts = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(400)]
    for k, (_, text) in enumerate(items):
        texts[k] = " ".join(rng.choices(vocabulary, k=rng.randint(0, 200)) + [text.upper()] + rng.choices(vocabulary, k=100))
    found = latent_search.benchmark_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    rows = {(row["doc_id"], row["item_id"]) for row in found.collect()}
    assert {(k, name) for k, (name, _) in enumerate(items)} <= rows
    assert all(int(name.removeprefix("item-")) < 18 for doc, name in rows if name != f"item-{doc}")


def test_latent_space_is_fitted_on_every_document(spark, monkeypatch):
    documents = spark.range(600_000).selectExpr("id as doc_id", "concat('w', id % 50) as text")
    seen, summed = [], latent_search.ta.summed_table

    def counted(texts, *rest):
        seen.append(texts.count())
        return summed(texts, *rest)

    monkeypatch.setattr(latent_search.ta, "summed_table", counted)
    latent_search.latent_terms(documents)
    assert seen == [600_000, 600_000]


def test_only_stretches_with_enough_of_an_item_are_compared(monkeypatch):
    monkeypatch.setattr(latent_search, "WORDS_AT_ONCE", 50)
    monkeypatch.setattr(latent_search, "KEY_SLOTS", 64)
    rng = np.random.default_rng(3)
    words = rng.integers(0, 30, 400).astype(np.uint64)
    items = [(k, rng.integers(0, 40, size).tolist(), []) for k, size in enumerate([1, 3, 8, 20, 20])]
    low, item = rng.integers(0, 400, 300), rng.integers(0, len(items), 300)
    high = np.minimum(low + rng.integers(0, 60, 300), 400)
    shared = [
        (Counter(words[a:b].tolist()) & Counter(items[k][1])).total() / len(items[k][1])
        for a, b, k in zip(low.tolist(), high.tolist(), item.tolist(), strict=True)
    ]
    expected = [share >= latent_search.ANSWER_SHARE for share in shared]
    assert 0 < sum(expected) < 300
    assert latent_search.coverable(words, low, high, item, items).tolist() == expected


def test_passage_sums_equal_plain_sums():
    rng = np.random.default_rng(4)
    owner = np.arange(4).repeat([1, 40, 16, 5])
    terms = rng.integers(0, 9, len(owner))
    vectors = rng.integers(0, 99, (9, 3)).astype(np.float32)
    first, passage = latent_search.passages(owner)
    expected = [vectors[terms[passage == k]].sum(axis=0).tolist() for k in range(len(first))]
    assert latent_search.passage_sums(vectors, terms, first).tolist() == expected


def test_benchmark_search_of_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert latent_search.benchmark_passages(documents.where("false"), items).count() == 0
    assert latent_search.benchmark_passages(documents, items.where("false")).count() == 0


def test_benchmark_items_and_paraphrases_are_found(spark):
    rng = random.Random(9)
    vocabulary = [f"{a}{b}{c}" for a in WORD_PARTS for b in WORD_PARTS for c in WORD_PARTS]
    words = lambda count: rng.choices(vocabulary, k=count)
    items = [words(40) for _ in range(8)]
    texts = [" ".join(words(300)) for _ in range(400)]
    changed = [word for k, word in enumerate(items[2]) if k % 9]
    texts[10] = " ".join(words(90) + items[1] + words(70))
    texts[11] = " ".join(words(33) + changed + words(50))
    documents = spark.createDataFrame([*enumerate(texts), (500, None), (501, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)] + [(90, None), (91, "--")], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]) for row in latent_search.benchmark_passages(documents, benchmark).collect()}
    assert found == {(10, 1), (11, 2)}
    assert latent_search.without_benchmark(documents, benchmark).count() == 400


@pytest.mark.parametrize(("count", "length", "copies"), [(400, 300, 40), (60, 5000, 1)])
def test_benchmark_items_in_many_or_long_documents_are_found(spark, count, length, copies):
    rng = random.Random(12)
    vocabulary = [f"{a}{b}{c}" for a in WORD_PARTS for b in WORD_PARTS for c in WORD_PARTS]
    item = rng.choices(vocabulary, k=40)
    texts = [rng.choices(vocabulary, k=length) for _ in range(count)]
    for text in texts[:copies]:
        text[90:90] = item
    documents = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = latent_search.benchmark_passages(documents, benchmark).collect()
    assert sorted((row["doc_id"], row["item_id"]) for row in found) == [(k, 7) for k in range(copies)]


def test_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(50):
        a, b = ([rng.randrange(5) for _ in range(rng.randint(1, 90))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for k, y in enumerate(b):
                new.append(row[k] + 1 if x == y else max(row[k + 1], new[k]))
            row = new
        assert latent_search.common_words(a, b) == row[-1]


def test_mixture_has_the_target_weights(spark):
    rows = [(k, "w " * 20, "large" if k % 10 else "small") for k in range(6000)] + [(9000, "a b", None), (9001, None, "large"), (9002, "", "tiny")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = source_mix.mixture(documents, blocks=128).cache()
    total = drawn.agg(F.sum("n_tokens")).first()[0]
    for row in drawn.groupBy("source").agg(F.sum("n_tokens").alias("n"), F.first("weight").alias("weight")).collect():
        assert row["n"] / total == pytest.approx(row["weight"], abs=0.02)
    assert drawn.where("source = 'small'").groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 4
    assert not drawn.where("doc_id > 9000").count()
    halves = drawn.where("source = 'small'").groupBy((F.col("position") < 0.5).alias("half")).agg(F.sum("n_tokens").alias("n")).collect()
    assert halves[0]["n"] == pytest.approx(halves[1]["n"], rel=0.1)


def test_exponent_meets_entropy_or_repeat_limit():
    weights = source_mix.mixing_weights([900, 90, 10], 1000)
    assert source_mix.repeats([900, 90, 10], weights, 1000) == pytest.approx(4, abs=1e-3)
    even = source_mix.mixing_weights([600, 400], 1000)
    assert even == pytest.approx([0.6, 0.4])
    spread = source_mix.mixing_weights([700, 200, 100], 1000, target_entropy=0.9, most_repeats=99)
    assert -sum(w * np.log(w) for w in spread) == pytest.approx(0.9 * np.log(3), abs=1e-6)


@pytest.mark.parametrize("job", [
    language_id.document_languages, quality_rules.judged_documents, license_scan.scanned, source_mix.mixture,
])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_lookup_leaves_few_words_and_loses_none():
    words = latent_search.ta.mixed(np.arange(100_000, dtype=np.uint64))
    likely = latent_search.among(words, words[::1000])
    assert set(range(0, 100_000, 1000)) <= set(likely.tolist())
    assert len(likely) < 200
