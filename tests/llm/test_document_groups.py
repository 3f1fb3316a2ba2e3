"""Repeated and similar text against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from earnings_panel.llm import line_runs, repeated_units, shingle_join, suffix_index
from earnings_panel.llm.components import component_labels
from earnings_panel.llm.joins import likely_matches

SCHEMA = "doc_id long, text string, node string, marked int"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te", "Zö") for b in ("n", "ra", "st", "vel", "pi")]


def made_text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, short, empty and null texts, and one text that repeats itself."""
    rng = random.Random(3)
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one two", 4: "One  two", 5: "one two three"}
    for base in range(6):
        words = made_text(rng, 150).split()
        for copy in range(6):
            new = list(words)
            for _ in range(copy):
                new[rng.randrange(len(new))] = rng.choice(WORDS) + str(rng.random())
            found[len(found)] = " ".join(new)
    found[len(found)] = "again and " * 300
    found[len(found)] = found[6] + " " + found[12]
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(doc, text, "x", 1) for doc, text in texts.items()], SCHEMA)


def expected_groups(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    def shingles(text: str | None) -> set[tuple[str, ...]]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()

    sets = {doc: shingles(text) for doc, text in texts.items()}
    links = [(a, b) for a in texts for b in texts
             if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    label = {doc: doc for doc in texts}
    for _ in texts:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {doc: (len(sets[doc]), label[doc]) for doc in texts}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_similar_groups_equal_all_pairs(documents, texts, size, percent):
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in
             shingle_join.similar_groups(documents, size, percent).collect()}
    assert found == expected_groups(texts, size, percent)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_groups_of_copies_with_random_changes(spark, seed):
    """Most copies link to little changed ones, some only to each other, some to none, at every length."""
    rng = random.Random(seed)
    words, made = made_text(rng, 160).split(), {}
    for doc in rng.sample(range(10_000), 150):
        new = list(words[: rng.choice([160, 160, 150, 140, 125])])
        for _ in range(rng.choice([0, 1, 3, 4, 5, 6, 8])):
            new[rng.randrange(len(new))] = rng.choice(WORDS) + (str(rng.random()) if rng.random() < 0.7 else "")
        made[doc] = " ".join(new)
    rows = shingle_join.similar_groups(spark.createDataFrame(list(made.items()), "doc_id long, text string"), 4, 85).collect()
    expected = expected_groups(made, 4, 85)
    assert len({label for _, label in expected.values()}) > 10
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in rows} == expected


def test_unrelated_long_texts_are_told_apart_by_wide_signatures():
    """Large sets fill a short signature at random; wide ones differ, but never by more than the sets do."""
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 6000).astype(np.uint64)
    near = np.concatenate([base[:3900], rng.integers(0, 1 << 63, 300).astype(np.uint64)])
    other = rng.integers(0, 1 << 63, 4000).astype(np.uint64)
    wide = shingle_join.wide_signature
    assert wide(base[:500]) is None
    assert len(wide(base[:4000])) < len(wide(near))
    assert shingle_join.wide_difference(wide(base[:4000]), wide(near)) <= 400
    for percent in (80, 85):
        assert (100 + percent) * shingle_join.wide_difference(wide(near), wide(other)) > (100 - percent) * 8200


def test_long_unrelated_texts_are_not_compared(spark, monkeypatch):
    """Twenty made-up long texts share a few phrases; only the two near copies among them are candidates."""
    rng = random.Random(8)
    shared = [" ".join(f"p{k}x{n}" for n in range(6)) for k in range(40)]
    made = {doc: " ".join(x for phrase in shared for x in (phrase, *(f"w{rng.random()}" for _ in range(60)))) for doc in range(20)}
    made[20] = made[7] + " and a few more words"
    seen = []
    verified = shingle_join.verified

    def counted(pairs, *rest):
        seen.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(shingle_join, "verified", counted)
    rows = shingle_join.similar_groups(spark.createDataFrame(list(made.items()), "doc_id long, text string"), 4, 85).collect()
    assert {row["doc_id"]: row["component_id"] for row in rows} == {doc: doc if doc < 20 else 7 for doc in made}
    assert sum(seen) == 1


def test_rows_without_a_match_are_left_out_before_a_large_join(spark):
    ids = spark.range(-2000, 2000).select(F.col("id").alias("doc_id"))
    side = ids.where("doc_id % 20 = 0").select(F.col("doc_id").alias("a_doc"))
    kept = {row["doc_id"] for row in likely_matches(ids, "doc_id", side, "a_doc", most=100).collect()}
    assert kept >= set(range(-2000, 2000, 20))
    assert len(kept) < 600
    assert likely_matches(ids, "doc_id", side, "a_doc").count() == 4000


def test_one_document_of_each_group_stays_with_all_columns(documents, texts):
    kept = shingle_join.one_document_per_group(documents)
    assert kept.columns == documents.columns
    assert {row["doc_id"] for row in kept.collect()} == {group for _, group in expected_groups(texts, 5, 80).values()}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 99)], "a long, b long")
    assert {tuple(row) for row in component_labels(links).collect()} == {(k, 0) for k in range(41)} | {(99, 99), (100, 99)}


@pytest.mark.parametrize("match", [400, 260])
def test_repeated_strings_equal_a_scan_of_all_positions(documents, texts, match):
    count: dict[bytes, int] = {}
    raw = {doc: (text or "").encode() for doc, text in texts.items()}
    for text in raw.values():
        for at in range(len(text) - match + 1):
            count[text[at : at + match]] = count.get(text[at : at + match], 0) + 1
    for row in suffix_index.without_repeated_strings(documents, match).collect():
        text = raw[row["doc_id"]]
        gone = bytearray(len(text))
        for at in range(len(text) - match + 1):
            if count[text[at : at + match]] > 1:
                gone[at : at + match] = b"\1" * match
        kept = bytes(letter for letter, cut in zip(text, gone, strict=True) if not cut)
        assert (row["n_bytes"], row["n_removed"], row["kept_sha256"]) == (len(text), sum(gone), hashlib.sha256(kept).hexdigest())
        assert row["n_spans"] == len(re.findall(b"\x01+", bytes(gone)))


def test_later_copies_of_line_runs_are_deleted(spark):
    rows = [
        (1, "alpha one\nbeta two\ngamma three\nown"), (2, "start\nalpha one\nbeta two\n\ngamma three\nend"),
        (3, "alpha one\nelse\nbeta two"), (4, None), (5, ""), (6, "alpha one\nbeta two\n"),
    ]
    documents = spark.createDataFrame([(doc, text, len(text or "")) for doc, text in rows], "doc_id long, text string, n_chars long")
    found = {row["doc_id"]: row["text"] for row in line_runs.without_repeated_runs(documents).collect()}
    assert found == {1: rows[0][1], 2: "start\nend", 3: rows[2][1], 4: None, 5: "", 6: ""}
    kept = line_runs.documents_without_repeated_runs(documents)
    assert kept.columns == documents.columns
    assert {(row["doc_id"], row["n_chars"]) for row in kept.collect()} == {(1, 34), (2, 9), (3, 23), (4, None), (5, 0)}


def test_later_copies_of_single_lines_are_deleted_unless_trivial(spark):
    texts = {
        1: "one\nAll rights belong to their owners.\n}\ntwo", 2: "three\nAll rights belong to their owners.\nfour\n}\nfive",
        3: "six\n版权归各自的所有者所有未经许可不得转载\nseven", 4: "eight\n版权归各自的所有者所有未经许可不得转载\nnine",
    }
    found = {row["doc_id"]: row["text"] for row in line_runs.without_repeated_runs(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == {1: texts[1], 2: "three\nfour\n}\nfive", 3: texts[3], 4: "eight\nnine"}


def without_later_runs(texts: dict[int, str], least_words: int) -> dict[int, str]:
    """Compares every run of lines with every earlier place, one by one."""
    lines = {doc: [line for line in text.split("\n") if line.strip()] for doc, text in texts.items()}
    places = [(doc, at) for doc in sorted(lines) for at in range(len(lines[doc]))]
    quarters = {line: max(4 * len(re.findall(r"\w+", line)), 1) for found in lines.values() for line in found}
    gone = set()
    for number, (doc, at) in enumerate(places):
        for other, start in places[:number]:
            size = 0
            while (at + size < len(lines[doc]) and lines[doc][at + size : at + size + 1] == lines[other][start + size : start + size + 1]
                   and (doc != other or start + size < at)):
                size += 1
            if sum(quarters[line] for line in lines[doc][at : at + size]) >= 4 * least_words:
                gone.update((doc, at + k) for k in range(size))
    return {doc: "\n".join(line for k, line in enumerate(found) if (doc, k) not in gone) for doc, found in lines.items()}


def test_line_runs_equal_a_comparison_of_all_places(spark):
    rng = random.Random(8)
    pool = ["}", "  }", "go", "return x", "one two three", "all rights are reserved here", "--", "Zwei Wörter"]
    texts = {doc: "\n".join(rng.choices(pool, k=rng.randint(0, 14))) for doc in range(60)}
    texts |= {doc: "\n".join(f"{k % 9}" for k in range(rng.randint(5, 40))) for doc in range(60, 70)}
    found = line_runs.without_repeated_runs(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["text"].rstrip("\n") for row in found} == without_later_runs(texts, line_runs.LEAST_WORDS)


def test_closing_brackets_and_overlapping_copies_stay(spark):
    texts = {
        k: f"def {name}() {{\n  if ({name}) {{\n    use({name});\n  }}\n}}" for k, name in enumerate(("first", "second", "third"))
    } | {5: "go\ngo\ngo\nstop", 6: "we go\nwe go\nwe go\nstop"}
    found = line_runs.without_repeated_runs(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["text"] for row in found} == texts


def test_repeated_passages_keep_offsets_and_the_first_copy(spark):
    rng = random.Random(5)
    passage = ". ".join(made_text(rng, 12).replace(".", "") for _ in range(4)) + "."
    texts = {7: f"First of all. {passage} More.", 9: f"Other words here now. {passage.upper().replace('Ö', 'ö')} The end.", 10: "Short one.", 11: None}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row["doc_id"]: row for row in repeated_units.without_repeated_passages(documents).collect()}
    assert [found[doc]["n_removed"] for doc in (7, 10, 11)] == [0, 0, 0]
    (span,) = found[9]["removed"]
    raw = texts[9].encode()
    assert raw[span["start"] : span["end"]].decode() == passage.upper().replace("Ö", "ö")
    assert found[9]["text"].encode() == raw[: span["start"]] + raw[span["end"] :]


def test_short_sentences_and_whole_lines_are_repeated_passages(spark):
    rng = random.Random(8)
    shouted = " ".join(f"{word.upper()}!!" for word in rng.choices(WORDS, k=60))
    entries = "\n".join(" ".join(rng.choices(WORDS, k=2)) for _ in range(30))
    line = "Sign up for our weekly letter."
    texts = {
        1: f"{shouted}\n{entries}\n{line}\nown", 2: f"Here: {shouted} so it went on", 3: f"before\n{entries}\nafter",
        4: f"other\n{line}\nends", 5: f"In the middle it says so. {line} And more of it follows here.",
    }
    found = {row["doc_id"]: row["text"] for row in repeated_units.without_repeated_passages(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found[1] == texts[1] and found[5] == texts[5]
    assert len(found[2]) < 60 and found[2].endswith("so it went on")
    assert [found[doc].split() for doc in (3, 4)] == [["before", "after"], ["other", "ends"]]


@pytest.mark.parametrize("job", [
    shingle_join.similar_groups, suffix_index.without_repeated_strings, line_runs.without_repeated_runs,
    repeated_units.without_repeated_passages,
])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0
