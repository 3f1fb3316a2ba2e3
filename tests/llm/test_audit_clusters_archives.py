"""Filter orders, clusters of vectors and web archives against plain versions. All texts and vectors are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from earnings_panel.llm import centroid_clusters, filter_audit, web_archive


def failing(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return {letter for letter, fails in found.items() if fails}


def test_filter_steps_equal_running_every_order(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "ÄÖ ß 漢字 😀 " * 20, "ABC " * 60]
    texts += [" ".join(rng.choices(["w%d" % k for k in range(90)] + ["BIG", "a|b"], k=rng.randint(30, 90))) for _ in range(12)]
    rows = [(doc, rng.choice(texts), rng.choice(["x", "y", None]), "clash") for doc in rng.sample(range(1000), 150)]
    # Some documents have two labels, some none.
    labels = [(rng.choice(rows)[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for _ in range(90)]
    found = filter_audit.audited(
        spark.createDataFrame(rows, "doc_id long, text string, source string, failed string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    ).collect()

    seen, judged = set(), []
    for doc, text, source, _ in sorted(rows):
        text = text or ""
        judged.append((source or "", failing(text) | ({"E"} if text in seen else set()),
                       any(x[0] == doc and x[1] == 1 for x in labels), any(x[0] == doc and x[2] == 1 for x in labels)))
        seen.add(text)
    expected, shapley = {}, Counter()
    for part in ("", "x", "y"):
        own = [row for row in judged if row[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [row for row in left if letter in row[1]]
                left = [row for row in left if letter not in row[1]]
                fails = sum(letter in row[1] for row in own)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), fails - len(gone), sum(row[1] == {letter} for row in own),
                    sum(row[2] for row in gone), sum(row[3] for row in gone))
                shapley[part, letter] += len(gone)
    assert len(found) == len(expected) == 3 * 120 * 5
    for row in found:
        assert tuple(row[name] for name in filter_audit.COUNTS) == expected[row["part"], row["filter_order"], row["step"]]
        assert row["shapley"] == shapley[row["part"], row["filter_order"][row["step"] - 1]]


def test_filter_steps_of_repeated_ids_and_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    schema = "doc_id long, text string, source string"
    assert filter_audit.audited(spark.createDataFrame([], schema), labels).count() == 0
    # Of four rows with one text, two of them with one id and one without, a single one passes the copy filter.
    rows = spark.createDataFrame([(3, "t", "x"), (3, "t", "x"), (None, "t", "x"), (7, "t", "x")], schema)
    first = filter_audit.audited(rows, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first["kept"], first["removed"]) == (1, 3)


def plain_clusters(vectors: dict[int, list[int]]) -> dict[int, tuple]:
    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c, strict=True)), k) for k, c in enumerate(centroids))

    centroids = [vectors[k] for k in sorted(vectors, key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())[:8]]
    for _ in range(10):
        members = [[] for _ in centroids]
        for vector in vectors.values():
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(x) // len(own) for x in zip(*own, strict=True)] if own else c for own, c in zip(members, centroids, strict=True)]
    found = {key: nearest(vector) for key, vector in vectors.items()}
    sums = Counter()
    for distance, k in found.values():
        sums[k] += distance
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {key: (k, distance, sums[k], sum(sums.values()), names[k]) for key, (distance, k) in found.items()}


@pytest.mark.parametrize("kind", ["spread", "equal", "few"])
def test_clusters_equal_plain_rounds(spark, kind):
    rng = random.Random(6)
    count = {"spread": 120, "equal": 30, "few": 5}[kind]
    points = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(3 if kind == "equal" else count)]
    rows = [(key, points[key % len(points)]) for key in range(count)]
    # Left out: null, short, with a missing, an infinite and an undefined component.
    odd = [None, [0.5] * 63, [None] + [0.5] * 63, [math.inf] + [0.5] * 63, [math.nan] + [0.5] * 63, []]
    table = spark.createDataFrame(rows + list(enumerate(odd, 900)), "vec_id long, embedding array<double>")
    found = {row["vec_id"]: tuple(row)[1:] for row in centroid_clusters.clustered(table).collect()}
    assert found == plain_clusters({key: [math.floor(1024 * x) for x in point] for key, point in rows})


def test_bounds_never_exclude_the_nearest_centroid():
    rng = np.random.default_rng(7)
    for spread in (3, 1000, 10**6):
        vectors, centroids = rng.integers(-spread, spread, (400, 64)), rng.integers(-spread, spread, (8, 64))
        vectors[:100] = centroids[rng.integers(0, 8, 100)] + rng.integers(-1, 2, (100, 64))
        simplex = centroid_clusters.Simplex(centroids + 1)
        possible = centroid_clusters.candidates(simplex, centroid_clusters.squared(simplex.pivots, vectors), centroids)
        nearest = centroid_clusters.squared(centroids, vectors).argmin(axis=1)
        assert possible[np.arange(400), nearest].all()
        assert possible[:100].mean() < 0.5


def test_clusters_of_an_empty_table(spark):
    assert centroid_clusters.clustered(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def made_pages() -> list[tuple]:
    rng = random.Random(8)
    html = [None, "", "x" * 99, "y" * 100, "ü€😀" * 40] + ["".join(chr(rng.randint(33, 9000)) for _ in range(rng.randint(1, 90000))) for _ in range(6)]
    return [(page, f"http://site.example/{page}" if page % 9 else None, rng.choice(html)) for page in rng.sample(range(500), 90)]


def test_archives_hold_every_page_once(spark, work_dir):
    pages = made_pages()
    files = web_archive.write_archives(
        spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{work_dir}/archives")
    first = {}
    for page, _, html in sorted(pages, key=lambda row: row[0]):
        first.setdefault(html or "", page)
    for size in (20_011, web_archive.RANGE_BYTES):
        found = {row["page_id"]: row for row in web_archive.read_archives(files, size).collect()}
        assert len(found) == len(pages)
        for page, url, html in pages:
            row, payload = found[page], (html or "").encode()
            other = first[html or ""] if len(payload) >= 100 and first[html or ""] != page else None
            assert (row["record_type"], row["refers_to"], row["url"]) == ("revisit" if other is not None else "response", other, url)
            assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
            assert row["payload"] == (None if other is not None else payload)


def test_only_whole_records_are_read(work_dir):
    one = web_archive.record(1, "http://site.example/a\r\nb", b"text", hashlib.sha256(b"text").hexdigest(), None, "2026-01-05T00:00:00Z")
    path = f"{work_dir}/mixed.warc.gz"
    # Stray magic numbers, a member that holds no record, and a record cut off at the end of the file.
    data = web_archive.MAGIC * 2 + web_archive.packed(one) + gzip.compress(b"no record") + web_archive.packed(one) + web_archive.packed(one)[:-9]
    with open(path, "wb") as file:
        file.write(data)
    for cut in (1, 7, 100, len(data)):
        ranges = [(start, min(start + cut, len(data))) for start in range(0, len(data), cut)]
        found = [row for start, end in ranges for row in web_archive.records_between(path, start, end)]
        assert [row[:2] for row in found] == [(1, "http://site.example/a%0D%0Ab")] * 2
    with pytest.raises(ValueError, match="does not match its digest"):
        web_archive.parsed(one.replace(b"text\r\n\r\n", b"next\r\n\r\n"))


def test_archives_of_repeated_pages_and_empty_tables(spark):
    schema = "page_id long, url string, html string"
    assert web_archive.archived(spark.createDataFrame([], schema)).count() == 0
    html = "z" * 100
    rows = web_archive.archived(spark.createDataFrame([(1, "a", html), (1, "a", html), (4, "b", html), (None, "c", html)], schema)).collect()
    assert sorted((str(row["page_id"]), row["record_type"], row["refers_to"]) for row in rows) == [
        ("1", "response", None), ("1", "response", None), ("4", "revisit", 1), ("None", "revisit", 1)]
