"""Removes repeated runs of lines, found as intervals of a suffix array over line ids.

Every document is a sequence of line ids. Suffixes that begin with the same
lines are neighbours in the suffix array and form an interval. Prefix doubling
names the first 1, 2, 4, ... lines of every suffix from two names of half the
length, and any other number of lines from two names that overlap. Names are
hashes, so tasks agree on them without sorting, and one aggregation over all
documents finds the intervals and the earliest suffix of each.

A run of lines is worth deleting if it has ``least_words`` words: closing
brackets and short replies mean nothing without their neighbours. A maximal
repeated run is made up of the shortest such runs in it, those that begin and
those that end at one of its lines. So suffixes are compared at just these depths,
and what is deleted are the maximal runs that an earlier place (by doc_id, then
position) has too. Copies that overlap their earliest one in the same document stay,
as does the first occurrence of every line.

Words are runs of letters and digits; lines of symbols alone count as a quarter of a
word. Blank lines are skipped. Null and empty texts stay as they are, and so do rows
without doc_id. Rows that share a doc_id count as one document.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnings_panel.llm import text_arrays as ta
from earnings_panel.llm.joins import stored
from earnings_panel.llm.text_cuts import Units, as_documents, cut_texts, numbered

LEAST_WORDS = 4
# Text without spaces counts as a word for so many bytes.
WORD_BYTES = 12
# Lengths are in quarters of a word, so that every line has one and runs stay short.
QUARTERS = 4
# A digest is frequent if it has more than this part of all repeated suffixes, so there are fewer such digests than this.
MOST_FREQUENT = 100_000
SPREAD = 4096


def line_words(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running totals, by byte, of the words begun and of the letters and digits."""
    letters = np.zeros(256, dtype=bool)
    letters[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
    inside = letters[raw]
    words = np.zeros(len(raw) + 1, dtype=np.int64)
    words[ta.runs(inside, bounds)[0] + 1] = 1
    return np.cumsum(words), np.concatenate([[0], np.cumsum(inside)])


def split_lines(raw: np.ndarray, bounds: np.ndarray) -> Units:
    """Lines that are not blank, with their lengths in quarters of a word; each takes its line break along."""
    starts, ends, owner = ta.spans(raw, bounds, ta.separator_table(b"\n"))
    filled = np.concatenate([[0], np.cumsum(~ta.spaces()[raw])])
    full = filled[ends] > filled[starts]
    starts, ends, owner = starts[full], ends[full], owner[full]
    words, letters = line_words(raw, bounds)
    count = np.maximum(words[ends] - words[starts], (letters[ends] - letters[starts]) // WORD_BYTES)
    return Units(
        starts, np.minimum(ends + 1, bounds[owner + 1]), owner, np.maximum(count * QUARTERS, 1), ta.Rolling(raw)(starts, ends)
    )


def shortest_runs(units: Units, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of the shortest runs of length ``least`` that begin or end at each line."""
    total = np.concatenate([[0], np.cumsum(units.words)])
    every = np.arange(len(units.words))
    first = np.concatenate([every, np.searchsorted(total, total[1:] - least, side="right") - 1])
    last = np.concatenate([np.searchsorted(total, total[:-1] + least) - 1, every])
    inside = (first >= 0) & (last < len(every))
    first, last = first[inside], last[inside]
    inside = units.owner[first] == units.owner[last]
    found = np.unique(np.stack([first[inside], last[inside]], axis=1), axis=0)
    return found[:, 0], found[:, 1]


def run_names(lines: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Names of runs of lines by prefix doubling: equal for equal runs, wherever they stand."""
    count = last - first + 1
    names = np.zeros(len(first), dtype=np.uint64)
    prefix, size = lines, 1
    while len(first):
        here = (count >= size) & (count < 2 * size)
        ahead = prefix[last[here] + 1 - size]
        names[here] = ta.mixed(ta.mixed(prefix[first[here]]) + ahead + count[here].astype(np.uint64))
        if count.max() < 2 * size:
            break
        prefix = ta.mixed(ta.mixed(prefix[:-size]) + prefix[size:])
        size *= 2
    return names


def run_rows(batch: pa.RecordBatch, least_words: int) -> dict[str, object]:
    """doc_id, first line, number of lines and name of every run to compare."""
    units = split_lines(*ta.text_bytes(batch.column("text")))
    first, last = shortest_runs(units, least_words * QUARTERS)
    return {
        "doc_id": batch.column("doc_id").take(pa.array(units.owner[first])),
        "unit": numbered(units.owner)[first].astype(np.int32),
        "n_units": (last - first + 1).astype(np.int32),
        "digest": ta.signed(run_names(units.hashes, first, last)),
    }


def with_earliest(suffixes: DataFrame) -> DataFrame:
    """The suffixes whose digest is not unique, with the doc_id and unit of the ``earliest`` of each interval.

    Frequent digests are few, so their earliest suffixes go to every task, and
    only the other suffixes have to meet theirs by digest.
    """
    shared = stored(suffixes.groupBy("digest").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "unit")).alias("earliest")
    ).where("n > 1"), "intervals")
    total = shared.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") > total / MOST_FREQUENT
    known = shared.where(frequent).select("digest", F.col("earliest").alias("known"))
    others = shared.where(~frequent).select("digest", F.lit(0).alias("part"), "earliest")
    # Suffixes that have met theirs are spread over all tasks of the second join, where they match nothing.
    part = F.when(F.col("known").isNull(), 0).otherwise(1 + F.pmod(F.hash("doc_id", "unit"), F.lit(SPREAD)))
    return suffixes.join(F.broadcast(known), "digest", "left").withColumn("part", part).join(
        others, ["digest", "part"], "left"
    ).withColumn("earliest", F.coalesce("known", "earliest")).where("earliest IS NOT NULL").drop("known", "part")


def intervals(suffixes: DataFrame) -> DataFrame:
    """The suffixes whose digest is not unique, with ``later`` false for the earliest of each interval."""
    return with_earliest(suffixes).withColumn("later", F.struct("doc_id", "unit") != F.col("earliest")).drop("earliest")


def repeated_lines(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, unit) of every line in a later copy of a run with at least ``least_words`` words."""
    runs = ta.map_texts(
        documents.select("doc_id", "text"), functools.partial(run_rows, least_words=least_words),
        "doc_id long, unit int, n_units int, digest long",
    )
    apart = ~F.col("earliest.doc_id").eqNullSafe(F.col("doc_id")) | (F.col("unit") - F.col("earliest.unit") >= F.col("n_units"))
    return with_earliest(runs).where(apart).select(
        "doc_id", F.explode(F.sequence("unit", F.col("unit") + F.col("n_units") - 1)).alias("unit")
    )


def without_repeated_runs(documents: DataFrame) -> DataFrame:
    """doc_id, the text that stays, and what was removed from it."""
    cut = cut_texts(documents.select("doc_id", "text"), repeated_lines(documents), split_lines)
    return cut.select(
        "other.doc_id", "text", F.size("removed").cast("long").alias("n_runs_removed"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("n_bytes_removed"),
        "removed",
    )


def documents_without_repeated_runs(documents: DataFrame) -> DataFrame:
    """The documents with shortened texts; those of which nothing but white space is left are dropped."""
    cut = cut_texts(documents, repeated_lines(documents), split_lines)
    emptied = (F.size("removed") > 0) & ~F.col("text").rlike(r"\S")
    return as_documents(cut.where(~F.coalesce(emptied, F.lit(False))), documents)
