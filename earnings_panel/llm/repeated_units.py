"""Removes passages that an earlier document already has, by hashing lines and sentences.

Lines are split into sentences, each normalised to its lower-case words and
hashed. Short sentences say little alone, so they are hashed together with the
sentences after them and with those before them, across lines if need be: lists,
dialogue and shouted text are found wherever a copy begins or ends. Digests are
grouped over the whole corpus; the occurrence with the smallest (doc_id,
position) stays, the others are cut out when they fill whole lines or form, with
their neighbours, a passage of at least ``passage_words`` words. The removed
spans are returned as offsets into the original text.

Null and empty texts stay as they are; rows that share a doc_id count as one
document; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnings_panel.llm import text_arrays as ta
from earnings_panel.llm.line_runs import intervals
from earnings_panel.llm.text_cuts import Units, cut_texts, numbered

# Least number of words that are hashed together.
UNIT_WORDS = 4
PASSAGE_WORDS = 25


def punctuation() -> np.ndarray:
    """Every ASCII character that is neither a letter nor a digit."""
    return ta.separator_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def split_sentences(raw: np.ndarray, bounds: np.ndarray) -> Units:
    """Sentences with at least one word; a line break always ends one."""
    raw = ta.lower_table()[raw]
    after_stop = np.zeros(len(raw), dtype=bool)
    after_stop[1:] = ta.separator_table(b".!?")[raw[:-1]]
    between = (raw == 10) | ((raw == 32) & after_stop)
    starts, ends, owner = ta.runs(~between, bounds)
    word_starts, word_ends, _ = ta.spans(raw, bounds, punctuation())
    first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    full = last > first
    starts, ends, owner, first, last = (x[full] for x in (starts, ends, owner, first, last))
    breaks = np.cumsum(raw == 10)
    lines = np.cumsum((np.diff(breaks[starts], prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    return Units(starts, ends, owner, last - first, ta.Rolling(ta.Rolling(raw)(word_starts, word_ends))(first, last), lines)


def sentence_groups(units: Units) -> tuple[np.ndarray, np.ndarray]:
    """First and last sentence of the shortest groups of ``UNIT_WORDS`` words that begin or end with each sentence."""
    total = np.concatenate([[0], np.cumsum(units.words)])
    every = np.arange(len(units.words))
    ahead = np.searchsorted(total, total[:-1] + UNIT_WORDS) - 1
    back = np.searchsorted(total, total[1:] - UNIT_WORDS, side="right") - 1
    first, last = np.concatenate([every, back]), np.concatenate([ahead, every])
    inside = (first >= 0) & (last < len(every))
    first, last = first[inside], last[inside]
    inside = units.owner[first] == units.owner[last]
    groups = np.unique(np.stack([first[inside], last[inside]], axis=1), axis=0)
    return groups[:, 0], groups[:, 1]


def group_rows(batch: pa.RecordBatch) -> dict[str, object]:
    """doc_id, first sentence, number of sentences and digest of every group."""
    units = split_sentences(*ta.text_bytes(batch.column("text")))
    first, last = sentence_groups(units)
    return {
        "doc_id": batch.column("doc_id").take(pa.array(units.owner[first])),
        "unit": numbered(units.owner)[first].astype(np.int32),
        "n_units": (last - first + 1).astype(np.int32),
        "digest": ta.signed(ta.Rolling(units.hashes)(first, last + 1)),
    }


def without_repeated_passages(documents: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """doc_id, the remaining text, the removed bytes and spans, and their original offsets."""
    groups = ta.map_texts(documents.select("doc_id", "text"), group_rows, "doc_id long, unit int, n_units int, digest long")
    later = intervals(groups).where("later").select(
        "doc_id", F.explode(F.sequence("unit", F.col("unit") + F.col("n_units") - 1)).alias("unit")
    )
    cut = cut_texts(documents.select("doc_id", "text"), later, split_sentences, passage_words)
    return cut.select(
        "other.doc_id", "text",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), "removed",
    )
