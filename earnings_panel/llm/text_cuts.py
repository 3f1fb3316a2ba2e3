"""Cuts marked units (lines, sentences) out of texts, keeping their offsets.

A splitter turns a slice of texts into units: their byte bounds, the text each
belongs to, their word counts and a hash of what they say. Jobs decide on rows
of (document, unit number, hash); the texts are split again where the marked
units are cut, so no offsets travel with the hashes.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earnings_panel.llm import text_arrays as ta


class Units(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    words: np.ndarray
    hashes: np.ndarray
    # The line of each unit, where units are parts of lines.
    lines: np.ndarray | None = None


Splitter = Callable[[np.ndarray, np.ndarray], Units]


def numbered(owner: np.ndarray) -> np.ndarray:
    """The number of each unit within its text, from 0; owners are ascending."""
    return np.arange(len(owner)) - np.searchsorted(owner, owner)


def unit_rows(documents: DataFrame, splitter: Splitter) -> DataFrame:
    """doc_id, unit, n_words and digest of every unit of every text."""

    def body(batch: pa.RecordBatch) -> dict[str, object]:
        units = splitter(*ta.text_bytes(batch.column("text")))
        return {
            "doc_id": batch.column("doc_id").take(pa.array(units.owner)),
            "unit": numbered(units.owner).astype(np.int32),
            "n_words": units.words.astype(np.int32),
            "digest": ta.signed(units.hashes),
        }

    return ta.map_texts(documents.select("doc_id", "text"), body, "doc_id long, unit int, n_words int, digest long")


def marked_spans(units: Units, row: int, marked: list[int] | None, least_words: int) -> list[tuple[int, int]]:
    """Byte spans of neighbouring marked units of one text with at least ``least_words`` words together.

    Lines that are marked from end to end count whatever their length.
    """
    if not marked:
        return []
    first = np.searchsorted(units.owner, row)
    numbers = np.unique(np.asarray(marked, dtype=np.int64))
    kept = np.concatenate([
        group if units.words[first + group].sum() >= least_words else group[in_whole_lines(units, first + group)]
        for group in neighbours(numbers)
    ])
    return [(int(units.starts[first + group[0]]), int(units.ends[first + group[-1]])) for group in neighbours(kept) if len(group)]


def neighbours(numbers: np.ndarray) -> list[np.ndarray]:
    """The ascending numbers, split where one is left out."""
    return np.split(numbers, np.flatnonzero(np.diff(numbers) > 1) + 1)


def in_whole_lines(units: Units, places: np.ndarray) -> np.ndarray:
    """Which of the units belong to lines that have no other units."""
    if units.lines is None:
        return np.zeros(len(places), dtype=bool)
    lines = units.lines[places]
    size = np.searchsorted(units.lines, lines, side="right") - np.searchsorted(units.lines, lines)
    return np.searchsorted(lines, lines, side="right") - np.searchsorted(lines, lines) == size


def cut_batches(
    batches: Iterator[pa.RecordBatch], splitter: Splitter, least_words: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in ta.chunks(batches):
        raw, bounds = ta.text_bytes(batch.column("text"))
        units = splitter(raw, bounds)
        texts, removed = batch.column("text").to_pylist(), []
        for row, marked in enumerate(batch.column("marked").to_pylist()):
            spans = marked_spans(units, row, marked, least_words)
            begin, stop = bounds[row], bounds[row + 1]
            removed.append([{"start": a - begin, "end": b - begin} for a, b in spans])
            if spans:
                edges = [begin, *(edge for span in spans for edge in span), stop]
                texts[row] = b"".join(
                    raw[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)
                ).decode("utf-8", "replace")
        yield pa.RecordBatch.from_arrays(
            [batch.column("other"), pa.array(texts, pa.string()), pa.array(removed, schema.field("removed").type)],
            schema=pa.schema([batch.schema.field("other"), schema.field("text"), schema.field("removed")]),
        )


def cut_texts(documents: DataFrame, marked: DataFrame, splitter: Splitter, least_words: int = 0) -> DataFrame:
    """The documents without the marked units.

    ``marked`` has rows of (doc_id, unit). Returns ``other``, a struct of all
    columns but text, the shortened ``text``, and ``removed``, the cut byte
    spans as offsets into the original UTF-8 text. Own columns never clash
    with those of the documents, as these stay inside the struct.
    """
    units = marked.groupBy(F.col("doc_id").alias("marked_doc")).agg(F.collect_set("unit").alias("marked"))
    packed = documents.select(
        F.struct(*[F.col(f"`{name}`") for name in documents.columns if name != "text"]).alias("other"), "text"
    )
    joined = packed.join(units, F.col("other.doc_id") == F.col("marked_doc"), "left").select("other", "text", "marked")
    spans = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([joined.schema["other"], T.StructField("text", T.StringType()), T.StructField("removed", spans)])
    arrow = pa.schema([
        ("text", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ])
    return joined.mapInArrow(
        functools.partial(cut_batches, splitter=splitter, least_words=least_words, schema=arrow), schema
    )


def as_documents(cut: DataFrame, documents: DataFrame) -> DataFrame:
    """The cut texts with the columns and order of ``documents``; n_chars follows the new text."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[new.get(name, F.col("other").getField(name)).alias(name) for name in documents.columns])
