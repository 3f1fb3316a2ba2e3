"""Removes every long string that occurs twice, with a logarithmic family of suffix indexes.

The index is a sparse suffix array. For every start position the smallest
hashed 8-byte string within the next ``SPREAD`` positions is its anchor. Equal
strings of ``match_bytes`` bytes have their anchor at the same place, so they
meet if only the suffixes at anchors are kept, each by a fingerprint of the
bytes that all strings with this anchor share. About one position in
``SPREAD / 2`` is one.

Documents arrive in batches. The suffixes of a batch become a level, kept in
fingerprint order; two levels of equal rank are merged into one of the next
rank, so a corpus has few levels and a suffix is rewritten a logarithmic number
of times. Merging and scanning levels finds the fingerprints that occur twice.

What shares a fingerprint is then decided exactly, in ever smaller runs of start
positions: runs with equal full surroundings repeat as a whole, runs that share
no string with another are done, and the rest is cut into pieces of ``WIDTHS``
positions, down to single strings. All copies of a repeated string are removed, the
first included. Null and empty texts have no bytes; doc_id is taken as unique.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnings_panel.llm import text_arrays as ta
from earnings_panel.llm.joins import stored, with_bounded_side
from earnings_panel.sources.tables import new_work_dir

MATCH_BYTES = 400
GRAM = 8
SPREAD = 200
BATCHES = 4
# Start positions in a piece of an undecided run, step by step.
WIDTHS = (16, 1)
RUN_SCHEMA = "doc_id long, low long, high long, at long, fingerprint long, around long"


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    count = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    full[: len(values)] = values
    blocks = full.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def anchors(raw: np.ndarray, bounds: np.ndarray, match: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of start positions with one anchor: first and last start, anchor, text number."""
    empty = np.zeros(0, dtype=np.int64)
    if len(raw) < match:
        return empty, empty, empty, empty
    rolling = ta.Rolling(raw)
    grams = (rolling.sums[GRAM:] - rolling.sums[:-GRAM]) * rolling.back[: len(raw) - GRAM + 1]
    bits = int(len(raw)).bit_length()
    grams = ((ta.mixed(grams) >> np.uint64(bits)) << np.uint64(bits)) | np.arange(len(grams), dtype=np.uint64)
    anchor = (window_minimum(grams, SPREAD) & np.uint64((1 << bits) - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.maximum(np.diff(bounds) - match + 1, 0))
    first = np.cumsum(np.maximum(np.diff(bounds) - match + 1, 0)) - np.maximum(np.diff(bounds) - match + 1, 0)
    starts = np.arange(len(owner)) - first[owner] + bounds[owner]
    if not len(starts):
        return empty, empty, empty, empty
    at = anchor[starts]
    new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    return starts[new], starts[np.append(new[1:], len(starts)) - 1], at[new], owner[new]


def suffix_rows(batch: pa.RecordBatch, match: int) -> dict[str, object]:
    raw, bounds = ta.text_bytes(batch.column("text"))
    low, high, at, owner = anchors(raw, bounds, match)
    return run_rows(batch, (raw, bounds), (low, high, at, owner), at, SPREAD, match)


def run_rows(
    batch: pa.RecordBatch, texts: tuple[np.ndarray, np.ndarray], runs: tuple[np.ndarray, ...], core: np.ndarray,
    width: int, match: int,
) -> dict[str, object]:
    """Runs of at most ``width`` start positions with two hashes.

    ``fingerprint`` covers what all strings of a full run share, from ``core``
    on; ``around`` covers everything that the strings of this run touch.
    """
    raw, bounds = texts
    low, high, at, owner = runs
    rolling = ta.Rolling(raw)
    return {
        "doc_id": batch.column("doc_id").take(pa.array(owner)),
        "low": low - bounds[owner],
        "high": high - bounds[owner],
        "at": at - bounds[owner],
        "fingerprint": ta.signed(ta.mixed(rolling(core, core + match - width + 1) + (at - core).astype(np.uint64))),
        "around": ta.signed(ta.mixed(rolling(low, high + match) + (at - low).astype(np.uint64))),
    }


class SuffixLevels:
    """Fingerprint tables of ranks 0, 1, 2, ...; at most one of each rank."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.levels, self.written = spark, new_work_dir(spark, "suffix-levels"), {}, 0

    def store(self, fingerprints: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.written}"
        self.written += 1
        fingerprints.sortWithinPartitions("fingerprint").write.parquet(path)
        return self.spark.read.schema(fingerprints.schema).parquet(path)

    @staticmethod
    def merged(levels: list[DataFrame]) -> DataFrame:
        together = functools.reduce(DataFrame.unionByName, levels)
        return together.groupBy("fingerprint").agg(F.sum("n").alias("n"))

    def add(self, suffixes: DataFrame) -> None:
        """Adds a batch as a level of rank 0, merging it with the levels it meets."""
        parts, rank = [suffixes.select("fingerprint", F.lit(1).cast("long").alias("n"))], 0
        while rank in self.levels:
            parts.append(self.levels.pop(rank))
            rank += 1
        self.levels[rank] = self.store(self.merged(parts))

    def repeated(self) -> DataFrame:
        """Fingerprints that occur more than once over all levels."""
        levels = list(self.levels.values())
        return (levels[0] if len(levels) == 1 else self.merged(levels)).where("n > 1").select("fingerprint")


def piece_rows(batch: pa.RecordBatch, match: int, width: int) -> dict[str, object]:
    """The document's given runs, cut at every ``width`` positions before their anchors."""
    raw, bounds = ta.text_bytes(batch.column("text"))
    runs = batch.column("runs")
    owner = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy(zero_copy_only=False))
    low, high, at = (
        runs.flatten().field(name).to_numpy(zero_copy_only=False) + bounds[owner] for name in ("low", "high", "at")
    )
    nearest, farthest = (at - high) // width, (at - low) // width
    count = farthest - nearest + 1
    piece = np.repeat(nearest - np.cumsum(count) + count, count) + np.arange(count.sum())
    low, high, at, owner = (np.repeat(values, count) for values in (low, high, at, owner))
    core = at - piece * width
    cut = np.maximum(low, core - width + 1), np.minimum(high, core), at, owner
    return run_rows(batch, (raw, bounds), cut, core, width, match)


def repeated_starts(documents: DataFrame, match: int = MATCH_BYTES, batches: int = BATCHES) -> DataFrame:
    """(doc_id, low, high): runs of positions where a repeated string starts."""
    spark, documents = documents.sparkSession, documents.select("doc_id", "text")
    path = new_work_dir(spark, "suffixes")
    rows = ta.map_texts(documents, functools.partial(suffix_rows, match=match), RUN_SCHEMA)
    rows.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")).write.partitionBy("batch").parquet(path)
    suffixes = spark.read.schema(f"{RUN_SCHEMA}, batch int").parquet(path)
    index = SuffixLevels(spark)
    for number in range(batches):
        index.add(suffixes.where(F.col("batch") == number))
    repeated = with_bounded_side(stored(index.repeated(), "repeated"))
    runs = stored(suffixes.drop("batch").join(repeated, "fingerprint"), "met-suffixes")

    found = []
    for width in WIDTHS:
        whole, undecided = decided(runs)
        found.append(whole)
        texts = documents.join(with_bounded_side(undecided, F.size("runs")), F.col("doc_id") == F.col("run_doc"))
        pieces = functools.partial(piece_rows, match=match, width=width)
        rows = ta.map_texts(texts.select("doc_id", "text", "runs"), pieces, RUN_SCHEMA)
        runs = stored(rows if width > 1 else rows.drop("at", "around"), "run-pieces")
    twice = runs.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
    found.append(runs.join(with_bounded_side(stored(twice, "repeated")), "fingerprint", "left_semi"))
    return functools.reduce(DataFrame.unionByName, [runs.select("doc_id", "low", "high") for runs in found])


def decided(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that repeat as a whole; and per document (run_doc, runs) those that may repeat in part.

    Of runs with equal surroundings one is enough to find what others share
    with them, so a group of copies is looked at once.
    """
    kinds = stored(runs.groupBy("fingerprint", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "low", "high", "at")).alias("one")
    ), "run-kinds")
    copied = with_bounded_side(kinds.where("n > 1").select("fingerprint", "around"))
    several = kinds.groupBy("fingerprint").agg(F.count("*").alias("kinds")).where("kinds > 1").select("fingerprint")
    undecided = kinds.join(several, "fingerprint", "left_semi").groupBy(F.col("one.doc_id").alias("run_doc")).agg(
        F.collect_list(F.struct("one.low", "one.high", "one.at")).alias("runs")
    )
    return runs.join(copied, ["fingerprint", "around"], "left_semi"), stored(undecided, "undecided-runs")


def cut_spans(starts: dict[str, np.ndarray], match: int) -> list[tuple[int, int]]:
    """Maximal spans covered by strings of ``match`` bytes that start in the runs."""
    order = np.argsort(starts["low"], kind="stable")
    low, end = starts["low"][order], np.maximum.accumulate(starts["high"][order] + match)
    new = np.flatnonzero(np.append(True, low[1:] > end[:-1]))
    return list(zip(low[new].tolist(), end[np.append(new[1:], len(low)) - 1].tolist(), strict=True))


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def span_batches(batches: Iterator[pa.RecordBatch], match: int) -> Iterator[pa.RecordBatch]:
    """Per document, the few spans that its many start positions cover."""
    for batch in batches:
        found = []
        for starts in batch.column("starts"):
            runs = {name: starts.values.field(name).to_numpy(zero_copy_only=False) for name in ("low", "high")}
            found.append([{"start": begin, "end": end} for begin, end in cut_spans(runs, match)])
        yield pa.RecordBatch.from_arrays([batch.column("span_doc"), pa.array(found, SPANS)], ["span_doc", "spans"])


def cut_batch(batch: pa.RecordBatch) -> dict[str, object]:
    out: dict[str, list] = {name: [] for name in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "spans")}
    given = batch.column("spans").to_pylist()
    raw, bounds = ta.text_bytes(batch.column("text"))
    for row in range(batch.num_rows):
        text = raw[bounds[row] : bounds[row + 1]]
        spans = [(span["start"], span["end"]) for span in given[row] or ()]
        kept, done = hashlib.sha256(), 0
        for begin, end in spans:
            kept.update(text[done:begin])
            done = end
        kept.update(text[done:])
        out["n_bytes"].append(len(text))
        out["n_removed"].append(sum(end - begin for begin, end in spans))
        out["n_spans"].append(len(spans))
        out["kept_sha256"].append(kept.hexdigest())
        out["spans"].append([{"start": begin, "end": end} for begin, end in spans])
    return {"doc_id": batch.column("doc_id"), **out, "spans": pa.array(out["spans"], SPANS)}


def without_repeated_strings(documents: DataFrame, match: int = MATCH_BYTES) -> DataFrame:
    """Per document: its bytes, what was removed, a digest of what stays and the removed spans."""
    starts = repeated_starts(documents, match).groupBy(F.col("doc_id").alias("span_doc")).agg(
        F.collect_list(F.struct("low", "high")).alias("starts")
    )
    spans = "spans array<struct<start:long,end:long>>"
    found = stored(starts.mapInArrow(functools.partial(span_batches, match=match), f"span_doc long, {spans}"), "repeated-spans")
    texts = documents.select("doc_id", "text").join(
        with_bounded_side(found, F.size("spans")), F.col("doc_id") == F.col("span_doc"), "left"
    ).select("doc_id", "text", "spans")
    schema = f"doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, {spans}"
    return ta.map_texts(texts, cut_batch, schema)
