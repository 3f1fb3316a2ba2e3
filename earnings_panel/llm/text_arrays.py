"""Whole columns of text as byte arrays: chunks, words, lines and their hashes.

Every function works on one Arrow batch at a time inside a task. Texts are
seen as UTF-8 bytes laid end to end; words and lines are (start, end) offsets
into that array, and a hash of any span comes from one running sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 2_000_000
# An odd multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def separator_table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = True
    return table


def spaces() -> np.ndarray:
    """The ASCII white space that separates words."""
    return separator_table(b" \t\n\x0b\x0c\r")


def lower_table() -> np.ndarray:
    """Maps A-Z to a-z and every other byte to itself."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``most`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column).cast(pa.large_binary())).fill_null(0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(start, stop - start)
            done, start = int(ends[stop - 1]), stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and each text's bounds; null is empty."""
    filled = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def spans(raw: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the runs without separators; none crosses texts."""
    return runs(~separators[raw], bounds)


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the runs of marked bytes; none crosses texts."""
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = inside[first]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = first_after(first, len(inside))
    ends[last] = inside[last]
    begin = np.flatnonzero(starts)
    owner = np.arange(len(bounds) - 1).repeat(np.diff(np.searchsorted(begin, bounds)))
    return begin, np.flatnonzero(ends) + 1, owner


def first_after(first: np.ndarray, size: int) -> np.ndarray:
    """The last byte of each non-empty text, given their first bytes."""
    return np.append(first[1:], size) - 1 if len(first) else first


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over their whole range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# Powers worked out so far, for chunks of the usual size; longer arrays are not kept.
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """The first powers of ``base``, modulo 2**64, to be read only."""
    known = _POWERS.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        known.flags.writeable = False
        if size <= CHUNK_BYTES + 1:
            _POWERS[base] = known
    return known[:size]


class Rolling:
    """Hashes of spans of bytes, or of hashes of smaller units; equal for equal spans."""

    def __init__(self, units: np.ndarray):
        codes = mixed(np.arange(1, 257, dtype=np.uint64))[units] if units.dtype == np.uint8 else units
        self.sums = np.zeros(len(units) + 1, dtype=np.uint64)
        np.cumsum(codes * powers(_BASE, len(units)), out=self.sums[1:])
        self.back = powers(_INVERSE, len(units) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` neighbours of one owner, and the index of its first."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    first = np.flatnonzero(owner[:count] == owner[size - 1 :])
    value = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        value = value * np.uint64(_BASE) + hashes[first + k]
    return mixed(value), first


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return np.ascontiguousarray(values).view(np.int64)


def per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many bytes of each text the mask marks."""
    total = np.zeros(len(mask) + 1, dtype=np.int64)
    np.cumsum(mask, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def map_texts(
    texts: DataFrame, body: Callable[[pa.RecordBatch], dict[str, object]], schema: str, most: int = CHUNK_BYTES
) -> DataFrame:
    """Applies ``body`` to slices of bounded size; it returns the columns of ``schema``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, most=most):
            columns = body(chunk)
            if len(columns[names[0]]):
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x) for x in (columns[name] for name in names)], names
                )

    return texts.mapInArrow(run, schema)


TABLE_BLOCK = 1 << 15


def summed_table(texts: DataFrame, body: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """The sum of one table of ``size`` numbers per task, added up in blocks by further tasks.

    Only the final table reaches the driver, whatever the number of tasks. Without any task it holds zeros.
    """
    schema = "block int, numbers binary"

    def rows(tables: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(tables), pa.int32()), pa.array([x.astype(np.float32).tobytes() for x in tables.values()], pa.binary())],
            ["block", "numbers"],
        )

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in body(batches):
            flat = table.ravel()
            yield rows({k: flat[k * TABLE_BLOCK : (k + 1) * TABLE_BLOCK] for k in range(-(-len(flat) // TABLE_BLOCK))})

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, numbers in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                totals[block] = totals.get(block, 0.0) + np.frombuffer(numbers.as_buffer(), dtype=np.float32).astype(np.float64)
        yield rows(totals)

    found = texts.select("text").mapInArrow(parts, schema).repartition("block").mapInArrow(sums, schema).collect()
    if not found:
        return np.zeros(size)
    return np.concatenate([np.frombuffer(row["numbers"], dtype=np.float32) for row in sorted(found)]).astype(np.float64)
