"""Shared steps of jobs over documents: intermediate tables, and joins that don't move the texts where that is safe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnings_panel.sources.tables import new_work_dir

# About 16 bytes each: the most that is sent to every executor.
BROADCAST_CELLS = 2_000_000


def with_bounded_side(side: DataFrame, cells: Column | None = None, most: int = BROADCAST_CELLS) -> DataFrame:
    """``side`` marked for broadcast if it has at most ``most`` cells; otherwise as it is.

    Beyond the bound Spark joins by shuffling both sides, with equal results.
    ``side`` is counted, so it should be a checkpoint or a table. ``cells`` says
    how many cells a row has, one by default.
    """
    total = side.agg(F.count("*") if cells is None else F.sum(cells)).first()[0] or 0
    return F.broadcast(side) if total <= most else side


def likely_matches(df: DataFrame, key: str, side: DataFrame, side_key: str, most: int = BROADCAST_CELLS) -> DataFrame:
    """The rows of ``df`` whose key may be among those of ``side``, for a join that follows.

    Up to ``most`` rows of ``side`` nothing is done, as the join can broadcast them. Beyond that the join
    shuffles ``df``, so rows without a match are left out first: every key of ``side`` sets one of 64 * ``most``
    bits, which are sent to every executor. No row with a match is lost; a few others may stay.
    """
    if side.count() <= most // 2:
        return df

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(64 * most))

    def bit(name: str) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), (place(name) % 64).cast("int"))

    words = side.groupBy(F.floor(place(side_key) / 64).alias("_word")).agg(F.bit_or(bit(side_key)).alias("_bits"))
    return df.join(
        F.broadcast(words), (F.floor(place(key) / 64) == F.col("_word")) & (F.col("_bits").bitwiseAND(bit(key)) != 0), "left_semi"
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a table in the shared folder and reads it back.

    Cuts the lineage like a checkpoint, but compressed and by column.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
