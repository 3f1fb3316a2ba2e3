"""Mixes sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are). The exponent is found by bisection: the
smallest change that reaches a target entropy, as long as no source has to be
repeated more than a limit. The weights are realised by permutations: every
source is cut into blocks, its blocks are put in a random order once per
repetition, and the copies that fit the source's token budget are spread evenly
over the mixture, so every stretch of the mixture has the target weights.

Words stand for tokens. Documents without words, null texts included, are not
drawn; a null source is a source of its own. Only one row per source reaches
the driver. All rows stay in the JVM: no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Entropy to reach, as a share of that of equal weights, and the most repetitions.
TARGET_ENTROPY = 0.95
MOST_REPEATS = 4.0
BLOCKS = 512
SEED = 17


def tempered(tokens: list[int], exponent: float) -> list[float]:
    top = max(tokens)
    raised = [(count / top) ** exponent for count in tokens]
    return [value / sum(raised) for value in raised]


def repeats(tokens: list[int], weights: list[float], budget: float) -> float:
    return max(weight * budget / count for weight, count in zip(weights, tokens, strict=True))


def mixing_weights(
    tokens: list[int], budget: float, target_entropy: float = TARGET_ENTROPY, most_repeats: float = MOST_REPEATS
) -> list[float]:
    """Weights with the largest exponent that reaches the entropy, or the smallest that keeps the repeat limit."""

    def bisect(reached) -> float:
        low, high = 0.0, 1.0
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (middle, high) if reached(middle) else (low, middle)
        return low

    def level(exponent: float) -> bool:
        entropy = -sum(w * math.log(w) for w in tempered(tokens, exponent) if w > 0)
        return entropy >= target_entropy * math.log(len(tokens)) - 1e-12

    def too_often(exponent: float) -> bool:
        return repeats(tokens, tempered(tokens, exponent), budget) > most_repeats

    if level(1.0):
        return tempered(tokens, 1.0)
    exponent = bisect(level)
    return tempered(tokens, bisect(too_often) if too_often(exponent) else exponent)


def place(seed: int, *key: str) -> Column:
    """A fixed pseudo-random number from 0 to 1 for a key."""
    return F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 40)) / F.lit(float(1 << 40))


def mixture(documents: DataFrame, budget: int | None = None, blocks: int = BLOCKS, seed: int = SEED) -> DataFrame:
    """One row per drawn copy: doc_id, source, n_tokens, epoch, and position from 0 to 1 in the mixture.

    ``budget``: tokens to draw, as many as there are by default. A copy is drawn
    while its source's budget lasts, so a source misses its weight by less than
    one block.
    """
    counted = documents.select("doc_id", "source", F.regexp_count("text", F.lit(r"\S+")).cast("long").alias("n_tokens"))
    counted = counted.where("n_tokens > 0").withColumn("block", F.floor(place(seed, "doc_id") * blocks).cast("int")).checkpoint()
    sizes = counted.groupBy("source", "block").agg(F.sum("n_tokens").alias("block_tokens")).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("block_tokens").alias("tokens")).collect()
    tokens = [row["tokens"] for row in sources]
    whole = budget or sum(tokens)
    weights = mixing_weights(tokens, whole) if tokens else []
    plan = documents.sparkSession.createDataFrame(
        [(row["source"], weight, weight * whole / row["tokens"]) for row, weight in zip(sources, weights, strict=True)],
        "source string, weight double, rounds double",
    )
    order = Window.partitionBy("source", "epoch").orderBy("turn", "block")
    drawn = (
        sizes.join(F.broadcast(plan), sizes["source"].eqNullSafe(plan["source"])).drop(plan["source"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("rounds").cast("int") - 1)))
        .withColumn("turn", F.xxhash64(F.lit(seed), "epoch", "block"))
        .withColumn("before", F.sum("block_tokens").over(order) - F.col("block_tokens"))
        .withColumn("tokens", F.sum("block_tokens").over(Window.partitionBy("source", "epoch")))
        .withColumn("begin", F.col("epoch") + F.col("before") / F.col("tokens"))
        .where("begin < rounds")
        .select(
            F.col("source").alias("drawn_source"), F.col("block").alias("drawn_block"), "epoch", "weight",
            (F.col("begin") / F.col("rounds")).alias("low"),
            (F.col("block_tokens") / F.col("tokens") / F.col("rounds")).alias("width"),
        )
    )
    copies = counted.join(
        drawn, counted["source"].eqNullSafe(drawn["drawn_source"]) & (counted["block"] == drawn["drawn_block"])
    )
    spot = F.col("low") + F.col("width") * place(seed + 1, "doc_id", "epoch")
    return copies.withColumn("position", spot).where("position < 1").select(
        "doc_id", "source", "n_tokens", "epoch", "weight", "position"
    )
