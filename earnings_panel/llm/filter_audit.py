"""Tells what every filter removes from a corpus, in every order in which the filters can run.

A set of filters that have run is a state of the subset lattice, and running one more filter is
an edge to the next state. An order of all filters is a path from the empty set to the full one.
What an edge removes depends only on its state, so each edge is measured once, however many orders
pass it. Counting the paths that reach an edge's start and those that leave its end gives the number
of orders that use the edge: weighted by it, the edges of a filter add up to its Shapley value (times
the number of orders), and the steps of a single order are read from the same edges.

Only documents that fail the same filters in the same part of the corpus need to be told apart, so
the corpus is reduced to those counts before the lattice is looked at.

Null texts count as empty. Of identical texts the one with the smallest doc_id passes the copy filter;
rows without a doc_id come after all others, and of rows with equal ids one passes. A document is good or
toxic if any of its labels says so. An empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnings_panel.llm.joins import stored

WORD = r"[^\x20\x09-\x0D]+"
# The last filter compares documents with each other, the others look at one text.
FILTERS = "ABCDE"
COPIES = "E"
CELL = ["part", "failed", "good", "toxic"]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures() -> dict[str, Column]:
    """When a text (``text``, with its ``words``) fails each filter that looks at one text."""
    total = F.size("words").cast("long")
    capitals = F.regexp_count("text", F.lit("[A-Z]")).cast("long")
    return {
        "A": total < 50,
        "B": 100 * F.size(F.array_distinct("words")).cast("long") < 65 * total,
        "C": 100 * capitals > 5 * F.length("text").cast("long"),
        "D": F.col("text").rlike(r"[#$%&*|]"),
    }


def bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def judged_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One narrow row per document: the filters its text fails, as bits, its digest and its labels."""
    judged = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic")
    )
    texts = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    failed = F.lit(0)
    for letter, fails in text_failures().items():
        failed = failed.bitwiseOR(F.when(fails, bit(letter)).otherwise(0))
    narrow = texts.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))
    return narrow.join(judged, F.col("doc_id") == F.col("labelled"), "left").select(
        "doc_id", "part", "failed", "digest",
        F.coalesce("is_good", F.lit(False)).alias("good"), F.coalesce("is_toxic", F.lit(False)).alias("toxic"),
    )


def failure_counts(texts: DataFrame) -> DataFrame:
    """Documents per part, failed filters and labels, copies included among the filters.

    Each text's first document is found by a minimum, which Spark reduces inside
    the tasks, so a text with very many copies moves few rows. All other
    documents with the text are copies, and need only be counted.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", *CELL)
    firsts = texts.groupBy("digest").agg(F.min(rank).alias("first")).select("first.*")
    both = texts.select(*CELL, F.lit(1).alias("all"), F.lit(0).alias("first")).unionByName(
        firsts.select(*CELL, F.lit(0).alias("all"), F.lit(1).alias("first"))
    )
    split = F.array(
        F.struct(F.col("failed"), F.col("first").alias("documents")),
        F.struct(F.col("failed").bitwiseOR(bit(COPIES)).alias("failed"), (F.col("all") - F.col("first")).alias("documents")),
    )
    return both.groupBy(*CELL).agg(F.sum("all").alias("all"), F.sum("first").alias("first")).select(
        "part", "good", "toxic", F.inline(split)
    )


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """For every state, the orders that reach it from the empty set and those that lead on to the full one."""
    full = (1 << filters) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for k in range(filters):
            if not state >> k & 1:
                reaching[state | 1 << k] += reaching[state]
    for state in range(full, -1, -1):
        for k in range(filters):
            if state >> k & 1:
                leaving[state ^ 1 << k] += leaving[state]
    return reaching, leaving


def lattice_edges() -> list[tuple[int, str, int]]:
    """Every edge as its start, the filter that runs next, and the number of orders that use it."""
    reaching, leaving = path_counts(len(FILTERS))
    return [
        (state, letter, reaching[state] * leaving[state | bit(letter)])
        for state in range(1 << len(FILTERS)) for letter in FILTERS if not state & bit(letter)
    ]


def edge_effects(counts: DataFrame) -> DataFrame:
    """What happens on every edge in every part, with the filter's sum over all orders.

    Every row of ``counts`` meets the fixed list of edges, so a part has all edges
    even if nothing happens there.
    """
    edges = F.array(*[
        F.struct(F.lit(state).alias("state"), F.lit(letter).alias("filter"), F.lit(bit(letter)).alias("bit"), F.lit(orders).alias("orders"))
        for state, letter, orders in lattice_edges()
    ])
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    earlier = F.col("failed").bitwiseAND(F.col("state")) != 0
    when = {
        "kept": ~fails & ~earlier, "removed": fails & ~earlier, "redundant": fails & earlier,
        "unique_fails": F.col("failed") == F.col("bit"),
        "good_lost": fails & ~earlier & F.col("good"), "toxic_lost": fails & ~earlier & F.col("toxic"),
    }
    effects = counts.select("*", F.inline(edges)).groupBy("part", "state", "filter", "orders").agg(
        *[F.sum(F.when(when[name], F.col("documents")).otherwise(0)).alias(name) for name in COUNTS]
    )
    values = effects.groupBy("part", "filter").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))
    return effects.join(values, ["part", "filter"])


def order_steps() -> list[tuple[str, int, int, str]]:
    """Every step of every order, with the state before it and its filter."""
    return [
        ("".join(order), step + 1, sum(map(bit, order[:step])), order[step])
        for order in permutations(FILTERS) for step in range(len(FILTERS))
    ]


def audited(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: what the step keeps and removes.

    ``part`` is the document's source, empty if null. ``redundant`` counts documents
    that fail the step's filter but went earlier, ``unique_fails`` those that fail no
    other filter, and ``shapley`` what the filter removes summed over all orders.
    """
    effects = edge_effects(failure_counts(stored(judged_texts(documents, labels), "filter-audit")))
    steps = documents.sparkSession.createDataFrame(order_steps(), "filter_order string, step int, state int, filter string")
    # The steps are a fixed list: the orders of the filters times their number.
    return effects.join(F.broadcast(steps), ["state", "filter"]).select("part", "filter_order", "step", *COUNTS, "shapley")
