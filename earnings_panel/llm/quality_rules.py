"""Quality rules as a ledger of failure bits, read by versioned policies.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a policy is only a mask: a document is kept
when none of the policy's rules failed, and the effect of leaving a rule out
follows from counts per bit pattern, without reading any text again.

A null or empty text has no words, fails the length rule and is not kept.
Repeated rows give repeated results; an empty table gives an empty ledger.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnings_panel.llm import text_arrays as ta

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_upper long, n_marks long"
)


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules."""

    name: str
    version: int
    rules: tuple[str, ...]


def rules() -> dict[str, Column]:
    """Each rule's failure, in bit order; append new rules at the end."""
    words = F.col("n_words")
    return {
        "few_words": words < 20,
        "repeated_words": 100 * F.col("n_repeat_words") > 30 * words,
        "word_length": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 12 * words),
        "symbols": 10 * F.col("n_symbols") > words,
        "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
        "capitals": 10 * F.col("n_upper") > 3 * F.col("word_chars"),
        "shouting": 10 * F.col("n_marks") > 3 * words,
    }


BASE = Policy("base", 1, ("few_words", "repeated_words"))
STRICT = Policy("strict", 1, (
    "few_words", "repeated_words", "word_length", "symbols", "repeated_lines", "capitals", "shouting",
))


def mask(policy: Policy) -> int:
    names = list(rules())
    return sum(1 << names.index(rule) for rule in policy.rules)


def measure(batch: pa.RecordBatch, window: int = REPEAT_WINDOW) -> dict[str, object]:
    """The measurements of one slice of texts."""
    raw, bounds = ta.text_bytes(batch.column("text"))
    rows = len(bounds) - 1
    space = ta.spaces()
    starts, ends, owner = ta.spans(raw, bounds, space)
    rolling = ta.Rolling(raw)
    keys, first = ta.windows(rolling(starts, ends), owner, window)
    keys = ta.mixed(keys + owner[first].astype(np.uint64))
    _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    twice = first[count[place] > 1]
    edge = np.zeros(len(starts) + 1, dtype=np.int32)
    np.add.at(edge, twice, 1)
    np.subtract.at(edge, twice + window, 1)
    repeated = np.cumsum(edge[:-1]) > 0

    line_starts, line_ends, line_owner = ta.spans(raw, bounds, ta.separator_table(b"\n"))
    inside = np.zeros(len(raw) + 1, dtype=np.int64)
    np.cumsum(~space[raw], out=inside[1:])
    worded = inside[line_ends] > inside[line_starts]
    line_owner = line_owner[worded]
    lines = ta.mixed(rolling(line_starts[worded], line_ends[worded]) + line_owner.astype(np.uint64))
    _, earliest = np.unique(lines, return_index=True)
    n_lines = np.bincount(line_owner, minlength=rows)
    upper = np.zeros(256, dtype=bool)
    upper[65:91] = True
    return {
        "doc_id": batch.column("doc_id"),
        "n_words": np.bincount(owner, minlength=rows),
        "word_chars": ta.per_text(((raw & 0xC0) != 0x80) & ~space[raw], bounds),
        "n_symbols": ta.per_text(ta.separator_table(SYMBOLS)[raw], bounds),
        "n_dup_lines": n_lines - np.bincount(line_owner[earliest], minlength=rows),
        "n_repeat_words": np.bincount(owner[repeated], minlength=rows),
        "n_lines": n_lines,
        "n_upper": ta.per_text(upper[raw], bounds),
        "n_marks": ta.per_text(ta.separator_table(b"!?")[raw], bounds),
    }


def rule_ledger(documents: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failed``, one bit per failed rule."""
    measured = ta.map_texts(documents.select("doc_id", "text"), measure, f"doc_id long, {MEASURES}")
    bits = [F.when(failure, F.lit(1 << bit)).otherwise(F.lit(0)) for bit, failure in enumerate(rules().values())]
    return measured.withColumn("failed", functools.reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(policy: Policy) -> Column:
    """True when none of the policy's rules failed."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(ledger: DataFrame, policies: tuple[Policy, ...] = (BASE, STRICT)) -> DataFrame:
    """For each policy and each of its rules: documents kept with all rules, and without that one.

    Counted on bit patterns, of which there are at most two to the number of rules.
    """
    patterns = ledger.groupBy("failed").count()
    bits = {rule: 1 << bit for bit, rule in enumerate(rules())}
    cases = [
        F.struct(
            F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"), F.lit(rule).alias("left_out"),
            F.lit(mask(policy)).alias("all_rules"), F.lit(mask(policy) & ~bits[rule]).alias("other_rules"),
        )
        for policy in policies for rule in policy.rules
    ]
    kept = {name: F.sum(F.when(F.col("failed").bitwiseAND(F.col(rules_mask)) == 0, F.col("count")).otherwise(0))
            for name, rules_mask in (("kept", "all_rules"), ("kept_without", "other_rules"))}
    return (
        patterns.select("failed", "count", F.inline(F.array(*cases)))
        .groupBy("policy", "version", "left_out")
        .agg(*[total.alias(name) for name, total in kept.items()])
    )


def judged_documents(documents: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``, the verdict of base and policy together."""
    return rule_ledger(documents).withColumn("base_failed", ~passes(BASE)).withColumn(
        "kept", passes(BASE) & passes(policy)
    )
