"""Exact similarity join of documents as sets of word n-grams, answered as groups.

Two sets link when their Jaccard similarity reaches a threshold. Equal sets are
one node from the start. In an order of all n-grams from rare to common, linked
sets share an n-gram within a short prefix, so only prefixes are indexed; each
entry keeps its position, which bounds how much two sets can still share, and
pairs (or, in a join, whole stretches of a list) that can't reach the threshold
are skipped.

Answers are derived from those of similar sets: every set of an index list is
first compared with the list's leader alone, the set with the fewest rarer n-grams.
Among copies with random changes that is the least changed one, to which most others link. Sets that link to it are in one
group, and nothing needs to be known about pairs inside a group. Only pairs of
different groups are then compared, so a group of near copies costs a row per
copy instead of one per pair, and no link between groups is lost.

The order comes from counts in a table of fixed size. It decides how fast the
join is, never what it finds. A text with fewer words than n is one n-gram, a
text without words has an empty set and links with nothing; null is empty.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnings_panel.llm import text_arrays as ta
from earnings_panel.llm.components import component_labels
from earnings_panel.llm.joins import likely_matches, stored, with_bounded_side

COUNTERS = 1 << 20
# 64-bit words of a set's signature.
SIGNATURE = 8


def sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, ascending, and the bounds of each text's set."""
    raw, bounds = ta.text_bytes(column)
    raw = ta.lower_table()[raw]
    starts, ends, owner = ta.spans(raw, bounds, ta.spaces())
    words = ta.Rolling(raw)(starts, ends)
    grams, first = ta.windows(words, owner, size)
    owners = owner[first]
    count = np.bincount(owner, minlength=len(column))
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        begin = np.searchsorted(owner, short)
        grams = np.concatenate([grams, ta.Rolling(words)(begin, begin + count[short])])
        owners = np.concatenate([owners, short])
        order = np.argsort(owners, kind="stable")
        grams, owners = grams[order], owners[order]
    edges = np.searchsorted(owners, np.arange(len(column) + 1))
    new = np.ones(len(grams), dtype=bool)
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        grams[a:b].sort()
    new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    return grams[new], np.searchsorted(owners[new], np.arange(len(column) + 1))


def set_digests(grams: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One hash per set, the same for equal sets."""
    return ta.Rolling(grams)(edges[:-1], edges[1:])


def signatures(grams: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of a set's n-grams falls on them.

    Two signatures differ in at most as many bits as the sets in n-grams.
    """
    rows, bits = len(edges) - 1, 64 * SIGNATURE
    owner = np.repeat(np.arange(rows), np.diff(edges))
    odd = np.bincount(owner * bits + (grams >> np.uint64(40)).astype(np.int64) % bits, minlength=rows * bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(rows, SIGNATURE)


def wide_signature(grams: np.ndarray) -> bytes | None:
    """Like a row of ``signatures``, but with a bit or more per n-gram; None where those have as many."""
    if len(grams) <= 64 * SIGNATURE:
        return None
    bits = 1 << (len(grams) - 1).bit_length()
    places = (grams >> np.uint64(20)).astype(np.int64) % bits
    return np.packbits((np.bincount(places, minlength=bits) % 2).astype(np.uint8)).tobytes()


def wide_difference(left: bytes, right: bytes) -> int:
    """Differing bits of two wide signatures; the longer one is folded to the length of the other."""
    short, long = sorted((np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)), key=len)
    return int(np.unpackbits(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)).sum())


def describe(batch: pa.RecordBatch, size: int) -> dict[str, object]:
    grams, edges = sets(batch.column("text"), size)
    count, signs = np.diff(edges), signatures(grams, edges)
    return {
        "doc_id": batch.column("doc_id"), "n_shingles": count, **{f"sign{k}": signs[:, k] for k in range(SIGNATURE)},
        "node": pa.array(ta.signed(set_digests(grams, edges)), mask=count == 0),
        "wide": pa.array([wide_signature(grams[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()),
    }


def count_grams(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """One task's n-gram counts by hash."""
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in ta.chunks(batches):
        grams, _ = sets(batch.column("text"), size)
        counts += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    yield counts


def commonness(documents: DataFrame, size: int) -> np.ndarray:
    """For each hash value, the power of two of how many n-grams fall on it: a table of fixed size."""
    counts = ta.summed_table(documents, functools.partial(count_grams, size=size), COUNTERS)
    return np.log2(counts + 1).astype(np.uint8)


def prefix_rows(batch: pa.RecordBatch, size: int, percent: int, common: np.ndarray) -> dict[str, object]:
    """The prefix of each set in the order from rare to common n-grams."""
    grams, edges = sets(batch.column("text"), size)
    nodes = ta.signed(set_digests(grams, edges))
    count = np.diff(edges)
    owner = np.repeat(np.arange(len(count)), count)
    rank = (common[(grams % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (grams >> np.uint64(8))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        order = np.argsort(rank[a:b])
        grams[a:b] = grams[a:b][order]
    place = np.arange(len(grams)) - edges[owner]
    kept = place < (count + (-percent * count) // 100 + 1)[owner]
    return {
        "gram": ta.signed(grams[kept]), "node": nodes[owner[kept]],
        "size": count[owner[kept]].astype(np.int32), "place": place[kept].astype(np.int32),
    }


def linked_batches(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs of texts whose sets reach the threshold. Neighbours often share their text b, which is split once."""
    for batch in ta.chunks(batches, "a_text"):
        _, first, which = np.unique(batch.column("b"), return_index=True, return_inverse=True)
        left, left_edges = sets(batch.column("a_text"), size)
        right, right_edges = sets(batch.column("b_text").take(pa.array(first)), size)
        # A doc_id may have several texts; only those with the sets in question count.
        keep = (ta.signed(set_digests(left, left_edges)) == np.asarray(batch.column("a"))) & (
            ta.signed(set_digests(right, right_edges))[which] == np.asarray(batch.column("b"))
        )
        for row in np.flatnonzero(keep):
            x = left[left_edges[row] : left_edges[row + 1]]
            y = right[right_edges[which[row]] : right_edges[which[row] + 1]]
            shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            keep[row] = 100 * shared >= percent * (len(x) + len(y) - shared)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def verified(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Of the candidate pairs (a, a_doc, b, b_doc), those whose sets are similar enough.

    Texts travel instead of n-grams, as they compress and hashes don't.
    """
    pairs = stored(pairs, "shingle-pairs")
    ends = stored(pairs.select("b_doc").distinct(), "shingle-leaders")
    left = likely_matches(documents, "doc_id", pairs, "a_doc").join(
        with_bounded_side(pairs, F.lit(2)), F.col("doc_id") == F.col("a_doc")
    ).select("a", "b", "b_doc", F.col("text").alias("a_text"))
    right = likely_matches(documents, "doc_id", ends, "b_doc").join(
        with_bounded_side(ends), F.col("doc_id") == F.col("b_doc")
    ).select("b_doc", F.col("text").alias("b_text"))
    return stored(left.join(right, "b_doc").select("a", "b", "a_text", "b_text").mapInArrow(
        functools.partial(linked_batches, size=size, percent=percent), "a long, b long"
    ), "shingle-links")


def can_link(a: str, b: str, percent: int) -> F.Column:
    """Whether two sets that share an n-gram at these places can still reach the threshold."""
    rest = F.least(F.col(f"{a}size") - F.col(f"{a}place"), F.col(f"{b}size") - F.col(f"{b}place"))
    return (100 + percent) * rest >= percent * (F.col(f"{a}size") + F.col(f"{b}size"))


def differing_bits(a: str, b: str) -> F.Column:
    return sum((F.bit_count(F.col(f"{a}sign{k}").bitwiseXOR(F.col(f"{b}sign{k}"))) for k in range(SIGNATURE)), F.lit(0))


def differ_little(a: str, b: str, percent: int) -> F.Column:
    """Whether the signatures leave room for the threshold."""
    return (100 + percent) * differing_bits(a, b) <= (100 - percent) * (F.col(f"{a}size") + F.col(f"{b}size"))


def with_sets(pairs: DataFrame, sets_: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose signatures leave room for the threshold, with a document of each set."""
    for end in ("a", "b"):
        pairs = pairs.join(sets_.select(*[
            F.col(name).alias(end if name == "node" else f"{end}_{name}") for name in sets_.columns
        ]), end)
    return pairs.where(differ_little("a_", "b_", percent)).select("a", "a_doc", "b", "b_doc")


def close_batches(batches: Iterator[pa.RecordBatch], percent: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = zip(*(batch.column(name).to_pylist() for name in ("a_wide", "b_wide", "a_grams", "b_grams")), strict=True)
        keep = [
            not (x and y) or (100 + percent) * wide_difference(x, y) <= (100 - percent) * (m + n) for x, y, m, n in ends
        ]
        yield batch.select(names).filter(pa.array(keep, pa.bool_()))


def without_distant(pairs: DataFrame, wide: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose wide signatures leave room for the threshold.

    In large sets all bits of a short signature are random, so it tells nothing about them.
    Without this step the texts of unrelated long documents would travel for every pair.
    """
    schema, names = pairs.schema, pairs.columns
    for end in ("a", "b"):
        pairs = pairs.join(wide.select(
            F.col("node").alias(end), F.col("n_shingles").alias(f"{end}_grams"), F.col("wide").alias(f"{end}_wide")
        ), end, "left")
    return pairs.mapInArrow(functools.partial(close_batches, percent=percent, names=names), schema)


def leader_links(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Links among the pairs (set, leader) that join all groups which the pairs can join.

    Every set first meets one leader, which joins most copies. Of its other
    leaders, those that follow the same one need no comparison.
    """
    pairs = stored(pairs, "leader-pairs")
    found = verified(
        pairs.groupBy("a").agg(F.min(F.struct("b", "b_doc", "a_doc")).alias("one")).select("a", "one.a_doc", "one.b", "one.b_doc"),
        documents, size, percent,
    ).dropDuplicates(["a"])
    for end in ("a", "b"):
        pairs = pairs.join(found.select(F.col("a").alias(end), F.col("b").alias(f"{end}_head")), end, "left")
    rest = pairs.where(F.coalesce("a_head", "a") != F.coalesce("b_head", "b")).select("a", "a_doc", "b", "b_doc")
    return found.unionByName(verified(rest, documents, size, percent))


def index_lists(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """For each n-gram in several prefixes, its sets but for the first, which leads the list and stands beside each."""
    common = commonness(documents, size)
    entries = ta.map_texts(
        documents.select("text"), functools.partial(prefix_rows, size=size, percent=percent, common=common),
        "gram long, node long, size int, place int",
    ).repartition("gram")
    leaders = entries.groupBy("gram").agg(
        F.min(F.struct("place", "size", "node")).alias("leader"), F.min("node").alias("low"), F.max("node").alias("high")
    ).where("low != high")
    # A null-safe comparison adds no filter below the shuffle, so both readers of the entries share it.
    return stored(
        entries.join(leaders.select("gram", "leader"), "gram").where(~F.col("node").eqNullSafe(F.col("leader.node"))).distinct().select(
            "gram", "node", "size", "place", *[F.col(f"leader.{name}").alias(f"leader_{name}") for name in ("node", "size", "place")]
        ), "shingle-lists",
    )


def with_possible_partners(entries: DataFrame, percent: int) -> DataFrame:
    """The entries of index lists that can link to one of another group, by their positions alone.

    Of two linked sets the smaller one has their n-gram early enough to link to a set of its own size. The
    smallest such entry of a list bounds what all others must still be able to share, so late stretches
    of a list are skipped, and with them lists of which one group is left.
    """
    def reaches(partner: F.Column) -> F.Column:
        return (100 + percent) * (F.col("size") - F.col("place")) >= percent * (F.col("size") + partner)

    least = entries.where(reaches(F.col("size"))).groupBy("gram").agg(F.min("size").alias("least"))
    early = stored(entries.join(least, "gram").where(reaches(F.greatest("least", percent * F.col("size") / 100))).drop("least"), "early-entries")
    several = early.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    return early.join(several.select("gram"), "gram", "left_semi")


def pairs_across(lists: DataFrame, met: DataFrame, groups: DataFrame, sets_: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of different groups that no leader has part in, and how far apart they seem.

    Only lists with two such sets, one of them outside its leader's group, can hold any.
    """
    for end in ("node", "leader_node"):
        met = met.join(groups.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label")), end, "left")
    outside = met.where(
        F.coalesce("node_label", "node") != F.coalesce("leader_node_label", "leader_node")
    ).select("node", "leader_node")
    several = lists.groupBy("gram").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    several = stored(lists.join(several.select("gram"), "gram", "left_semi"), "long-lists")
    open_lists = several.join(outside, ["node", "leader_node"], "left_semi").select("gram").distinct()
    known = several.join(open_lists, "gram", "left_semi").select("gram", "node", "place").join(groups, "node", "left").join(
        sets_, "node"
    ).withColumn("label", F.coalesce("label", "node"))
    known = stored(with_possible_partners(stored(known, "open-lists"), percent), "open-entries")
    other = known.select("gram", *[F.col(name).alias(f"other_{name}") for name in known.columns if name != "gram"])
    return known.join(other, "gram").where(
        (F.col("label") != F.col("other_label")) & (F.col("node") < F.col("other_node"))
        & can_link("", "other_", percent) & differ_little("", "other_", percent)
    ).select(
        F.col("node").alias("a"), F.col("doc").alias("a_doc"), F.col("other_node").alias("b"), F.col("other_doc").alias("b_doc"),
        F.least("label", "other_label").alias("low"), F.greatest("label", "other_label").alias("high"),
        (differing_bits("", "other_") / (F.col("size") + F.col("other_size"))).alias("apart"),
    ).distinct()


def links_across(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that join all groups which the pairs can join.

    Every set is first compared with the one that seems closest to it, which
    joins most groups. Only pairs of sets that are still apart follow.
    """
    pairs = stored(pairs, "pairs-across")
    ends = ["a", "a_doc", "b", "b_doc"]
    closest = stored(pairs.groupBy("a").agg(F.min(F.struct("apart", "a_doc", "b", "b_doc", "low", "high")).alias("pair")).select(
        "a", *[f"pair.{name}" for name in ("a_doc", "b", "b_doc", "low", "high")]
    ), "closest-pairs")
    found = verified(closest.select(*ends), documents, size, percent)
    joined = component_labels(closest.join(found, ["a", "b"], "left_semi").select(F.col("low").alias("a"), F.col("high").alias("b")))
    rest = pairs.join(closest, ["a", "b"], "left_anti")
    for end in ("low", "high"):
        rest = rest.join(joined.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label")), end, "left")
    rest = rest.where(F.coalesce("low_label", "low") != F.coalesce("high_label", "high")).select(*ends)
    return found.unionByName(verified(rest, documents, size, percent))


def similar_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links can reach.

    ``size``: words in an n-gram. ``percent``: least similarity.
    """
    documents = documents.select("doc_id", "text")
    signs = [f"sign{k}" for k in range(SIGNATURE)]
    schema = "doc_id long, n_shingles long, node long, " + ", ".join(f"{name} long" for name in signs) + ", wide binary"
    nodes = stored(ta.map_texts(documents, functools.partial(describe, size=size), schema), "shingle-sets")
    sets_ = stored(nodes.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc"), F.max("n_shingles").alias("size"), *[F.max(name).alias(name) for name in signs]
    ), "distinct-sets")
    wide = stored(nodes.where("wide is not null").groupBy("node").agg(
        F.max("n_shingles").alias("n_shingles"), F.max("wide").alias("wide")
    ), "wide-signatures")

    lists = index_lists(documents, size, percent)
    met = stored(
        lists.groupBy("node", "leader_node").agg(F.max(can_link("", "leader_", percent)).alias("can_link")), "met-leaders"
    )
    near = met.where("can_link").select(F.col("node").alias("a"), F.col("leader_node").alias("b"))
    led = leader_links(without_distant(with_sets(near, sets_, percent), wide, percent), documents, size, percent)
    across = without_distant(pairs_across(lists, met, component_labels(led), sets_, percent), wide, percent)
    labels = component_labels(led.unionByName(links_across(across, documents, size, percent)))

    named = nodes.join(labels, "node", "left").select("doc_id", "n_shingles", F.coalesce("label", "node").alias("label"))
    smallest = named.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def one_document_per_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents that have the smallest doc_id of their group, with all their columns."""
    first = similar_groups(documents, size, percent).where("doc_id = component_id").select("doc_id").distinct()
    return documents.join(first, "doc_id", "left_semi")
