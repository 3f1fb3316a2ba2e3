"""Finds passages of benchmark items in documents, paraphrases included.

1. Term weights: passage counts of hashed terms over the whole corpus. Passages
   have the same length in any corpus, and every term keeps a positive weight, so
   an item is found however many documents have it.
2. A distributed randomised singular value decomposition of the weighted
   passage-term matrix A: tasks add up A'(A R) for a fixed random R, from which
   the leading right singular vectors follow on a matrix of fixed size. A holds
   the passages of all documents.
3. Every stretch of every document is projected into that latent space and
   compared with all items by cosine. Short items weigh little in a stretch, so
   every place where an item's first words stand is a candidate as well.
4. A candidate is kept if the longest common subsequence of words covers enough
   of the item, or covers less but has the item's answer.

Items are handled in blocks of bounded size, so the work per task is bounded
whatever the number of items. Where items have no answer, their last sentence
stands for it. Null and empty texts contain nothing; items without words match
nothing.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earnings_panel.llm import text_arrays as ta
from earnings_panel.llm.repeated_units import punctuation

TERMS = 1 << 15  # a power of two
RANK = 48
PASSAGE_WORDS = 16
# Stretches of this many passages are compared with the items.
STRETCHES = (1, 2, 4)
LEAST_COSINE = 0.52
# Where this many first words of an item stand, it is looked for whatever the cosine.
OPENING_WORDS = 6
# Power of the inverse passage frequencies; it keeps common words from making unrelated passages alike.
WEIGHT_POWER = 4
FULL_SHARE = 0.8
ANSWER_SHARE = 0.6
ITEMS_AT_ONCE = 2000
# Bytes of text a task looks at together; their hashes and sums fit a processor's cache.
TEXT_AT_ONCE = 250_000
# Bounds of what a task holds while it looks for the items' words in stretches.
WORDS_AT_ONCE = 1 << 20
KEY_SLOTS = 1 << 20  # a power of two


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-case words and the text number of each."""
    raw, bounds = ta.text_bytes(column)
    raw = ta.lower_table()[raw]
    starts, ends, owner = ta.spans(raw, bounds, punctuation())
    return ta.Rolling(raw)(starts, ends), owner


def terms_of(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(TERMS - 1)).astype(np.int64)


def passages(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each passage of up to ``PASSAGE_WORDS`` words, and the passage of each word."""
    edge = np.diff(owner, prepend=-1) != 0
    start = np.maximum.accumulate(np.where(edge, np.arange(len(owner)), 0))
    new = (np.arange(len(owner)) - start) % PASSAGE_WORDS == 0
    return np.flatnonzero(new), np.cumsum(new) - 1


def passage_sums(vectors: np.ndarray, terms: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each passage the sum of its terms' vectors, added up word by word for all passages at once."""
    lengths = np.diff(first, append=len(terms))
    sums = vectors.take(terms[first], axis=0)
    for k in range(1, PASSAGE_WORDS):
        longer = np.flatnonzero(lengths > k)
        found = vectors.take(terms[first[longer] + k], axis=0)
        if len(longer) == len(sums):
            sums += found
        else:
            sums[longer] += found
    return sums


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Passages per term, and in the last place the number of passages."""
    total = np.zeros(TERMS + 1)
    for batch in ta.chunks(batches, most=TEXT_AT_ONCE):
        words, owner = word_hashes(batch.column("text"))
        first, passage = passages(owner)
        pairs = np.sort(passage * TERMS + terms_of(words))
        total[:TERMS] += np.bincount(pairs[np.diff(pairs, prepend=-1) != 0] % TERMS, minlength=TERMS)
        total[TERMS] += len(first)
    yield total


def term_weights(counts: np.ndarray) -> np.ndarray:
    """Powers of the inverse passage frequencies, all of them positive."""
    return (np.log1p((counts[TERMS] + 1) / (counts[:TERMS] + 1)) ** WEIGHT_POWER).astype(np.float32)


def start_matrix() -> np.ndarray:
    return np.random.default_rng(11).normal(size=(TERMS, RANK)).astype(np.float32)


def multiply(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[np.ndarray]:
    """A'(A R) over one task's passages, which count alike whatever their length."""
    spread = start_matrix() * weights[:, None]
    total = np.zeros((RANK, TERMS))
    for batch in ta.chunks(batches, most=TEXT_AT_ONCE):
        words, owner = word_hashes(batch.column("text"))
        terms, (first, passage) = terms_of(words), passages(owner)
        scores = passage_sums(spread, terms, first)
        scores /= np.maximum(np.bincount(passage, weights[terms] ** 2, minlength=len(first)), 1e-9)[:, None]
        for sums, column in zip(total, np.ascontiguousarray(scores.T, dtype=float), strict=True):
            sums += np.bincount(terms, column[passage], minlength=TERMS)
    yield total.T * weights[:, None]


def latent_terms(documents: DataFrame) -> np.ndarray:
    """A vector for each hashed term: its weight times its row of the leading singular vectors."""
    counts = ta.summed_table(documents, count_terms, TERMS + 1)
    weights = term_weights(counts)
    product = ta.summed_table(documents, functools.partial(multiply, weights=weights), TERMS * RANK).reshape(TERMS, RANK)
    values, vectors = np.linalg.eigh(start_matrix().T.astype(float) @ product)
    steady = values > max(values.max(), 1e-12) * 1e-6
    if not steady.any():  # no term tells passages apart
        return np.zeros((TERMS, 1), dtype=np.float32)
    leading, _, _ = np.linalg.svd(product @ (vectors[:, steady] / np.sqrt(values[steady])), full_matrices=False)
    return (leading * weights[:, None]).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def common_words(left: list[int], right: list[int]) -> int:
    """Length of the longest common subsequence, a machine word of the table at a time."""
    places: dict[int, int] = {}
    for at, word in enumerate(left):
        places[word] = places.get(word, 0) | (1 << at)
    full = (1 << len(left)) - 1
    row = full
    for word in right:
        met = row & places.get(word, 0)
        row = ((row + met) | (row - met)) & full
    return len(left) - row.bit_count()


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The places of ``values`` that may be in ``known``, by their last bits; few others are left to look up."""
    maybe = np.zeros(KEY_SLOTS, dtype=bool)
    slots = values.dtype.type(KEY_SLOTS - 1)
    maybe[known & slots] = True
    return np.flatnonzero(maybe[values & slots])


def openings(items: list[tuple]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per number of words: the hashes of the items' first words, ascending, and the items they open."""
    found = {}
    for size in {min(len(sought), OPENING_WORDS) for _, sought, _ in items}:
        own = [k for k, (_, sought, _) in enumerate(items) if min(len(sought), OPENING_WORDS) == size]
        starts = np.array([items[k][1][:size] for k in own], dtype=np.uint64)
        hashes, _ = ta.windows(starts.ravel(), np.arange(len(own)).repeat(size), size)
        order = np.argsort(hashes, kind="stable")
        found[size] = hashes[order], np.array(own)[order]
    return found


def opened(words: np.ndarray, owner: np.ndarray, items: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """The words at which items begin, as far as their first words tell, and these items.

    An item no longer than an opening counts once for each text.
    """
    places, numbers = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for size, (hashes, own) in openings(items).items():
        seen, first = ta.windows(words, owner, size)
        likely = among(seen, hashes)
        seen, first = seen[likely], first[likely]
        low, high = np.searchsorted(hashes, seen), np.searchsorted(hashes, seen, side="right")
        hit = np.flatnonzero(high > low)
        count = (high - low)[hit]
        place = first[hit].repeat(count)
        number = own[low[hit].repeat(count) + np.arange(count.sum()) - (np.cumsum(count) - count).repeat(count)]
        whole = np.array([len(items[k][1]) <= size for k in number.tolist()], dtype=bool)
        _, once = np.unique(owner[place] * len(items) + number, return_index=True)
        keep = ~whole
        keep[once] = True
        places.append(place[keep])
        numbers.append(number[keep])
    return np.concatenate(places), np.concatenate(numbers)


def coverable(words: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray, items: list[tuple]) -> np.ndarray:
    """Which stretches ``words[low:high]`` have enough of their item's words in any order, each as often as the item.

    No common subsequence is longer than that, so the others need no comparison.
    """
    if not len(item):
        return np.zeros(0, dtype=bool)
    sizes = np.array([len(sought) for _, sought, _ in items])
    vocabulary, numbers = np.unique(np.array([word for _, sought, _ in items for word in sought], dtype=np.uint64), return_inverse=True)
    # An item's word as one number, and how often the item has it.
    keys, times = np.unique(np.arange(len(items)).repeat(sizes) * len(vocabulary) + numbers, return_counts=True)
    maybe = np.zeros(KEY_SLOTS, dtype=bool)
    maybe[keys & (KEY_SLOTS - 1)] = True
    place = among(words, vocabulary)
    number = np.minimum(np.searchsorted(vocabulary, words[place]), len(vocabulary) - 1)
    own = vocabulary[number] == words[place]
    place, number = place[own], number[own]
    low, high = np.searchsorted(place, low), np.searchsorted(place, high)
    ends = np.cumsum(high - low)
    enough = np.zeros(len(item), dtype=bool)
    start = 0
    while start < len(item):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + WORDS_AT_ONCE, side="right")))
        length = (high - low)[start:stop]
        owner = np.arange(stop - start).repeat(length)
        at = np.arange(len(owner)) + (low[start:stop] - (np.cumsum(length) - length)).repeat(length)
        key = (item[start:stop] * len(vocabulary)).repeat(length) + number[at]
        likely = np.flatnonzero(maybe[key & (KEY_SLOTS - 1)])
        found = np.minimum(np.searchsorted(keys, key[likely]), len(keys) - 1)
        own = keys[found] == key[likely]
        pairs, count = np.unique(owner[likely[own]] * len(keys) + found[own], return_counts=True)
        shared = np.bincount(pairs // len(keys), np.minimum(count, times[pairs % len(keys)]), minlength=stop - start)
        enough[start:stop] = shared / sizes[item[start:stop]] >= ANSWER_SHARE
        start = stop
    return enough


def search(batch: pa.RecordBatch, latent: np.ndarray, items: list[tuple], aims: np.ndarray, id_type: pa.DataType) -> dict[str, object]:
    """(doc_id, item_id) with cosine, share of the item's words in order, and whether its answer is there.

    ``items``: item_id, hashes of its words, hashes of its answer's words.
    """
    words, owner = word_hashes(batch.column("text"))
    ids = batch.column("doc_id").to_pylist()
    best: dict[tuple, tuple[float, float, bool]] = {}
    wanted = [frozenset(sought) | frozenset(answer) for _, sought, answer in items]
    if len(words):
        first, _ = passages(owner)
        terms, text = terms_of(words), owner[first]
        sums = passage_sums(latent, terms, first)
        text_start, text_end = np.searchsorted(owner, text), np.searchsorted(owner, text, side="right")
        said = words.tolist()
        lengths = np.array([len(sought) for _, sought, _ in items], dtype=np.int64)

        def judge(text_number: int, item: int, low: int, high: int, cosine: float) -> None:
            number, sought, answer = items[item]
            # Other words are in no common subsequence.
            near = [word for word in said[low:high] if word in wanted[item]]
            if len(near) < ANSWER_SHARE * len(sought):
                return
            key = (ids[text_number], number)
            share = common_words(sought, near) / len(sought)
            if share >= ANSWER_SHARE and share > best.get(key, (0.0, 0.0))[1]:
                answered = common_words(answer, near) >= FULL_SHARE * len(answer)
                if share >= FULL_SHARE or answered:
                    best[key] = (cosine, share, answered)

        for place, item in zip(*(x.tolist() for x in opened(words, owner, items)), strict=True):
            end = min(place + len(items[item][1]), int(np.searchsorted(owner, owner[place], side="right")))
            judge(int(owner[place]), item, place, end, float(unit(latent[terms[place:end]].sum(axis=0)) @ aims[item]))
        candidates = []
        for stretch in STRETCHES:
            joined = sums.copy()
            for k in range(1, stretch):
                joined[:-k] += sums[k:] * (text[:-k] == text[k:])[:, None]
            cosines = (unit(joined) @ aims.T).ravel()
            hits = np.flatnonzero(cosines >= LEAST_COSINE)
            rows, found = np.divmod(hits, max(len(items), 1))
            low = np.maximum(first[rows] - lengths[found], text_start[rows])
            high = np.minimum(first[rows] + stretch * PASSAGE_WORDS + lengths[found], text_end[rows])
            candidates.append((text[rows], found, low, high, cosines[hits]))
        numbers, found, low, high, cosines = (np.concatenate(parts) for parts in zip(*candidates, strict=True))
        keep = coverable(words, low, high, found, items)
        for candidate in zip(*(x[keep].tolist() for x in (numbers, found, low, high, cosines)), strict=True):
            judge(*candidate)
    return {
        "doc_id": pa.array([doc for doc, _ in best], pa.int64()), "item_id": pa.array([item for _, item in best], id_type),
        **{name: pa.array([x[k] for x in best.values()], kind) for k, (name, kind) in enumerate(
            (("cosine", pa.float64()), ("share", pa.float64()), ("answered", pa.bool_())))},
    }


def last_sentence(text: str) -> str:
    return [part for part in re.split(r"(?<=[.!?])\s+", text.strip()) if part][-1]


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, cosine, share and answered for every benchmark item found in a document.

    ``benchmark``: item_id, text and, if there is one, answer.
    """
    documents = documents.select("doc_id", "text")
    latent = latent_terms(documents)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where(F.col("text").rlike(r"[\p{L}\p{N}]")).select("item_id", "text", answer.alias("answer"))
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    text_ids = benchmark.schema["item_id"].dataType == T.StringType()
    schema = f"doc_id long, item_id {'string' if text_ids else 'long'}, cosine double, share double, answered boolean"
    found = documents.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sought = [word_hashes(pa.array([row["text"]]))[0] for row in part]
        answers = [word_hashes(pa.array([row["answer"] or last_sentence(row["text"])]))[0] for row in part]
        aims = unit(np.array([latent[terms_of(words)].sum(axis=0) for words in sought]).reshape(-1, latent.shape[1]))
        known = [(row["item_id"], a.tolist(), b.tolist()) for row, a, b in zip(part, sought, answers, strict=True)]
        body = functools.partial(search, latent=latent, items=known, aims=aims, id_type=pa.string() if text_ids else pa.int64())
        found = found.unionByName(ta.map_texts(documents, body, schema, TEXT_AT_ONCE))
    return found


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found."""
    leaks = benchmark_passages(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti")
