"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads text as bytes in windows, in both directions, gives every
byte a probability for each language, and a document the mean over its bytes.
It is trained in NumPy by backpropagation through time on a bounded sample of
labelled documents; every byte of every document is then labelled by Spark
tasks, so the work is spread however long single texts are.

A text that is null or has no letter is ``und`` with score 0, and so is every
text when no labelled text was given. Repeated rows give equal results.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnings_panel.llm import text_arrays as ta

UNKNOWN = "und"
HIDDEN = 8
WINDOW = 96
# Documents per language to learn from, and windows taken from each.
TRAIN_DOCUMENTS = 300
TRAIN_WINDOWS = 4
CHUNK_BYTES = 600_000
# Windows read side by side: enough to make each step worth a call, few enough for the processor's cache.
ABREAST = 8192

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def start_weights(languages: int, hidden: int, rng: np.random.Generator) -> Weights:
    weights = {"out_bias": np.zeros(languages)}
    for way in ("ahead", "back"):
        weights[f"{way}_byte"] = rng.normal(0, 0.3, (256, 3 * hidden))
        weights[f"{way}_state"] = rng.normal(0, hidden**-0.5, (hidden, 3 * hidden))
        weights[f"{way}_out"] = rng.normal(0, hidden**-0.5, (hidden, languages))
    return {name: value.astype(np.float32) for name, value in weights.items()}


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def run_layer(weights: Weights, way: str, codes: np.ndarray, real: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Scores (steps, rows, languages) of one direction. codes, real: (steps, rows)."""
    byte, state, out = (weights[f"{way}_{part}"] for part in ("byte", "state", "out"))
    hidden = state.shape[0]
    h = np.zeros((codes.shape[1], hidden), dtype=np.float32)
    scores = np.empty((*codes.shape, out.shape[1]), dtype=np.float32)
    steps = range(len(codes)) if way == "ahead" else range(len(codes) - 1, -1, -1)
    for t in steps:
        fed, past = byte[codes[t]], h @ state
        gates = sigmoid(fed[:, : 2 * hidden] + past[:, : 2 * hidden])
        update, reset = gates[:, :hidden], gates[:, hidden:]
        new = np.tanh(fed[:, 2 * hidden :] + reset * past[:, 2 * hidden :])
        before = h
        h = new + update * (h - new)
        if not real[t].all():
            h *= real[t][:, None]
        if keep is not None:
            keep.append((t, before, update, reset, new, past[:, 2 * hidden :], h))
        scores[t] = h @ out
    return scores


def gradients(weights: Weights, codes: np.ndarray, labels: np.ndarray) -> tuple[Weights, float]:
    """Backpropagation through time of the mean cross entropy over all bytes."""
    real = np.ones(codes.shape, dtype=np.float32)
    kept: dict[str, list] = {"ahead": [], "back": []}
    scores = sum(run_layer(weights, way, codes, real, kept[way]) for way in kept) + weights["out_bias"]
    error = softmax(scores)
    loss = -np.log(error[:, np.arange(codes.shape[1]), labels] + 1e-9).mean()
    error[:, np.arange(codes.shape[1]), labels] -= 1
    error /= codes.size
    grads = {name: np.zeros_like(value) for name, value in weights.items()}
    grads["out_bias"] = error.sum(axis=(0, 1))
    for way, steps in kept.items():
        state, out = weights[f"{way}_state"], weights[f"{way}_out"]
        hidden = state.shape[0]
        carried = np.zeros((codes.shape[1], hidden), dtype=np.float32)
        to_byte = []
        for t, before, update, reset, new, past_new, h in reversed(steps):
            grads[f"{way}_out"] += h.T @ error[t]
            to_h = error[t] @ out.T + carried
            to_new = to_h * (1 - update) * (1 - new * new)
            to_gates = np.concatenate(
                [to_h * (before - new) * update * (1 - update), to_new * past_new * reset * (1 - reset)], axis=1
            )
            to_past = np.concatenate([to_gates, to_new * reset], axis=1)
            grads[f"{way}_state"] += before.T @ to_past
            to_byte.append(np.concatenate([to_gates, to_new], axis=1))
            carried = to_h * update + to_past @ state.T
        fed = np.concatenate([codes[t] for t, *_ in reversed(steps)])
        order = np.argsort(fed, kind="stable")
        found, first = np.unique(fed[order], return_index=True)
        grads[f"{way}_byte"][found] = np.add.reduceat(np.concatenate(to_byte)[order], first, axis=0)
    return grads, float(loss)


def train(
    texts: list[bytes], labels: np.ndarray, languages: int, hidden: int = HIDDEN, window: int = WINDOW,
    windows: int = TRAIN_WINDOWS, epochs: int = 3, batch: int = 128, rate: float = 0.03, seed: int = 7,
) -> Weights:
    """Adam over random windows of the texts; short texts are repeated to fill a window."""
    rng = np.random.default_rng(seed)
    rows, owners = [], []
    for text, label in zip(texts, labels, strict=True):
        codes = np.frombuffer(text, dtype=np.uint8)
        codes = np.tile(codes, -(-window // len(codes)))
        for start in rng.integers(0, len(codes) - window + 1, windows):
            rows.append(codes[start : start + window])
            owners.append(label)
    data, owner = np.stack(rows), np.array(owners)
    weights = start_weights(languages, hidden, rng)
    mean = {name: np.zeros_like(value) for name, value in weights.items()}
    square = {name: np.zeros_like(value) for name, value in weights.items()}
    step, total = 0, epochs * -(-len(data) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for start in range(0, len(order), batch):
            part = order[start : start + batch]
            grads, _ = gradients(weights, data[part].T, owner[part])
            step += 1
            speed = rate * (1 - 0.9 * step / total)
            for name, grad in grads.items():
                mean[name] += 0.1 * (grad - mean[name])
                square[name] += 0.01 * (grad * grad - square[name])
                scaled = (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                weights[name] -= (speed * scaled).astype(np.float32)
    return weights


def read_layer(weights: Weights, way: str, codes: np.ndarray, real: np.ndarray, scores: np.ndarray) -> None:
    """Adds one direction's scores; the same values as ``run_layer`` without what training needs.

    The three gates have tables and buffers of their own so that every step
    works on whole arrays in place. A logistic gate is half of one plus a
    hyperbolic tangent of half its input; the halves are put into the weights.
    """
    hidden, rows = weights[f"{way}_state"].shape[0], codes.shape[1]
    halves = np.repeat(np.array([0.5, 0.5, 1], dtype=np.float32), hidden)
    halved = np.array([0.5, 0.5, 0.5], dtype=np.float32).repeat(hidden)
    byte = [np.ascontiguousarray(x) for x in np.split(weights[f"{way}_byte"] * halves, 3, axis=1)]
    state = [np.ascontiguousarray(x) for x in np.split(weights[f"{way}_state"] * halved, 3, axis=1)]
    out = weights[f"{way}_out"]
    h = np.zeros((rows, hidden), dtype=np.float32)
    update, reset, new, past = (np.empty_like(h) for _ in range(4))
    score = np.empty((rows, out.shape[1]), dtype=np.float32)
    for t in range(len(codes)) if way == "ahead" else range(len(codes) - 1, -1, -1):
        for gate, k in ((update, 0), (reset, 1)):
            np.take(byte[k], codes[t], axis=0, out=gate, mode="clip")
            np.dot(h, state[k], out=past)
            gate += past
            np.tanh(gate, out=gate)
            gate += 1
        update *= 0.5
        np.take(byte[2], codes[t], axis=0, out=new, mode="clip")
        np.dot(h, state[2], out=past)
        past *= reset
        new += past
        np.tanh(new, out=new)
        h -= new
        h *= update
        h += new
        if real[t, -1] == 0 or real[t].min() == 0:
            h *= real[t][:, None]
        np.dot(h, out, out=score)
        scores[t] += score


def has_letter(text: bytes) -> bool:
    return any(letter.isalpha() for letter in text.decode("utf-8", "ignore"))


def window_chances(weights: Weights, raw: np.ndarray, begin: np.ndarray, length: np.ndarray, window: int) -> np.ndarray:
    """Each window's language probabilities, summed over its bytes."""
    place = np.arange(window)[:, None]
    real = (place < length).astype(np.float32)
    codes = raw[np.minimum(begin + place, len(raw) - 1)]
    scores = np.empty((*codes.shape, len(weights["out_bias"])), dtype=np.float32)
    scores[:] = weights["out_bias"]
    read_layer(weights, "back", codes, real, scores)
    read_layer(weights, "ahead", codes, real, scores)
    np.exp(scores, out=scores)
    return np.einsum("twl,tw->wl", scores, real / scores.sum(axis=2))


def pooled(batch: pa.RecordBatch, weights: Weights, languages: list[str], window: int = WINDOW) -> dict[str, object]:
    """Labels every byte of a slice and pools the probabilities of each document."""
    raw, bounds = ta.text_bytes(batch.column("text"))
    sizes = np.diff(bounds)
    ascii_letters = np.zeros(256, dtype=bool)
    ascii_letters[65:91] = ascii_letters[97:123] = True
    lettered = ta.per_text(ascii_letters[raw], bounds) > 0
    for row in np.flatnonzero(~lettered & (sizes > 0)):
        lettered[row] = has_letter(raw[bounds[row] : bounds[row + 1]].tobytes())
    count = -(-sizes // window)
    owner = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    begin = bounds[owner] + number * window
    length = np.minimum(bounds[owner + 1] - begin, window)
    chance = np.zeros((len(sizes), len(languages)))
    if len(owner) and languages:
        per_window = np.concatenate([
            window_chances(weights, raw, begin[k : k + ABREAST], length[k : k + ABREAST], window)
            for k in range(0, len(owner), ABREAST)
        ])
        for k in range(len(languages)):
            chance[:, k] = np.bincount(owner, per_window[:, k], minlength=len(sizes))
        chance /= np.maximum(sizes, 1)[:, None]
    known = lettered & bool(languages)
    best = chance.argmax(axis=1) if languages else np.zeros(len(sizes), dtype=int)
    names = np.array([*languages, UNKNOWN], dtype=object)
    return {
        "doc_id": batch.column("doc_id"),
        "lang_pred": names[np.where(known, best, len(languages))],
        "score": np.where(known, np.clip(chance.max(axis=1, initial=0), 0, 1), 0.0),
    }


def training_sample(documents: DataFrame, usable: Column, per_language: int = TRAIN_DOCUMENTS) -> DataFrame:
    """At most ``per_language`` labelled texts of each language, chosen by a hash of doc_id."""
    labelled = documents.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    return (
        labelled.select("doc_id", "lang", F.encode("text", "utf-8").alias("text"))
        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).drop("n")
    )


def identified(documents: DataFrame, usable: Column, per_language: int = TRAIN_DOCUMENTS) -> DataFrame:
    """doc_id, lang_pred and score of every document.

    ``usable`` marks the documents whose ``lang`` may be learned from. Only
    text and lang of those are read for training, and only text to predict.
    """
    sample = sorted(training_sample(documents, usable, per_language).collect())
    languages = sorted({row["lang"] for row in sample})
    weights: Weights = {}
    if sample:
        labels = np.array([languages.index(row["lang"]) for row in sample])
        weights = train([bytes(row["text"]) for row in sample], labels, len(languages))
    body = functools.partial(pooled, weights=weights, languages=languages)
    return ta.map_texts(documents.select("doc_id", "text"), body, "doc_id long, lang_pred string, score double", CHUNK_BYTES)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by CRC-32 of the id as text, kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(documents: DataFrame) -> DataFrame:
    """Language of every document, learned from the other three quarters."""
    found = identified(documents, ~held_out(F.col("doc_id")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
