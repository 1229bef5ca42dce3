"""Toxicity: a bidirectional gated recurrent network with attention, trained in numpy.

A text is read in windows of ``WINDOW`` words that overlap by a quarter, so no word is left out. A word
enters as the sum of hashed embeddings of the whole word and of its first and last characters.
A gated recurrent layer reads each window in both directions, attention pools its states, and a
logistic output scores the window. The text has the score of its most toxic window. The gates use
x / (1 + |x|) in place of tanh: it has the same shape and costs a fraction of the time.

Labels belong to whole texts, and most windows of a toxic text are harmless. So each pass of
training learns from the windows that the network finds most toxic in each text.

A null text, or one without a letter or digit, scores 0. Without labels of both classes every
score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.labelled import labelled_sample
from airshed.llm.textbytes import ALPHANUMERIC, Hasher, lower, slices, words

#: Labelled documents that the network learns from, at most. All their windows are read.
SAMPLE_ROWS = 4000
#: Words of a window, and from one window's start to the next.
WINDOW = 48
STRIDE = 36
#: Hash buckets of words and character groups; the last one stands for "no word".
BUCKETS = 1 << 15
STATE = 16
#: Steps of training, at least.
LEAST_STEPS = 200
#: Windows that go through the network at once.
BATCH = 1024

Weights = dict[str, np.ndarray]


def windows(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices as (first text, number of texts, buckets of distinct words, windows, text of each window).

    A window holds indexes of distinct words; the last index is the empty word that fills short texts.
    """
    for first, data, bounds in slices(texts):
        data = lower(data)
        text, start, end = words(data, bounds, ALPHANUMERIC)
        named = Hasher(data)
        _, one, word = np.unique(named(start, end), return_index=True, return_inverse=True)
        start, end = start[one], end[one]
        parts = [named(start, end)]
        parts += [named(start, np.minimum(start + n, end)) + np.uint64(n) for n in (3, 4, 5)]
        parts.append(named(np.maximum(end - 4, start), end) + np.uint64(9))
        buckets = np.full((len(one) + 1, len(parts)), BUCKETS - 1, np.uint16)
        buckets[:-1] = np.stack(parts, 1) % np.uint64(BUCKETS - 1)
        cuts = np.searchsorted(text, np.arange(len(bounds)))
        sizes = np.diff(cuts)
        count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
        owner = np.repeat(np.arange(len(sizes)), count)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        begin = np.minimum(nth * STRIDE, np.maximum(sizes[owner] - WINDOW, 0))
        at = begin[:, None] + np.arange(WINDOW)
        inside = at < sizes[owner][:, None]
        word = np.append(word, len(one))
        yield first, len(sizes), buckets, word[np.where(inside, at + cuts[owner][:, None], -1)], owner


def _start(seed: int = 3) -> Weights:
    draw = np.random.default_rng(seed)
    make = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
    return {"embed": make(BUCKETS, STATE, scale=0.1), "enter": make(2, STATE, 3 * STATE, scale=0.25),
            "bias": np.zeros((2, 1, 3 * STATE), np.float32), "recur": make(2, STATE, 3 * STATE, scale=0.25),
            "attend": make(2 * STATE, scale=0.3), "out": make(2 * STATE, scale=0.3), "base": np.zeros(1, np.float32)}


def _squash(x: np.ndarray) -> np.ndarray:
    return x / (1 + np.abs(x))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _entries(w: Weights, buckets: np.ndarray) -> np.ndarray:
    """What each distinct word feeds into the gates, for both directions."""
    return w["embed"][buckets].sum(1) @ w["enter"] + w["bias"]


def _read(w: Weights, entries: np.ndarray, word: np.ndarray, empty: int,
          trace: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(logit of each window, states of all steps, attention)."""
    n, steps = word.shape
    state = np.zeros((2, n, STATE), np.float32)
    states = np.empty((steps, n, 2 * STATE), np.float32)
    for t in range(steps):
        enter = np.stack([entries[0].take(word[:, t], 0), entries[1].take(word[:, steps - 1 - t], 0)])
        recur = state @ w["recur"]
        gates = 0.5 + 0.5 * _squash(enter[..., : 2 * STATE] + recur[..., : 2 * STATE])
        keep, reset = gates[..., :STATE], gates[..., STATE:]
        new = _squash(enter[..., 2 * STATE :] + reset * recur[..., 2 * STATE :])
        if trace is not None:
            trace.append((state, keep, reset, new, recur[..., 2 * STATE :]))
        state = new + keep * (state - new)
        states[t, :, :STATE], states[steps - 1 - t, :, STATE:] = state
    attention = np.where(word.T == empty, -30, states @ w["attend"])
    attention = np.exp(attention - attention.max(0))
    attention /= attention.sum(0)
    return np.einsum("tn,tn->n", attention, states @ w["out"]) + w["base"], states, attention


def _slopes(w: Weights, buckets: np.ndarray, word: np.ndarray, target: np.ndarray, weight: np.ndarray) -> Weights:
    """Gradient of the weighted logistic loss, by backpropagation through time."""
    empty, trace = len(buckets) - 1, []
    logit, states, attention = _read(w, _entries(w, buckets), word, empty, trace)
    error = ((_sigmoid(logit) - target) * weight / weight.sum()).astype(np.float32)
    value = states @ w["out"]
    pull = error * attention * (value - np.einsum("tn,tn->n", attention, value))
    g = {"base": error.sum(keepdims=True), "out": np.einsum("tnk,tn->k", states, attention * error),
         "attend": np.einsum("tnk,tn->k", states, pull), "recur": np.zeros_like(w["recur"])}
    to_states = (attention * error)[..., None] * w["out"] + pull[..., None] * w["attend"]
    steps, n = len(trace), len(word)
    to_entries = np.zeros((2, len(buckets), 3 * STATE), np.float32)
    back = np.zeros((2, n, STATE), np.float32)
    for t in reversed(range(steps)):
        old, keep, reset, new, recur = trace[t]
        back = back + np.stack([to_states[t, :, :STATE], to_states[steps - 1 - t, :, STATE:]])
        to_new = back * (1 - keep) * (1 - np.abs(new)) ** 2
        to_keep = back * (old - new) * 0.5 * (1 - np.abs(2 * keep - 1)) ** 2
        to_reset = to_new * recur * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
        to_recur = np.concatenate([to_keep, to_reset, to_new * reset], -1)
        g["recur"] += old.transpose(0, 2, 1) @ to_recur
        enter = np.concatenate([to_keep, to_reset, to_new], -1)
        np.add.at(to_entries[0], word[:, t], enter[0])
        np.add.at(to_entries[1], word[:, steps - 1 - t], enter[1])
        back = back * keep + to_recur @ w["recur"].transpose(0, 2, 1)
    summed = w["embed"][buckets].sum(1)
    g["enter"], g["bias"] = summed.T @ to_entries, to_entries.sum(1, keepdims=True)
    g["embed"] = np.zeros_like(w["embed"])
    to_words = (to_entries @ w["enter"].transpose(0, 2, 1)).sum(0)
    for part in buckets.T:
        np.add.at(g["embed"], part, to_words)
    return g


def _logits(w: Weights, buckets: np.ndarray, word: np.ndarray) -> np.ndarray:
    entries = _entries(w, buckets)
    parts = [_read(w, entries, word[i : i + BATCH], len(buckets) - 1)[0] for i in range(0, len(word), BATCH)]
    return np.concatenate(parts) if parts else np.empty(0, np.float32)


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS,
        folds: int = 3, held_out: int = 1) -> Weights | None:
    """Learn from at most ``rows`` labelled documents outside the held-out fold; None without both classes."""
    sample = (labelled_sample(documents, labels, label, rows, folds, held_out)
              .mapInArrow(_windows_of_rows, "label int, windows binary").toArrow())
    per_text = [np.frombuffer(x.as_py(), np.uint16).reshape(-1, WINDOW, 5) for x in sample["windows"]]
    owner = np.repeat(np.arange(len(per_text)), [len(x) for x in per_text])
    return fit_windows(np.concatenate(per_text) if per_text else np.empty((0, WINDOW, 5), np.uint16), owner,
                       sample["label"].to_numpy())


def _windows_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [b""] * len(batch)
        for first, n, buckets, word, owner in windows(batch["text"]):
            cuts = np.searchsorted(owner, np.arange(n + 1))
            for i in range(n):
                out[first + i] = buckets[word[cuts[i] : cuts[i + 1]]].tobytes()
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(out, pa.binary())], ["label", "windows"])


def fit_windows(sample: np.ndarray, owner: np.ndarray, toxic: np.ndarray, passes: int = 9, batch: int = 128,
                rate: float = 0.01, seed: int = 5) -> Weights | None:
    """``sample``: buckets of each window's words; ``owner``: its text; ``toxic``: label of each text."""
    target = toxic[owner] if len(owner) else np.empty(0)
    if not 0 < target.sum() < len(target):
        return None
    flat = np.ascontiguousarray(sample.reshape(-1, 5))
    _, one, word = np.unique(flat.view("V10").ravel(), return_index=True, return_inverse=True)
    filler = np.full((1, 5), BUCKETS - 1, np.uint16)
    buckets = np.concatenate([flat[one], filler])
    word = word.reshape(len(sample), WINDOW)
    word = np.where((sample == BUCKETS - 1).all(-1), len(one), word)
    w, draw = _start(), np.random.default_rng(seed)
    mean, square, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    # few labels need more passes to move the weights as far
    a_pass = 3 * int((toxic > 0).sum()) + int((toxic == 0).sum()) // 3 * 2
    passes = max(passes, LEAST_STEPS * batch // max(a_pass, batch))
    share, late, mean_w = float(toxic.mean()), 0, {k: np.zeros_like(v) for k, v in w.items()}
    for turn in range(passes):
        # all toxic texts and, in turn, a third of the others
        some = np.flatnonzero((target > 0) | (owner % 3 == turn % 3))
        order = draw.permutation(some) if turn == 0 else some[np.argsort(-_logits(w, buckets, word[some]), kind="stable")]
        order = order[np.argsort(owner[order], kind="stable")]
        rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        chosen = draw.permutation(order[rank < np.where(target[order] > 0, 3, 2)])
        for i in range(0, len(chosen), batch):
            part = chosen[i : i + batch]
            used, local = np.unique(np.append(word[part], len(one)), return_inverse=True)
            g = _slopes(w, buckets[used], local[:-1].reshape(len(part), WINDOW), target[part],
                        np.where(target[part] > 0, 0.1 / share, 1.0))
            step += 1
            for k, v in g.items():
                mean[k] += 0.1 * (v - mean[k])
                square[k] += 0.01 * (v * v - square[k])
                w[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
            if turn >= passes - 3:  # the mean of the last steps errs less than the last one
                late += 1
                for k, v in w.items():
                    mean_w[k] += (v - mean_w[k]) / late
    return mean_w


def scores(w: Weights | None, texts: pa.Array) -> np.ndarray:
    """Score of each text: that of its most toxic window."""
    out = np.zeros(len(texts))
    if w is not None:
        for first, _, buckets, word, owner in windows(texts):
            np.maximum.at(out, owner + first, _sigmoid(_logits(w, buckets, word)))
    return out


def score(documents: DataFrame, w: Weights | None) -> DataFrame:
    """(doc_id, score) of every row; higher means likelier toxic."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores(w, batch["text"]))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def without_toxic(documents: DataFrame, w: Weights | None, least: float = 0.7) -> DataFrame:
    """The rows that score below ``least``, with all their columns. Needs no shuffle."""
    def harmless(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(w, batch["text"]) < least))

    return documents.mapInArrow(harmless, documents.schema)
