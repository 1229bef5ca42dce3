"""Quality classifier: support vectors on naive Bayes features.

A document is the set of n-grams that occur in it. Each n-gram is scaled by the log of how much
likelier it is in good than in poor documents, and a linear model with hinge loss is fitted on the
scaled sets by dual coordinate descent. The n-grams are words, and runs of one to three word
forms: how a word starts and ends (letter case, digit, or the mark itself) and whether it repeats
one of the two words before it. Forms carry over to words never seen in training.

A null or empty text, or one without a known n-gram, gets the score of the model's bias. Without
labels of both classes, every score is the share of good labels (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.labelled import labelled_sample
from airshed.llm.textbytes import NOT_SPACE, SLICE_BYTES, Hasher, lower, mix, slices, words

#: Labelled documents that the model learns from, at most.
SAMPLE_ROWS = 8000
#: Hash buckets of n-grams.
BUCKETS = 1 << 18

_codes = np.arange(256)
_FORM = np.where(_codes >= 128, 1, _codes)
_FORM[[c for c in range(128) if chr(c).islower()]] = 1
_FORM[[c for c in range(128) if chr(c).isupper()]] = 2
_FORM[[c for c in range(128) if chr(c).isdigit()]] = 3
_FORM = _FORM.astype(np.uint64)


def ngram_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, number of texts, text, bucket) of slices; each pair stands once."""
    for first, data, bounds in slices(texts, SLICE_BYTES):
        text, start, end = words(data, bounds, NOT_SPACE)
        name = Hasher(lower(data))(start, end)
        again = np.zeros(len(name), np.uint64)
        for back in (1, 2):
            same = (name[back:] == name[:-back]) & (text[back:] == text[:-back])
            again[back:] |= same.astype(np.uint64) << np.uint64(back)
        form = again
        for at in (start, np.minimum(start + 1, end - 1), np.maximum(end - 2, start), end - 1):
            form = form << np.uint64(7) | _FORM[data[at]]
        keys, owners = [name, mix(form)], [text, text]
        run = mix(form)
        for n in (1, 2):
            whole = text[n:] == text[:-n]
            run = mix(run[:-1] * np.uint64(3) + mix(form[n:] + np.uint64(n)))
            keys.append(run[whole])
            owners.append(text[n:][whole])
        key = np.concatenate(owners).astype(np.uint64) * np.uint64(BUCKETS) + np.concatenate(keys) % np.uint64(BUCKETS)
        key = np.unique(key)
        yield first, len(bounds) - 1, (key // np.uint64(BUCKETS)).astype(np.int64), (key % np.uint64(BUCKETS)).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """``ratio`` scales the n-grams, ``weight`` weighs them; slope and shift turn margins into scores."""

    ratio: np.ndarray
    weight: np.ndarray
    slope: float
    shift: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.empty(len(texts))
        for first, n, text, bucket in ngram_sets(texts):
            out[first : first + n] = self._margins(n, text, bucket)
        return 1 / (1 + np.exp(-np.clip(self.slope * out + self.shift, -30, 30)))

    def _margins(self, n: int, text: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        r = self.ratio[bucket]
        length = np.sqrt(np.bincount(text, r * r, n))
        return np.bincount(text, r * self.weight[bucket], n) / np.maximum(length, 1e-9)


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS,
        folds: int = 5, held_out: int = 0) -> QualityModel:
    """Learn from at most ``rows`` labelled documents outside the held-out fold."""
    sample = (labelled_sample(documents, labels, label, rows, folds, held_out)
              .mapInArrow(_sets_of_rows, "label int, buckets binary").toArrow())
    y = sample["label"].to_numpy().astype(float) * 2 - 1
    sets = [np.frombuffer(x.as_py(), np.int32) for x in sample["buckets"]]
    return fit_sets(sets, y)


def _sets_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [b""] * len(batch)
        for first, n, text, bucket in ngram_sets(batch["text"]):
            cuts = np.searchsorted(text, np.arange(n + 1))
            for i in range(n):
                out[first + i] = bucket[cuts[i] : cuts[i + 1]].astype(np.int32).tobytes()
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(out, pa.binary())], ["label", "buckets"])


def fit_sets(sets: list[np.ndarray], y: np.ndarray, cost: float = 4.0, passes: int = 12) -> QualityModel:
    """``sets``: buckets of each document; ``y``: 1 for good, -1 for poor."""
    zero = np.zeros(BUCKETS)
    good = float((y > 0).mean()) if len(y) else 0.5
    if good in (0, 1) or not len(y):
        good = min(max(good, 0.01), 0.99)
        return QualityModel(zero, zero, 1.0, float(np.log(good / (1 - good))))
    counts = {s: np.bincount(np.concatenate([x for x, c in zip(sets, y) if c == s]), minlength=BUCKETS) + 1.0
              for s in (1, -1)}
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[-1] / counts[-1].sum())
    ratio[counts[1] + counts[-1] <= 3] = 0
    values = [ratio[x] / max(np.sqrt((ratio[x] ** 2).sum()), 1e-9) for x in sets]
    weight, dual, bias = np.zeros(BUCKETS), np.zeros(len(y)), 0.0
    most = np.where(y > 0, cost * 0.5 / good, cost * 0.5 / (1 - good))
    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(y)):
            x, v = sets[i], values[i]
            slack = y[i] * (weight[x] @ v + bias) - 1
            new = min(max(dual[i] - slack / 2, 0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * y[i]
                weight[x] += step * v
                bias += step
                dual[i] = new
    margins = np.array([weight[x] @ v for x, v in zip(sets, values)])
    slope, shift = _calibrate(margins + bias, y > 0)
    return QualityModel(ratio, weight, slope, shift + slope * bias)


def _calibrate(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic slope and shift for the margins, by Newton steps on smoothed targets."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, b = np.stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(b @ x, -30, 30)))
        grad = x @ (p - target) + [0.01 * b[0], 0]
        b = b - np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 0.01 * np.eye(2), grad)
    return max(float(b[0]), 1e-3), float(b[1])


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row; higher means likelier good."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(batch["text"]))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def only_good(documents: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The rows that score ``least`` or more, with all their columns. Needs no shuffle."""
    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch["text"]) >= least))

    return documents.mapInArrow(good, documents.schema)
