"""Language identification by the nearest of several centroids per language.

A text is a vector of its three-byte groups, weighted by term frequency and inverse document
frequency and scaled to length one. The texts of each language are clustered into a few centroids,
since one language may hold several kinds of text. A text gets the language of the centroid with
the largest cosine. A text that is farther from it than nearly all texts it was fitted on is marked
as rejected.

A text that is null or has no letter gets ``und``, score 0, and counts as rejected. So does every
text if there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.textbytes import ALPHANUMERIC, lower, slices

UNDETERMINED = "und"
#: Hash buckets of three-byte groups.
BUCKETS = 4096
#: Texts of one language that its centroids are fitted on, about, and centroids of each.
SAMPLE_ROWS = 800
CENTROIDS = 3
#: Share of the fitted texts that lie within a centroid's radius.
WITHIN = 0.995


def counts(texts: pa.Array, rows: int = 256) -> Iterator[tuple[int, np.ndarray]]:
    """(first text, occurrences of each bucket for up to ``rows`` texts)."""
    for first, data, bounds in slices(texts):
        # marks and digits become spaces; each text is read as if spaces stood around it
        letters = ALPHANUMERIC[data] & ~((data >= 48) & (data <= 57))
        code = np.where(letters, lower(data), 32).astype(np.uint32)
        code = np.concatenate([[32], code, [32]]).astype(np.uint32)
        group = (code[:-2] | code[1:-1] << np.uint32(8) | code[2:] << np.uint32(16)) * np.uint32(2654435761)
        group = (group >> np.uint32(20)).astype(np.int64)
        for i in range(0, len(bounds) - 1, rows):
            cuts = bounds[i : i + rows + 1]
            n = len(cuts) - 1
            owner = np.repeat(np.arange(n) * BUCKETS, np.diff(cuts))
            yield first + i, np.bincount(group[cuts[0] : cuts[-1]] + owner, minlength=n * BUCKETS).reshape(n, BUCKETS)


def _vectors(found: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(found).astype(np.float32) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    names: list[str]
    centroids: np.ndarray
    radius: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest centroid and the cosine with it."""
        best, cosine = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for first, found in counts(texts):
            x = _vectors(found, self.idf) @ self.centroids.T
            best[first : first + len(x)], cosine[first : first + len(x)] = x.argmax(1), x.max(1)
        return best, cosine


def inverse_document_frequency(documents: DataFrame) -> np.ndarray:
    """Over all given documents: each task sends one number per bucket."""
    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            texts += len(batch)
            for _, found in counts(batch["text"]):
                total += (found > 0).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(np.append(total, texts))], ["bucket", "n"])

    rows = documents.select("text").mapInArrow(seen, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(BUCKETS + 1)
    for r in rows:
        total[r.bucket] = r.n
    return (np.log((1 + total[-1]) / (1 + total[:-1])) + 1).astype(np.float32)


def fit(documents: DataFrame, learn: Column) -> LanguageModel:
    """Learn from the rows where ``learn`` holds and both text and lang are known.

    Document frequencies come from all of them, centroids from about ``SAMPLE_ROWS`` of each language.
    """
    known = documents.where(learn & F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    idf = inverse_document_frequency(known)
    # a share of each language's rows by their hash, so that no task has to rank all rows of a language
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) < SAMPLE_ROWS / F.col("n")

    def clusters(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("doc_id")
        x = np.concatenate([_vectors(found, idf) for _, found in counts(pa.array(sample["text"], pa.string()))])
        centroids, radius = _cluster(x)
        return pd.DataFrame({"lang": sample["lang"].iloc[0], "centroid": [c.tobytes() for c in centroids], "radius": radius})

    found = (known.join(F.broadcast(sizes), "lang").where(drawn).groupBy("lang")
             .applyInPandas(clusters, "lang string, centroid binary, radius double").orderBy("lang", "centroid").collect())
    centroids = np.stack([np.frombuffer(r.centroid, np.float32) for r in found]) if found else np.zeros((0, BUCKETS), np.float32)
    return LanguageModel(idf, [r.lang for r in found], centroids, np.array([r.radius for r in found]))


def _cluster(x: np.ndarray) -> tuple[np.ndarray, list[float]]:
    """Spherical k-means from spread-out seeds until stable, and the cosine that ``WITHIN`` of the texts reach."""
    seeds = [x.mean(0)]
    while len(seeds) < min(CENTROIDS, len(x)):
        seeds.append(x[(x @ np.stack(seeds).T).max(1).argmin()])
    centroids, old = np.stack(seeds), None
    while True:
        near = (x @ centroids.T).argmax(1)
        if old is not None and (near == old).all():
            break
        old = near
        centroids = np.stack([x[near == k].mean(0) if (near == k).any() else c for k, c in enumerate(centroids)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    cosine = (x @ centroids.T).max(1)
    return centroids.astype(np.float32), [float(np.quantile(cosine, 1 - WITHIN))] * len(centroids)


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) of every row; the score is the cosine with the nearest centroid."""
    names = pa.array([*model.names, UNDETERMINED])

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model.names:
                best, cosine = model.nearest(batch["text"])
                far = cosine < model.radius[best]
            else:
                best, cosine, far = np.zeros(len(batch), int), np.zeros(len(batch)), np.ones(len(batch), bool)
            none = ~batch["lettered"].to_numpy(zero_copy_only=False)
            best, cosine = np.where(none, len(names) - 1, best), np.where(none, 0, np.clip(cosine, 0, 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], names.take(pa.array(best)), pa.array(cosine), pa.array(far | none)],
                                             ["doc_id", "lang_pred", "score", "rejected"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return documents.select("doc_id", "text", lettered).mapInArrow(
        predicted, "doc_id long, lang_pred string, score double, rejected boolean")
