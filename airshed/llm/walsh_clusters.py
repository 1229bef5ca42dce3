"""Centroid clustering of vectors in whole numbers, with a search that gives up early on far centroids.

A Walsh-Hadamard transform turns vectors and centroids into as many coefficients, those of slow changes
first. It keeps distances, up to a factor, so squared differences can be added up from coarse to fine.
The centroid that leads after the first few coefficients is followed to the end. Any other whose sum is
already larger can't win and is left out; the rest go through all coefficients. So each vector gets its
true nearest centroid, and ties are ties.

Every pass reads the vectors again and sends a few sums for each task, so nothing is stored and a lost
executor costs no more than its tasks. Vectors take no part if they are null, hold a null or a number
that isn't finite, or have another length. Repeated rows count as often as they occur. A distance
that doesn't fit into 64 bits is an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Coefficients after which centroids are compared, as shares of all.
STEPS = (8, 4, 2, 1)
#: Numbers below this give distances that 64-bit floating point holds exactly, up to 64 components.
_EXACT = 2**19


class Sums(NamedTuple):
    """What the vectors of one cluster add up to."""

    count: int
    distance: int
    components: list[int]


@lru_cache
def walsh(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix; its columns are in order of their changes of sign."""
    matrix = np.ones((1, 1))
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[:, np.argsort((np.diff(matrix, axis=0) != 0).sum(0))]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the first one on ties, and its squared distance."""
    size = vectors.shape[1]
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if largest < _EXACT and size <= 64 else object
    x, c = (m.astype(kind) @ walsh(size).astype(int).astype(kind) for m in (vectors, centroids))
    sums, alive = np.zeros((len(x), len(c)), kind), np.ones((len(x), len(c)), bool)
    row, done, least = np.arange(len(x)), 0, None
    for share in STEPS:
        to = max(size // share, 1)
        i, j = np.nonzero(alive)
        sums[i, j] += ((x[i, done:to] - c[j, done:to]) ** 2).sum(1)
        done = to
        if least is None:
            leader = sums.argmin(1)
            least = sums[row, leader] + ((x[:, done:] - c[leader, done:]) ** 2).sum(1)
        alive &= sums <= least[:, None]
    found = np.where(alive, sums, np.inf).argmin(1)
    return found, (sums[row, found] // size).astype(np.int64)


def _whole(vectors: DataFrame, size: int) -> DataFrame:
    v = F.col("embedding")
    return vectors.select("vec_id", "embedding").where(
        (F.size(v) == size) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def _numbers(components: np.ndarray, size: int, scale: int) -> np.ndarray:
    return np.floor(components.astype(np.float64) * scale).astype(np.int64).reshape(-1, size)


def _read(batch: pa.RecordBatch, size: int, scale: int) -> np.ndarray:
    return _numbers(batch["embedding"].flatten().to_numpy(), size, scale)


def _sums(vectors: DataFrame, centroids: np.ndarray, scale: int) -> dict[int, Sums]:
    """One pass over the vectors: sums of each cluster that has any, a row per centroid and component."""
    k, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, distance, total = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            v = _read(batch, size, scale)
            found, far = nearest(v, centroids)
            for j in np.unique(found).tolist():
                own = found == j
                count[j] += own.sum()
                distance[j] += far[own].sum()
                total[j] += v[own].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(count), pa.array(distance), pa.array(total.tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "n", "distance", "components"])

    tasks = vectors.mapInArrow(add, "cluster int, n long, distance long, components array<long>").where("n > 0")
    rows = (tasks.select("cluster", "n", "distance", F.posexplode("components").alias("at", "v"))
            .groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum("distance").alias("distance"), F.sum("v").alias("v")).orderBy("cluster", "at").collect())
    return {r.cluster: Sums(r.n, r.distance, [x.v for x in rows if x.cluster == r.cluster]) for r in rows if r["at"] == 0}


def cluster(vectors: DataFrame, first: Callable[[Column], Column], k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of each vector of ``size`` components.

    A component x counts as floor(scale * x), and ``size`` is a power of two. The ``k`` vectors where
    ``first`` of their vec_id is smallest are the first centroids. Each round assigns all vectors to the
    nearest centroid and moves it to floor(sum / count) of its own; one without any stays. Distances are
    squared. ``cluster_inertia`` is their sum over a cluster, and ``inertia`` that over all.
    """
    whole = _whole(vectors, size)
    start = whole.orderBy(first(F.col("vec_id")).asc_nulls_last(), "embedding").limit(k).select("embedding").collect()
    centroids = _numbers(np.array([r.embedding for r in start]), size, scale)
    for _ in range(rounds if len(centroids) else 0):
        for j, s in _sums(whole, centroids, scale).items():
            centroids[j] = [v // s.count for v in s.components]
    inertia = {j: s.distance for j, s in (_sums(whole, centroids, scale) if len(centroids) else {}).items()}
    total = sum(inertia.values())

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, far = nearest(_read(batch, size, scale), centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"].cast(pa.int64()), pa.array(found, pa.int32()), pa.array(far)], ["vec_id", "cluster", "distance"])

    clusters = vectors.sparkSession.createDataFrame(
        [(j, d, total, centroids[j].tolist()) for j, d in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (whole.mapInArrow(assign, "vec_id long, cluster int, distance long").join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
