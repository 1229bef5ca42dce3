"""Periodic runs, vector clusters and packing of whole documents, each against a plain calculation.

All texts here are invented for these tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm import periodic_runs, queries, walsh_clusters


def plain_runs(words, shortest):
    """Every stretch that repeats with a period, tried one period after the other."""
    found = []
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            stretch = words[i : i + length]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, p))
            if j > i and length >= max(shortest, 2 * p) and not smaller:
                found.append((i, length, p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    draw = random.Random(3)
    for _ in range(1500):
        words = [b"%d" % draw.randrange(draw.choice([1, 2, 4])) for _ in range(draw.randrange(1, 60))]
        if draw.random() < 0.6:
            words = (words[: draw.randrange(1, 12)] * 15)[: draw.randrange(1, 70)]
            for _ in range(draw.randrange(3)):
                words[draw.randrange(len(words))] = b"x"
        shortest = draw.choice([2, 5, 12])
        assert [tuple(r) for r in periodic_runs.find(words, shortest)] == plain_runs(words, shortest)


def plain_clusters(v, first, rounds):
    c = v[first].copy()
    for step in range(rounds + 1):
        far = ((v[:, None] - c[None]) ** 2).sum(2)
        found = far.argmin(1)
        for j in range(len(c)) if step < rounds else ():
            if (found == j).any():
                c[j] = v[found == j].sum(0) // (found == j).sum()
    return found, far.min(1), c


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0) for i, v in enumerate(rows)],
                                 "vec_id long, embedding array<float>, cluster int")


def test_clusters_equal_a_plain_calculation(spark):
    draw = np.random.default_rng(5)
    v = (draw.normal(size=(600, 16)) + draw.integers(0, 4, (600, 1))).round(1).astype(np.float32)
    v[100:160] = v[7]  # copies, and ties between centroids that are equal
    odd = [None, [], [1.0] * 15, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    table = vectors(spark, [*v, *odd])
    rows = walsh_clusters.cluster(table, first=lambda i: F.lpad(i.cast("string"), 9, "0"), k=9, rounds=4, size=16, scale=8).orderBy("vec_id").collect()
    whole = np.floor(v.astype(float) * 8).astype(int)
    found, far, c = plain_clusters(whole, list(range(9)), 4)
    assert [(r.vec_id, r.cluster, r.distance) for r in rows] == list(zip(range(600), found, far))
    assert all(r.centroid == c[r.cluster].tolist() and r.inertia == far.sum() for r in rows)
    assert all(r.cluster_inertia == far[found == r.cluster].sum() for r in rows)


def test_large_numbers_keep_exact_distances():
    draw = np.random.default_rng(6)
    v = draw.integers(-(2**26), 2**26, (40, 64))
    found, far = walsh_clusters.nearest(v, v[:5])
    plain = ((v[:, None].astype(object) - v[None, :5].astype(object)) ** 2).sum(2)
    assert found.tolist() == plain.argmin(1).tolist() and far.tolist() == plain.min(1).tolist()


def test_clusters_of_few_or_no_vectors(spark):
    table = vectors(spark, [[1.0] * 64, [2.0] * 64])
    assert {(r.vec_id, r.distance) for r in queries_clusters(table).collect()} == {(0, 0), (1, 0)}
    assert queries_clusters(table.limit(0)).count() == 0


def queries_clusters(table):
    return walsh_clusters.cluster(table, first=lambda i: F.sha2(i.cast("string"), 256))


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


MIXED = ["It's 'S HELLO", "a\nb\tc  d\r\n ", "<|endoftext|> x<|startoftext|>y", "Ünï ÀÉ straße µ ª ²³¼ ×÷", "漢字かな ΑΣ Σ İ ı é", "\x1c a\x85b\xa0c", "12 4a5 ''s", "a</w> b"]
