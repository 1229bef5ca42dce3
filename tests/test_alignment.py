"""Similar counties against a plain alignment of every two series, on made-up values."""

import random

import numpy as np
import pytest

from airshed.operators import alignment


def plain_cost(a, b):
    cost = {(-1, -1): 0.0}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            cost[i, j] = abs(x - y) + min(cost.get(c, float("inf")) for c in ((i - 1, j), (i, j - 1), (i - 1, j - 1)))
    return cost[len(a) - 1, len(b) - 1]


def some_series(n, seed=5):
    draw = random.Random(seed)
    return [[round(draw.choice([20, 40, 45, 90]) + draw.gauss(0, 6), draw.choice([0, 2])) for _ in range(draw.choice([1, 2, 5, 17, 30]))] for _ in range(n)]


def test_costs_equal_the_plain_table_and_respect_the_limit():
    a, b = some_series(200), some_series(200, 6)
    plain = np.array([plain_cost(x, y) for x, y in zip(a, b)])
    arrays = [np.array(x, float) for x in a], [np.array(x, float) for x in b]
    assert alignment.alignment_costs(*arrays, np.full(200, np.inf)) == pytest.approx(plain)
    limit = np.full(200, np.median(plain))
    found = alignment.alignment_costs(*arrays, limit)
    assert found[plain <= limit] == pytest.approx(plain[plain <= limit])
    assert all(f == pytest.approx(p) or np.isinf(f) for f, p in zip(found, plain))
    assert (alignment.least_costs(*arrays).diagonal() <= plain + 1e-9).all()


def test_a_shifted_history_is_close():
    shifted = alignment.alignment_costs([np.array([10.0, 20, 20, 30])], [np.array([10.0, 20, 31])], np.array([np.inf]))
    assert shifted.tolist() == [1.0]


@pytest.mark.parametrize("n", [0, 1, 4, 70])
def test_nearest_series_equal_brute_force_over_many_blocks(spark, monkeypatch, n):
    monkeypatch.setattr(alignment, "BLOCK", 16)
    series = {f"G{i:03}": s for i, s in enumerate(some_series(n))}
    if n > 50:
        series |= {f"H{i}": series["G007"] for i in range(7)}  # ties
    rows = spark.createDataFrame([(g, [float(x) for x in s]) for g, s in series.items()], "gisjoin string, values array<double>")
    expected = []
    for g, s in series.items():
        near = sorted((round(plain_cost(s, t), 6), h) for h, t in series.items() if h != g)[:5]
        expected += [(g, i + 1, h, d) for i, (d, h) in enumerate(near)]
    found = [tuple(r) for r in alignment.similar_series(rows).orderBy("gisjoin", "rank").collect()]
    assert [r[:3] for r in found] == [r[:3] for r in sorted(expected)]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in sorted(expected)], abs=2e-6)
