"""Level shifts, trend and season, and quantiles of periods, against plain calculations on made-up values."""

import datetime as dt
import random
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.operators import series, summaries
from tests.helpers import ms, readings


def plain_split(values, shortest, penalty):
    """All splits tried, the cheapest one kept."""
    @lru_cache(None)
    def best(i):
        if i == len(values):
            return 0.0, 0, ()
        found = []
        for j in range(i + shortest, len(values) + 1):
            if j == len(values) or len(values) - j >= shortest:
                cost, runs, starts = best(j)
                run = np.array(values[i:j])
                found.append((round(cost + float(((run - run.mean()) ** 2).sum()) + penalty, 7), runs + 1, (i, *starts)))
        return min(found)
    return list(best(0)[2])


def test_best_split_equals_a_search_over_all_splits():
    draw = random.Random(7)
    for _ in range(150):
        levels = [draw.choice([0, 0, 5, 9, -4]) for _ in range(4)]
        n = draw.randrange(3, 60)
        values = tuple(levels[i * 4 // n] + round(draw.gauss(0, draw.choice([0, 1, 3])), 2) for i in range(n))
        penalty = draw.choice([0.5, 3.0, 20.0])
        assert series.best_split(np.array(values), 3, penalty) == plain_split(values, 3, penalty)


def monthly(spark, rows, name):
    return spark.createDataFrame([(g, y, m, None if v is None else float(v)) for g, y, m, v in rows], f"gisjoin string, year int, month int, {name} double")


def test_level_shifts_find_planted_changes(spark):
    draw = random.Random(1)
    level = lambda i: 0 if i < 30 else 12 if i < 60 else -5
    rows = [("A", 2000 + i // 12, i % 12 + 1, level(i) + draw.gauss(0, 1)) for i in range(90)]
    rows += [("B", 2000, 1, 3), ("B", 2001, 1, None), ("C", 2000, 1, None), *[("D", 2000 + i // 12, i % 12 + 1, 1) for i in range(40)]]
    found = series.level_shifts(monthly(spark, rows, "departure")).orderBy("gisjoin", "from_year", "from_month").collect()
    assert [tuple(r)[:6] for r in found] == [("A", 2000, 1, 2002, 6, 30), ("A", 2002, 7, 2004, 12, 30), ("A", 2005, 1, 2007, 6, 30),
                                             ("B", 2000, 1, 2000, 1, 1), ("D", 2000, 1, 2003, 4, 40)]
    assert found[1].level == pytest.approx(12, abs=1) and found[3].level == 3 and found[4].level == 1


def test_trend_and_season_recover_what_was_planted(spark):
    season = [5, 3, 0, -2, -4, -6, -5, -2, 0, 2, 4, 5]
    months = [i for i in range(150) if i % 7 and not 40 < i < 60]
    rows = [("A", 2000 + i // 12, i % 12 + 1, 50 + 0.1 * i + season[i % 12]) for i in months]
    rows += [("B", 2000, m + 1, 40) for m in range(12)] + [("C", y, m, 30) for y in (2000, 2001) for m in range(1, 12)]
    found = series.trend_season(monthly(spark, rows, "avg_aqi")).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.gisjoin == "A":
            i = (r.year - 2000) * 12 + r.month - 1
            assert (r.trend, r.season, r.remainder) == pytest.approx((50 + 0.1 * i, season[i % 12], 0), abs=1e-6)
        else:
            assert (r.trend, r.season, r.remainder) == (None, None, None)


def test_trend_and_season_leave_the_least_cost():
    draw = np.random.default_rng(2)
    at = np.cumsum(draw.integers(1, 4, 80)).astype(float)
    member, value = at.astype(int) % 12, draw.normal(40, 9, 80)
    trend, season = series.split_series(at, member, value, 14400)
    assert season.sum() == pytest.approx(0, abs=1e-9)

    def cost(t, s):
        return ((value - t - s[member]) ** 2).sum() + 14400 * (np.diff(np.diff(t) / np.diff(at)) ** 2).sum()

    least = cost(trend, season)
    for _ in range(50):
        step = draw.normal(0, 0.1, 12)
        assert cost(trend + draw.normal(0, 0.01, 80), season + step - step.mean()) > least
        assert cost(trend + 1e-3 * at, season) > least


def test_quantiles_of_any_period_stay_within_the_bound(spark):
    draw = random.Random(3)
    rows = [("hot", draw.randrange(100_000), ms(2020, 1, 1 + draw.randrange(3))) for _ in range(9000)]
    rows += [("hot", 77, ms(2020, 1, 2))] * 3000 + [("few", a, ms(2020, 1, 1 + a)) for a in range(20)] + [("once", -1, ms(2020, 2, 1))]
    stored = summaries.daily_summaries(readings(spark, rows)).cache()
    assert stored.count() == stored.select("gisjoin", "date").distinct().count()
    assert stored.agg(F.max(F.size("points"))).first()[0] <= 102
    for first, last in (((1, 1), (1, 1)), ((1, 2), (1, 3)), ((1, 1), (12, 31)), ((3, 1), (3, 2))):
        first, last = dt.date(2020, *first), dt.date(2020, *last)
        found = {r.gisjoin: r for r in summaries.period_quantiles(stored, first, last).collect()}
        inside = {}
        for g, aqi, t in rows:
            if first <= dt.date(1970, 1, 1) + dt.timedelta(t // 86_400_000) <= last:
                inside.setdefault(g, []).append(aqi)
        assert set(found) == set(inside)
        for g, values in inside.items():
            values.sort()
            n = len(values)
            assert found[g].readings == n
            for q, value in ((0.5, found[g].p50), (0.9, found[g].p90), (0.99, found[g].p99)):
                assert min(abs(i + 1 - q * n) for i, v in enumerate(values) if v == value) <= 0.01 * n + 1
