"""Monthly county series: lasting shifts of level, and trend, season and remainder.

A county has at most one value a month, however many readings there are. Its series is put into one row,
and the rows of many counties are then worked on together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _each_series(monthly: DataFrame, value: str, work: Callable[[np.ndarray, np.ndarray, np.ndarray], dict], schema: str) -> DataFrame:
    """``work`` on the years, months and values of each county, in time order; it returns columns of equal length."""
    series = monthly.groupBy("gisjoin").agg(F.sort_array(F.collect_list(F.struct("year", "month", F.col(value).alias("value")))).alias("s"))
    arrays = series.select("gisjoin", *[F.col(f"s.{c}").alias(c) for c in ("year", "month", "value")])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                yield pd.DataFrame({"gisjoin": r.gisjoin, **work(*(np.array(x) for x in (r.year, r.month, r.value)))})

    return arrays.mapInPandas(run, f"gisjoin string, {schema}")


def best_split(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Starts of the runs with the least squared error plus ``penalty`` per run, each ``shortest`` values or more.

    The best split of the first j values follows from those of fewer. A start i is given up once a split
    at j is cheaper even without the penalty, because going on from j stays cheaper. On ties the
    split with fewer runs counts, then the one whose first differing run starts earlier.
    """
    n = len(values)
    x = values - values.mean()
    sums, squares = np.append(0.0, np.cumsum(x)), np.append(0.0, np.cumsum(x * x))
    error = lambda i, j: np.maximum(squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i), 0)
    cost, starts = np.full(n + 1, np.inf), [[]] * (n + 1)
    cost[0], slack = -penalty, 1e-9 * (1 + squares[n])
    given_up = np.full(n + 1, n + 1)
    for j in range(shortest, n + 1):
        i = np.flatnonzero((given_up[: j - shortest + 1] > j) & np.isfinite(cost[: j - shortest + 1]))
        plain = cost[i] + error(i, j)
        ties = i[plain <= plain.min() + slack]
        cost[j] = plain.min() + penalty
        starts[j] = min((starts[k] + [int(k)] for k in ties), key=lambda s: (len(s), s))
        worse = i[plain > cost[j] + slack]
        given_up[worse] = np.minimum(given_up[worse], j + shortest)
    return starts[n] if n >= shortest else [0]


def level_shifts(departures: DataFrame, shortest: int = 12) -> DataFrame:
    """Runs of months on one level, for each county with any ``departure``: when the level changed for good.

    A further run has to pay for itself: its price is three times the noise, half the mean squared step
    from month to month, times the logarithm of the number of months.
    """
    def runs(year: np.ndarray, month: np.ndarray, value: np.ndarray) -> dict:
        noise = max(float((np.diff(value) ** 2).mean()) / 2, 1.0) if len(value) > 1 else 1.0
        start = np.array(best_split(value, shortest, 3 * noise * np.log(len(value))))
        end = np.append(start[1:], len(value))
        return {"from_year": year[start], "from_month": month[start], "to_year": year[end - 1], "to_month": month[end - 1],
                "months": end - start, "level": [round(float(value[a:b].mean()), 10) for a, b in zip(start, end)]}

    return _each_series(departures.where("departure is not null"), "departure", runs,
                        "from_year int, from_month int, to_year int, to_month int, months int, level double")


def split_series(at: np.ndarray, season: np.ndarray, value: np.ndarray, stiffness: float) -> tuple[np.ndarray, np.ndarray]:
    """Trend at each time and season of each of twelve months that leave the least squared remainder.

    Bends of the trend, the differences of successive slopes, cost ``stiffness`` times their square. The
    twelve seasons add up to 0.
    """
    n = len(value)
    member = np.zeros((n, 12))
    member[np.arange(n), season] = 1
    slopes = np.diff(np.eye(n), axis=0) / np.diff(at)[:, None]
    bends = np.diff(slopes, axis=0)
    system = np.zeros((n + 13, n + 13))
    system[:n, :n] = np.eye(n) + stiffness * bends.T @ bends
    system[:n, n : n + 12] = member
    system[n : n + 12, :n] = member.T
    system[n : n + 12, n : n + 12] = member.T @ member
    system[n : n + 12, -1] = system[-1, n : n + 12] = 1
    middle = value.mean()
    found = np.linalg.solve(system, np.concatenate([value - middle, member.T @ (value - middle), [0]]))
    return found[:n] + middle, found[n : n + 12]


def trend_season(monthly: DataFrame, stiffness: float = 14400) -> DataFrame:
    """Trend, season and remainder of each county-month; missing months are allowed for.

    They are null for a county that lacks a month of the year altogether, or has none of them twice.
    """
    def parts(year: np.ndarray, month: np.ndarray, value: np.ndarray) -> dict:
        trend = season = np.full(len(value), None, object)
        times = np.bincount(month - 1, minlength=12)
        if times.min() > 0 and times.max() > 1:
            trend, seasons = split_series(12.0 * year + month, month - 1, value, stiffness)
            season = seasons[month - 1]
        rest = [None if t is None else v - t - s for v, t, s in zip(value, trend, season)]
        return {"year": year, "month": month, "avg_aqi": value, "trend": trend, "season": season, "remainder": rest}

    return _each_series(monthly, "avg_aqi", parts, "year int, month int, avg_aqi double, trend double, season double, remainder double")
