"""What a measure changed in a county, judged by a weighted mix of counties that matched it before."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mix_weights(target: np.ndarray, others: np.ndarray, spread: float) -> np.ndarray:
    """Weights of the columns of ``others`` whose mix comes nearest to ``target``.

    They are at least 0, sum to 1, and leave the least squared error plus ``spread`` times their squares.
    With u the error of the mix, a weight is max(0, level - column error · u) / spread. So only u and the
    level are unknown, one number per year and one more, and Newton steps find them.
    """
    years, n = others.shape
    sides = np.vstack([target[:, None] - others, np.ones(n)])
    own, goal = np.append(np.ones(years), 0.0), np.append(np.zeros(years), 1.0)
    weights = lambda z: np.maximum(sides.T @ z, 0) / spread
    cost = lambda z: spread / 2 * (weights(z) ** 2).sum() + (own * z * z).sum() / 2 - z[-1]
    z = goal * spread
    for _ in range(1000):
        w = weights(z)
        slope = sides @ w + own * z - goal
        if np.abs(slope).max() < 1e-11:
            break
        used = sides[:, w > 0]
        step = np.linalg.solve(used @ used.T / spread + np.diag(own) + 1e-12 * np.eye(years + 1), slope)
        size = 1.0
        while size > 1e-12 and cost(z - size * step) > cost(z) - 1e-4 * size * (slope @ step):
            size /= 2
        if size <= 1e-12:
            break
        z = z - size * step
    return weights(z) / weights(z).sum()


def comparison_weights(yearly: DataFrame, county: str, measure_year: int, spread: float = 100) -> DataFrame:
    """The comparison counties of ``county`` with their weights, from yearly means of the studied years.

    These are the counties with a value in each year in which ``county`` has one. Only years before the
    measure shape the weights; without such a year there are none. One task solves for them: it gets one
    number per county and year, however many readings there are.
    """
    own = yearly.where(F.col("gisjoin") == county).select("year", F.col("avg_aqi").alias("own"))
    others = yearly.where(F.col("gisjoin") != county).join(F.broadcast(own), "year")
    whole = others.groupBy("gisjoin").count().join(F.broadcast(own.agg(F.count("*").alias("years"))), F.col("count") == F.col("years"))
    before = others.where(F.col("year") < measure_year).join(whole.select("gisjoin"), "gisjoin", "left_semi")

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot(index="year", columns="gisjoin", values="avg_aqi")
        target = rows.groupby("year")["own"].first()
        return pd.DataFrame({"gisjoin": table.columns, "weight": mix_weights(target.to_numpy(), table.to_numpy(), spread)})

    return before.groupBy(F.lit(county)).applyInPandas(solve, "gisjoin string, weight double")


def measure_effect(yearly: DataFrame, county: str, weights: DataFrame) -> DataFrame:
    """Each studied year of ``county`` with the mean of its weighted comparison counties, and the difference."""
    expected = yearly.join(weights, "gisjoin").groupBy("year").agg(F.sum(F.col("avg_aqi") * F.col("weight")).alias("expected_aqi"))
    return (yearly.where(F.col("gisjoin") == county).join(expected, "year", "left")
            .select("gisjoin", "year", "avg_aqi", "expected_aqi", (F.col("avg_aqi") - F.col("expected_aqi")).alias("effect")))
