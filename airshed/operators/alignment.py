"""Counties with similar histories: series compared by their best alignment in time.

An alignment steps on by one value in one series or in both, and costs the sum of the differences
of the values it pairs, so a history that runs alike but shifted stays close.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import checkpoint_root

# Series in one block; the series of two blocks are compared in one task.
BLOCK = 128


def alignment_costs(a: list[np.ndarray], b: list[np.ndarray], limit: np.ndarray) -> np.ndarray:
    """Lowest cost of any alignment of a[p] with b[p], or infinity if it is over limit[p].

    All pairs advance together along the diagonals of their cost tables, whose cells depend only on
    the two diagonals before. Pairs whose cells are all over the limit are given up.
    """
    rows, columns = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    n, m = rows.max(), columns.max()
    left, right = np.full((n, len(a)), 1e9), np.full((m, len(a)), -1e9)
    for p, (x, y) in enumerate(zip(a, b)):
        left[: len(x), p] = x
        right[m - len(y):, p] = y[::-1]
    found, pairs, ends = np.full(len(a), np.inf), np.arange(len(a)), rows + columns - 2
    before, last = np.full((2, n + 2, len(a)), np.inf)
    for d in range(ends.max() + 1):
        lo, hi = max(0, d - m + 1), min(n, d + 1)
        step = np.abs(left[lo:hi] - right[m - 1 - d + lo : m - 1 - d + hi])
        if d:
            step += np.minimum(np.minimum(last[lo + 1 : hi + 1], last[lo:hi]), before[lo:hi])
        before[lo + 1 : hi + 1] = step
        before[lo] = before[hi + 1] = np.inf
        before, last = last, before
        done = np.flatnonzero(ends == d)
        found[pairs[done]] = last[rows[done], done]
        if d % 16 == 15:
            alive = (ends > d) & (np.minimum(last[lo : hi + 1], before[lo : hi + 1]).min(0) <= limit)
            if not alive.any():
                break
            if alive.mean() < 0.75:
                left, right, before, last = (x[:, alive] for x in (left, right, before, last))
                pairs, ends, rows, limit = (x[alive] for x in (pairs, ends, rows, limit))
    return found


def least_costs(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """For each series of ``a`` and each of ``b``, a cost that no alignment of the two can undercut.

    Every value is paired at least once, and costs at least its distance to the other's range.
    """
    def outside(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
        low, high = np.array([v.min() for v in y]), np.array([v.max() for v in y])
        return np.array([(np.maximum(v[:, None] - high, 0) + np.maximum(low - v[:, None], 0)).sum(0) for v in x])

    return np.maximum(outside(a, b), outside(b, a).T)


def _nearest_in_blocks(k: int):
    """The k nearest of each series among those of the other block, or of its own if there is only one."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("gisjoin", ignore_index=True)
        values, limit, block = [np.array(v) for v in rows["values"]], rows["limit"].to_numpy(), rows["block"].to_numpy()
        first, second = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        bound = np.maximum(limit[first][:, None], limit[second]) + 1e-5  # distances are rounded later
        near = least_costs([values[i] for i in first], [values[i] for i in second]) <= bound
        i, j = np.nonzero(near if block.min() < block.max() else np.triu(near, 1))
        i, j, bound = first[i], second[j], bound[i, j]
        length = np.array([len(v) for v in values])
        order = np.lexsort((length[j], length[i]))
        cost = np.full(len(i), np.inf)
        for at in range(0, len(order), 256):
            some = order[at : at + 256]
            cost[some] = alignment_costs([values[p] for p in i[some]], [values[p] for p in j[some]], bound[some])
        code = rows["gisjoin"].to_numpy()
        found = pd.DataFrame({"gisjoin": code[np.append(i, j)], "similar_gisjoin": code[np.append(j, i)], "distance": np.tile(cost, 2).round(6)})
        found = found[np.isfinite(found["distance"])].sort_values(["gisjoin", "distance", "similar_gisjoin"])
        return found.groupby("gisjoin").head(k)
    return run


def similar_series(series: DataFrame, k: int = 5) -> DataFrame:
    """The k series with the cheapest alignments for each of ``series`` (gisjoin, values), nearest first.

    Codes are unique and values neither empty nor null. Series of like length and level share a block.
    Each is first compared within its block; its k-th distance there is a limit that rules out most of the
    work between blocks. Every two series are compared at most once, in the task of their two blocks.
    Ties go to the smaller code.
    """
    checkpoint_root(series.sparkSession)
    series = series.checkpoint()
    blocks = math.ceil(series.count() / BLOCK) or 1
    level = F.aggregate("values", F.lit(0.0), lambda s, v: s + v)
    placed = (series.repartitionByRange(blocks, F.size("values"), level, "gisjoin")
              .select("gisjoin", "values", F.spark_partition_id().alias("block")).checkpoint())
    schema = "gisjoin string, similar_gisjoin string, distance double"
    # tasks are numbered by hand: by size alone, all of this small table would come to one task
    inside = (placed.withColumn("limit", F.lit(float("inf"))).repartition(blocks, "block")
              .groupBy("block").applyInPandas(_nearest_in_blocks(k), schema).checkpoint())
    limits = inside.groupBy("gisjoin").agg(F.when(F.count("*") >= k, F.max("distance")).alias("limit"))
    both = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda o: F.struct(F.least("block", o).alias("lo"), F.greatest("block", o).alias("hi")))
    across = (placed.join(limits, "gisjoin", "left").fillna(float("inf"), ["limit"])
              .withColumn("pair", F.explode(both)).where("pair.lo < pair.hi").repartition(max(1, blocks * (blocks - 1) // 2), "pair")
              .groupBy("pair").applyInPandas(_nearest_in_blocks(k), schema))
    nearest = Window.partitionBy("gisjoin").orderBy("distance", "similar_gisjoin")
    return (inside.unionByName(across).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("gisjoin", "rank", "similar_gisjoin", "distance"))


def county_series(monthly: DataFrame, counties: DataFrame) -> DataFrame:
    """The monthly means of each of ``counties`` in time order, months without readings left out."""
    rows = monthly.join(counties.select("gisjoin").distinct(), "gisjoin", "left_semi")
    return (rows.groupBy("gisjoin").agg(F.sort_array(F.collect_list(F.struct("year", "month", "avg_aqi"))).alias("s"))
            .select("gisjoin", F.col("s.avg_aqi").alias("values")))
