"""Distribution statistics per county or state and year.

Exact medians use Spark's ``percentile`` aggregate, which keeps a count per
distinct value.  AQI values are small integers, so each group's state is a
few hundred counters however many readings it has, and the aggregate
combines map-side.  Approximate statistics use the quantile sketch of
``percentile_approx`` and HyperLogLog++ for distinct counts.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

from airshed.functions.calendar import utc_date

# Functions of this module run inside Python workers; shipping them by value
# means workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("date", utc_date("epoch_ms")).withColumn("year", F.year("date"))


def county_year_median(readings: DataFrame) -> DataFrame:
    """Exact median per county and year; even counts average the two middle values."""
    return (_with_year(readings).groupBy("gisjoin", "year")
            .agg(F.percentile(F.col("aqi").cast("double"), 0.5).alias("median_aqi"),
                 F.count(F.lit(1)).alias("readings")))


def approx_county_year_median(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch median per county and year: a value of the group within 1/accuracy of rank n/2."""
    return (_with_year(readings).groupBy("gisjoin", "year")
            .agg(F.percentile_approx("aqi", 0.5, accuracy).alias("approx_median"),
                 F.count(F.lit(1)).alias("readings")))


def approx_state_quantiles(named: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch 50th, 90th and 99th percentiles per state and year."""
    q = (_with_year(named).groupBy("state", "year")
         .agg(F.percentile_approx("aqi", [0.5, 0.9, 0.99], accuracy).alias("q"),
              F.count(F.lit(1)).alias("readings")))
    return q.select("state", "year", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "readings")


def approx_distinct_county_days(named: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of distinct (county, date) pairs per state and year."""
    d = _with_year(named)
    return (d.groupBy("state", "year")
            .agg(F.approx_count_distinct(F.xxhash64("gisjoin", "date"), rsd).alias("county_days")))


# Daily-mean bands of the US AQI categories, upper bounds inclusive.
AQI_CATEGORIES = [
    ("good", 50), ("moderate", 100), ("unhealthy_sensitive", 150),
    ("unhealthy", 200), ("very_unhealthy", 300), ("hazardous", None),
]


def aqi_category(avg: str = "avg_aqi"):
    c = F.col(avg)
    expr = None
    for name, upper in AQI_CATEGORIES:
        cond = c <= upper if upper is not None else c > 300
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def category_days(daily: DataFrame) -> DataFrame:
    """Days per county, year and category of the daily mean; negative means are left out."""
    d = daily.where(F.col("avg_aqi") >= 0)
    return (d.groupBy("gisjoin", F.year("date").alias("year"), aqi_category().alias("category"))
            .agg(F.count(F.lit(1)).alias("days")))


ROBUST_SCHEMA = T.StructType([
    T.StructField("gisjoin", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("robust_mean", T.DoubleType()),
    T.StructField("kept", T.LongType()),
    T.StructField("removed", T.LongType()),
    T.StructField("rounds", T.IntegerType()),
])


def _exact_beyond(v: int, n: int, s1: int, s2: int) -> bool:
    """|v - m| > 3s in exact integers: (n*v - s1)^2 > 9*(n*s2 - s1^2)."""
    return (n * v - s1) ** 2 > 9 * (n * s2 - s1 * s1)


def _sigma_clip(pdf: pd.DataFrame) -> pd.DataFrame:
    """Repeated 3-sigma clipping for every (gisjoin, year) group in ``pdf``.

    ``pdf`` holds one row per group and distinct AQI value with its count
    ``n``.  All groups advance together, one vectorized round at a time; a
    group stops once a round removes nothing.  Means and deviations use a
    two-pass float computation, and any value within a relative 1e-9 of the
    3-sigma boundary is decided again in exact integer arithmetic.
    """
    if pdf.empty:
        return pd.DataFrame({f.name: [] for f in ROBUST_SCHEMA.fields})
    gid = pdf.groupby(["gisjoin", "year"], sort=False).ngroup().to_numpy()
    groups = int(gid.max()) + 1
    v = pdf["aqi"].to_numpy(np.int64)
    c = pdf["n"].to_numpy(np.int64)
    vf = v.astype(np.float64)
    keep = np.ones(len(v), dtype=bool)
    active = np.ones(groups, dtype=bool)
    rounds = np.zeros(groups, dtype=np.int64)
    while active.any():
        rounds[active] += 1
        w = np.where(keep, c, 0).astype(np.float64)
        n = np.bincount(gid, w, groups)
        mean = np.bincount(gid, w * vf, groups) / np.where(n > 0, n, 1)
        dev2 = (vf - mean[gid]) ** 2
        var = np.bincount(gid, w * dev2, groups) / np.where(n > 0, n, 1)
        rhs = 9.0 * var[gid]
        live = keep & active[gid]
        drop = live & (dev2 > rhs)
        scale = np.maximum(dev2, rhs)
        near = live & (scale > 0) & (np.abs(dev2 - rhs) <= 1e-9 * scale)
        for g in np.unique(gid[near]):
            rows = np.flatnonzero((gid == g) & keep)
            ni = int(c[rows].sum())
            s1 = int((c[rows] * v[rows]).sum())
            s2 = sum(int(ci) * int(vi) * int(vi) for ci, vi in zip(c[rows], v[rows]))
            for r in rows[near[rows]]:
                drop[r] = _exact_beyond(int(v[r]), ni, s1, s2)
        changed = np.bincount(gid, drop.astype(np.int64), groups) > 0
        keep &= ~drop
        active &= changed
    kept_w = np.where(keep, c, 0)
    kept = np.bincount(gid, kept_w.astype(np.float64), groups).astype(np.int64)
    total = np.bincount(gid, c.astype(np.float64), groups).astype(np.int64)
    s1_kept = np.bincount(gid, (kept_w * v).astype(np.float64), groups)
    first = pdf.assign(_g=gid).drop_duplicates("_g").sort_values("_g")
    return pd.DataFrame({
        "gisjoin": first["gisjoin"].to_numpy(), "year": first["year"].to_numpy(np.int32),
        "robust_mean": s1_kept / kept, "kept": kept, "removed": total - kept,
        "rounds": rounds.astype(np.int32),
    })


def robust_county_year_mean(readings: DataFrame, buckets: int = 64) -> DataFrame:
    """Yearly county mean after 3-sigma clipping repeated until nothing is removed.

    Readings are first counted per (county, year, value) with map-side
    combining, so a group holds one row per distinct AQI value, a few
    hundred at most, whatever its number of readings.  The counts are then
    hashed into ``buckets`` groups of many county-years each, and one
    grouped pandas call clips all county-years of a bucket together.
    """
    counts = (_with_year(readings).groupBy("gisjoin", "year", "aqi")
              .agg(F.count(F.lit(1)).alias("n")))
    bucketed = counts.withColumn("_bucket", F.pmod(F.xxhash64("gisjoin", "year"), F.lit(buckets)))
    return bucketed.groupBy("_bucket").applyInPandas(_sigma_clip, ROBUST_SCHEMA)


def exceedance_days(daily: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Days per county and year whose daily mean exceeds ``threshold``, with the days observed."""
    return (daily.groupBy("gisjoin", F.year("date").alias("year"))
            .agg(F.count(F.when(F.col("avg_aqi") > threshold, 1)).alias("exceedance_days"),
                 F.count(F.lit(1)).alias("observed_days")))
