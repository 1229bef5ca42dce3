"""Ranking counties by their mean AQI of a year.

The county mean used for ranking is an integer: the 64-bit sum of AQI
divided by the count, truncated toward zero (``div``).  Ties in the ranking
go to the smaller county code in the ascending order and to the larger code
in the descending order, which is what a stable ascending sort followed by
first-k and last-k slices gives.  Top-k uses ``orderBy().limit()``, which
Spark runs as a per-task top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import utc_date, year_range_ms


def in_year(readings: DataFrame, year: int = 2020) -> DataFrame:
    """Readings whose epoch lies in the UTC calendar year, as an epoch range."""
    lo, hi = year_range_ms(year)
    return readings.where((F.col("epoch_ms") >= F.lit(lo)) & (F.col("epoch_ms") < F.lit(hi)))


def truncated_mean(aqi: str = "aqi"):
    """``sum div count`` over 64-bit sums: 10 and 21 give 15, -3 and -4 give -3."""
    return F.call_function("div", F.sum(F.col(aqi).cast("bigint")), F.count(F.lit(1)))


def county_year_mean(readings: DataFrame, year: int = 2020) -> DataFrame:
    """One row per code with readings in the year: gisjoin, avg_aqi (bigint)."""
    return in_year(readings, year).groupBy("gisjoin").agg(truncated_mean().alias("avg_aqi"))


def county_mean_order(county_means: DataFrame) -> DataFrame:
    """All counties with their 1-based position in ascending (avg_aqi, gisjoin) order.

    The window has no partition key, but its input is one row per county
    of a year, a table whose size is the number of counties.
    """
    w = Window.orderBy("avg_aqi", "gisjoin")
    return county_means.withColumn("position", F.row_number().over(w))


def lowest(county_means: DataFrame, k: int = 10) -> DataFrame:
    return county_means.orderBy(F.col("avg_aqi").asc(), F.col("gisjoin").asc()).limit(k)


def highest(county_means: DataFrame, k: int = 10) -> DataFrame:
    return county_means.orderBy(F.col("avg_aqi").desc(), F.col("gisjoin").desc()).limit(k)


def extremes(county_means: DataFrame, k: int = 10) -> DataFrame:
    """Lowest k labelled 'lowest' and highest k labelled 'highest'."""
    lo = lowest(county_means, k).select(F.lit("lowest").alias("side"), "gisjoin", "avg_aqi")
    hi = highest(county_means, k).select(F.lit("highest").alias("side"), "gisjoin", "avg_aqi")
    return lo.unionByName(hi)


def named_extremes(extreme_rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Extremes with state and county, by an inner join after ranking.

    Ranking first keeps codes without a feature in the competition; their
    rows are then dropped, not replaced.  The extremes side has at most 2k
    rows, so it is the side that is broadcast.
    """
    return (F.broadcast(extreme_rows).join(dim.select("gisjoin", "state", "county"), "gisjoin", "inner")
            .select("side", "gisjoin", "avg_aqi", "state", "county"))


def county_year_means_all(readings: DataFrame) -> DataFrame:
    """Truncated and exact means per county and UTC year."""
    d = readings.withColumn("year", F.year(utc_date("epoch_ms")))
    return d.groupBy("year", "gisjoin").agg(
        truncated_mean().alias("avg_aqi"), F.avg("aqi").alias("exact_avg"))


def extremes_by_year(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k lowest and k highest truncated means of every year, with their rank.

    The windows are partitioned by year, and Spark cuts each partition to k
    rows per task before the final sort (a group limit).
    """
    means = county_year_means_all(readings).select("year", "gisjoin", "avg_aqi")
    asc = Window.partitionBy("year").orderBy(F.col("avg_aqi").asc(), F.col("gisjoin").asc())
    desc = Window.partitionBy("year").orderBy(F.col("avg_aqi").desc(), F.col("gisjoin").desc())
    lo = (means.withColumn("rank", F.row_number().over(asc)).where(F.col("rank") <= k)
          .withColumn("side", F.lit("lowest")))
    hi = (means.withColumn("rank", F.row_number().over(desc)).where(F.col("rank") <= k)
          .withColumn("side", F.lit("highest")))
    cols = ["year", "side", "gisjoin", "avg_aqi", "rank"]
    return lo.select(*cols).unionByName(hi.select(*cols))


def county_rank_by_year(readings: DataFrame) -> DataFrame:
    """League table per year: exact mean, competition rank (most polluted first), county count."""
    means = county_year_means_all(readings).select("year", "gisjoin", F.col("exact_avg").alias("avg_aqi"))
    w = Window.partitionBy("year").orderBy(F.col("avg_aqi").desc())
    return (means.withColumn("rank", F.rank().over(w).cast("int"))
            .withColumn("counties", F.count(F.lit(1)).over(Window.partitionBy("year")).cast("int")))


def state_rank_by_year(named: DataFrame) -> DataFrame:
    """States ranked per year by mean AQI over readings, most polluted first.

    Readings are reduced per (state, year, county) before the state totals,
    so the window sees one row per state and year.
    """
    d = named.withColumn("year", F.year(utc_date("epoch_ms")))
    per_county = d.groupBy("state", "year", "gisjoin").agg(
        F.sum(F.col("aqi").cast("bigint")).alias("s"), F.count(F.lit(1)).alias("n"))
    per_state = per_county.groupBy("state", "year").agg(
        (F.sum("s") / F.sum("n")).alias("avg_aqi"), F.count(F.lit(1)).alias("counties"))
    w = Window.partitionBy("year").orderBy(F.col("avg_aqi").desc())
    return per_state.withColumn("rank", F.rank().over(w).cast("int"))
