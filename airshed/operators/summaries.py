"""Quantiles of any period from small daily summaries that add up.

The summary of a county and day lists some of its AQI values, each with the number of readings that it
stands for. Values stand for themselves as long as there are few; otherwise neighbouring values are put
together under the largest of them, less than ``ERROR`` of the day's readings at a time. Summaries are
merged by putting their lists together, which adds no error of its own: over any days, in any order, a
quantile is off by less than that share of the period's readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import utc_date

#: Share of a day's readings that may stand under another value. A summary has at most about 1 / ERROR entries.
ERROR = 0.01


def daily_summaries(readings: DataFrame) -> DataFrame:
    """(gisjoin, date, readings, points): one row per county and UTC date, points being (aqi, n) by aqi."""
    values = readings.groupBy("gisjoin", utc_date("epoch_ms").alias("date"), "aqi").agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy("gisjoin", "date")
    below = F.sum("n").over(day.orderBy("aqi")) - F.col("n")
    part = F.floor(below / (ERROR * F.sum("n").over(day)))
    return (values.withColumn("part", part).groupBy("gisjoin", "date", "part").agg(F.max("aqi").alias("aqi"), F.sum("n").alias("n"))
            .groupBy("gisjoin", "date").agg(F.sum("n").alias("readings"), F.sort_array(F.collect_list(F.struct("aqi", "n"))).alias("points")))


def period_quantiles(summaries: DataFrame, first: dt.date, last: dt.date, shares: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """(gisjoin, p50, p90, ..., readings) of the readings from ``first`` to ``last``, both included.

    Each quantile is the AQI of a reading of the period.
    """
    values = (summaries.where(F.col("date").between(F.lit(first), F.lit(last))).select("gisjoin", F.explode("points").alias("p"))
              .groupBy("gisjoin", F.col("p.aqi").alias("aqi")).agg(F.sum("p.n").alias("n")))
    county = Window.partitionBy("gisjoin")
    so_far = values.withColumn("upto", F.sum("n").over(county.orderBy("aqi"))).withColumn("readings", F.sum("n").over(county))
    reached = [F.min(F.when(F.col("upto") >= q * F.col("readings"), F.col("aqi"))).alias(f"p{q * 100:.0f}") for q in shares]
    return so_far.groupBy("gisjoin").agg(*reached, F.max("readings").alias("readings"))
