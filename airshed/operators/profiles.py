"""Calendar profiles and per-county summaries of the readings table.

Every mean weights readings equally and is an ``avg`` over the readings
themselves, so partial aggregation sends one small row per group and task
across the shuffle.  A hot county therefore costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import month_name, utc_date, weekday_name


def _dated(readings: DataFrame) -> DataFrame:
    return readings.withColumn("date", utc_date("epoch_ms"))


def weekday_profile(readings: DataFrame) -> DataFrame:
    """Mean AQI per weekday over all counties and years, FRIDAY first."""
    return (_dated(readings).groupBy(weekday_name("date").alias("weekday"))
            .agg(F.avg("aqi").alias("avg_aqi")).orderBy("weekday"))


def month_profile(readings: DataFrame) -> DataFrame:
    """Mean AQI per month of the year over all counties and years, APRIL first."""
    return (_dated(readings).groupBy(month_name("date").alias("month"))
            .agg(F.avg("aqi").alias("avg_aqi")).orderBy("month"))


def year_month_profile(readings: DataFrame) -> DataFrame:
    """Mean AQI and reading count per calendar year and month number."""
    d = _dated(readings)
    return (d.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.avg("aqi").alias("avg_aqi"), F.count(F.lit(1)).alias("readings")))


def county_weekday_profile(readings: DataFrame) -> DataFrame:
    d = _dated(readings)
    return (d.groupBy("gisjoin", weekday_name("date").alias("weekday"))
            .agg(F.avg("aqi").alias("avg_aqi"), F.count(F.lit(1)).alias("readings")))


def county_daily_means(readings: DataFrame) -> DataFrame:
    """Daily mean and count per county and UTC date."""
    return (_dated(readings).groupBy("gisjoin", "date")
            .agg(F.avg("aqi").alias("avg_aqi"), F.count(F.lit(1)).alias("readings")))


def county_monthly_means(readings: DataFrame) -> DataFrame:
    d = _dated(readings)
    return (d.groupBy("gisjoin", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.avg("aqi").alias("avg_aqi"), F.count(F.lit(1)).alias("readings")))


def county_year_stats(readings: DataFrame) -> DataFrame:
    d = _dated(readings)
    return (d.groupBy("gisjoin", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("aqi").alias("min_aqi"),
                 F.max("aqi").alias("max_aqi"), F.avg("aqi").alias("avg_aqi")))


def state_month_profile(named: DataFrame) -> DataFrame:
    """Mean AQI per state and month name; ``named`` carries a ``state`` column."""
    d = _dated(named)
    return (d.groupBy("state", month_name("date").alias("month"))
            .agg(F.avg("aqi").alias("avg_aqi"), F.count(F.lit(1)).alias("readings")))


def state_year_means(named: DataFrame) -> DataFrame:
    """Yearly state mean over readings, with reporting counties and readings.

    Counties per state and year are counted from a first aggregate by
    (state, year, gisjoin), so the distinct count never holds raw readings.
    """
    d = _dated(named).withColumn("year", F.year("date"))
    per_county = d.groupBy("state", "year", "gisjoin").agg(
        F.sum("aqi").alias("s"), F.count(F.lit(1)).alias("n"))
    return (per_county.groupBy("state", "year")
            .agg((F.sum("s") / F.sum("n")).alias("avg_aqi"),
                 F.count(F.lit(1)).alias("counties"), F.sum("n").alias("readings")))
