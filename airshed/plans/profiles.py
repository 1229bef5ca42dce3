"""Calendar profile jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import profiles
from airshed.plans.inputs import named_readings, readings
from airshed.plans.sql import VALID


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean AQI per weekday over all counties and years."""
    return profiles.weekday_profile(readings(spark, tables_dir))


def month_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean AQI per month of the year over all counties and years."""
    return profiles.month_profile(readings(spark, tables_dir))


def year_month_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.year_month_profile(readings(spark, tables_dir))


def county_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.county_weekday_profile(readings(spark, tables_dir))


def county_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.county_daily_means(readings(spark, tables_dir))


def county_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.county_monthly_means(readings(spark, tables_dir))


def county_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.county_year_stats(readings(spark, tables_dir))


def state_month_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.state_month_profile(named_readings(spark, tables_dir))


def state_year_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.state_year_means(named_readings(spark, tables_dir))


WEEKDAY_PROFILE_SQL = VALID + """
SELECT upper(dayname(d)) AS weekday, avg(aqi) AS avg_aqi FROM r GROUP BY 1 ORDER BY 1
"""

MONTH_PROFILE_SQL = VALID + """
SELECT upper(monthname(d)) AS month, avg(aqi) AS avg_aqi FROM r GROUP BY 1 ORDER BY 1
"""

YEAR_MONTH_PROFILE_SQL = VALID + """
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       avg(aqi) AS avg_aqi, count(*) AS readings
FROM r GROUP BY 1, 2
"""

COUNTY_WEEKDAY_PROFILE_SQL = VALID + """
SELECT gisjoin, upper(dayname(d)) AS weekday, avg(aqi) AS avg_aqi, count(*) AS readings
FROM r GROUP BY 1, 2
"""

COUNTY_DAILY_MEANS_SQL = VALID + """
SELECT gisjoin, d AS date, avg(aqi) AS avg_aqi, count(*) AS readings FROM r GROUP BY 1, 2
"""

COUNTY_MONTHLY_MEANS_SQL = VALID + """
SELECT gisjoin, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       avg(aqi) AS avg_aqi, count(*) AS readings
FROM r GROUP BY 1, 2, 3
"""

COUNTY_YEAR_STATS_SQL = VALID + """
SELECT gisjoin, CAST(year(d) AS INTEGER) AS year, count(*) AS readings, min(aqi) AS min_aqi,
       max(aqi) AS max_aqi, avg(aqi) AS avg_aqi
FROM r GROUP BY 1, 2
"""

STATE_MONTH_PROFILE_SQL = VALID + """
SELECT dim.state, upper(monthname(d)) AS month, avg(aqi) AS avg_aqi, count(*) AS readings
FROM r JOIN (SELECT DISTINCT gisjoin, state FROM dim) dim USING (gisjoin) GROUP BY 1, 2
"""

STATE_YEAR_MEANS_SQL = VALID + """
SELECT dim.state, CAST(year(d) AS INTEGER) AS year, avg(aqi) AS avg_aqi,
       count(DISTINCT gisjoin) AS counties, count(*) AS readings
FROM r JOIN (SELECT DISTINCT gisjoin, state FROM dim) dim USING (gisjoin) GROUP BY 1, 2
"""
