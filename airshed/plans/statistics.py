"""Distribution jobs: medians, sketches, robust means and AQI category days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.operators import profiles, statistics
from airshed.plans.inputs import named_readings, readings
from airshed.plans.sql import VALID


def county_year_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.county_year_median(readings(spark, tables_dir))


def approx_county_year_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.approx_county_year_median(readings(spark, tables_dir))


def approx_state_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.approx_state_quantiles(named_readings(spark, tables_dir))


def approx_distinct_county_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.approx_distinct_county_days(named_readings(spark, tables_dir))


def robust_county_year_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.robust_county_year_mean(readings(spark, tables_dir))


def aqi_category_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.category_days(profiles.county_daily_means(readings(spark, tables_dir)))


def county_worst_days(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each county's k days with the highest daily mean, earlier dates first on ties."""
    daily = profiles.county_daily_means(readings(spark, tables_dir))
    w = Window.partitionBy("gisjoin").orderBy(F.col("avg_aqi").desc(), F.col("date").asc())
    return (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("gisjoin", "rank", "date", "avg_aqi"))


COUNTY_YEAR_MEDIAN_SQL = VALID + """
SELECT gisjoin, CAST(year(d) AS INTEGER) AS year, CAST(median(aqi) AS DOUBLE) AS median_aqi, count(*) AS readings
FROM r GROUP BY 1, 2
"""

AQI_CATEGORY_DAYS_SQL = VALID + """,
daily AS (SELECT gisjoin, d, avg(aqi) AS a FROM r GROUP BY 1, 2)
SELECT gisjoin, CAST(year(d) AS INTEGER) AS year,
       CASE WHEN a <= 50 THEN 'good' WHEN a <= 100 THEN 'moderate' WHEN a <= 150 THEN 'unhealthy_sensitive'
            WHEN a <= 200 THEN 'unhealthy' WHEN a <= 300 THEN 'very_unhealthy' ELSE 'hazardous' END AS category,
       count(*) AS days
FROM daily WHERE a >= 0 GROUP BY 1, 2, 3
"""

COUNTY_WORST_DAYS_SQL = VALID + """,
daily AS (SELECT gisjoin, d, avg(aqi) AS a FROM r GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY gisjoin ORDER BY a DESC, d) AS rk FROM daily)
SELECT gisjoin, CAST(rk AS INTEGER) AS rank, d AS date, a AS avg_aqi FROM ranked WHERE rk <= 5
"""


def county_exceedance_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days per county and year with a daily mean above 100, the unhealthy-for-sensitive-groups line."""
    return statistics.exceedance_days(profiles.county_daily_means(readings(spark, tables_dir)))


COUNTY_EXCEEDANCE_DAYS_SQL = VALID + """,
daily AS (SELECT gisjoin, d, avg(aqi) AS a FROM r GROUP BY 1, 2)
SELECT gisjoin, CAST(year(d) AS INTEGER) AS year, count(*) FILTER (WHERE a > 100) AS exceedance_days,
       count(*) AS observed_days
FROM daily GROUP BY 1, 2
"""
