"""Ranking jobs: truncated county means of a year, top and bottom counties, league tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import ranking
from airshed.plans.inputs import dimension, named_readings, readings
from airshed.plans.sql import VALID


def readings_in_year(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    return ranking.in_year(readings(spark, tables_dir), year)


def county_year_mean(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    return ranking.county_year_mean(readings(spark, tables_dir), year)


def county_mean_order(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    return ranking.county_mean_order(county_year_mean(spark, tables_dir, year))


def lowest_counties(spark: SparkSession, tables_dir: str, year: int = 2020, k: int = 10) -> DataFrame:
    return ranking.lowest(county_year_mean(spark, tables_dir, year), k)


def highest_counties(spark: SparkSession, tables_dir: str, year: int = 2020, k: int = 10) -> DataFrame:
    return ranking.highest(county_year_mean(spark, tables_dir, year), k)


def county_extremes(spark: SparkSession, tables_dir: str, year: int = 2020, k: int = 10) -> DataFrame:
    return ranking.extremes(county_year_mean(spark, tables_dir, year), k)


def named_extremes(spark: SparkSession, tables_dir: str, year: int = 2020, k: int = 10) -> DataFrame:
    """The k cleanest and k most polluted counties of the year, with state and name."""
    return ranking.named_extremes(county_extremes(spark, tables_dir, year, k), dimension(spark, tables_dir))


def extremes_by_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ranking.extremes_by_year(readings(spark, tables_dir), k)


def county_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.county_rank_by_year(readings(spark, tables_dir))


def readings_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named_readings(spark, tables_dir).select("gisjoin", "aqi", "epoch_ms", "state", "county")


_YEAR_2020 = "epoch_ms >= 1577836800000 AND epoch_ms < 1609459200000"

READINGS_IN_YEAR_SQL = VALID + f"""
SELECT gisjoin, aqi, epoch_ms FROM r WHERE {_YEAR_2020}
"""

_COUNTY_YEAR_MEAN = f"""
cym AS (
  SELECT gisjoin, CAST(sum(CAST(aqi AS BIGINT)) // count(*) AS BIGINT) AS avg_aqi
  FROM r WHERE {_YEAR_2020} GROUP BY gisjoin
)"""

COUNTY_YEAR_MEAN_SQL = VALID + ", " + _COUNTY_YEAR_MEAN + """
SELECT gisjoin, avg_aqi FROM cym
"""

COUNTY_MEAN_ORDER_SQL = VALID + ", " + _COUNTY_YEAR_MEAN + """
SELECT gisjoin, avg_aqi, CAST(row_number() OVER (ORDER BY avg_aqi, gisjoin) AS INTEGER) AS position FROM cym
"""

LOWEST_COUNTIES_SQL = VALID + ", " + _COUNTY_YEAR_MEAN + """
SELECT gisjoin, avg_aqi FROM cym ORDER BY avg_aqi, gisjoin LIMIT 10
"""

HIGHEST_COUNTIES_SQL = VALID + ", " + _COUNTY_YEAR_MEAN + """
SELECT gisjoin, avg_aqi FROM cym ORDER BY avg_aqi DESC, gisjoin DESC LIMIT 10
"""

_EXTREMES = """
ext AS (
  (SELECT 'lowest' AS side, gisjoin, avg_aqi FROM cym ORDER BY avg_aqi, gisjoin LIMIT 10)
  UNION ALL
  (SELECT 'highest' AS side, gisjoin, avg_aqi FROM cym ORDER BY avg_aqi DESC, gisjoin DESC LIMIT 10)
)"""

COUNTY_EXTREMES_SQL = VALID + ", " + _COUNTY_YEAR_MEAN + ", " + _EXTREMES + """
SELECT side, gisjoin, avg_aqi FROM ext
"""

EXTREMES_STAGE_SQL = VALID + ", " + _COUNTY_YEAR_MEAN + ", " + _EXTREMES + """
SELECT CAST(row_number() OVER (ORDER BY side DESC, avg_aqi, gisjoin) AS INTEGER) AS line_no, side, gisjoin, avg_aqi FROM ext
"""

NAMED_EXTREMES_SQL = VALID + ", " + _COUNTY_YEAR_MEAN + ", " + _EXTREMES + """
SELECT side, gisjoin, avg_aqi, state, county FROM ext JOIN dim USING (gisjoin)
"""

EXTREMES_BY_YEAR_SQL = VALID + """,
m AS (
  SELECT CAST(year(d) AS INTEGER) AS year, gisjoin,
         CAST(sum(CAST(aqi AS BIGINT)) // count(*) AS BIGINT) AS avg_aqi
  FROM r GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY avg_aqi, gisjoin) AS lo,
            row_number() OVER (PARTITION BY year ORDER BY avg_aqi DESC, gisjoin DESC) AS hi
  FROM m
)
SELECT year, 'lowest' AS side, gisjoin, avg_aqi, CAST(lo AS INTEGER) AS rank FROM ranked WHERE lo <= 10
UNION ALL
SELECT year, 'highest' AS side, gisjoin, avg_aqi, CAST(hi AS INTEGER) AS rank FROM ranked WHERE hi <= 10
"""

COUNTY_RANK_BY_YEAR_SQL = VALID + """,
m AS (SELECT CAST(year(d) AS INTEGER) AS year, gisjoin, avg(aqi) AS avg_aqi FROM r GROUP BY 1, 2)
SELECT year, gisjoin, avg_aqi,
       CAST(rank() OVER (PARTITION BY year ORDER BY avg_aqi DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY year) AS INTEGER) AS counties
FROM m
"""

READINGS_NAMED_SQL = VALID + """
SELECT gisjoin, aqi, epoch_ms, state, county FROM r JOIN dim USING (gisjoin)
"""


def state_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League table of states per year by mean AQI, with the number of reporting counties."""
    return ranking.state_rank_by_year(named_readings(spark, tables_dir))


STATE_RANK_BY_YEAR_SQL = VALID + """,
s AS (
  SELECT dim.state, CAST(year(d) AS INTEGER) AS year, avg(aqi) AS avg_aqi, count(DISTINCT gisjoin) AS counties
  FROM r JOIN (SELECT DISTINCT gisjoin, state FROM dim) dim USING (gisjoin) GROUP BY 1, 2
)
SELECT state, year, avg_aqi, counties, CAST(rank() OVER (PARTITION BY year ORDER BY avg_aqi DESC) AS INTEGER) AS rank
FROM s
"""
